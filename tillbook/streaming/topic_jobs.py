"""Registry of the streaming jobs that maintain a table from a topic, keyed by job name."""

from tillbook.streaming.daily_counts import DailyCountsJob
from tillbook.streaming.ingest import FigureDeduplicationJob
from tillbook.streaming.monitors import (
    HourlyThroughputJob,
    LatenessJob,
    ProducerSessionsJob,
)
from tillbook.streaming.revisions import LatestFiguresJob, RevisionAlertsJob
from tillbook.streaming.runs import TableJob

TOPIC_JOBS: dict[str, type[TableJob]] = {
    "latest-figures": LatestFiguresJob,
    "distinct-figures": FigureDeduplicationJob,
    "revision-alerts": RevisionAlertsJob,
    "hourly-throughput": HourlyThroughputJob,
    "producer-sessions": ProducerSessionsJob,
    "lateness": LatenessJob,
    "daily-counts": DailyCountsJob,
}
