"""DuckDB reference SQL for :mod:`tillbook.queries.streams`: the batch result each streaming query must match."""

from tillbook.queries.shared_sql import (
    FIGURES_CTE,
    IS_LATEST_MESSAGE,
    MESSAGES_CTE,
    LATEST_VERSION_ORDER,
    SALES_CTE,
    monthly_totals_sql,
    released_cells_cte,
    round_total_sql,
    yearly_growth,
)
from tillbook.queries.uploads_sql import UPLOADS_TO_PROCESSED

_PRODUCED_DAY_EXPR = "make_timestamp(epoch_us(produced_at))::DATE"

STREAM_MESSAGES_TO_TABLE = (
    f"WITH {MESSAGES_CTE} SELECT year, month, category, sales, date FROM valid"
)

STREAM_RESUME_AFTER_STOP = f"""
WITH {MESSAGES_CTE}
SELECT year, month, count(*) AS row_count, sum(sales) AS total_sales,
       count(*) FILTER ({_PRODUCED_DAY_EXPR} < DATE '2025-08-01') AS rows_before_stop
FROM valid GROUP BY ALL
"""

STREAM_DEAD_LETTERS = f"""
WITH {MESSAGES_CTE}
SELECT topic_partition, msg_offset, produced_at, bytes::INT AS byte_count,
       CASE WHEN bytes = 0 THEN 'empty' WHEN doc IS NULL THEN 'not_an_object' WHEN year IS NULL THEN 'bad_year'
            WHEN month IS NULL THEN 'bad_month' WHEN sales IS NULL THEN 'bad_sales' END AS reason
FROM messages WHERE reason IS NOT NULL
"""

STREAM_LIVE_YOY = f"""
WITH {MESSAGES_CTE}, {FIGURES_CTE}
SELECT topic_partition, msg_offset, v.category, v.year, v.month, v.sales, parent_category, f.sales AS prior_year_sales,
       100 * (v.sales - f.sales) / nullif(f.sales, 0) AS yoy_growth_pct
FROM valid v LEFT JOIN series_tree USING (category)
LEFT JOIN finite_figures f ON f.category = v.category AND f.month = v.month AND f.year = v.year::BIGINT - 1
"""

STREAM_DROP_RESENDS = f"""
WITH {MESSAGES_CTE}
SELECT * EXCLUDE (value)
FROM (SELECT DISTINCT {_PRODUCED_DAY_EXPR} AS produced_day, year, month, category, sales, date, value FROM valid)
"""

STREAM_UPSERT_LATEST = f"""
WITH {MESSAGES_CTE}
SELECT category, year, month, sales, produced_at, count(*) OVER (PARTITION BY category, year, month) AS messages
FROM valid QUALIFY {IS_LATEST_MESSAGE}
"""

STREAM_REVISION_ALERTS = f"""
WITH {MESSAGES_CTE}
SELECT topic_partition, msg_offset, produced_at, category, year, month, sales,
       lag(sales) OVER (PARTITION BY category, year, month ORDER BY produced_at, topic_partition, msg_offset)
           AS previous_sales
FROM valid WHERE names_series QUALIFY abs(sales - previous_sales) > 0.05::DOUBLE * abs(previous_sales)
"""

STREAM_HOURLY_THROUGHPUT = f"""
WITH {MESSAGES_CTE}
SELECT to_timestamp(floor(epoch_us(produced_at) / 3600e6) * 3600) AS hour_start, count(*) AS messages,
       count(*) FILTER (year IS NULL OR month IS NULL OR sales IS NULL) AS rejected,
       rejected / count(*) AS rejected_share, sum(bytes)::BIGINT AS byte_count
FROM messages GROUP BY 1
"""

STREAM_PRODUCER_SESSIONS = """
WITH gaps AS (
    SELECT *, epoch_us(produced_at) - lag(epoch_us(produced_at)) OVER (
                  PARTITION BY topic_partition ORDER BY produced_at) > 1800000000 AS starts
    FROM topic_messages
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY topic_partition ORDER BY produced_at) AS burst FROM gaps
)
SELECT topic_partition, min(produced_at) AS first_at, max(produced_at) AS last_at, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS byte_count
FROM numbered GROUP BY topic_partition, burst
"""

STREAM_LATENESS = """
SELECT topic_partition, count(*) AS messages, count(*) FILTER (micros > 0) AS late,
       count(*) FILTER (micros > 3600000000) AS over_hour, count(*) FILTER (micros > 86400000000) AS over_day,
       max(micros) // 1000000 AS max_lateness_seconds, max(msg_offset) AS last_offset
FROM (
    SELECT *, max(epoch_us(produced_at)) OVER (PARTITION BY topic_partition ORDER BY msg_offset)
              - epoch_us(produced_at) AS micros
    FROM topic_messages
) GROUP BY 1
"""

STREAM_TRANSACTION_TOTALS = f"""
WITH {SALES_CTE}, counted AS (
    SELECT * FROM sales QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY {LATEST_VERSION_ORDER}) = 1
)
SELECT * REPLACE (round(total_revenue, 2) AS total_revenue) FROM ({monthly_totals_sql("counted")})
"""

SURVEY_CURATE_ON_ARRIVAL = f"WITH {released_cells_cte()} SELECT * FROM curated"

SURVEY_ARRIVAL_TO_VIEWS = f"""
WITH {released_cells_cte()}, early AS (
    SELECT category, year, month, arg_max(sales, ingest_date) AS sales
    FROM releases WHERE ingest_date < DATE '2026-01-01' GROUP BY category, year, month
)
SELECT 1 AS run, * FROM (WITH {yearly_growth("early")} SELECT * FROM yearly_growth)
UNION ALL SELECT 2, * FROM (WITH {yearly_growth("curated")} SELECT * FROM yearly_growth)
"""

UPLOADS_ARRIVAL_TO_MARTS = f"""
SELECT if(grouping(category) = 0, 'by_category', 'over_time') AS mart, category,
       make_date(year, month, 1) AS sale_month, sum(total_quantity)::BIGINT AS total_quantity,
       {round_total_sql("sum(total_revenue)")} AS total_revenue,
       if(grouping(category) = 0, sum(transaction_count), NULL)::BIGINT AS transaction_count
FROM ({UPLOADS_TO_PROCESSED}) GROUP BY GROUPING SETS ((category), (year, month))
"""
