"""Data skew detection: find hot keys with more rows than a single task should process."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import get_shuffle_partitions

# Keys are counted by hash slot, which bounds the size of the collected result regardless of key cardinality.
_HASH_SLOTS = 2**16
# A key is hot if its rows would fill more than this many average-sized shuffle tasks.
_HOT_KEY_TASK_THRESHOLD = 2


@dataclass(frozen=True)
class HotKeys:
    """The hash ``slot`` expression, and the number of ``tasks`` needed by each slot that contains a hot key."""

    slot: Column
    tasks: dict[int, int]

    def pieces(self) -> Column:
        """Return the number of salt buckets for a row's key: 1 unless it is hot or shares a slot with a hot key."""
        if not self.tasks:
            return F.lit(1)
        tasks_by_slot = F.map_from_arrays(
            F.lit(list(self.tasks)), F.lit(list(self.tasks.values()))
        )
        return F.coalesce(F.try_element_at(tasks_by_slot, self.slot), F.lit(1))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot keys by counting all rows in one pass over the key columns. Null is treated as a regular key.

    Skew is measured by row count rather than size. AQE uses compressed bytes, so it misses keys whose rows are
    duplicates of each other.
    """
    slot = F.pmod(F.xxhash64(*keys), _HASH_SLOTS).cast("int")
    counts_by_slot = dict(df.groupBy(slot).count().collect())
    rows_per_task = sum(counts_by_slot.values()) / get_shuffle_partitions(
        df.sparkSession
    )
    tasks_by_slot = {
        slot_id: math.ceil(count / rows_per_task)
        for slot_id, count in counts_by_slot.items()
    }
    return HotKeys(
        slot,
        {
            slot_id: num_tasks
            for slot_id, num_tasks in tasks_by_slot.items()
            if num_tasks > _HOT_KEY_TASK_THRESHOLD
        },
    )
