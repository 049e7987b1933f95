"""Table partitioning and clustering, so that a load reads only the dates or keys it affects."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT, PART = "_slot", "_part"

# More ranges would cost more than they save, so the closest are merged at the cost of reading slightly more data.
_MAX_RANGES = 32


@dataclass(frozen=True)
class Layout:
    """Assigns each row a ``slot`` (clustering key) using an integer SQL expression of bounded cardinality.

    Every ``slots_per_part`` consecutive slots form a partition directory, and files are sorted by slot. Reads by
    slot prune other partitions and use Parquet statistics to skip other slots within the files. The slot is stored
    as a separate column because Spark does not push down predicates on TIMESTAMP_NTZ columns.
    """

    slot: str
    slots_per_part: int

    @classmethod
    def by_day(cls, time_column: str, days_per_partition: int = 32) -> "Layout":
        """Create a layout with one slot per calendar day."""
        return cls(epoch_day_sql(time_column), days_per_partition)

    @classmethod
    def by_key(cls, key: str) -> "Layout":
        """Create a layout with 65,536 hash buckets across eight partitions."""
        return cls(f"pmod(xxhash64({key}), 65536)", 8192)

    @classmethod
    def by_period_and_key(cls, time_column: str, key: str) -> "Layout":
        """Create a layout with one partition per 32 days and 256 hash buckets per partition."""
        return cls(
            f"floor({epoch_day_sql(time_column)} / 32) * 256 + pmod(xxhash64({key}), 256)",
            256,
        )

    @classmethod
    def by_id(cls, column: str) -> "Layout":
        """Create a layout that groups IDs by length and first four digits, which suits IDs of any magnitude."""
        return cls(
            f"length(string({column})) * 10000 + bigint(left(string({column}), 4))",
            5000,
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add slot and partition columns, then rebalance and sort for writing. Large slots still span several tasks."""
        with_slots = df.withColumn(SLOT, self._slot()).withColumn(
            PART, F.floor(F.col(SLOT) / self.slots_per_part)
        )
        return with_slots.hint("rebalance", SLOT).sortWithinPartitions(PART, SLOT)

    def slots_of(self, df: DataFrame) -> list[int]:
        """Return the distinct slots that the rows map to, in ascending order."""
        return sorted(slot for (slot,) in df.select(self._slot()).distinct().collect())

    def continued(self, slots: Iterable[int], partitions: Iterable[int]) -> list[int]:
        """Return the slots in ``partitions`` that share an input slot's offset, from that slot's partition onwards."""
        size = self.slots_per_part
        first_partition_by_offset = {
            slot % size: slot // size for slot in sorted(slots, reverse=True)
        }
        return sorted(
            partition * size + offset
            for partition in partitions
            for offset, first in first_partition_by_offset.items()
            if partition >= first
        )

    def _slot(self) -> Column:
        return F.coalesce(F.expr(self.slot).cast("long"), F.lit(-1))


def epoch_day_sql(time_column: str) -> str:
    """Return SQL that converts a date or timestamp to days since the Unix epoch."""
    return f"unix_date(to_date({time_column}))"


def build_slot_filter(slots: Sequence[int]) -> Column:
    """Build a range predicate for Parquet pushdown that matches at least ``slots``, which must be sorted ascending."""
    gap_indices = [i for i in range(1, len(slots)) if slots[i] > slots[i - 1] + 1]
    widest_gap_indices = sorted(gap_indices, key=lambda i: slots[i - 1] - slots[i])[
        : _MAX_RANGES - 1
    ]
    bounds = pairwise([0, *sorted(widest_gap_indices), len(slots)]) if slots else []
    ranges = (
        f"{SLOT} >= {slots[start]}L AND {SLOT} <= {slots[end - 1]}L"
        for start, end in bounds
    )
    return F.expr(" OR ".join(ranges) or "false")
