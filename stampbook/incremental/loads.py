"""Load window filtering and deduplication of redelivered events."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.functions.time import timestamp_ntz_literal
from stampbook.sinks.tables import Table


def filter_load_window(
    df: DataFrame, load_time_column: str, since: date | None, before: date | None
) -> DataFrame:
    """Filter to rows whose load time is in ``[since, before)``. None leaves that side unbounded.

    Spark does not push ``timestamp_ntz`` predicates down to Parquet, so this scans all of ``df``. If batches arrive
    as separate files or partitions, pass those directly to the merge instead.
    """
    if since is not None:
        df = df.filter(F.col(load_time_column) >= timestamp_ntz_literal(since))
    if before is not None:
        df = df.filter(F.col(load_time_column) < timestamp_ntz_literal(before))
    return df


@dataclass(frozen=True)
class EventLog:
    """A deduplicated event log that tags each event with the number of the ``entry`` that appended it.

    Rows with the same ``identity`` key must be exact duplicates. A downstream table commits its last processed entry
    together with its rows, and reads the events ``after`` that checkpoint on its next run. A failure between the two
    writes therefore loses no data, and replaying a batch creates no duplicates.
    """

    table: Table
    identity: Sequence[str]

    def add(self, batch: DataFrame) -> int:
        """Append unseen events as the next log entry and return its number.

        Duplicates are combined map-side before the shuffle, and only the log partitions the batch touches are read.
        """
        entry = self.table.note("entry", 0) + 1
        new_events = batch.distinct()
        if self.table.exists():
            new_events = new_events.join(
                self.table.read_near(batch), list(self.identity), "anti"
            )
        self.table.append(
            new_events.select(*batch.columns, F.lit(entry).alias("entry")), entry=entry
        )
        self.table.discard_superseded()
        return entry

    def after(self, entry: int) -> DataFrame:
        """Return the events appended after ``entry``, or all events if it is 0."""
        is_one_behind = self.table.note("entry") == entry + 1
        events = self.table.read_last_write() if is_one_behind else self.table.read()
        return events.filter(F.col("entry") > entry).drop("entry")
