"""Tables partitioned by the month of their ``date`` column, with partition-level reads and overwrites."""

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stampbook.sinks.files import Location
from stampbook.sinks.layout import PART
from stampbook.sinks.tables import Commit, Table

# Rows with a null date go to a separate partition that falls outside every month range.
_UNDATED = "undated"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range from the month of ``first`` to the month of ``last``. Either bound may be omitted."""

    first: date = date.min
    last: date = date.max

    def __contains__(self, name: str) -> bool:
        return self.first.isoformat()[:7] <= name <= self.last.isoformat()[:7]

    def holds(self, date_column: Column) -> Column:
        """Return a predicate that is true for dates within the range."""
        return date_column.between(
            self.first.replace(day=1), F.last_day(F.lit(self.last))
        )


class MonthlyTable(Table):
    """A table whose commits list one partition directory per month, so months can be overwritten independently.

    A ``summary`` table does not grow with fact volume and has one file per month. Other tables may have many.
    """

    def __init__(self, location: Location, summary: bool = False):
        super().__init__(location)
        self.summary = summary

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit_months(rows, self.current(), [], notes)

    def backfill(self, rows: DataFrame, months: MonthRange) -> None:
        """Atomically overwrite all partitions in ``months`` with the matching ``rows``, leaving the rest untouched."""
        previous_commit = self.current()
        if (
            previous_commit
            and StructType.fromJson(previous_commit.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"the table at {self.location.path} has other columns; replace it in full"
            )
        retained_folders = (
            [
                folder
                for folder in previous_commit.folders
                if self._month_of(folder) not in months
            ]
            if previous_commit
            else []
        )
        self._commit_months(
            rows.filter(months.holds(F.col("date"))),
            previous_commit,
            retained_folders,
            previous_commit.notes if previous_commit else {},
        )

    def read_months(self, months: MonthRange) -> DataFrame:
        """Read the given months without listing or opening files in other partitions."""
        commit = self._latest()
        paths = [
            (self.location / folder).path
            for folder in commit.folders
            if self._month_of(folder) in months
        ]
        return self._read_files(paths, StructType.fromJson(commit.schema))

    def last_writes(self) -> dict[date, int]:
        """Map the first day of each non-empty month to the 1-based number of the commit that last wrote it."""
        commit_by_month = self.note("written", {})
        return {
            date.fromisoformat(f"{month}-01"): commit_number
            for month, commit_number in commit_by_month.items()
            if month != _UNDATED
        }

    def _commit_months(
        self,
        rows: DataFrame,
        previous_commit: Commit | None,
        kept: list[str],
        notes: dict[str, Any],
    ) -> None:
        month = F.coalesce(
            F.substring(F.col("date").cast("string"), 1, 7), F.lit(_UNDATED)
        )
        with_month = rows.withColumn(PART, month)
        num_partitions = self.spark.sparkContext.defaultParallelism
        # Without a shuffle, every task would write a small file to every month. Rebalancing splits large months,
        # but would make a single task write all the small ones sequentially.
        repartitioned = (
            with_month.repartition(num_partitions, PART)
            if self.summary
            else with_month.hint("rebalance", PART)
        )
        folder = self._store(repartitioned.sortWithinPartitions(PART, "date"))
        new_folders = sorted(
            f"{folder.name}/{partition.name}" for partition in folder.glob(f"{PART}=*")
        )
        commit_number = previous_commit.number + 1 if previous_commit else 1
        commit_by_month = {
            month: previous_commit.notes["written"][month]
            for month in map(self._month_of, kept)
        }
        commit_by_month |= dict.fromkeys(
            map(self._month_of, new_folders), commit_number
        )
        self._record(
            Commit(
                commit_number,
                kept + new_folders,
                rows.schema.jsonValue(),
                [],
                notes | {"written": commit_by_month},
            )
        )

    def _month_of(self, folder: str) -> str:
        _, is_monthly, month = folder.partition(f"/{PART}=")
        if not is_monthly:
            raise ValueError(
                f"the table at {self.location.path} is not stored by month; replace it in full"
            )
        return month
