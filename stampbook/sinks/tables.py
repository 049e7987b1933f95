"""File-based tables with atomic commits.

Every write goes to a new folder and becomes visible only once a numbered commit file in ``_commits`` lists it,
so a failed or interrupted job leaves the previous version intact. A table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stampbook.operators.rows import union_all
from stampbook.sinks.files import Location, OwnFolder
from stampbook.sinks.layout import PART, SLOT, Layout, build_slot_filter

CHANGE_COLUMN = "_change"
"""Optional column that holds the change type of each upserted row: insert, update or delete."""

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


class MissingTableError(LookupError):
    """Raised when a table has no commits yet."""


@dataclass(frozen=True)
class Commit:
    """A table version: its data folders (oldest first), schema, upsert key and writer metadata (``notes``)."""

    number: int
    folders: list[str]
    schema: dict[str, Any]
    key: list[str]
    notes: dict[str, Any]
    layout: dict[str, Any] | None = None

    def uses(self, folder: Location) -> bool:
        """Return whether this commit references the data folder."""
        return any(name.partition("/")[0] == folder.name for name in self.folders)


class Table:
    """A Parquet table with atomic overwrites, appends and upserts.

    Appends and upserts write only the incoming rows, so their cost scales with the batch rather than the table.
    Small folders are compacted before a write would exceed ``max_folders``. A table keeps the ``layout`` it was
    created or last overwritten with. The layout of an upserted table must depend only on the key columns.
    """

    def __init__(
        self, location: Location, max_folders: int = 24, layout: Layout | None = None
    ):
        self.location = location
        self.spark = location.spark
        self.max_folders = max_folders
        self.layout = layout
        self._written: list[OwnFolder] = []

    def current(self) -> Commit | None:
        """Return the latest commit, if any. Uses binary search because streams create too many commits to list."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else None
        )

    def exists(self) -> bool:
        """Return whether the table has a commit, even an empty one."""
        return self._commit_file(1).exists()

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the latest commit, such as the last processed batch ID."""
        commit = self.current()
        return commit.notes.get(name, default) if commit else default

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read_from(self._latest(), 0, self._read_files).drop(CHANGE_COLUMN)

    def read_near(
        self, rows: DataFrame, onwards: bool = False, whole_if_smaller: bool = False
    ) -> DataFrame:
        """Read at least the stored rows in the same layout slots as ``rows``, or the full table if it has no layout.

        With ``onwards``, also read those slots in all later partitions. Computing the slots requires a scan of
        ``rows``; ``whole_if_smaller`` skips it and reads the full table if that is smaller than their estimated size.
        """
        commit = self._latest()
        if not commit.layout or (
            whole_if_smaller
            and sum(self._folder_sizes(commit)) < _estimate_size_bytes(rows)
        ):
            return self.read()
        layout = Layout(**commit.layout)
        paths = [(self.location / folder).path for folder in commit.folders]
        partitions = {
            path: _list_partitions(Location(self.spark, path)) for path in paths
        }
        slots = layout.slots_of(rows)
        if onwards:
            slots = layout.continued(slots, set().union(*partitions.values()))
        target_partitions = {slot // layout.slots_per_part for slot in slots}

        def read_slots(folders: list[str], schema: StructType) -> DataFrame:
            dirs = [
                f"{folder}/{PART}={p}"
                for folder in folders
                for p in sorted(partitions[folder] & target_partitions)
            ]
            return (
                self._read_files(dirs, StructType([*schema]).add(SLOT, "long"))
                .filter(build_slot_filter(slots))
                .drop(SLOT)
            )

        return self._read_from(commit, 0, read_slots).drop(CHANGE_COLUMN)

    def read_last_write(self) -> DataFrame:
        """Read the rows from the latest append without opening older files."""
        commit = self._latest()
        return self._read_from(commit, len(commit.folders) - 1, self._read_files)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(rows, self.current(), folders_kept=0, key=[], notes=notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows``, creating the table if needed."""
        self._add(rows, key=[], notes=notes)

    @contextmanager
    def append_where(
        self, rows: DataFrame, condition: Column, **notes: Any
    ) -> Iterator[DataFrame]:
        """Append the ``rows`` that match ``condition`` and yield the rest, which are readable until the context exits.

        Both sets are written in a single pass, so ``rows`` is computed once. The table must have no layout.
        """
        previous = self._ready_to_add(key=[])
        if previous.layout if previous else self.layout:
            raise ValueError(
                f"the table at {self.location.path} has a layout; filter the rows and append them"
            )
        with _enable_concurrent_writers(self.spark, parts=2):
            folder = self._store(
                rows.withColumn(PART, F.when(condition, 1).otherwise(0))
            )
        unmatched_folder = folder / f"{PART}=0"
        temp_folder = self.location.new_folder("data")
        try:
            if unmatched_folder.exists():
                unmatched_folder.move_to(temp_folder)
            version, retained_folders = (
                (previous.number + 1, previous.folders) if previous else (1, [])
            )
            self._record(
                Commit(
                    version,
                    [*retained_folders, folder.name],
                    rows.schema.jsonValue(),
                    [],
                    notes,
                )
            )
            yield self._read_files(
                [temp_folder.path] if temp_folder.exists() else [], rows.schema
            )
        finally:
            temp_folder.remove()

    def upsert(self, rows: DataFrame, key: Sequence[str], **notes: Any) -> None:
        """Replace all stored rows for each key in ``rows``, creating the table if needed. Key matching is null-safe.

        A row whose ``CHANGE_COLUMN`` is ``DELETE`` only deletes its key. ``INSERT`` keeps any existing rows for
        the key, so readers do not have to look them up.
        """
        self._add(
            (
                rows
                if CHANGE_COLUMN in rows.columns
                else rows.withColumn(CHANGE_COLUMN, F.lit(UPDATE))
            ),
            list(key),
            notes,
        )

    def unused_folders(self) -> list[Location]:
        """List data folders the latest commit does not reference, left by older versions or incomplete writes."""
        data_folders = self.location.glob("data-*")
        commit = self.current()
        return [
            folder for folder in data_folders if not commit or not commit.uses(folder)
        ]

    def discard_superseded(self) -> None:
        """Delete folders written by this instance that the table no longer references.

        Folders from earlier runs are never deleted; ``unused_folders`` lists them for separate cleanup.
        """
        commit = self.current()
        active_folders = [
            folder for folder in self._written if commit and commit.uses(folder)
        ]
        for folder in self._written:
            if folder not in active_folders:
                folder.remove()
        self._written = active_folders

    def _latest(self) -> Commit:
        commit = self.current()
        if commit is None:
            raise MissingTableError(
                f"no table has been published at {self.location.path}"
            )
        return commit

    def _add(self, rows: DataFrame, key: list[str], notes: dict[str, Any]) -> None:
        previous = self._ready_to_add(key)
        self._commit(
            rows, previous, len(previous.folders) if previous else 0, key, notes
        )

    def _ready_to_add(self, key: list[str]) -> Commit | None:
        """Validate the key, compact if the folder limit is reached, and return the base commit for the next write."""
        previous = self.current()
        if previous and previous.key != key:
            raise ValueError(
                f"the table at {self.location.path} has the key {previous.key}, not {key}"
            )
        if previous and len(previous.folders) >= self.max_folders:
            previous = self._merge_small_folders(previous)
        return previous

    def _folder_sizes(self, commit: Commit) -> list[int]:
        return [(self.location / folder).size() for folder in commit.folders]

    def _merge_small_folders(self, commit: Commit) -> Commit:
        """Compact from the first folder no larger than all newer ones combined, so large ones are rarely rewritten."""
        sizes = self._folder_sizes(commit)
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        return self._commit(
            self._read_from(commit, start, self._read_files),
            commit,
            start,
            commit.key,
            commit.notes,
        )

    def _commit(
        self,
        rows: DataFrame,
        previous: Commit | None,
        folders_kept: int,
        key: list[str],
        notes: dict[str, Any],
    ) -> Commit:
        layout = (
            (previous.layout and Layout(**previous.layout))
            if folders_kept
            else self.layout
        )
        folder = self._store(layout.arrange(rows) if layout else rows)
        version, retained_folders = (
            (previous.number + 1, previous.folders[:folders_kept])
            if previous
            else (1, [])
        )
        commit = Commit(
            version,
            [*retained_folders, folder.name],
            rows.schema.jsonValue(),
            key,
            notes,
            layout and asdict(layout),
        )
        self._record(commit)
        return commit

    def _store(self, rows: DataFrame) -> OwnFolder:
        folder = self.location.new_folder("data")
        self._written.append(folder)
        self._write_files(rows, folder.path)
        return folder

    def _record(self, commit: Commit) -> None:
        self._commit_file(commit.number).create(json.dumps(asdict(commit)))

    def _commit_file(self, version: int) -> Location:
        return self.location / "_commits" / f"{version:010d}.json"

    def _read_from(
        self, commit: Commit, start_index: int, read_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        folders = [
            (self.location / folder).path for folder in commit.folders[start_index:]
        ]
        schema = StructType.fromJson(commit.schema)
        if not commit.key:
            return read_fn(folders, schema)
        merged_df = _merge_upserts(
            [read_fn([folder], schema) for folder in folders], commit.key
        )
        # Keep tombstones while earlier folders may still contain the deleted keys.
        return (
            merged_df
            if start_index
            else merged_df.filter(F.col(CHANGE_COLUMN) != DELETE)
        )

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        rows.write.partitionBy(*({PART} & set(rows.columns))).parquet(folder)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession, parts: int) -> Iterator[None]:
    """Let each task keep a file open for each of a few output partitions, avoiding a sort by partition."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    # A task falls back to sorting as soon as it reaches the limit.
    spark.conf.set(conf_key, parts + 1)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes without triggering a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _list_partitions(folder: Location) -> set[int]:
    return {
        int(partition.name.removeprefix(f"{PART}="))
        for partition in folder.glob(f"{PART}=*")
    }


def _merge_upserts(upserts: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge upsert batches in order, dropping rows that a later batch updates or deletes."""
    if len(upserts) == 1:
        return upserts[0]
    indexed_dfs = [
        df.withColumn("_upsert", F.lit(index)) for index, df in enumerate(upserts)
    ]
    changed_keys_df = (
        union_all(indexed_dfs[1:])
        .filter(F.col(CHANGE_COLUMN) != INSERT)
        .groupBy(*(F.col(column).alias(f"_changed_{column}") for column in key))
        .agg(F.max("_upsert").alias("_changed_in"))
    )
    key_conditions = [
        F.col(column).eqNullSafe(F.col(f"_changed_{column}")) for column in key
    ]
    is_superseded = F.col("_upsert") < F.col("_changed_in")
    return (
        union_all(indexed_dfs)
        .join(changed_keys_df, [*key_conditions, is_superseded], "anti")
        .drop("_upsert")
    )
