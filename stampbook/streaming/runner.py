"""Write a stream to a table with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stampbook.incremental.loads import EventLog
from stampbook.operators.joins import lookup_join
from stampbook.sinks.layout import Layout
from stampbook.sinks.tables import Table
from stampbook.sinks.warehouse import Warehouse
from stampbook.sinks.work import materialize, temporary_intermediates
from stampbook.sources.reading import Source

Transform = Callable[[DataFrame], DataFrame]
"""A function that transforms a micro-batch into the rows to write."""

_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamRun:
    """A single run of the streaming job that maintains the table ``live.<name>``.

    The checkpoint is stored in the table's folder, so a later run on the same ``warehouse`` resumes from it. A run
    stops after processing all available data, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    ``append``, ``upsert`` and ``merge`` each run the query and return the table's contents. A new file with a missing
    column fails the run before any of its rows are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        name: str,
        warehouse: Warehouse | None = None,
        files_per_batch: int | None = None,
        every: str | None = None,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.table = (warehouse or Warehouse.scratch(spark)).table("live", name, layout)
        self.files_per_batch = files_per_batch
        self.trigger = {"processingTime": every} if every else {"availableNow": True}
        self._sources: list[Source] = []

    def read(self, source: Source) -> DataFrame:
        """Read ``source`` as a stream and register it for schema validation on each micro-batch."""
        self._sources.append(source)
        return source.read_stream(self.spark, self.source_dir, self.files_per_batch)

    def event_log(
        self, dedup_keys: Sequence[str], time_column: str = "event_date_time"
    ) -> EventLog:
        """Return the event log this job uses for deduplication, stored by the day of ``time_column``."""
        return EventLog(
            Table(self.table.location / "_events", layout=Layout.by_day(time_column)),
            dedup_keys,
        )

    def with_stored(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Union ``df`` with the stored rows that match its keys. Assumes ``df`` has few rows per key."""
        if not self.table.exists():
            return df
        df = materialize(df)
        return df.unionByName(
            lookup_join(self.table.read_near(df), df.select(*key), key, "semi")
        )

    def append(self, stream_df: DataFrame, shape: Transform) -> DataFrame:
        """Transform each micro-batch with ``shape`` and append it to the table."""
        return self._run(
            stream_df,
            "append",
            lambda df, batch_id: self.table.append(shape(df), batch=batch_id),
        )

    def upsert(
        self,
        aggregated_df: DataFrame,
        key: Sequence[str],
        shape: Transform | None = None,
    ) -> DataFrame:
        """Upsert the updated groups of a streaming aggregation, applying ``shape`` first if given."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(
                shape(batch_df) if shape else batch_df, key, batch=batch_id
            )

        return self._run(aggregated_df, "update", write_batch)

    def merge(
        self,
        events_df: DataFrame,
        event_log: EventLog,
        key: Sequence[str],
        transform: Transform,
    ) -> DataFrame:
        """Deduplicate events against ``event_log``, apply ``transform`` to the new ones and upsert the result."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            entry = event_log.add(batch_df)
            self.table.upsert(
                transform(event_log.after(self.table.note("entry", 0))),
                key,
                batch=batch_id,
                entry=entry,
            )

        return self._run(events_df, "append", write_batch)

    def _run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> DataFrame:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for source in self._sources:
                source.read(self.spark, self.source_dir)
            if batch_id > self.table.note("batch", -1):
                self.table.discard_superseded()
                with temporary_intermediates(self.spark):
                    write_batch(batch_df, batch_id)
            else:
                # This batch was committed before the restart, but must still be evaluated to rebuild any state.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**self.trigger)
        )
        with _default_options(self.spark, _STATE_OPTIONS):
            query = writer.option(
                "checkpointLocation", (self.table.location / "_progress").path
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.table.exists():  # The sources have no files yet.
            write_batch(self.spark.createDataFrame([], stream_df.schema), -1)
        return self.table.read()


@contextmanager
def _default_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session options, so a query started in this context inherits them."""
    unset_options = [name for name in options if spark.conf.get(name, None) is None]
    for name in unset_options:
        spark.conf.set(name, options[name])
    try:
        yield
    finally:
        for name in unset_options:
            spark.conf.unset(name)
