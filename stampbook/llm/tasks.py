"""Run NumPy and Arrow kernels inside Spark tasks, slicing batches to bound memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from stampbook.llm.arrays import find_run_starts
from stampbook.sinks.files import Location
from stampbook.sinks.work import materialize, create_scratch_folder

SLICE_BYTES = 1 << 20
"""Target text size per kernel call. Texts are never split, so a longer one produces an oversized slice."""

_ROW_BYTES = 256
_PRE_AGGREGATE_BYTES = 12 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).parents[1]


def map_column(
    kernel: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``kernel`` to slices of ``column`` as an Arrow UDF, producing one ``return_type`` value per row.

    ``column`` must hold strings or lists, whose nulls are treated as empty, or structs with a ``text`` field.
    """
    _configure_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _free_memory()
        for batch in batches:
            if pa.types.is_struct(batch.type):
                slices = (batch[rows] for rows in text_slices(batch.field("text")))
            elif pa.types.is_list(batch.type):
                slices = (
                    batch[rows].fill_null([])
                    for rows in slices_by_size(batch.value_lengths(), SLICE_BYTES)
                )
            else:
                slices = (batch[rows].fill_null("") for rows in text_slices(batch))
            yield from (kernel(values).cast(arrow_type) for values in slices)

    return F.arrow_udf(apply, return_type)(column)


def map_batches(
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    df: DataFrame,
    schema_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's record batches and cast the output to ``schema_ddl``."""
    _configure_session(df.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _free_memory()
        return (
            batch.select(schema.names).cast(schema)
            for batch in kernel(batches)
            if len(batch)
        )

    return df.mapInArrow(apply, schema_ddl)


def slices_by_size(sizes: pa.Array | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to at most ``limit`` plus the size of their last row."""
    if isinstance(sizes, pa.Array):
        sizes = sizes.fill_null(0).to_numpy()
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with about ``limit`` bytes of text. A per-row overhead caps the row count for short texts."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, limit
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices by the size of their ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], limit)
    )


def slice_by_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of whole groups, each with its group bounds. Rows must be sorted by the integer ``keys``."""

    def find_group_starts(rows: pa.RecordBatch) -> np.ndarray:
        return find_run_starts(*(rows[key].to_numpy() for key in keys))

    pending = []
    for batch in slice_batches(batches, limit):
        rows = pa.concat_batches([*pending, batch])
        bounds = find_group_starts(rows)
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        pending = [rows[bounds[-1] :]]
    yield from ((rows, np.array([0, len(rows)])) for rows in pending)


def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group by the first column and yield partial sums of the others, using a bounded buffer."""

    def sum_by_key(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        key, *values = buffer[0].schema.names
        grouped = pa.Table.from_batches(buffer).group_by(key, use_threads=False)
        totals = grouped.aggregate([(name, "sum") for name in values])
        return (
            totals.rename_columns({f"{name}_sum": name for name in values})
            .select([key, *values])
            .to_batches()
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _PRE_AGGREGATE_BYTES:
            yield from sum_by_key(buffer)
            buffer = []
    if buffer:
        yield from sum_by_key(buffer)


def materialise(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Materialise ``df`` in the shared folder and clean up that step's shuffle files, which are not read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], names=list(fields)
    )


def _free_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already configured, and distribute the package to the executors.

    Batches are kept small because the JVM and the Python worker each hold several copies of one.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    """Ship the package source to the executors once, so they do not need it installed."""
    if (
        not _PACKAGE_DIR.is_dir()
    ):  # Imported from an archive, which spark-submit has already distributed.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(SparkSession.active(), "library")
    target = folder / f"{folder.name}.zip"
    target.create(zip_buffer.getvalue())
    context.addPyFile(target.uri)
