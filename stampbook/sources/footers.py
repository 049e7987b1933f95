"""Check the Parquet footers of source files for missing columns."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_TASK = 100
_MAX_REPORTED_FILES = 5


def find_files_missing_columns(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> dict[str, list[str]]:
    """Map up to ``_MAX_REPORTED_FILES`` invalid files to their missing columns. ``columns`` must be lower-case.

    Executors read every footer, because schema merging hides a missing column as long as one file contains it.
    """
    if not files:
        return {}
    files_df = spark.createDataFrame(pa.table({"file": files}))
    num_tasks = -(-len(files) // _FILES_PER_TASK)
    partitioned_df = (
        files_df.repartition(num_tasks) if num_tasks > 1 else files_df.coalesce(1)
    )
    suspect_files = partitioned_df.mapInArrow(
        partial(_find_suspect_files, columns), "file string, missing array<string>"
    ).collect()

    def find_missing_with_spark(file: str) -> list[str]:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            getattr(spark._jvm, "java.net.URI")(file)
        )
        return _find_missing_columns(
            columns, spark.read.parquet(path.toString()).columns, file
        )

    results = (
        (file, missing or find_missing_with_spark(file))
        for file, missing in sorted(suspect_files)
    )
    return dict(
        islice(
            ((file, missing) for file, missing in results if missing),
            _MAX_REPORTED_FILES,
        )
    )


def _find_suspect_files(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield files with missing columns. Files PyArrow cannot open get a null list so Spark can recheck them."""
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        try:
            file_system, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
            missing = _find_missing_columns(
                columns, pq.read_schema(path, filesystem=file_system).names, file
            )
        except (pa.ArrowException, OSError, ImportError, ValueError):
            missing = None
        if missing != []:
            yield pa.record_batch(
                {"file": [file], "missing": pa.array([missing], pa.list_(pa.string()))}
            )


def _find_missing_columns(
    columns: Sequence[str], file_columns: Sequence[str], file: str
) -> list[str]:
    """Return the ``columns`` found in neither the file's schema nor its partition path."""
    actual_columns = {name.lower() for name in file_columns}
    return [
        column
        for column in columns
        if column not in actual_columns and f"/{column}=" not in file.lower()
    ]
