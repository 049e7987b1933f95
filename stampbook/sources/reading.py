"""Batch and streaming source readers that enforce a declared schema.

Jobs receive the source location as ``source_dir``: a folder containing a ``<name>.parquet`` file or folder for each
source. Alternatively, ``catalog:<database>`` selects a database in the session catalog, whose tables may be in any
format that Spark has a connector for.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stampbook.sinks.files import Location
from stampbook.sources.footers import find_files_missing_columns

_CATALOG_PREFIX = "catalog:"


class MissingColumnError(ValueError):
    """Raised when a source is missing a column from its declared schema."""


@dataclass(frozen=True)
class Source:
    """A table loaded by an upstream system.

    Extra columns are ignored. A column missing from any file is an error, as Spark would silently read it as null.
    """

    name: str
    schema: str

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Validate and read the source, returning exactly the declared columns."""
        if table_name := self._in_catalog(source_dir):
            return self._as_declared(spark.read.table(table_name), table_name)
        location = self._locate(spark, source_dir)
        df = spark.read.schema(self.schema).parquet(location.path)
        validated_files = _get_validated_files(
            self, location.uri, None if location.is_folder() else location.modified()
        )
        new_files = sorted(_get_input_files(df) - validated_files)
        if missing_by_file := find_files_missing_columns(spark, new_files, df.columns):
            raise MissingColumnError(
                "\n".join(
                    self._complaint(file, missing)
                    for file, missing in missing_by_file.items()
                )
            )
        validated_files.update(new_files)
        return df

    def read_stream(
        self, spark: SparkSession, source_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the source as a stream. Call ``read`` before each micro-batch to validate new files."""
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if table_name := self._in_catalog(source_dir):
            return self._as_declared(reader.table(table_name), table_name)
        location = self._locate(spark, source_dir)
        # The file stream source requires a folder or a glob, so pass a single file as a glob.
        path = (
            location.path
            if location.is_folder()
            else f"{source_dir}/{{{self.name}.parquet}}"
        )
        return reader.schema(self.read(spark, source_dir).schema).parquet(path)

    def _in_catalog(self, source_dir: str) -> str | None:
        location = str(source_dir)
        return (
            f"{location.removeprefix(_CATALOG_PREFIX)}.{self.name}"
            if location.startswith(_CATALOG_PREFIX)
            else None
        )

    def _locate(self, spark: SparkSession, source_dir: str) -> Location:
        return Location(spark, source_dir) / f"{self.name}.parquet"

    def _as_declared(self, df: DataFrame, table_name: str) -> DataFrame:
        expected_schema = StructType.fromDDL(self.schema)
        actual_columns = {column.lower() for column in df.columns}
        if missing := [
            column for column in expected_schema.names if column not in actual_columns
        ]:
            raise MissingColumnError(self._complaint(table_name, missing))
        return df.to(expected_schema)

    def _complaint(self, location: str, missing: Iterable[str]) -> str:
        return f"source {self.name} at {location} lacks: {', '.join(missing)}"


def resolve_source_location(spark: SparkSession, source_dir: str) -> str:
    """Resolve ``source_dir`` to a session-independent URI, leaving catalog references unchanged."""
    return (
        str(source_dir)
        if str(source_dir).startswith(_CATALOG_PREFIX)
        else unquote(Location(spark, str(source_dir)).uri)
    )


def _get_input_files(df: DataFrame) -> set[str]:
    """Return the same paths as ``inputFiles``, fetched in bulk to avoid one JVM call per file."""
    files = getattr(df.sparkSession._jvm, "scala.Predef").genericWrapArray(
        df._jdf.inputFiles()
    )
    return set(files.mkString("\n").splitlines())


@lru_cache(maxsize=64)
def _get_validated_files(source: Source, uri: str, modified: int | None) -> set[str]:
    """Return the cached, mutable set of files that have passed schema validation.

    Files in a source folder are immutable, but a single-file source can change, so ``modified`` is in the cache key.
    """
    return set()
