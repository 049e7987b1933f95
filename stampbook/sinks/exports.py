"""CSV exports for consumers outside Spark, written as a plain directory tree without commit metadata."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stampbook.sinks.files import Location

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CsvExport:
    """CSV files with headers at ``location``, partitioned by ``folder_column``.

    Nulls are written as empty fields and empty strings as ``""``; newlines and surrounding whitespace are preserved.
    Previous exports are archived in ``history``, which must be on the same file system and hidden from consumers.
    """

    location: Location
    history: Location
    folder_column: str

    def replace(self, rows: DataFrame) -> None:
        """Write to a staging directory, then swap it in. A failed write leaves the previous export in place."""
        staging_dir = self.history.new_folder("data")
        # Rebalance so that each task does not write a small file to every partition. Large partitions are still split.
        rebalanced = rows.hint("rebalance", self.folder_column)
        rebalanced.write.options(**_CSV_OPTIONS).partitionBy(self.folder_column).csv(
            staging_dir.path
        )
        if self.location.exists():
            self.location.move_to(self.history.new_folder("data"))
        staging_dir.move_to(self.location)

    def read(self, schema: StructType) -> DataFrame:
        """Read the current export."""
        # Spark reads quoted empty strings as null by default; a unique nullValue sentinel prevents that.
        options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid4().hex}
        return (
            self.location.spark.read.schema(schema)
            .options(**options)
            .csv(self.location.path)
            .select(*schema.names)
        )
