"""Access to the published tables of an environment."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stampbook.sinks.exports import CsvExport
from stampbook.sinks.files import Location
from stampbook.sinks.layout import PART, Layout
from stampbook.sinks.monthly import MonthlyTable
from stampbook.sinks.tables import Table
from stampbook.sinks.work import create_scratch_folder

ENVIRONMENTS = ("dev", "prod")


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored at ``<root>/<environment>/<schema>/<table>``.

    With ``use_catalog``, published marts can also be queried in SQL as ``<environment>_<schema>.<table>``.
    """

    spark: SparkSession
    root: str
    environment: str = "dev"
    use_catalog: bool = False

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"environment must be one of {ENVIRONMENTS}, not {self.environment!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, environment: str = "dev") -> "Warehouse":
        """Create an empty warehouse in a new scratch folder, for runs that do not specify one."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path, environment)

    def location(self, schema: str, name: str) -> Location:
        """Return a table's storage location."""
        return Location(self.spark, self.root) / self.environment / schema / name

    def table(self, schema: str, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to a table, which may not exist yet. Only writers need to pass ``layout``."""
        return Table(self.location(schema, name), layout=layout)

    def monthly_table(
        self, schema: str, name: str, summary: bool = False
    ) -> MonthlyTable:
        """Return a table partitioned by month, as used for every mart with a ``date`` column."""
        return MonthlyTable(self.location(schema, name), summary)

    def export(self, name: str, folder_column: str) -> CsvExport:
        """Return a CSV export in the ``exports`` schema."""
        return CsvExport(
            self.location("exports", name),
            self.location("export_history", name),
            folder_column,
        )

    def unused_folders(self) -> list[Location]:
        """List unreferenced data folders in this environment, including those of event logs and earlier exports."""
        env_root = Location(self.spark, self.root) / self.environment
        table_locations = env_root.glob("*/*") + env_root.glob("*/*/_events")
        return [
            folder
            for location in table_locations
            for folder in Table(location).unused_folders()
        ]

    def expose(self, schema: str, name: str) -> None:
        """Create or replace the catalog view over a mart's current files."""
        table = self.table(schema, name)
        months_by_folder = defaultdict(list)
        for folder, _, month in (
            path.partition(f"/{PART}=") for path in table.current().folders
        ):
            months_by_folder[folder] += [f"'{month}'"] if month else []
        fields = table.read().schema
        selects = [
            f"SELECT {', '.join(f'`{field.name}`' for field in fields)} FROM parquet.`{(table.location / folder).path}`"
            + (f" WHERE {PART} IN ({', '.join(months)})" if months else "")
            for folder, months in months_by_folder.items()
        ]
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in fields
        )
        query = " UNION ALL ".join(selects) or f"SELECT {null_columns} LIMIT 0"
        database = f"{self.environment}_{schema}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}")
