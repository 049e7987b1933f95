"""Quarantine tables for rows rejected in staging, retained for follow-up with upstream producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import union_all
from stampbook.sinks.warehouse import Warehouse
from stampbook.sources import tables


def find_rejected_rows(facts: DataFrame, user_events: DataFrame) -> DataFrame:
    """Return fact rows without a known user, with all their columns and a rejection ``reason``."""
    users = user_events.groupBy("user_id").agg(
        (F.count("event_type") > 0).alias("known")
    )
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("known").isNull(), "absent_user")
        .when(~F.col("known"), "untyped_user")
    )
    return (
        lookup_join(facts, users, "user_id")
        .select(*facts.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def unknown_user_quarantine(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``quarantine.<source>`` with rejected card adds, removals and transactions, and list those rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    user_events = tables.USER_EVENTS.read(spark, source_dir)
    rejected_dfs = []
    for source in (tables.CARD_ADDS, tables.CARD_REMOVALS, tables.TRANSACTIONS):
        table = warehouse.table("quarantine", source.name)
        table.replace(find_rejected_rows(source.read(spark, source_dir), user_events))
        rejected_dfs.append(table.read().withColumn("source", F.lit(source.name)))
    return union_all(
        df.select("source", "event_id", "event_date_time", "user_id", "reason")
        for df in rejected_dfs
    )
