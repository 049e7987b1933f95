"""Extend the calendar dimension ahead of the data, since snapshots stop at its last date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.calendar import calendar_attributes
from stampbook.sources import tables


def build_calendar_extension(
    calendar: DataFrame, through: date, financial_start_month: int = 4
) -> DataFrame:
    """Return the rows needed to extend the calendar to ``through``; empty if it already reaches that date."""
    gap_start = calendar.select(F.date_add(F.max("date"), 1).alias("first")).filter(
        F.col("first") <= through
    )
    days = gap_start.select(F.explode(F.sequence("first", F.lit(through))).alias("day"))
    attributes = calendar_attributes(F.col("day"), financial_start_month)
    return days.select(*(value.alias(name) for name, value in attributes.items()))


def calendar_extension(
    spark: SparkSession, source_dir: str, through: date = date(2030, 12, 31)
) -> DataFrame:
    """Extend the calendar dimension, with its financial periods, beyond its last day."""
    return build_calendar_extension(tables.CALENDAR.read(spark, source_dir), through)
