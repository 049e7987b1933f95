"""API response time metrics for the tenant."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.models import staging
from stampbook.plans.build import publish
from stampbook.plans.model import Mart
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse


def count_response_times(
    api_calls: DataFrame, calendar: DataFrame, *, tenant_api_channel: str, today: date
) -> DataFrame:
    """Count the tenant's API calls that have no null columns, by day and response time.

    Calls after today or outside the calendar are kept and grouped under a null date.
    """
    is_complete = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in api_calls.columns)
    )
    days = calendar.select("date").filter(F.col("date") <= today)
    return (
        api_calls.filter(F.col("channel") == tenant_api_channel)
        .groupBy(F.to_date("date_time").alias("day"), "response_time")
        .agg(F.count_if(is_complete).alias("calls"))
        .join(days, F.col("day") == F.col("date"), "left")
        .groupBy("date", "response_time")
        .agg(F.sum("calls").alias("total_call_count"))
    )


API_RESPONSE_HISTOGRAM = Mart(
    "api_response_histogram",
    count_response_times,
    (staging.API_CALLS, staging.CALENDAR),
    ("tenant_api_channel", "today"),
    schema="tenant",
    table="api_response_times",
)


def api_response_histogram(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the tenant's API call counts per day and response time."""
    return publish(API_RESPONSE_HISTOGRAM, spark, source_dir, settings, warehouse)
