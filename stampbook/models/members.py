"""User-to-brand and card-to-plan lookups shared by most marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.models import staging
from stampbook.operators.joins import lookup_join
from stampbook.plans.model import FrameRegistry, View
from stampbook.sources import tables

PLAN_COLUMNS = ("loyalty_plan_name", "loyalty_plan_company")


def gather_members(user_events: DataFrame, card_adds: DataFrame) -> DataFrame:
    """Return one row per known user, with the sorted ``brands`` from their account and card-add events.

    The array is deduplicated, so its size is bounded by the number of brands on the platform. A single inner
    join to this view both drops unknown users from a fact table and adds brands to the remaining rows.
    """
    brand_events = user_events.select(
        "user_id", "brand", F.lit(True).alias("known")
    ).unionByName(card_adds.select("user_id", "brand", F.lit(False).alias("known")))
    brands = F.array_sort(F.collect_set(F.nullif("brand", F.lit(""))))
    users = brand_events.groupBy("user_id").agg(
        F.bool_or("known").alias("known"), brands.alias("brands")
    )
    return users.filter("known").drop("known")


def list_brands(members: DataFrame) -> DataFrame:
    """Explode ``brands`` into one row per user and brand."""
    return members.select("user_id", F.explode("brands").alias("brand"))


def with_plan(df: DataFrame, cards: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from the card lookup, by default plan name and company. Unmatched cards get nulls."""
    return lookup_join(
        df,
        cards.select("loyalty_card_id", *(columns or PLAN_COLUMNS)),
        "loyalty_card_id",
    )


MEMBERS = View(
    "members", gather_members, (staging.USER_EVENTS, tables.CARD_ADDS), shared=True
)
USER_BRANDS = View("user_brands", list_brands, (MEMBERS,))


def user_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each known user to every brand seen on their account or card-add events."""
    return FrameRegistry(spark, source_dir)[USER_BRANDS]
