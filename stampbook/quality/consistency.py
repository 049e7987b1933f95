"""Consistency checks that compare denormalized columns with their source records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.time import truncate_to_month
from stampbook.models.members import with_plan
from stampbook.operators.ordered import order_by_time, with_lag_lead
from stampbook.operators.rows import union_all
from stampbook.operators.skew import detect_skew_splits
from stampbook.sources import tables


def audit_status_chains(status_changes: DataFrame) -> DataFrame:
    """Count status changes that do not start from the card's previous status, by month and source system.

    ``changes`` counts the distinct events with a predecessor for the same user and card; only these can be checked.
    A wrong starting status suggests a missing event. ``unchanged`` counts transitions to the card's existing status.
    """
    key_cols = ["user_id", "loyalty_card_id"]
    order_cols = ["event_date_time", "event_id"]
    events = status_changes.select(
        *key_cols, *order_cols, "origin", "from_status_id", "to_status_id"
    )
    valid_events = events.dropna(subset=[*key_cols, "to_status_id"])
    transitions = union_all(
        with_lag_lead(
            split.gather(valid_events).distinct(),
            order_by_time(key_cols, *order_cols, hot=split.is_hot),
            previous=["to_status_id"],
        )
        for split in detect_skew_splits("user_id", valid_events)
    )
    previous_status = F.col("previous_to_status_id")
    from_status = F.col("from_status_id")
    return (
        transitions.filter(previous_status.isNotNull())
        .groupBy(truncate_to_month("event_date_time").alias("report_month"), "origin")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(from_status.isNull()).alias("missing_start"),
            F.count_if(from_status != previous_status).alias("wrong_start"),
            F.count_if(F.col("to_status_id") == previous_status).alias("unchanged"),
        )
    )


def list_plan_spellings(facts: DataFrame, cards: DataFrame) -> DataFrame:
    """List reported plan names that differ from the card's plan name, with their share of rows per ``source`` and plan.

    ``kind`` is ``missing`` for nulls, ``formatting`` if only case or surrounding spaces differ, else ``other_name``.
    """
    plan_name = F.col("loyalty_plan_name")
    reported_name = F.col("name_as_sent")
    is_normalized_match = F.lower(F.trim(reported_name)) == F.lower(F.trim(plan_name))
    mismatch_type = (
        F.when(reported_name.isNull(), "missing")
        .when(is_normalized_match, "formatting")
        .otherwise("other_name")
    )
    return (
        with_plan(
            facts.withColumnRenamed("loyalty_plan_name", "name_as_sent"),
            cards,
            "loyalty_plan_name",
        )
        .filter(plan_name.isNotNull())
        .groupBy("source", plan_name, reported_name)
        .agg(mismatch_type.alias("kind"), F.count("*").alias("row_count"))
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("source", plan_name)),
        )
        .filter(~reported_name.eqNullSafe(plan_name))
    )


def find_stale_accounts(users: DataFrame, user_events: DataFrame) -> DataFrame:
    """Return the accounts whose user dimension record is stale relative to their events.

    ``wrong_status``: ``is_active`` contradicts the latest creation or deletion event. ``login_behind``: the user
    visited the app, and ``last_login`` is either null or on an earlier day than that visit.
    """
    event_time = F.col("event_date_time")
    event_type = F.col("event_type")
    sort_key = F.when(
        event_type.isin("CREATED", "DELETED"), F.struct(event_time, "event_id")
    )
    latest_activity = user_events.groupBy("user_id").agg(
        F.max_by(event_type, sort_key).alias("last_change"),
        F.max(F.when(event_type == "REFRESH", event_time)).alias("last_visit"),
    )
    visited_after_login = F.to_date("last_visit") > F.to_date("last_login")
    return (
        users.select("user_id", "is_active", "last_login")
        .join(latest_activity, "user_id")
        .withColumn(
            "wrong_status",
            (F.col("is_active") == (F.col("last_change") == "DELETED")).eqNullSafe(
                True
            ),
        )
        .withColumn(
            "login_behind",
            F.coalesce(visited_after_login, F.col("last_visit").isNotNull()),
        )
        .filter(F.col("wrong_status") | F.col("login_behind"))
    )


def status_chain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which source systems send status changes that are inconsistent with the card's previous status."""
    return audit_status_chains(tables.STATUS_CHANGES.read(spark, source_dir))


def plan_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the name variants that split one plan into several groups in marts that group by the reported name."""
    facts = union_all(
        source.read(spark, source_dir).withColumn("source", F.lit(source.name))
        for source in (tables.CARD_ADDS, tables.STATUS_CHANGES, tables.TRANSACTIONS)
    )
    return list_plan_spellings(facts, tables.CARDS.read(spark, source_dir))


def stale_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts whose active flag or last login is contradicted by their events."""
    return find_stale_accounts(
        tables.USERS.read(spark, source_dir), tables.USER_EVENTS.read(spark, source_dir)
    )
