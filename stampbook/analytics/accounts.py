"""Account linkage through a shared external user reference, loyalty card or payment account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.analytics.spend import get_internal_user_ids
from stampbook.operators.graph import connected_components, find_nearest_origins
from stampbook.operators.rows import union_all
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables


def group_households(
    user_events: DataFrame, ownership: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Assign each user to a household, identified by its lowest user id. Unlinked users form households of one."""
    links = _build_user_links(
        external_user_ref=user_events,
        loyalty_card_id=ownership,
        payment_account_id=transactions,
    )
    users = links.select("node").distinct()
    return users.join(connected_components(links.dropna()), "node", "left").select(
        F.col("node").alias("user_id"),
        F.coalesce("component", "node").alias("household_id"),
        F.coalesce("size", F.lit(1)).alias("household_size"),
    )


def find_linked_internal_users(
    users: DataFrame, ownership: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find users reachable from staff or testers through shared cards and payment accounts, with hop counts."""
    links = _build_user_links(
        loyalty_card_id=ownership, payment_account_id=transactions
    )
    reachable_users = find_nearest_origins(
        links.dropna(), get_internal_user_ids(users).toDF("node")
    )
    return reachable_users.toDF("user_id", "hops", "nearest_internal_user")


def _build_user_links(**sources_by_column: DataFrame) -> DataFrame:
    """Materialise distinct user-value links, prefixed per column to avoid collisions. Empty strings become null."""
    link_dfs = []
    for column_index, (column, df) in enumerate(sources_by_column.items()):
        link = F.concat(
            F.lit(f"{column_index}:"), F.nullif(F.col(column).cast("string"), F.lit(""))
        )
        pairs = df.select("user_id", column).dropna(subset="user_id").distinct()
        link_dfs.append(
            pairs.select(F.col("user_id").alias("node"), link.alias("link"))
        )
    return materialize(union_all(link_dfs))


@leaves_only_its_result
def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts into households, linked transitively by shared user references, cards and payment accounts."""
    sources = (tables.USER_EVENTS, tables.OWNERSHIP, tables.TRANSACTIONS)
    return group_households(*(source.read(spark, source_dir) for source in sources))


@leaves_only_its_result
def internal_account_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts linked to staff or testers, for billing review."""
    sources = (tables.USERS, tables.OWNERSHIP, tables.TRANSACTIONS)
    return find_linked_internal_users(
        *(source.read(spark, source_dir) for source in sources)
    )
