"""Voucher attribution to card owners. A card's owner can change between a voucher's issue and its redemption."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.text import hash_secret
from stampbook.models import staging
from stampbook.models.members import MEMBERS
from stampbook.operators.joins import lookup_join
from stampbook.operators.ranges import range_join
from stampbook.operators.rows import deduplicate_with_counts, repeat_rows, union_all
from stampbook.operators.skew import SkewSplit, detect_skew_splits
from stampbook.plans.build import publish
from stampbook.plans.model import Mart
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.warehouse import Warehouse

_SALTS_PER_TASK = 8


def attribute_vouchers(
    vouchers: DataFrame, ownership: DataFrame, cards: DataFrame
) -> DataFrame:
    """Attribute each voucher's issue and redemption to the card's owner at the time of each event.

    An issue and a redemption share a row when card, code and owner match and the redemption has a channel.
    Otherwise each gets its own row with null durations; an unmatched redemption also has a null voucher code.

    Duplicate vouchers and ownership intervals cause join fan-out. A full outer join would buffer all duplicates
    in one task's memory, so they are collapsed to counts before the join and expanded afterwards.
    """
    card_plans = cards.select(
        "loyalty_card_id", "loyalty_plan_company", "loyalty_plan_name", "created"
    )
    split_results = []
    for split in detect_skew_splits(
        "loyalty_card_id", vouchers, ownership, paired=True
    ):
        attributed = join_issues_to_redemptions(
            deduplicate_with_counts(split.gather(vouchers), "voucher_copies"),
            deduplicate_with_counts(split.gather(ownership), "span_copies"),
            split,
        )
        split_results.append(
            repeat_rows(
                split.join(attributed, card_plans), "copies", "copy", split.is_hot
            )
        )
    return (
        union_all(split_results)
        .drop("copies", "copy")
        .withColumnRenamed("created", "loyalty_card_created")
    )


def join_issues_to_redemptions(
    vouchers: DataFrame, ownership: DataFrame, split: SkewSplit
) -> DataFrame:
    """Return the distinct attributed vouchers, with their duplicate counts in ``copies``."""
    has_join_keys = F.col("voucher_code").isNotNull() & F.col("user_id").isNotNull()
    issues = _join_owners_as_of(
        "date_issued", vouchers, ownership, has_join_keys, split
    )
    redemptions = _join_owners_as_of(
        "date_redeemed",
        vouchers,
        ownership,
        has_join_keys & F.col("channel").isNotNull(),
        split,
    )

    def coalesce_sides(column: str) -> Column:
        return F.coalesce(f"issue.{column}", f"redemption.{column}").alias(column)

    def coalesce_if_matched(column: str) -> Column:
        is_matched = (
            F.col("issue.date_issued").isNotNull()
            & F.col("redemption.date_redeemed").isNotNull()
        )
        return F.when(is_matched, coalesce_sides(column)).alias(column)

    if split.is_hot:
        issues, redemptions = _salt_join_keys(issues, redemptions)
    return (
        issues.alias("issue")
        .join(redemptions.alias("redemption"), "pairing", "full")
        .select(
            *map(
                coalesce_sides,
                ["loyalty_card_id", "user_id", "channel", "state", "earn_type"],
            ),
            "issue.voucher_code",
            coalesce_sides("redemption_tracked"),
            "redemption.date_redeemed",
            "issue.date_issued",
            coalesce_sides("expiry_date"),
            coalesce_if_matched("time_to_redemption"),
            coalesce_if_matched("days_valid_for"),
            coalesce_sides("days_left_on_vouchers"),
            (
                F.coalesce("issue.copies", F.lit(1))
                * F.coalesce("redemption.copies", F.lit(1))
            ).alias("copies"),
        )
    )


def _salt_join_keys(
    issues: DataFrame, redemptions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the ``pairing`` join key, since AQE cannot split skewed partitions in a full outer join.

    Issues are salted by row hash. A redemption is replicated only to the salts used by issues with the same key,
    so every replica has a match. A redemption with no matching issue stays a single row.
    """
    num_partitions = int(issues.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compute_salt(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(*df.columns), _SALTS_PER_TASK * num_partitions)

    salted_issues = issues.withColumn("salt", compute_salt(issues))
    salts_by_key = salted_issues.groupBy("pairing").agg(
        F.collect_set("salt").alias("salts")
    )
    salts = F.coalesce("salts", F.array(compute_salt(redemptions)))
    salted_redemptions = lookup_join(redemptions, salts_by_key, "pairing").withColumn(
        "salt", F.explode(salts)
    )
    # Both sides are small before the join, so set an explicit partition count to stop AQE from coalescing partitions.
    join_sides = (
        df.withColumn("pairing", F.col("pairing").withField("salt", F.col("salt")))
        for df in (salted_issues, salted_redemptions)
    )
    return tuple(df.repartition(num_partitions, "pairing") for df in join_sides)


def _join_owners_as_of(
    time_col: str,
    vouchers: DataFrame,
    ownership: DataFrame,
    can_match: Column,
    split: SkewSplit,
) -> DataFrame:
    """Return one row per voucher and owner as of ``time_col``, with the issue-to-redemption join key ``pairing``.

    For rows that cannot match, the key also includes the timestamp column's name and value to avoid partition skew.
    """
    with_owners = range_join(
        vouchers, ownership, split, time_col, "valid_from", "valid_to"
    )
    discriminator = F.when(
        ~can_match,
        F.struct(F.lit(time_col).alias("moment"), F.col(time_col).alias("at")),
    )
    join_key = F.struct(
        "loyalty_card_id", "voucher_code", "user_id", discriminator.alias("apart")
    )
    return with_owners.withColumns(
        {"pairing": join_key, "copies": F.col("voucher_copies") * F.col("span_copies")}
    )


def mask_vouchers(
    attributed: DataFrame, members: DataFrame, *, masked_channel: str
) -> DataFrame:
    """Return one row per voucher and owner brand, hashing the code and replacing ``masked_channel`` with the brand."""
    with_brands = lookup_join(attributed, members, "user_id").withColumn(
        "brand", F.explode_outer("brands")
    )
    channel = F.when(F.col("channel") == masked_channel, F.col("brand")).otherwise(
        F.col("channel")
    )
    masked = with_brands.withColumns(
        {"channel": channel, "voucher_code": hash_secret("voucher_code")}
    )
    return masked.select(*attributed.columns)


VOUCHER_ATTRIBUTION = Mart(
    "voucher_attribution",
    attribute_vouchers,
    (staging.VOUCHERS, staging.OWNERSHIP, staging.CARDS),
    schema="dashboards_non_anon",
    table="voucher",
)
VOUCHER_MASKED = Mart(
    "voucher_masked",
    mask_vouchers,
    (VOUCHER_ATTRIBUTION, MEMBERS),
    ("masked_channel",),
    schema="dashboards_anon",
    table="voucher_anon",
)


def voucher_attribution(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish vouchers with the owners of their card at issue and at redemption."""
    return publish(VOUCHER_ATTRIBUTION, spark, source_dir, settings, warehouse)


def voucher_masked(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish attributed vouchers with their codes hashed and the configured channel masked."""
    return publish(VOUCHER_MASKED, spark, source_dir, settings, warehouse)
