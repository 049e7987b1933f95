"""Streaming transaction enrichment. Options are passed to ``StreamRun``."""

from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stampbook.models.finance import enrich_transactions
from stampbook.models.members import MEMBERS
from stampbook.plans.model import FrameRegistry
from stampbook.sinks.layout import Layout
from stampbook.sinks.work import materialize, create_scratch_folder
from stampbook.sources import tables
from stampbook.streaming.runner import StreamRun

_VERSION_COLUMNS = ("event_id", "updated_date_time")


def stream_transactions_enriched(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Append each version of a known user's transaction once, enriched with its company and brand at that time.

    Versions are deduplicated against the target table, reading only the days present in the micro-batch.
    Computing members requires a full scan of account and card events, so the result is cached across batches
    and refreshed only when those sources have new files.
    """
    run = StreamRun(
        spark,
        source_dir,
        "transactions",
        layout=Layout.by_day("updated_date_time"),
        **options
    )
    cache_folder = create_scratch_folder(spark, "members")
    transactions_df = (
        run.read(tables.TRANSACTIONS)
        .select(
            *_VERSION_COLUMNS,
            "event_date_time",
            "user_id",
            "loyalty_card_id",
            "loyalty_plan_name",
            "spend_amount"
        )
        .dropna(subset="user_id")
    )

    @lru_cache(maxsize=1)
    def load_members(input_files: frozenset[str]) -> DataFrame:
        cache_folder.remove()
        return materialize(FrameRegistry(spark, source_dir)[MEMBERS], cache_folder)

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        frames = FrameRegistry(spark, source_dir)
        # Changes to non-file sources cannot be detected, so a random cache key forces a reload on every batch.
        members_df = load_members(
            frozenset(frames[MEMBERS].inputFiles() or [uuid4().hex])
        )
        deduped_df = batch_df.distinct()
        if run.table.exists():
            deduped_df = deduped_df.join(
                run.table.read_near(batch_df), list(_VERSION_COLUMNS), "anti"
            )
        return enrich_transactions(
            deduped_df, members_df, frames[tables.CARDS], also=_VERSION_COLUMNS
        )

    try:
        return run.append(transactions_df, enrich_batch)
    finally:
        cache_folder.remove()
