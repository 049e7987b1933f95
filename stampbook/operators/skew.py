"""Handle data skew by processing hot keys separately from regular keys.

A house account, the null key or a row delivered a billion times can make up a third of a table. Such a key
must be pre-aggregated and bucketed, which takes several shuffles. Regular keys need only one, after which every
aggregation, window and join on the key is partition-local. Jobs therefore process two *splits* and union the results::

    union_all(transform(split.gather(df), split.is_hot) for split in detect_skew_splits("user_id", df))

Each row belongs to exactly one split and both give exact results. The choice of hot keys affects only performance.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampbook.operators.joins import lookup_join
from stampbook.operators.rows import union_all
from stampbook.sinks.work import materialize

HOT_KEY_ROWS_CONF = "spark.stampbook.hotKeyRows"
"""Session config key for the approximate row count at which a key is considered hot."""

MAX_HOT_KEYS = 10_000
"""Maximum number of hot keys, taken largest first. Any other key has less than ``1 / MAX_HOT_KEYS`` of the rows."""

_DEFAULT_HOT_KEY_ROWS = 10_000
_PAIRED_HOT_KEY_ROWS = 2_000
# Expected sample count for a key exactly at the threshold, so a key twice that size is almost never missed.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class SkewSplit:
    """Either the hot or the regular values of the ``key`` column, as selected by ``condition``."""

    key: str
    condition: Column
    is_hot: bool

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to the rows in this split."""
        return df.filter(self.condition)

    def thin(self, df: DataFrame) -> DataFrame:
        """Filter to this split and deduplicate hot-key rows before any shuffle. For jobs unaffected by duplicates."""
        return self.keep(df).distinct() if self.is_hot else self.keep(df)

    def gather(self, df: DataFrame) -> DataFrame:
        """Filter to this split and colocate each regular key in one partition. Hot keys are not repartitioned."""
        return self.keep(df) if self.is_hot else self.keep(df).repartition(self.key)

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Join this split's rows to ``lookup_df``, which has one row per key. Rows from ``gather`` are not reshuffled.

        The hot split broadcasts its part of the lookup table, which has at most ``MAX_HOT_KEYS`` rows.
        """
        return df.join(
            F.broadcast(self.keep(lookup_df)) if self.is_hot else lookup_df,
            self.key,
            how,
        )

    def with_aggregates(
        self, df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add group-level ``aggregates`` to each of this split's rows. ``group_cols`` must include the key."""
        if self.is_hot:
            # Spark needs the aggregate's size at planning time. If it switched to a broadcast join only after
            # shuffling the rows by their few keys, it would read them back in equally few tasks.
            materialized = materialize(df)
            aggregated = materialized.groupBy(*group_cols).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return lookup_join(materialized, materialize(aggregated), group_cols)
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*group_cols))
                for name, expr in aggregates.items()
            }
        )


def detect_skew_splits(
    key: str, *sources: DataFrame, paired: bool = False
) -> list[SkewSplit]:
    """Return the regular split for the ``key`` column, plus a hot split if ``sources`` contain hot keys.

    This triggers a small job that scans only the key column, so pass sources as read, before any join.
    Set ``paired`` if rows with the same key will be joined to each other; this uses a much lower threshold.
    """
    threshold = int(
        sources[0].sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    hashes = _find_hot_key_hashes(
        key, sources, min(threshold, _PAIRED_HOT_KEY_ROWS) if paired else threshold
    )
    if not hashes:
        return [SkewSplit(key, F.lit(True), is_hot=False)]
    is_hot_key = F.expr(
        f"xxhash64({key}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )
    return [
        SkewSplit(key, ~is_hot_key, is_hot=False),
        SkewSplit(key, is_hot_key, is_hot=True),
    ]


def flag_hot_keys(key: str, df: DataFrame) -> DataFrame:
    """Add an ``is_hot`` column. Partitioning the output by it lets each split read only its own files."""
    return df.withColumn("is_hot", ~detect_skew_splits(key, df)[0].condition)


def split_by_hot_flag(key: str, df: DataFrame) -> list[tuple[SkewSplit, DataFrame]]:
    """Return the splits identified by ``flag_hot_keys``, each with its rows.

    These splits have no key filter: ``keep`` returns every input row, so do not use ``join`` with them.
    """
    splits = [
        (SkewSplit(key, F.lit(True), is_hot), df.filter(F.col("is_hot") == is_hot))
        for is_hot in (False, True)
    ]
    return [
        (split, split_df)
        for split, split_df in splits
        if not (split.is_hot and split_df.isEmpty())
    ]


def _find_hot_key_hashes(
    key: str, sources: Sequence[DataFrame], threshold: int
) -> list[int]:
    """Return the hashes of the hot keys. A hash is always eight bytes, even for nulls and long strings.

    Row counts are estimated from a sample. This only assigns keys to splits; the job still processes every row.
    """
    hashes = union_all(df.select(F.xxhash64(key).alias("hash")) for df in sources)
    min_samples = min(_SAMPLES_PER_HOT_KEY, threshold)
    sample_counts = (
        hashes.sample(min_samples / threshold, seed=0).groupBy("hash").count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= min_samples)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return sorted(row.hash for row in hot_keys)
