"""Helpers to union, count, deduplicate and repeat rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with one row count column per named DataFrame, all computed in one stage."""
    tagged = union_all(
        df.select(F.lit(index).alias("frame")) for index, df in enumerate(dfs.values())
    )
    return tagged.select(
        *(
            F.count_if(F.col("frame") == index).alias(name)
            for index, name in enumerate(dfs)
        )
    )


def get_latest_versions(
    df: DataFrame, key: str = "event_id", version_col: str = "updated_date_time"
) -> DataFrame:
    """Return the latest version of each key. Rows with the same key and version must be exact duplicates.

    Spark also applies the window limit within each task, so duplicates are dropped before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc(version_col))
    )
    return df.withColumn("_age", row_number).filter(F.col("_age") == 1).drop("_age")


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows, each with its number of occurrences in ``count_col``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, hot: bool = True
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), with a 1-based index in ``index_col``.

    Jobs count duplicates instead of shuffling them; this expands the counts back into rows. Set ``hot`` if the
    input may contain hot keys, so that large counts are distributed across tasks in chunks.
    """
    chunks = df.withColumn(
        "_from", F.explode(F.sequence(F.lit(1), count_col, F.lit(_COPIES_PER_CHUNK)))
    )
    if hot:
        # Chunks are tiny until exploded, so Spark would coalesce the partitions without an explicit partition count.
        chunks = chunks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
        )
    indices = F.sequence(
        "_from", F.least(F.col("_from") + (_COPIES_PER_CHUNK - 1), count_col)
    )
    return chunks.withColumn(index_col, F.explode(indices)).drop("_from")
