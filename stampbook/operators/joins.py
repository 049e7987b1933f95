"""Lookup join for fact tables with skewed keys.

No broadcast hint is applied. Spark broadcasts a side when its size is under the session's threshold and shuffles it
otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from a
    shuffle and the next operator does not depend on the join's partitioning. A plain join to an aggregate
    on the same key meets neither condition. A null-safe join is partitioned by derived key expressions, so
    it meets both, and a downstream aggregation cannot inherit the skewed partition either.
    """
    key_aliases = {
        key: f"_table_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
