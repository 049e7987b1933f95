"""Segment members by purchase behaviour."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.rows import get_latest_versions
from stampbook.settings import DEFAULTS, Settings
from stampbook.sinks.work import leaves_only_its_result, materialize
from stampbook.sources import tables

_FEATURE_COLUMNS = ("recency_days", "transactions", "merchants")


def segment_members(purchases: DataFrame, today: date, segments: int) -> DataFrame:
    """Cluster purchasers by k-means on their standardised log recency, frequency and number of merchants.

    The features are small integers, so the model is trained on their distinct combinations, weighted by
    user count. Training cost therefore barely grows with the user base.
    """
    purchase_date = F.to_date("event_date_time")
    members = materialize(
        purchases.filter(F.col("user_id").isNotNull() & (purchase_date <= today))
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(today), F.max(purchase_date)).alias("recency_days"),
            F.count("*").alias("transactions"),
            F.count_distinct("provider_slug").alias("merchants"),
        )
    )
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    moments = members.select(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / std
        for col, (mean, std) in zip(log_features, moments)
        if std and std > 1e-9
    ]
    if not scaled_features:
        return members.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(F.array(*scaled_features))
    training_data = (
        members.groupBy(*_FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS)
        .withColumn("features", feature_vector)
    )
    kmeans = KMeans(
        k=segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=60,
        tol=5e-3,
        seed=1,
    )
    return (
        kmeans.fit(training_data)
        .transform(members.withColumn("features", feature_vector))
        .drop("features")
    )


@leaves_only_its_result
def member_segments(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    segments: int = 5,
) -> DataFrame:
    """Cluster purchasers into behavioural segments by recency, frequency and number of distinct merchants."""
    return segment_members(
        get_latest_versions(tables.TRANSACTIONS.read(spark, source_dir)),
        settings.today,
        segments,
    )
