"""Shared feature encoding and training steps for binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.operators.joins import lookup_join
from stampbook.sinks.work import materialize

_MIN_EXAMPLES_PER_CLASS = 20
_PRIOR_EXAMPLES = 5


def with_log_odds(
    df: DataFrame, training: DataFrame, category: str, label: str
) -> DataFrame:
    """Target-encode ``category`` as ``<category>_odds``, the label's log odds in the training set.

    Rare categories are smoothed towards 0 (even odds), and unseen categories get 0.
    """
    positives, negatives = (
        F.count_if(outcome) + _PRIOR_EXAMPLES
        for outcome in (F.col(label), ~F.col(label))
    )
    # Materialize so Spark knows the lookup is small; otherwise it shuffles all rows into one partition per category.
    log_odds = materialize(
        training.groupBy(category).agg(
            F.log(positives / negatives).alias(f"{category}_odds")
        )
    )
    return lookup_join(df, log_odds, category).fillna(0.0, f"{category}_odds")


def fit_logistic_regression(
    training: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over the same features.

    Null features are imputed with 0. If either class has too few examples, the smoothed base rate is returned.
    """
    positives, negatives = training.select(
        F.count_if(F.col(label)), F.count_if(~F.col(label))
    ).first()
    if min(positives, negatives) < _MIN_EXAMPLES_PER_CLASS:
        return F.lit((positives + 1) / (positives + negatives + 2))
    inputs = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    examples = training.select(
        array_to_vector(F.array(*inputs)).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.002, maxIter=50, tol=1e-4).fit(examples)
    margin = sum(
        (float(weight) * value for weight, value in zip(model.coefficients, inputs)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-margin))
