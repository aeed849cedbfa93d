"""Logistic regression that returns the fitted model as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.scaling.workspace import materialize


def fit_log_odds(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, fallback: Column
) -> Column:
    """Fit the log-odds of a boolean label from numeric features, or return `fallback` if the label is constant."""
    model = fit_weights(examples, feature_cols, label_col)
    if model is None:
        return fallback
    intercept, weights = model
    return sum(
        (F.col(name).cast("double") * weight for name, weight in weights.items()),
        F.lit(intercept),
    )


def fit_weights(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    copies: str | None = None,
) -> tuple[float, dict[str, float]] | None:
    """Fit a logistic regression and return its intercept and feature weights, or None if the label is constant.

    `copies` optionally names a sample weight column: the number of examples that each row represents.

    Features are first rounded to one decimal and identical examples are aggregated into one weighted row, so the
    cost of each solver iteration stays bounded as the data grows. Coefficients are rounded to four decimals to
    remove floating-point noise caused by summation order.
    """
    binned_features = [
        F.round(F.col(name).cast("double"), 1).alias(name) for name in feature_cols
    ]
    sample_weight = (F.sum(copies) if copies else F.count("*")).alias("count")
    binned_examples = materialize(
        examples.groupBy(
            *binned_features, F.col(label_col).cast("double").alias("label")
        ).agg(sample_weight)
    )
    min_label, max_label = binned_examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    training = binned_examples.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(training)
    return round(model.intercept, 4), dict(
        zip(feature_cols, model.coefficients.toArray().round(4).tolist())
    )


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))
