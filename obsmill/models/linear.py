"""Linear and logistic models, fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small L2 penalty keeps the solution unique with collinear features or separable classes.
RIDGE_REG_PARAM = 1e-3
# Summation order is nondeterministic. Rounding the weights keeps predictions reproducible.
WEIGHT_DECIMALS = 5


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression and return its prediction column, or 0 if `train_df` is empty."""
    examples = _assemble_training_data(train_df, features, label)
    if examples.isEmpty():
        return F.lit(0.0)
    return _score(
        LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM).fit(examples),
        features,
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that `label` is true as a column.

    Falls back to the smoothed positive rate if the training data has fewer than two classes.
    """
    examples = _assemble_training_data(train_df, features, label)
    num_examples, num_positives = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    return 1 / (
        1
        + F.exp(
            -_score(
                LogisticRegression(regParam=RIDGE_REG_PARAM).fit(examples), features
            )
        )
    )


def clip_feature(sql: str, bound: float) -> Column:
    """Clip a feature to `[-bound, bound]` to limit the effect of bad readings; nulls become 0."""
    return F.expr(f"least(greatest(coalesce({sql}, 0D), {-bound}), {bound})")


def _assemble_training_data(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    return train_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = [round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients]
    terms = (feature * weight for feature, weight in zip(features, weights))
    return sum(terms, F.lit(round(model.intercept, WEIGHT_DECIMALS)))
