"""Linear models that are fitted by Spark ML and scored as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, cos, exp, lit, sin, unix_date

Features = Mapping[str, Column]

DAYS_PER_YEAR = 365.25
# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named feature."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def value(self, features: Features) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self, features: Features) -> Column:
        """Convert `value` from log-odds to a probability."""
        return 1 / (1 + exp(-self.value(features)))


def seasonal_features(date: Column) -> dict[str, Column]:
    """Return sine and cosine features that model annual seasonality with any phase."""
    angle = unix_date(date) * (2 * math.pi / DAYS_PER_YEAR)
    return {"season_sin": sin(angle), "season_cos": cos(angle)}


def fit_least_squares(
    df: DataFrame, features: Features, label: Column, weight: Column
) -> LinearModel:
    """Fit a weighted linear regression, or an intercept-only model if the label is constant."""
    training_data = _build_training_data(df, features, label, weight)
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label is None or math.isclose(min_label, max_label, abs_tol=1e-9):
        return LinearModel(min_label or 0.0)
    return _score(
        LinearRegression(weightCol="weight", regParam=RIDGE_PENALTY).fit(training_data),
        features,
    )


def fit_ridge(
    df: DataFrame, features: Features, label: Column, weight: Column, penalty: float
) -> LinearModel:
    """Fit a weighted ridge regression with a fixed penalty, whose effect shrinks with more rows."""
    terms = [lit(1.0), *features.values()]
    moments = (array(*(F.sum(weight * a * b) for b in [*terms, label])) for a in terms)
    sums = np.array(df.agg(*moments).first(), float)
    if np.isnan(sums).any():
        return LinearModel()
    penalties = np.diag([0.0] + [penalty] * len(features))
    intercept, *weights = np.linalg.solve(
        sums[:, :-1] + penalties, sums[:, -1]
    ).tolist()
    return LinearModel(intercept, dict(zip(features, weights)))


def fit_logistic(
    df: DataFrame, features: Features, label: Column, weight: Column
) -> LinearModel:
    """Fit a weighted logistic regression, or use the smoothed base rate for single-class data."""
    training_data = _build_training_data(df, features, label, weight)
    class_totals = dict(training_data.groupBy("label").sum("weight").collect())
    if len(class_totals) < 2:
        return LinearModel(
            math.log((class_totals.get(1, 0) + 1) / (class_totals.get(0, 0) + 1))
        )
    estimator = LogisticRegression(weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4)
    return _score(estimator.fit(training_data), features)


def _build_training_data(
    df: DataFrame, features: Features, label: Column, weight: Column
) -> DataFrame:
    return df.select(
        array_to_vector(array(*features.values()).cast("array<double>")).alias(
            "features"
        ),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )


def _score(spark_model, features: Features) -> LinearModel:
    return LinearModel(
        spark_model.intercept,
        dict(zip(features, spark_model.coefficients.toArray().tolist())),
    )
