"""Predict a new order's shipping time and its probability of shipping late.

Shipping times are roughly log-normal, with multiplicative destination, carrier and season effects.
The model estimates per-country and per-carrier effects on log days, shrunk towards zero for small
samples, and combines them with seasonal features in a linear regression. The late probability
comes from a logistic regression on that estimate and the days allowed until the deadline.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    when,
    zeroifnull,
)

from orderlens.functions.dates import (
    days_between,
    days_to_ship,
    due_day,
    is_late,
    order_day,
    ship_day,
    week_start,
)
from orderlens.models.linear import (
    LinearModel,
    fit_least_squares,
    fit_logistic,
    seasonal_features,
)
from orderlens.plans.joins import broadcast_if_small, join_null_safe, union_all
from orderlens.plans.lineage import checkpoint
from orderlens.plans.literals import create_literal_df
from orderlens.sources.stored_table import StoredTable

FACTORS = ("ship_country", "ship_via")
# Each effect is shrunk towards zero as if it had this many additional average shipments.
PRIOR_SHIPMENTS = 10

_TABLE_NAME = "shipping_time_model"


@dataclass(frozen=True)
class ShippingTimeModel:
    """The ``effect`` of each ``factor`` and ``level``, and the two regressions fitted on them."""

    effects: DataFrame
    log_days: LinearModel
    lateness: LinearModel

    @classmethod
    def fit(cls, headers: DataFrame, cutoff: datetime.date) -> ShippingTimeModel:
        """Fit the model on orders placed and shipped on or before `cutoff`."""
        training = checkpoint(
            _aggregate_training_rows(
                headers.filter((order_day() <= cutoff) & (ship_day() <= cutoff))
            )
        )
        effects = broadcast_if_small(_estimate_effects(training))
        training = checkpoint(_with_effects(training, effects))
        sample_weight = col("shipments")
        duration_model = fit_least_squares(
            training, _duration_features(), col("log_days"), sample_weight
        )
        feasible_rows = training.filter(col("allowed_days") >= 0)
        lateness_model = fit_logistic(
            feasible_rows,
            _deadline_features(duration_model),
            col("is_late"),
            sample_weight,
        )
        return cls(effects, duration_model, lateness_model)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days`` and ``late_probability`` using features known at order time."""
        allowed_days = col("allowed_days")
        # An order without a deadline is never late; one due before its order date is always late.
        late_probability = (
            when(
                allowed_days >= 0,
                self.lateness.probability(_deadline_features(self.log_days)),
            )
            .when(allowed_days < 0, 1.0)
            .otherwise(0.0)
        )
        predicted_days = greatest(
            expm1(self.log_days.value(_duration_features())), lit(0.0)
        )
        return _with_effects(
            orders.withColumns(_order_features()), self.effects
        ).select(
            *orders.columns,
            predicted_days.alias("predicted_days"),
            late_probability.alias("late_probability"),
        )

    def save(self, folder: str) -> None:
        """Save the model as a single table, so readers never see a partially written model."""
        spark = self.effects.sparkSession
        models = {"log_days": self.log_days, "lateness": self.lateness}
        regressions = create_literal_df(
            spark,
            [
                (name, model.intercept, dict(model.weights))
                for name, model in models.items()
            ],
            "regression string, intercept double, weights map<string,double>",
        )
        StoredTable(spark, folder, _TABLE_NAME).replace(
            union_all([self.effects, regressions])
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShippingTimeModel:
        """Load the most recently saved model from `folder`."""
        model_table = StoredTable(spark, folder, _TABLE_NAME).read()
        regressions = model_table.dropna(subset="regression").collect()
        effects = model_table.dropna(subset="factor").select(
            "factor", "level", "effect"
        )
        models = {
            row.regression: LinearModel(row.intercept, row.weights)
            for row in regressions
        }
        return cls(broadcast_if_small(effects), **models)


def _order_features() -> dict[str, Column]:
    return {
        "week": week_start(order_day()),
        "allowed_days": days_between(order_day(), due_day()),
    }


def _aggregate_training_rows(shipped_orders: DataFrame) -> DataFrame:
    """Aggregate orders with the same features and late flag into one weighted training row."""
    log_days = log1p(greatest(days_to_ship(), lit(0)))
    return (
        shipped_orders.withColumns(_order_features())
        .groupBy(*FACTORS, "week", "allowed_days", is_late().alias("is_late"))
        .agg(count("*").alias("shipments"), avg(log_days).alias("log_days"))
    )


def _estimate_effects(training: DataFrame) -> DataFrame:
    total_log_days = F.sum(col("log_days") * col("shipments"))
    shipments = F.sum("shipments")
    level_totals = (
        training.withColumns({factor: col(factor).cast("string") for factor in FACTORS})
        .unpivot(["shipments", "log_days"], list(FACTORS), "factor", "level")
        .groupBy("factor", "level")
        .agg(total_log_days.alias("total"), shipments.alias("shipments"))
    )
    residual_sum = (
        col("total")
        - col("shipments") * training.agg(total_log_days / shipments).scalar()
    )
    effect = residual_sum / (col("shipments") + PRIOR_SHIPMENTS)
    return level_totals.select("factor", "level", effect.alias("effect"))


def _with_effects(orders: DataFrame, effects: DataFrame) -> DataFrame:
    for factor in FACTORS:
        factor_effects = effects.filter(col("factor") == factor)
        factor_effects = factor_effects.select(
            "level", col("effect").alias(f"{factor}_effect")
        )
        orders_with_level = orders.withColumn("level", col(factor).cast("string"))
        orders = join_null_safe(
            orders_with_level, factor_effects, ["level"], "left"
        ).drop("level")
    return orders


def _duration_features() -> dict[str, Column]:
    """Build duration features, treating an unseen country or carrier or a null date as average."""
    features = {
        factor: col(f"{factor}_effect") for factor in FACTORS
    } | seasonal_features(col("week"))
    return {name: zeroifnull(feature) for name, feature in features.items()}


def _deadline_features(duration_model: LinearModel) -> dict[str, Column]:
    return {
        "expected": duration_model.value(_duration_features()),
        "allowed": log1p("allowed_days"),
    }
