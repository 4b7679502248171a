"""Forecast weekly order volume per destination country."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, exp, explode, lit, log

from orderlens.functions.dates import days_between, order_day, week_start
from orderlens.models.linear import fit_ridge, seasonal_features
from orderlens.plans.lineage import checkpoint

# Half-life of the exponential decay that weights past weeks when estimating a country's level.
HALF_LIFE_WEEKS = 10
# Regularise seasonality as if this many extra weeks, spread over the year, had shown no seasonal
# effect. This shrinks it smoothly when the history is too short to separate seasonality from trend.
PRIOR_WEEKS = 8


def weekly_orders(headers: DataFrame) -> DataFrame:
    """Count ``orders`` per country and week, omitting weeks with no orders."""
    return (
        headers.filter(col("order_date").isNotNull())
        .groupBy("ship_country", week_start(order_day()).alias("week_start"))
        .agg(count("*").alias("orders"))
    )


def forecast_orders(
    weekly: DataFrame, first_week: datetime.date, num_weeks: int = 8
) -> DataFrame:
    """Return ``predicted_orders`` per country for `num_weeks` weeks from `first_week`, a Monday.

    `weekly` is the output of `weekly_orders`; only earlier weeks are used. Individual countries are
    too noisy to estimate seasonality, so all share the annual seasonality of the total. A country's
    level is its recent orders relative to the seasonal factor, with missing weeks counted as zero.
    """
    week = col("week_start")
    history = checkpoint(weekly.filter(week < first_week))
    totals = history.groupBy(week).agg(F.sum("orders").alias("orders"))
    history_start, mean_orders = totals.agg(F.min(week), avg("orders")).first()
    # Weight by order count, since the log of a larger count has lower variance.
    weight = col("orders") / (mean_orders or 1)
    seasonal_model = fit_ridge(
        totals, seasonal_features(week), log("orders"), weight, penalty=PRIOR_WEEKS / 2
    )
    seasonal_factor = exp(seasonal_model.value(seasonal_features(week)))
    decay_weight = F.pow(
        0.5, days_between(week, lit(first_week)) / (7 * HALF_LIFE_WEEKS)
    )

    elapsed_weeks = (first_week - (history_start or first_week)).days // 7
    past_weeks = weekly.sparkSession.range(
        1, elapsed_weeks + 1, numPartitions=1
    ).select(date_sub(lit(first_week), (7 * col("id")).cast("int")).alias("week_start"))
    expected = past_weeks.agg(F.sum(decay_weight * seasonal_factor)).scalar()
    forecast_weeks = [
        first_week + datetime.timedelta(weeks=offset) for offset in range(num_weeks)
    ]
    return (
        history.groupBy("ship_country")
        .agg(F.sum(decay_weight * col("orders")).alias("observed"))
        .withColumn("week_start", explode(lit(forecast_weeks)))
        .select(
            "ship_country",
            week,
            (col("observed") / expected * seasonal_factor).alias("predicted_orders"),
        )
    )
