"""Demand forecasting and price elasticity models."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    element_at,
    explode,
    lit,
    log,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    when,
    zeroifnull,
)

from tillworks.plans.lines import load_lines
from tillworks.plans.silver import load_silver
from tillworks.reports.sales import YEAR_IN_DAYS, compute_daily_demand
from tillworks.sources.scratch import materialize

FORECAST_CUTOFF = date(2025, 12, 3)
FORECAST_DAYS = 28
# Half-lives, in days, of the exponential decay weights applied to the full history.
LEVEL_HALF_LIFE = 14
SHARE_HALF_LIFE = 45


def forecast_total(history: np.ndarray) -> np.ndarray:
    """Forecast four weeks from whole weeks of daily totals, as level * weekday pattern * seasonal factor.

    The seasonal factor is the average uplift over the same four weeks in prior years, with the weight
    halving for each year back. Medians make all three components robust to promotional spikes.
    """
    weeks = history.reshape(-1, 7)
    active_weeks = weeks[weeks.any(axis=1)]
    weekday_pattern = (
        np.median(active_weeks, axis=0) + 1 if len(active_weeks) else np.ones(7)
    )
    adjusted = (weeks / weekday_pattern).ravel()

    def estimate_level(end: int) -> float:
        return _weighted_median_or_mean(
            adjusted[:end], 0.5 ** (np.arange(end)[::-1] / LEVEL_HALF_LIFE)
        )

    uplifts = []
    for start in range(len(adjusted) - YEAR_IN_DAYS, 0, -YEAR_IN_DAYS):
        level_before = estimate_level(start)
        level_after = _weighted_median_or_mean(
            adjusted[start : start + FORECAST_DAYS], np.ones(FORECAST_DAYS)
        )
        if level_after and adjusted[:start][-FORECAST_DAYS:].any():
            uplifts.append(np.clip(level_after / level_before, 0.5, 2.0))
    seasonal_factor = (
        np.average(uplifts, weights=0.5 ** np.arange(len(uplifts))) if uplifts else 1.0
    )
    return (
        estimate_level(len(adjusted))
        * seasonal_factor
        * np.resize(weekday_pattern, FORECAST_DAYS)
    )


def _weighted_median_or_mean(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median, or the weighted mean if the series is so sparse that the median is zero."""
    sort_order = np.argsort(values)
    median = values[
        sort_order[np.searchsorted(np.cumsum(weights[sort_order]), weights.sum() / 2)]
    ]
    return median or np.average(values, weights=weights)


def forecast_category_demand(
    demand: DataFrame, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast total demand, which is far less noisy, and allocate it top-down to the categories.

    A category's share is based on its full history. Recent days have the most weight, followed by the
    forecast period in prior years, so a seasonal category is expected to recur.
    """
    days_ahead = col("ahead")
    daily = materialize(
        demand.withColumn("ahead", date_diff("order_date", lit(cutoff)))
    )
    in_season = (
        pmod(days_ahead, lit(YEAR_IN_DAYS)).between(1, FORECAST_DAYS).cast("int")
    )
    weight = F.pow(2, days_ahead / SHARE_HALF_LIFE) + in_season * F.pow(
        2, days_ahead / YEAR_IN_DAYS
    )
    past_demand = daily.filter(days_ahead <= 0).withColumn(
        "weighted", weight * col("orders")
    )

    totals = sorted(
        past_demand.groupBy("ahead").agg(F.sum("orders"), F.sum("weighted")).collect()
    )
    history = np.zeros(7 * (1 + (-totals[0].ahead // 7 if totals else 0)))
    for day, orders, _ in totals:
        history[day - 1] = orders
    per_weighted_order = forecast_total(history) / (
        sum(weighted for _, _, weighted in totals) or 1
    )

    return (
        past_demand.groupBy("category")
        .agg(F.sum("weighted").alias("weighted"))
        .withColumn("ahead", explode(sequence(lit(1), lit(FORECAST_DAYS))))
        .join(daily, ["category", "ahead"], "left")
        .select(
            "category",
            date_add(lit(cutoff), days_ahead).alias("order_date"),
            zeroifnull("orders").alias("actual_orders"),
            (
                col("weighted")
                * element_at(lit(per_weighted_order.tolist()), days_ahead)
            ).alias("forecast_orders"),
        )
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return a four-week forecast of daily orders per category, alongside the actuals."""
    return forecast_category_demand(
        compute_daily_demand(load_silver(spark, data_dir)), cutoff
    )


def estimate_price_elasticities(lines: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(price paid / catalog price) for each category."""
    paid_lines = lines.filter(col("unit_price") > 0).select(
        "category",
        log(col("unit_price") / col("catalog_price")).alias("x"),
        log("quantity").alias("y"),
    )
    has_variance = F.min("x") < F.max("x")
    return paid_lines.groupBy("category").agg(
        count("*").alias("line_count"),
        when(has_variance, regr_slope("y", "x")).alias("elasticity"),
        when(has_variance, regr_intercept("y", "x")).alias("intercept"),
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly the quantity purchased responds to discounts in each category."""
    return estimate_price_elasticities(load_lines(spark, data_dir))
