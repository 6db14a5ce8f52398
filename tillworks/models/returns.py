"""Predict the probability that an order is returned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, log1p, when

from tillworks.models import HOLDOUT_START
from tillworks.models.classifier import train_classifier, with_probability
from tillworks.operators.joins import lookup
from tillworks.plans.lines import load_lines
from tillworks.sources.scratch import materialize
from tillworks.sources.warehouse import Warehouse

RETURN_MODEL = "_models/order_return_risk"
RETURN_EFFECTS = "return_effects"

# Smoothing prior for target encoding: each value gets this many pseudo-orders at the baseline return rate.
PRIOR_ORDERS = 50
_FEATURES = [
    "log_revenue",
    "log_lines",
    "payment_effect",
    "mean_category_effect",
    "top_category_effect",
]


def build_order_features(lines: DataFrame) -> DataFrame:
    """Build order-time features per order and category, with a `returned` label that is null until completion."""
    returned = when(
        col("status").isin("returned", "delivered"), col("status") == "returned"
    ).alias("returned")
    return lines.groupBy(
        "order_id", "order_date", "payment_method", returned, "category"
    ).agg(F.sum("line_revenue").alias("revenue"), count("*").alias("lines"))


def train_return_model(warehouse: Warehouse, completed_orders: DataFrame) -> None:
    """Train on the features of completed orders and save the model to the warehouse.

    Categories and payment methods are free text, so they are target-encoded in a table that holds every value.
    """
    return_count = count_if("returned").alias("returns")
    categoricals = completed_orders.unpivot(
        ["order_id", "returned"], ["category", "payment_method"], "trait", "value"
    ).distinct()
    counts = materialize(
        categoricals.groupBy("trait", "value").agg(return_count, count("*").alias("n"))
    )
    baseline_rates = counts.groupBy("trait").agg(
        (F.sum("returns") / F.sum("n")).alias("rate")
    )
    effect = f"(returns - n * rate) / (n + {PRIOR_ORDERS}) AS effect"
    warehouse.replace(
        RETURN_EFFECTS,
        lookup(counts, baseline_rates, "trait").selectExpr("trait", "value", effect),
    )
    train_df = materialize(_build_model_inputs(warehouse, completed_orders))
    train_classifier(train_df, warehouse.path(RETURN_MODEL), "returned", _FEATURES)


def score_return_risk(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Score the return `risk` of each order in `features` using the model saved in the warehouse."""
    return with_probability(
        _build_model_inputs(warehouse, features), warehouse.path(RETURN_MODEL), "risk"
    )


def _build_model_inputs(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Build the model inputs for each order. Categorical values unseen in training get an effect of zero."""
    for column in ("category", "payment_method"):
        effects = (
            warehouse.read(RETURN_EFFECTS)
            .filter(col("trait") == column)
            .drop("trait")
            .toDF(column, f"by_{column}")
        )
        features = lookup(features, effects, column, "left", nulls_match=True).fillna(
            0, [f"by_{column}"]
        )
    inputs = [
        log1p(F.sum("revenue")),
        log1p(F.sum("lines")),
        F.max("by_payment_method"),
        avg("by_category"),
        F.max("by_category"),
    ]
    return features.groupBy("order_id", "returned").agg(
        *[value.alias(name) for name, value in zip(_FEATURES, inputs)]
    )


def order_return_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the return probability of each holdout order, training on earlier completed orders."""
    orders = materialize(build_order_features(load_lines(spark, data_dir)))
    completed_orders = orders.filter(
        (col("order_date") < holdout_start) & isnotnull("returned")
    )
    holdout_orders = orders.filter(col("order_date") >= holdout_start)
    if completed_orders.isEmpty():
        return holdout_orders.select(
            "order_id", "returned", lit(None).cast("double").alias("risk")
        )
    warehouse = warehouse or Warehouse.scratch(spark)
    train_return_model(warehouse, completed_orders)
    return score_return_risk(warehouse, holdout_orders).select(
        "order_id", "returned", "risk"
    )
