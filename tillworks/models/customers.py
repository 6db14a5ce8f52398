"""Repurchase propensity and customer segmentation models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    date_diff,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillworks.models import HOLDOUT_START
from tillworks.models.classifier import train_classifier, with_probability
from tillworks.plans.lines import order_totals
from tillworks.reports import AS_OF
from tillworks.reports.customers import compute_rfm_metrics
from tillworks.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)

HORIZON_DAYS = 90
LOOKBACK_DAYS = (90, 180, 365)

RFM_METRICS = ("recency_days", "frequency", "monetary")


def build_behaviour_features(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build `behaviour` features as of the cutoff and the `repurchased` label for customers who had ordered by then."""
    age_days = date_diff(lit(cutoff), "order_date")
    past_age_days = when(age_days >= 0, age_days)
    features = [
        count(past_age_days),
        F.min(past_age_days),
        F.max(past_age_days),
        *[count_if(past_age_days < days) for days in LOOKBACK_DAYS],
    ]
    return (
        orders.groupBy("customer_id")
        .agg(
            count(past_age_days).alias("past_orders"),
            (count_if(age_days.between(-HORIZON_DAYS, -1)) > 0).alias("repurchased"),
            array(*map(log1p, features)).alias("behaviour"),
        )
        .filter(F.col("past_orders") > 0)
        .withColumn("behaviour", array_to_vector("behaviour"))
    )


def predict_repurchase_propensity(totals: DataFrame, cutoff: date) -> DataFrame:
    """Score customers at `cutoff`. To avoid leakage, train at an earlier cutoff whose horizon ends on this one."""
    orders = materialize(totals.select("customer_id", "order_date"))
    past_orders = orders.filter(F.col("order_date") <= cutoff)
    train_df, train_count = materialize_with_count(
        build_behaviour_features(past_orders, cutoff - timedelta(days=HORIZON_DAYS))
    )
    customers = build_behaviour_features(orders, cutoff)
    if train_count == 0:
        return customers.withColumn("propensity", lit(0.5)).drop("behaviour")
    model_path = new_scratch_path(totals.sparkSession, "model")
    train_classifier(train_df, model_path, "repurchased", ["behaviour"])
    return with_probability(customers, model_path, "propensity").drop("behaviour")


def repurchase_propensity(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return each customer's probability of repurchasing within 90 days, alongside the actual outcome."""
    return predict_repurchase_propensity(
        order_totals(spark, data_dir), holdout_start - timedelta(days=1)
    )


def segment_buyers(rfm_metrics: DataFrame, num_segments: int = 5) -> DataFrame:
    """Segment buyers with k-means on log-transformed, standardized recency, frequency and spend."""
    customers, customer_count = materialize_with_count(rfm_metrics)
    if customer_count == 0:
        return customers.withColumn("segment", lit(0))
    log_metrics = [log1p(name) for name in RFM_METRICS]
    stats = customers.agg(
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_metrics
        ]
    ).first()
    scaled = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_metrics, stats)
    ]
    points = customers.withColumn("point", array(*scaled))
    features = points.select(array_to_vector("point").alias("features"))
    # The default solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, maxIter=50, tol=0.005, seed=1, solver="row").fit(
        features
    )
    distances = array(
        *[
            sum(
                (F.col("point")[axis] - value) ** 2
                for axis, value in enumerate(centroid.tolist())
            )
            for centroid in model.clusterCenters()
        ]
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return points.select(
        *customers.columns, nearest_cluster.cast("int").alias("segment")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return segment_buyers(compute_rfm_metrics(order_totals(spark, data_dir), as_of))
