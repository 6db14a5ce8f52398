"""Item-to-item recommendations. Cost scales with the number of purchases, not with customers times products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    desc,
    greatest,
    isnull,
    lag,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillworks.models import HOLDOUT_START
from tillworks.operators.dedupe import window_by_key, top_n_per_key
from tillworks.operators.joins import find_hot_keys, lookup
from tillworks.operators.running import with_preceding
from tillworks.operators.sieve import (
    sieve_of,
    split_by_bloom_filters,
    should_use_bloom_filter,
)
from tillworks.operators.tables import union_all
from tillworks.plans.lines import load_lines
from tillworks.sources.scratch import materialize, materialize_with_count

_PURCHASE_KEY = ["customer_id", "product_id"]
_RANKS_PER_ROW = 1024
_PURCHASES_PER_TASK = 100_000
_NUM_SALTS = 1024


def fit_product_affinity(history: DataFrame, min_affinity: float = 0.02) -> DataFrame:
    """Fit the model as a table of the `affinity` of `product_id` to each `related` product.

    Affinity is the share of a product's purchases that are adjacent to the other product in a
    customer's history. Each purchase has at most two neighbours, so wholesale orders and guest accounts
    cause no quadratic blow-up. Affinities below `min_affinity` are dropped as noise.
    """
    # Lines within an order are sorted arbitrarily but deterministically.
    sort_cols = ["order_date", "order_id", "place"]
    purchases = history.withColumn("place", xxhash64("order_item_id")).drop(
        "order_item_id"
    )
    is_hot = _is_hot_customer(history)
    previous_product = lag("product_id").over(
        window_by_key(["customer_id"]).orderBy(*sort_cols)
    )
    regular_pairs = (
        purchases.filter(~is_hot)
        .repartition("customer_id")
        .select(previous_product.alias("a"), col("product_id").alias("b"))
    )
    previous_purchase = {"previous": struct(*sort_cols, "product_id")}
    hot_pairs = with_preceding(
        purchases.filter(is_hot), ["customer_id"], sort_cols, maxima=previous_purchase
    )
    pairs = materialize(
        regular_pairs.union(hot_pairs.select("previous.product_id", "product_id"))
        .filter("a != b")
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .count()
    )
    counts = pairs.selectExpr("stack(2, a, b, b, a) AS (product_id, related)", "count")
    totals = counts.groupBy("product_id").agg(F.sum("count").alias("total"))
    affinities = lookup(counts, totals, "product_id").selectExpr(
        "product_id", "related", "count / total AS affinity"
    )
    return affinities.filter(col("affinity") >= min_affinity)


def get_popular_candidates(
    purchases: DataFrame, candidate_limits: DataFrame
) -> DataFrame:
    """Return the top `reach` products by buyer count for each customer, with negative scores."""
    buyer_counts = purchases.groupBy("product_id").count()
    ranking = with_preceding(
        buyer_counts, [], [desc("count"), "product_id"], sums={"rank": lit(1)}
    )
    blocks = candidate_limits.selectExpr(
        "*", f"explode(sequence(0, reach - 1, {_RANKS_PER_ROW})) AS first"
    )
    ranks = blocks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_RANKS_PER_ROW}, reach) - 1)) AS rank",
    )
    return lookup(ranks, ranking, "rank").selectExpr(
        *_PURCHASE_KEY, "double(-1 - rank) AS score"
    )


def get_related_candidates(
    purchases: DataFrame, model: DataFrame, top_n: int, tasks: int
) -> DataFrame:
    """Return a superset of each customer's `top_n` unpurchased products, with summed affinity as `score`.

    Purchases joined to affinities form the job's largest table, so it is shuffled once, then aggregated
    and ranked within each partition. Hot customers are salted by product to avoid skew.
    """
    affinities = lookup(purchases, model, "product_id").selectExpr(
        "customer_id", "related AS product_id", "affinity"
    )
    salt = when(
        _is_hot_customer(purchases), pmod(F.hash("product_id"), lit(_NUM_SALTS))
    ).otherwise(0)
    # A null affinity marks a product that the customer has already purchased.
    scored = (
        union_all([affinities, purchases])
        .withColumn("lane", salt)
        .repartition(tasks, "customer_id", "lane")
        .groupBy(*_PURCHASE_KEY, "lane")
        .agg(
            F.round(F.sum("affinity"), 9).alias("score"),
            bool_or(isnull("affinity")).alias("is_owned"),
        )
        .filter("NOT is_owned")
    )
    return top_n_per_key(
        scored, ["customer_id", "lane"], _ranking_order(), top_n, "rank"
    ).select(*_PURCHASE_KEY, "score")


def recommend(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend `top_n` unpurchased products to each customer, or all of them if there are fewer.

    Products are scored by their summed affinity to the customer's purchases. Short lists are padded with
    popular products: for a customer with h products, the `top_n` + h most popular include `top_n` new ones.
    """
    history = materialize(
        lines.select(*_PURCHASE_KEY, "order_date", "order_id", "order_item_id")
    )
    purchases, purchase_count = materialize_with_count(
        history.select(*_PURCHASE_KEY).distinct()
    )
    tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        purchase_count // _PURCHASES_PER_TASK,
    )

    def select_top_n(scored: DataFrame) -> DataFrame:
        return top_n_per_key(
            scored, ["customer_id"], _ranking_order(), top_n, "rec_rank"
        )

    personalized = materialize(
        select_top_n(
            get_related_candidates(
                purchases, fit_product_affinity(history), top_n, tasks
            )
        )
    )

    candidate_limits = purchases.groupBy("customer_id").agg(
        (count("*") + top_n).alias("reach")
    )
    customers_to_pad = materialize(
        candidate_limits.join(
            personalized.filter(col("rec_rank") == top_n), "customer_id", "left_anti"
        )
    )
    excluded = purchases.unionByName(personalized.select(*_PURCHASE_KEY))
    if should_use_bloom_filter(excluded):
        excluded = split_by_bloom_filters(
            excluded, sieve_of(customers_to_pad, ["customer_id"])
        ).suspects
    fallbacks = get_popular_candidates(purchases, customers_to_pad).join(
        excluded, _PURCHASE_KEY, "left_anti"
    )
    return select_top_n(personalized.drop("rec_rank").unionByName(fallbacks)).select(
        "customer_id", "rec_rank", "product_id"
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten unpurchased products to each customer, based on purchase history."""
    return recommend(
        load_lines(spark, data_dir).filter(col("order_date") < holdout_start)
    )


def _is_hot_customer(df: DataFrame) -> Column:
    """Return a predicate for customers, such as guest accounts, with too many rows in `df` for one task."""
    return xxhash64("customer_id").isin(find_hot_keys(df, ["customer_id"]))


def _ranking_order() -> list[Column]:
    return [desc("score"), asc("product_id")]
