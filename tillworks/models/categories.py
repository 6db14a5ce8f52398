"""Impute missing product categories from the words in product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    right,
)

from tillworks.feeds import PRODUCTS
from tillworks.operators.dedupe import dedupe_by_key
from tillworks.operators.joins import lookup
from tillworks.plans.silver import deduplicate_and_standardize
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize

# A word counts toward a category only if at least this share of the products containing it are in that category.
MIN_SHARE = 0.1


def tokenize_names(products: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}]{2,}"), 0)
    return products.withColumn("word", explode(array_distinct(words)))


def fit_word_weights(labelled: DataFrame) -> DataFrame:
    """Fit the model as a table of weights (`vote`) per word and category.

    A weight is the squared, smoothed share of the word's products that are in the category, so one
    discriminative noun outweighs a brand and an adjective that occur everywhere. The vocabulary grows
    with the catalog, so the table is joined rather than held in memory.
    """
    counts = materialize(tokenize_names(labelled).groupBy("word", "category").count())
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    share = col("count") / (col("total") + 1)
    return (
        lookup(counts, totals, "word")
        .filter(share >= MIN_SHARE)
        .select("word", "category", (share**2).alias("vote"))
    )


def predict_categories(products: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add `predicted_category` from the name alone, using the most frequent category if no word has a weight."""
    fallback_category = (
        labelled.groupBy("category")
        .count()
        .orderBy(desc("count"), "category")
        .select("category")
        .limit(1)
    )
    scores = (
        lookup(
            tokenize_names(products.select("product_name").distinct()),
            fit_word_weights(labelled),
            "word",
        )
        .groupBy("product_name", col("category").alias("predicted_category"))
        .agg(F.round(F.sum("vote"), 9).alias("score"))
    )
    top_categories = dedupe_by_key(
        scores, ["product_name"], [desc("score"), asc("predicted_category")]
    ).drop("score")
    predictions = lookup(products, top_categories, "product_name", "left")
    return predictions.withColumn(
        "predicted_category", coalesce("predicted_category", fallback_category.scalar())
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products, and for a 20% holdout of the rest to measure accuracy."""
    named_products = deduplicate_and_standardize(
        Dataset(spark, data_dir).feed(PRODUCTS), PRODUCTS
    ).filter("product_name != ''")
    products = materialize(
        named_products.selectExpr(
            "product_id", "product_name", "nullif(category, '') AS category"
        )
    )
    to_predict = isnull("category") | right("product_id", lit(1)).isin("0", "5")
    predictions = predict_categories(
        products.filter(to_predict), products.filter(~to_predict)
    )
    return predictions.select(
        "product_id", col("category").alias("known_category"), "predicted_category"
    )
