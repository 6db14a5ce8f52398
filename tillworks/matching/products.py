"""Detect duplicate product listings, which split a product's sales across ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tillworks.feeds import PRODUCTS
from tillworks.operators.combinations import combinations
from tillworks.operators.edit_distance import find_similar_texts
from tillworks.operators.joins import lookup
from tillworks.plans.silver import clean_products
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize


def find_similar_products(products: DataFrame) -> DataFrame:
    """Return all product pairs within a category whose lowercased names are at most two edits apart."""
    normalized = products.select(
        "product_id", "category", lower("product_name").alias("name")
    )
    listings = materialize(normalized.filter("name != ''"))
    exact_matches = combinations(listings, ["category", "name"], col("product_id"))

    fuzzy_matches = find_similar_texts(listings, ["category"], "name")
    for side in ("a", "b"):
        fuzzy_matches = lookup(
            listings.toDF(side, "category", f"text_{side}"),
            fuzzy_matches,
            ["category", f"text_{side}"],
        )
    pairs = exact_matches.selectExpr("low", "high", "0").union(
        fuzzy_matches.selectExpr("least(a, b)", "greatest(a, b)", "distance")
    )
    return pairs.toDF("product_id_a", "product_id_b", "distance")


def similar_product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of cleaned products with identical or nearly identical names."""
    return find_similar_products(
        clean_products(Dataset(spark, data_dir).feed(PRODUCTS))
    )
