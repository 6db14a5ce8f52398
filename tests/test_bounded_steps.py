"""Tests that the fastest-growing intermediate results of a job stay bounded."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import rows
from tillworks.audits import deliveries
from tillworks.feeds import FeedTables
from tillworks.models import recommendations
from tillworks.operators import cooccurrence
from tillworks.streaming import runner


@pytest.fixture
def inputs_of(monkeypatch):
    """Return a helper that spies on a module's function and captures the input DataFrame of each call."""

    def spy_on(module, name):
        original, captured_dfs = getattr(module, name), []

        def wrapper(df, *args, **kwargs):
            captured_dfs.append(df)
            return original(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return captured_dfs

    return spy_on


def test_pagerank_iteration_joins_adjacency_lists_instead_of_edges(spark, inputs_of):
    join_inputs = inputs_of(cooccurrence, "lookup")
    star_graph = spark.range(1, 10_001).selectExpr(
        "id AS basket", "explode(array(0L, id)) AS item"
    )
    scores = dict(rows(cooccurrence.page_rank(star_graph, 1, 0.85)))
    assert scores[0] == pytest.approx((0.15 + 0.85 * 10_000) / 10_001)
    assert scores[1] == pytest.approx((0.15 + 0.85 / 10_000) / 10_001)
    assert [
        dict(df.dtypes)["links"] for df in join_inputs if "links" in df.columns
    ] == ["array<bigint>"]


def test_candidate_scores_are_summed_and_ranked_with_one_shuffle(spark):
    purchases = spark.range(4000).selectExpr(
        "if(id < 3000, 'guest', string(id)) AS customer_id", "id AS product_id"
    )
    model = spark.range(4000).selectExpr(
        "id AS product_id", "explode(array(id + 1, -1 - id)) AS related"
    )
    candidates = recommendations.get_related_candidates(
        purchases, model.withColumn("affinity", lit(0.5)), 50, tasks=4
    )
    assert (
        candidates._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    guest_candidates = rows(
        candidates.filter("customer_id = 'guest'"), "product_id", spark_partition_id()
    )
    assert sorted(product for product, _ in guest_candidates) == [
        *range(-3000, 0),
        3000,
    ]
    assert len({partition_id for _, partition_id in guest_candidates}) == 4


def test_pair_generation_input_omits_excluded_basket_lists(spark, inputs_of):
    pair_inputs = inputs_of(cooccurrence, "combinations")
    basket_items = spark.range(400).selectExpr(
        "id AS basket", "explode(array(-2L, -1L, id)) AS item"
    )
    assert rows(cooccurrence.frequent_sets(basket_items, 300, large_basket=2)) == [
        ([-2, -1], 400)
    ]
    assert {
        name
        for df in pair_inputs
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    } == {"prefix"}


def test_state_partitions_scale_with_state_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert runner.estimate_state_partitions(spark, 0) == cores
    assert runner.estimate_state_partitions(spark, cores * 50_000_000) == cores * 50


def test_gap_detection_sorts_only_id_ranges(cluster, inputs_of):
    sort_inputs = inputs_of(deliveries, "with_preceding")
    ids = cluster.range(64_000).filter("id NOT BETWEEN 60 AND 200 AND id != 255")
    df = ids.selectExpr(
        *[f"'X' || id AS {key}" for key in ("customer_id", "product_id", "order_id")]
    )
    items = df.withColumn("order_item_id", col("order_id")).union(
        cluster.sql("VALUES ('', 'X1', 'X127', '')")
    )
    gaps = deliveries.find_missing_id_ranges(
        FeedTables(lambda feed: items if feed.key == "order_item_id" else df)
    )
    actual = rows(
        gaps.filter("table_name = 'raw_orders'"),
        "first_missing",
        "last_missing",
        "raw_references",
    )
    assert sorted(actual) == [(60, 200, 1), (255, 255, 0)]
    assert sort_inputs[0].count() < 5_000
