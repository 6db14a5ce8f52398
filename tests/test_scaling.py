"""Tests for the query plan properties that keep jobs fast on large and skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import rows
from tillworks.feeds import ITEMS, FeedTables
from tillworks.operators.cooccurrence import frequent_sets, count_neighbours, page_rank
from tillworks.operators.dedupe import deduplicate_by_key
from tillworks.operators.joins import lookup
from tillworks.operators.running import with_preceding
from tillworks.operators.tables import repeat_rows
from tillworks.plans.faults import flag_batch_parents
from tillworks.plans.silver import get_clean_ids
from tillworks.previews.summaries import orders_by_date, orders_by_value
from tillworks.sources.dataset import Dataset
from tillworks.sources.scratch import materialize


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame dominated by one key, with AQE size thresholds scaled down to match the data."""
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return cluster.range(50_000, numPartitions=4).selectExpr(
        "string(if(id % 100 = 0, id, 0)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed, how):
    parents = (
        skewed.filter("id < 40000").groupBy("key").agg(F.max("id").alias("highest"))
    )
    joined = lookup(skewed, parents, "key", how)
    assert "skew=true" in get_final_plan(joined.groupBy("key").sum())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("splits", [1, 12])
def test_salting_distributes_duplicate_rows_without_changing_results(
    cluster, splits, how
):
    duplicates = cluster.range(30_000, numPartitions=splits).selectExpr(
        "if(id < 100, string(id), array('known', 'unknown', NULL)[int(id % 3)]) AS key"
    )
    parents = cluster.sql("SELECT explode(array('known', '1', '2')) AS key, 1 AS value")
    salted = lookup(duplicates, parents, "key", how, salted=True)
    assert Counter(rows(salted)) == Counter(
        rows(lookup(duplicates, parents, "key", how))
    )
    assert max(Counter(rows(salted, "key", spark_partition_id())).values()) < 4_000


def test_repeat_rows_distributes_copies_across_partitions(cluster):
    repeat_counts = {
        "hot": 100_000,
        "edge": 1025,
        None: 2,
        "once": 1,
        "never": 0,
        "unknown": None,
    }
    repeated = repeat_rows(
        cluster.createDataFrame(list(repeat_counts.items()), "first string, row long"),
        "row",
    )
    row_partitions = rows(repeated, "first", spark_partition_id())
    assert repeated.columns == ["first"]
    assert Counter(name for name, _ in row_partitions) == {
        name: count for name, count in repeat_counts.items() if count
    }
    assert max(Counter(row_partitions).values()) < 50_000


def test_deduplication_reduces_map_side_and_shuffles_once(skewed):
    plan = get_final_plan(deduplicate_by_key(skewed, "key"))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_window_over_skewed_key_has_balanced_partitions(skewed):
    ranked = with_preceding(skewed, ["key"], ["id"], sums={"rank": lit(1)})
    partition_sizes = Counter(
        partition_id for _, partition_id in rows(ranked, "rank", spark_partition_id())
    )
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 25_000


def test_large_baskets_are_not_exploded_into_pairs(spark):
    # Six baskets in a ring, each sharing half of its items with the next, would produce five billion pairs.
    ring = spark.range(120_000).selectExpr(
        "explode(array(id % 6, (id + 1) % 6, 10 + id)) AS basket", "id AS item"
    )
    basket_items = materialize(ring.union(spark.sql("VALUES (9, 0), (9, 6)")))
    assert rows(frequent_sets(basket_items, min_baskets=3)) == [([0, 6], 3)]
    assert rows(count_neighbours(basket_items).groupBy("neighbours").count()) == [
        (59_999, 120_000)
    ]
    assert rows(page_rank(basket_items, 1, 0.85).agg(F.sum("score"))) == [
        (pytest.approx(1),)
    ]


def test_many_large_baskets_are_not_exploded_into_pairs(spark):
    # 300 baskets of 2,000 items in a ring would produce 600 million pairs.
    ring = spark.range(300_000).selectExpr(
        "explode(array(id % 300, (id + 1) % 300, 999 + id)) AS basket", "id AS item"
    )
    basket_items = materialize(
        ring.union(spark.sql("VALUES (500, 0), (500, 300), (501, 1), (501, 150)"))
    )
    assert rows(frequent_sets(basket_items, min_baskets=3)) == [([0, 300], 3)]
    assert dict(rows(count_neighbours(basket_items).groupBy("neighbours").count())) == {
        2999: 299_998,
        3000: 2,
    }


def test_flag_batch_parents_balances_duplicate_rows_across_partitions(cluster):
    batch = cluster.range(30_000, numPartitions=1).selectExpr(
        "'O1' AS order_id", "'unknown' AS product_id"
    )
    parents = FeedTables(lambda feed: cluster.sql(f"SELECT 'O1' AS {feed.key}"))
    flagged = flag_batch_parents(batch, ITEMS, parents)
    partition_sizes = Counter(
        rows(flagged, "known_order_id", "known_product_id", spark_partition_id())
    )
    assert {flags[:2] for flags in partition_sizes} == {
        (True, False)
    } and partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 12_000


def test_result_is_unchanged_after_losing_shuffle_output_and_cache(skewed):
    ranked = with_preceding(skewed, ["key"], ["id"], sums={"rank": lit(1)}).filter(
        "id < 1000"
    )
    before = sorted(ranked.collect())
    spark_env = skewed.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(skewed.sparkSession._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert sorted(ranked.collect()) == before


def test_foreign_key_check_reads_only_id_columns(spark, data_dirs):
    plan = get_final_plan(
        get_clean_ids(Dataset(spark, data_dirs["sample"]).feeds()).orders
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "customer_id:string",
        "order_id:string,customer_id:string",
    }
    assert "PushedFilters: [IsNotNull(order_id)" in plan


def test_global_sorts_avoid_single_partition(cluster, data_dirs):
    by_date, by_value = (
        job(cluster, data_dirs["sample"]) for job in (orders_by_date, orders_by_value)
    )
    days = [day for day, _, _ in rows(by_date)]
    sort_keys = [(-revenue, order_id) for order_id, _, revenue in rows(by_value)]
    assert days == sorted(days) and sort_keys == sorted(sort_keys)
    assert "SinglePartition" not in get_final_plan(by_date) + get_final_plan(by_value)
