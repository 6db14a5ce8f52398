"""Compare sketch estimates with exact results, on groups large enough for the sketches to be approximate."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import rows, run_sql
from tillworks.definitions import load_sql_definition
from tillworks.reports import estimates


@pytest.fixture
def lines(cluster):
    """Return skewed order lines (a third are for one product) with repeated values, date gaps and null dates."""
    return cluster.range(120_000, numPartitions=5).selectExpr(
        "concat('O', id DIV 2) AS order_id",
        "if(id < 3, '', concat('C', pmod(hash(id), 40000))) AS customer_id",
        "if(id < 3, 'rare', concat('P', if(id % 3 = 0, 0, int(1000 / (1 + pmod(hash(id, 1), 1000)))))) AS product_id",
        "if(id = 0, 'single', concat('category ', id % 2)) AS category",
        "date_from_unix_date(nullifzero(int(pow(id % 37, 1.3)))) AS order_date",
        "double(pmod(hash(id, 2), 300) * pmod(hash(id, 3), 300)) AS line_revenue",
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_estimates_distinct_orders_and_buyers(lines):
    orders, buyers = (
        group_by_key(rows(lines, "product_id", column))
        for column in ("order_id", "customer_id")
    )
    actual = {
        product: counts
        for product, *counts in rows(estimates.estimate_product_buyers(lines))
    }
    assert actual == {
        product: [
            len(ids),
            approx_distinct_count(ids),
            approx_distinct_count(buyers[product]),
        ]
        for product, ids in orders.items()
    }
    assert actual["rare"] == [3, 2, 1]


def test_jobs_estimate_from_valid_lines_only(spark, warehouse, data_dirs):
    valid_lines = run_sql(
        load_sql_definition("order_lines"), data_dirs["messy"]
    ).to_pandas()
    by_product = rows(estimates.approx_distinct_buyers(spark, data_dirs["messy"]))
    assert sorted(by_product) == [
        (
            product,
            len(group),
            approx_distinct_count(group.order_id),
            approx_distinct_count(group.customer_id),
        )
        for product, group in valid_lines.groupby("product_id")
    ]
    by_day = rows(
        estimates.approx_rolling_buyers(spark, data_dirs["messy"], warehouse),
        "order_date",
        "buyers_1d",
    )
    assert sorted(by_day) == [
        (day, approx_distinct_count(group.customer_id))
        for day, group in valid_lines.groupby("order_date")
    ]
    assert warehouse.read(estimates.BUYER_SKETCHES).count() == len(by_day)


def test_rolling_buyer_windows_use_calendar_days(lines):
    buyers = group_by_key(rows(lines.dropna(), "order_date", "customer_id"))

    def count_buyers(end_date, window_days):
        return approx_distinct_count(
            buyer
            for day in buyers
            if 0 <= (end_date - day).days < window_days
            for buyer in buyers[day]
        )

    actual = rows(
        estimates.estimate_rolling_buyers(estimates.build_daily_buyer_sketches(lines))
    )
    assert sorted(actual) == [
        (day, count_buyers(day, 1), count_buyers(day, 7), count_buyers(day, 30))
        for day in sorted(buyers)
    ]


def test_quantile_rank_error_is_within_tolerance(lines):
    sorted_revenues = group_by_key(sorted(rows(lines, "category", "line_revenue")))
    actual = rows(estimates.estimate_line_value_quantiles(lines))
    assert sorted(row[:2] for row in actual) == [
        (name, pct) for name in sorted_revenues for pct in (25, 50, 75, 90, 99)
    ]
    for category, pct, count, value in actual:
        min_rank = bisect_left(sorted_revenues[category], value) + 1
        max_rank = bisect_right(sorted_revenues[category], value)
        tolerance = count / 1000 + 1
        assert count == len(sorted_revenues[category]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_finds_hot_keys_in_high_cardinality_column(cluster):
    keys_df = cluster.range(201_000, numPartitions=5).selectExpr(
        "CASE WHEN id >= 200000 THEN NULL WHEN id % 1000 < 300 THEN 'huge' WHEN id % 1000 < 304 THEN 'just hot' "
        "WHEN id % 2000 > 1994 THEN 'not quite' ELSE string(id) END AS key"
    )
    exact_counts = Counter(key for (key,) in rows(keys_df))
    assert sorted(rows(estimates.find_hot_keys(keys_df, ["key"]))) == [
        ("key", key, pytest.approx(exact_counts[key], abs=200), 200_000)
        for key in ("huge", "just hot")
    ]
