"""Tests for model accuracy on holdout data and for leakage of holdout data into training."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_customer,
    make_item,
    make_order,
    make_product,
    rows,
    run_sql,
)
from tillworks.definitions import load_sql_definition
from tillworks.models import HOLDOUT_START
from tillworks.models.categories import category_imputation
from tillworks.models.customers import customer_segments, repurchase_propensity
from tillworks.models.demand import (
    FORECAST_CUTOFF,
    category_demand_forecast,
    forecast_category_demand,
)
from tillworks.models.recommendations import product_recommendations
from tillworks.models.returns import (
    build_order_features,
    order_return_risk,
    score_return_risk,
    train_return_model,
)
from tillworks.plans.lines import load_lines


@pytest.fixture(scope="module")
def sample(data_dirs):
    return data_dirs["large_sample"]


@pytest.fixture(scope="module")
def dated_lines(sample):
    return (
        run_sql(load_sql_definition("order_lines"), sample)
        .to_pandas()
        .dropna(subset="order_date")
    )


def area_under_curve(labels, scores):
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_category_imputation_meets_holdout_accuracy_threshold(spark, sample):
    holdout = (
        category_imputation(spark, sample).toPandas().dropna(subset="known_category")
    )
    assert len(holdout) >= 100
    assert (holdout.known_category == holdout.predicted_category).mean() >= 0.6


def test_category_imputation_uses_names_and_ignores_holdout_labels(spark, shop):
    listings = {
        "P1": ("Acme Kite", "toy"),
        "P2": ("Acme Doll", "toys"),
        "P3": ("Acme Novel", "books"),
        "P10": ("Acme Novel", "Secret"),
        "P11": (" ACME NOVEL", " "),
        "P12": ("???", None),
        "P13": ("", None),
    }
    products = [
        make_product(product_id, product_name=name, category=label)
        for product_id, (name, label) in listings.items()
    ]
    predictions = rows(category_imputation(spark, shop(raw_products=products)))
    assert_same_rows(
        predictions,
        [("P10", "Secret", "Books"), ("P11", None, "Books"), ("P12", None, "Toys")],
    )
    assert rows(category_imputation(spark, shop(raw_products=products[3:4]))) == [
        ("P10", "Secret", None)
    ]


def test_return_risk_auc_calibration_and_rescoring(spark, warehouse, sample):
    predictions = order_return_risk(spark, sample, warehouse).toPandas()
    labelled = predictions.dropna(subset="returned")
    assert len(labelled) >= 1000 and predictions.risk.between(0, 1).all()
    assert area_under_curve(labelled.returned, labelled.risk) >= 0.62
    assert labelled.risk.mean() == pytest.approx(labelled.returned.mean(), abs=0.03)

    rescored = dict(
        rows(
            score_return_risk(
                warehouse, build_order_features(load_lines(spark, sample))
            ),
            "order_id",
            "risk",
        )
    )
    assert predictions.order_id.map(rescored).tolist() == pytest.approx(
        predictions.risk.tolist()
    )


def test_repurchase_propensity_auc_and_calibration(spark, sample):
    predictions = repurchase_propensity(spark, sample).toPandas()
    assert len(predictions) >= 1000 and predictions.propensity.between(0, 1).all()
    assert area_under_curve(predictions.repurchased, predictions.propensity) >= 0.78
    assert predictions.propensity.mean() == pytest.approx(
        predictions.repurchased.mean(), abs=0.08
    )


def test_segments_are_compact_and_converged(spark, sample):
    buyers = customer_segments(spark, sample).toPandas()
    log_rfm = np.log1p(
        buyers[["recency_days", "frequency", "monetary"]].to_numpy(float)
    )
    points = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    assert set(buyers.segment) == set(range(5))
    centroids = np.array(
        [points[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.97
    assert ((points - centroids[buyers.segment]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample, dated_lines
):
    is_train = dated_lines.order_date < HOLDOUT_START
    train_items, holdout_items = (
        dated_lines[mask].groupby("customer_id").product_id.agg(set)
        for mask in (is_train, ~is_train)
    )
    buyer_counts = dated_lines[is_train].groupby("product_id").customer_id.nunique()
    best_sellers = sorted(
        buyer_counts.index, key=lambda item: (-buyer_counts[item], item)
    )

    recs_by_customer = (
        product_recommendations(spark, sample).toPandas().groupby("customer_id")
    )
    recommended_items = recs_by_customer.product_id.agg(set)
    assert set(recommended_items.index) == set(train_items.index)
    assert all(
        sorted(ranks) == list(range(1, 11)) for _, ranks in recs_by_customer.rec_rank
    )
    assert all(
        len(recommended_items[buyer] - train_items[buyer]) == 10
        for buyer in train_items.index
    )

    repeat_buyers = train_items.index.intersection(holdout_items.index)
    hits = sum(
        bool(recommended_items[buyer] & holdout_items[buyer]) for buyer in repeat_buyers
    )
    baseline = {
        buyer: [item for item in best_sellers if item not in train_items[buyer]][:10]
        for buyer in repeat_buyers
    }
    assert hits > sum(
        bool(holdout_items[buyer].intersection(baseline[buyer]))
        for buyer in repeat_buyers
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample, dated_lines):
    demand = dated_lines.groupby(["category", "order_date"]).order_id.nunique()
    forecast = rows(category_demand_forecast(spark, sample))
    assert len(forecast) == 28 * dated_lines.category.nunique()
    error = naive_error = 0
    for category, day, actual, predicted in forecast:
        assert actual == demand.get((category, day), 0) and predicted >= 0
        same_weekday = FORECAST_CUTOFF - timedelta(
            days=(FORECAST_CUTOFF - day).days % 7
        )
        error += abs(predicted - actual)
        naive_error += abs(demand.get((category, same_weekday), 0) - actual)
    assert error < naive_error


def test_forecast_captures_yearly_seasonality(spark):
    days = [FORECAST_CUTOFF - timedelta(days=offset) for offset in range(700)]
    demand = [("Steady", day, 10) for day in days] + [
        ("Festive", day, 10) for day in days[30:] if day.month == 12
    ]
    forecast_df = forecast_category_demand(
        spark.createDataFrame(demand, "category string, order_date date, orders bigint")
    )
    assert (
        min(
            predicted
            for (predicted,) in rows(
                forecast_df.where("category = 'Festive'"), "forecast_orders"
            )
        )
        > 2
    )


def test_return_risk_uses_rare_categories_at_high_cardinality(spark, warehouse):
    # The 1,500 common categories have no predictive signal. Half of the 100 rarer ones are always returned.
    orders_df = spark.range(13_000).selectExpr(
        "id AS order_id",
        "'COD' AS payment_method",
        "id % 2 = 0 AS returned",
        "string(if(id < 12400, id DIV 8, 9000 + id % 100)) AS category",
        "1.0D AS revenue",
        "1L AS lines",
    )
    train_return_model(warehouse, orders_df)
    predictions_df = score_return_risk(warehouse, orders_df.where("order_id >= 12400"))
    assert all(
        (risk > 0.6 if returned else risk < 0.4)
        for returned, risk in rows(predictions_df, "returned", "risk")
    )


def make_dataset_with_future(shop, future_seed, future_start, only_statuses_differ):
    """Build a dataset whose orders are fixed before `future_start` and depend on `future_seed` from that date on."""
    past_rng = Random(0)
    future_rng = Random(future_seed)
    orders, items = [], []
    for i in range(400):
        day = date(2025, 12, 31) - timedelta(days=i)
        status = (past_rng if day < future_start else future_rng).choice(
            ["delivered", "returned", None]
        )
        rng = past_rng if day < future_start or only_statuses_differ else future_rng
        orders.append(
            make_order(f"O{i}", f"C{rng.randrange(60)}", str(day), status=status)
        )
        items += [
            make_item(f"I{i}-{n}", f"O{i}", f"P{rng.randrange(30)}")
            for n in range(rng.randrange(4))
        ]
    return shop(
        raw_customers=[make_customer(f"C{n}") for n in range(60)],
        raw_products=[
            make_product(f"P{n}", category=("Toys", "Books")[n % 2]) for n in range(30)
        ],
        raw_orders=orders,
        raw_order_items=items,
    )


@pytest.mark.parametrize(
    ("model", "future_start", "outcome"),
    [
        (order_return_risk, HOLDOUT_START, ["returned"]),
        (repurchase_propensity, HOLDOUT_START, ["repurchased"]),
        (product_recommendations, HOLDOUT_START, []),
        (
            category_demand_forecast,
            FORECAST_CUTOFF + timedelta(days=1),
            ["actual_orders"],
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, shop, model, future_start, outcome
):
    first_run, second_run = (
        rows(
            model(
                spark,
                make_dataset_with_future(
                    shop, seed, future_start, model is order_return_risk
                ),
            ).drop(*outcome)
        )
        for seed in (1, 2)
    )
    assert first_run
    assert_same_rows(first_run, second_run)


def test_models_handle_minimal_training_data(spark, shop):
    data_dir = shop(
        raw_customers=[make_customer("C1"), make_customer("C2")],
        raw_products=[make_product("P1"), make_product("P2")],
        raw_orders=[
            make_order("O1", "C1", "2025-09-01"),
            make_order("O2", "C2", "2025-09-01"),
            make_order("O3", "C1", "2026-01-01"),
        ],
        raw_order_items=[
            make_item("I1", "O1", "P1"),
            make_item("I2", "O2", "P2"),
            make_item("I3", "O3"),
        ],
    )
    assert rows(order_return_risk(spark, data_dir)) == [("O3", None, None)]
    assert_same_rows(
        rows(repurchase_propensity(spark, data_dir)),
        [("C1", 1, False, 0.5), ("C2", 1, False, 0.5)],
    )
    assert_same_rows(
        rows(product_recommendations(spark, data_dir)),
        [("C1", 1, "P2"), ("C2", 1, "P1")],
    )
    assert rows(customer_segments(spark, data_dir), "segment") == [(0,), (0,)]
