"""Tests that models beat simple baselines on holdout data, avoid data leakage and handle minimal input."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.models import (
    anomalies,
    categories,
    dormancy,
    forecast,
    recommendations,
    segments,
)
from daybook.operators.dimensions import PRODUCTS
from daybook.operators.metrics import category_metrics
from daybook.sources.dataset import Dataset
from daybook.sources.frames import create_local_df
from tests.compare import assert_same_rows
from tests.rows import MONDAY, make_snapshot, make_fact_order, table, tuples, values


@pytest.fixture
def sample(spark, data_dir):
    return Dataset(spark, data_dir)


@pytest.fixture
def large_sample(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.1"))


def get_cutoff_date(orders, holdout_days):
    return orders.select(F.max("dt")).first()[0] - timedelta(days=holdout_days)


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize(
    ("factor", "first_day", "last_day", "bound"),
    [
        (1, 0, 0, 1),
        (3, -21, 14, 1.1),
        (1 / 3, -21, 14, 1.1),
        (3, -9, 14, 1.1),
        (10, 0, 0, 1),
        (10, -9, -9, 1),
    ],
    ids=[
        "as given",
        "lasting rise",
        "lasting fall",
        "recent rise",
        "spike on the last day",
        "earlier spike",
    ],
)
def test_forecast_error_is_within_tolerance_of_seasonal_naive(
    large_sample, factor, first_day, last_day, bound
):
    orders, products = large_sample["order_history"], PRODUCTS.current(
        large_sample["product_feed"]
    )
    cutoff = get_cutoff_date(orders, 14)
    multiplier = F.when(
        F.datediff("dt", F.lit(cutoff)).between(first_day, last_day), factor
    ).otherwise(1)
    orders = orders.withColumn(
        "total_amount", (F.col("total_amount") * multiplier).cast("decimal(10,2)")
    )
    actuals = {
        (row.category, row.dt): float(row.revenue)
        for row in category_metrics(orders, products).collect()
    }
    rows = forecast.backtest(orders, products).collect()

    def predict_seasonal_naive(row):
        return actuals.get(
            (
                row.category,
                row.dt - timedelta(days=7 if (row.dt - cutoff).days <= 7 else 14),
            ),
            0,
        )

    assert len(rows) == 14 * len(
        {
            category
            for category, day in actuals
            if category is not None and day <= cutoff
        }
    )
    assert all(
        float(row.actual_revenue) == actuals.get((row.category, row.dt), 0)
        for row in rows
    )
    total_error = sum(
        abs(row.predicted_revenue - float(row.actual_revenue)) for row in rows
    )
    assert total_error < bound * sum(
        abs(predict_seasonal_naive(row) - float(row.actual_revenue)) for row in rows
    )


def test_forecast_fits_trend_across_gaps_and_ignores_data_after_cutoff(spark):
    def get_date(offset):
        return MONDAY + timedelta(days=offset)

    trends = {
        "up": lambda t: 100.0 + 2 * t,
        "down": lambda t: max(100.0 - 10 * t, 0.0),
        "gone": lambda t: 0.0,
    }
    rows = [
        (get_date(t), name, trends[name](t))
        for t in range(-20, 1)
        if t != -5
        for name in ("up", "down")
    ]
    rows += [
        (get_date(1), "up", 1e9),
        (get_date(1), "new", 1.0),
        (get_date(-400), "gone", 5.0),
    ]
    predictions = forecast.forecast_revenue(
        create_local_df(spark, rows, "dt date, category string, revenue double"), MONDAY
    )
    expected = {
        (name, get_date(t)): trend(t)
        for name, trend in trends.items()
        for t in range(1, 15)
    }
    assert {
        (name, dt): revenue for name, dt, revenue in predictions.collect()
    } == pytest.approx(expected, abs=1e-6)


def test_dormancy_auc_meets_recency_baseline_without_leakage(sample):
    orders = sample["order_history"]
    cutoff = get_cutoff_date(orders, 30)
    train_orders = orders.where(F.col("dt") <= cutoff)
    recency = train_orders.groupBy("customer_id").agg(
        F.datediff(F.lit(cutoff), F.max("dt")).alias("idle")
    )
    risks = dormancy.backtest(orders)
    scored = risks.join(recency, "customer_id", "full").toPandas()

    returning_customers = set(values(orders.where(F.col("dt") > cutoff), "customer_id"))
    assert (scored.went_dormant != scored.customer_id.isin(returning_customers)).all()
    assert scored.dormancy_risk.between(0, 1).all()
    baseline_auc = compute_roc_auc(scored.went_dormant, scored.idle)
    assert compute_roc_auc(scored.went_dormant, scored.dormancy_risk) >= baseline_auc
    train_only_risks = dormancy.dormancy_risk(train_orders, cutoff)
    assert_same_rows(
        tuples(train_only_risks, "customer_id", "dormancy_risk"),
        tuples(risks, "customer_id", "dormancy_risk"),
    )


def test_segments_have_lower_inertia_than_revenue_quintiles(sample):
    customers = (
        segments.segment_customers(sample["order_history"])
        .toPandas()
        .sort_values(["revenue", "customer_id"])
    )
    features = np.log1p(
        customers[["recency_days", "orders_count", "revenue"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return (
            distances[np.arange(len(features)), labels],
            distances.min(axis=1),
            centroids,
        )

    assigned_distances, nearest_distances, centroids = compute_squared_distances(
        customers.segment.to_numpy()
    )
    assert (assigned_distances == nearest_distances).mean() >= 0.95
    assert (
        assigned_distances.sum()
        < compute_squared_distances(np.arange(len(features)) * 5 // len(features))[
            0
        ].sum()
    )
    assert (np.diff(centroids[:, 2]) > 0).all()


@pytest.mark.parametrize("customers", [[], ["C1", "C2"]])
def test_customer_models_handle_empty_or_degenerate_input(spark, customers):
    orders = [
        make_fact_order(f"of {customer}", total="-5", customer_id=customer)
        for customer in customers
    ]
    history = table(spark, "order_history", orders)
    assert values(segments.segment_customers(history), "segment") == [0] * len(orders)
    assert values(
        dormancy.dormancy_risk(history, MONDAY + timedelta(days=30)), "dormancy_risk"
    ) == [0.5] * len(orders)
    assert recommendations.recommend(history).isEmpty()


def build_baskets(orders):
    baskets = defaultdict(set)
    for customer, product in tuples(orders, "customer_id", "product_id"):
        baskets[customer].add(product)
    return baskets


def get_validated_recommendations(orders, baskets):
    """Return each customer's recommended products after validating their count, novelty and ranking."""
    catalogue = set().union(*baskets.values())
    rows_by_customer = defaultdict(list)
    for row in sorted(recommendations.backtest(orders).collect()):
        rows_by_customer[row.customer_id].append(row)
    for customer, basket in baskets.items():
        rows = rows_by_customer[customer]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(catalogue) - len(basket)) + 1)
        )
        assert len(({row.product_id for row in rows} & catalogue) - basket) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    assert rows_by_customer.keys() == baskets.keys()
    return {
        customer: {row.product_id for row in rows}
        for customer, rows in rows_by_customer.items()
    }


@pytest.mark.parametrize(("tables", "lead"), [("sample", 1.2), ("large_sample", 2.5)])
def test_recommendation_hit_rate_beats_popularity_baseline(request, tables, lead):
    orders = request.getfixturevalue(tables)["order_history"]
    in_training = F.col("dt") <= get_cutoff_date(orders, 14)
    train_baskets = build_baskets(orders.where(in_training))
    test_baskets = build_baskets(orders.where(~in_training))
    recommended = get_validated_recommendations(orders, train_baskets)

    buyer_counts = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        customer: set(
            islice(
                (
                    product
                    for product in ranking
                    if product not in train_baskets[customer]
                ),
                10,
            )
        )
        for customer in train_baskets
    }
    hits, baseline_hits = (
        sum(
            bool(top_k[customer] & test_baskets[customer]) for customer in train_baskets
        )
        for top_k in (recommended, best_sellers)
    )
    assert hits > lead * baseline_hits


def test_recommends_fewer_products_when_few_remain_unpurchased(spark, odd_dir):
    orders = Dataset(spark, odd_dir)["order_history"]
    recommended = get_validated_recommendations(
        orders, build_baskets(orders.where(F.col("dt") <= get_cutoff_date(orders, 14)))
    )
    assert min(map(len, recommended.values())) < 10


def test_category_imputation_accuracy_on_holdout_products(large_sample):
    predictions = categories.impute_categories(
        PRODUCTS.current(large_sample["product_feed"])
    ).toPandas()
    test_set, train_set = (
        predictions[predictions.subset == subset] for subset in ("test", "train")
    )
    assert (test_set.predicted_category == test_set.category).mean() >= 0.75
    assert predictions.predicted_category.isin(train_set.category).all()


def test_predicts_only_categories_seen_in_training(spark):
    records = [
        {"id": "1", "name": "Red saw", "category": "tools"},
        {"id": "2", "name": "Blue saw", "category": "tools"},
        {"id": "3", "name": "Long green hose", "category": "garden"},
        {"id": "5", "name": "LONG GREEN HOSE", "category": "never trained on"},
        {"id": "6", "name": "", "price": Decimal("500.00")},
    ]
    products = PRODUCTS.current(make_snapshot(spark, "product_feed", records))
    predictions = tuples(
        categories.impute_categories(products),
        "product_id",
        "subset",
        "predicted_category",
    )
    assert predictions[3:] == [("5", "test", "garden"), ("6", "unlabelled", "tools")]
    untrained_predictions = categories.impute_categories(
        products.where("product_id >= '5'")
    )
    assert values(untrained_predictions, "predicted_category") == [None, None]


def test_flags_data_entry_errors_but_not_bulk_buyers_or_discounts(spark):
    def make_order(order_id, customer, quantity, unit_price):
        return make_fact_order(
            order_id,
            total=str(quantity * unit_price),
            quantity=quantity,
            customer_id=customer,
        )

    normal_orders = [
        make_order(f"u{n}", f"C{n % 10}", 1 + n % 3, 20) for n in range(200)
    ]
    normal_orders += [
        make_order(f"b{n}", "wholesaler", 40 + n, 20) for n in range(20)
    ] + [make_order("half price", "C1", 1, 10)]
    # The data entry errors are synthetic.
    outliers = [
        make_order("cents", "C1", 1, 2000),
        make_order("comma", "C2", 1, 2),
        make_order("stuck key", "C3", 44, 20),
    ]
    scores = anomalies.score_anomalies(
        table(
            spark,
            "order_history",
            [*normal_orders, *outliers, make_order("blocked", "C1", 0, 20)],
        )
    )
    assert scores.count() == len(normal_orders) + len(outliers)
    flagged = tuples(scores.where("flagged"), "order_id", "reason")
    assert flagged == [
        ("cents", "price_high"),
        ("comma", "price_low"),
        ("stuck key", "quantity_high"),
    ]


def test_detects_price_anomalies_injected_into_sample_orders(sample):
    is_injected = F.col("order_id").endswith("77")
    amount = F.col("total_amount") * F.when(is_injected, 10).otherwise(1)
    orders = sample["order_history"].withColumn("total_amount", amount)
    flag_rates = dict(
        anomalies.score_anomalies(orders)
        .groupBy(is_injected)
        .agg(F.avg(F.col("flagged").cast("int")))
        .collect()
    )
    assert flag_rates[True] > 0.9 and flag_rates[False] < 0.01
