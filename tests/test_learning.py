"""Tests that evaluate the models on held-out data against simple baselines."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import assert_same_rows, frame, rows, run_sql
from tillhouse import schemas
from tillhouse.layers.gold import dim_date
from tillhouse.layers.views import Views
from tillhouse.learning import (
    categories,
    demand,
    queries,
    recommendations,
    repeat_purchases,
)
from tillhouse.learning.segments import customer_segments
from tillhouse.specs import with_dependencies
from tillhouse.storage.scratch import materialize


@pytest.fixture(scope="module")
def facts(spark, sample_dir):
    return materialize(Views(spark, sample_dir).fact_orders)


def test_category_accuracy_on_held_out_products(spark, sample_dir):
    query = """-- uses: silver_products
        SELECT s.product_id, p.category FROM shop_products p
        JOIN silver_products s ON p.vendor = s.vendor AND p.vendor_product_id = s.product_id
        WHERE p.product_id % 5 = 0 AND p.category IS NOT NULL AND p.title IS NOT NULL"""
    _, held_out = run_sql(sample_dir, with_dependencies(query))
    predicted = dict(
        rows(
            queries.predict_product_category(spark, sample_dir),
            "product_id",
            "predicted_category",
        )
    )
    assert (
        np.mean([predicted[product] == category for product, category in held_out])
        >= 0.8
    )


def test_category_model_uses_only_titles_and_excludes_held_out_rows(spark):
    labelled = [
        (1, "große pan", "kitchen"),
        (2, "red kite", "toys"),
        (5, "große", "held out"),
        (6, None, "untitled"),
    ]
    shop_records = [
        {"product_id": key, "title": title, "category": category}
        for key, title, category in labelled
    ]
    titles = ["Große", "GROSSE", "kite", " ", None]
    products_df = frame(
        spark,
        schemas.SILVER_PRODUCTS,
        [(str(n), title) for n, title in enumerate(titles)],
    )

    def predict(shop_products):
        labelled_df = frame(spark, schemas.SHOP_PRODUCTS, shop_products)
        return [
            row[1:]
            for row in rows(
                categories.predict_product_category(labelled_df, products_df)
            )
        ]

    mixed_case_pred, upper_case_pred, kite_pred, *blank_preds = predict(shop_records)
    assert mixed_case_pred == upper_case_pred
    assert (mixed_case_pred[0], kite_pred[0]) == ("kitchen", "toys")
    assert 0.5 < kite_pred[1] <= 1
    assert blank_preds == [("Unknown", None)] * 2
    assert predict(shop_records[2:]) == [("Unknown", None)] * 5
    assert predict(shop_records[1:])[:3] == [("toys", 1.0)] * 3


def test_recommends_ten_unpurchased_products_and_beats_popularity_baseline(facts):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for user, product, day in (
        facts.select("user_id", "product_id", "date_key").dropna().collect()
    ):
        if date(2024, 1, 1) <= day <= date(2025, 12, 31):
            (train_purchases if day < date(2025, 10, 1) else test_purchases)[user].add(
                product
            )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_user = defaultdict(list)
    for user, *rec in rows(recommendations.recommend_products(facts)):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for user, recs in recs_by_user.items():
        ranks, products, scores = zip(*recs)
        unpurchased = [
            product for product in by_popularity if product not in train_purchases[user]
        ]
        assert ranks == tuple(range(1, 11))
        assert len(set(products) & set(unpurchased)) == 10
        assert list(scores) == sorted(scores, reverse=True)
        hits += not test_purchases[user].isdisjoint(products)
        baseline_hits += not test_purchases[user].isdisjoint(unpurchased[:10])
    assert hits > 1.1 * baseline_hits


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark):
    products_by_user = {
        "everything": range(30),
        "nearly": [*range(7), *range(8, 29)],
        "little": [3],
    }
    purchases = [
        (
            f"{user}{n}",
            user,
            f"{n:02d}",
            date(2025, 1, 1),
            None if n % 2 else datetime(2025, 1, 1),
        )
        for user, products in products_by_user.items()
        for n in products
    ]
    recs_df = recommendations.recommend_products(
        frame(spark, schemas.FACT_ORDERS, purchases)
    )
    assert rows(recs_df.filter("user_id <> 'little'"), "user_id", "product_id") == [
        ("nearly", "07"),
        ("nearly", "29"),
    ]
    assert recs_df.filter("user_id = 'little' AND product_id <> '03'").count() == 10


def test_repeat_purchase_scores_meet_auc_and_calibration_targets_without_leakage(facts):
    scores_df = repeat_purchases.repeat_purchase_scores(facts)
    labels, probabilities = map(
        np.array, zip(*rows(scores_df, "bought_again", "probability"))
    )
    assert (
        np.mean(np.sign(probabilities[labels, None] - probabilities[None, ~labels]) + 1)
        / 2
        >= 0.75
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)
    pre_cutoff_scores_df = repeat_purchases.repeat_purchase_scores(
        facts.filter("date_key < '2025-10-01'")
    )
    assert_same_rows(
        pre_cutoff_scores_df.drop("bought_again").collect(),
        scores_df.drop("bought_again").collect(),
    )


def test_segments_have_low_inertia_and_are_ordered_by_spending(spark, sample_dir):
    result = queries.customer_segments(spark, sample_dir).collect()
    features = np.log1p(
        np.maximum(np.array([row[1:4] for row in result], dtype=float), 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_assigns_one_segment_per_distinct_profile_when_fewer_than_k(spark):
    spending = {"a": Decimal(1), "b": Decimal(1), "cc": Decimal(2)}
    orders = [
        {"user_id": user, "date_key": date(2025, 1, 1), "total_amount": spending[user]}
        for user in spending
    ]
    segments_df = customer_segments(
        frame(spark, schemas.FACT_ORDERS, orders), dim_date(spark)
    )
    assert rows(segments_df, "user_id", "segment") == [("a", 0), ("b", 0), ("cc", 1)]


@pytest.mark.parametrize("months", [[1], [9], [1, 5, 8]])
def test_repeat_purchase_scores_are_probabilities_with_single_class_or_empty_training_data(
    spark, months
):
    history = [{"user_id": "a", "date_key": date(2025, month, 1)} for month in months]
    (score,) = repeat_purchases.repeat_purchase_scores(
        frame(spark, schemas.FACT_ORDERS, history)
    ).collect()
    assert (score.past_orders, score.bought_again) == (len(months), False)
    assert 0 <= score.probability <= 1


def test_forecast_matches_constant_demand_and_ignores_invalid_orders(spark):
    mondays = [date(2025, 12, 22) - timedelta(weeks=weeks) for weeks in range(100)]
    sales = [
        (product, day, units)
        for day in mondays
        for product, units in [("pot", 4), ("lid", 1)]
    ]
    sales += [
        ("pot", mondays[5], 999),
        ("pot", mondays[5], -1),
        ("pot", None, 5),
        (None, mondays[5], 5),
    ]
    sales += [
        ("too new", mondays[0], 1),
        ("wrong clock", date(1970, 1, 1), 1),
        ("long gone", mondays[-1], 1),
    ]
    history_df = frame(spark, "product_id string, date_key date, quantity int", sales)
    week_counts_df = (
        demand.product_demand_forecast(history_df)
        .groupBy("product_id", "actual_units", "forecast_units")
        .count()
    )
    assert rows(week_counts_df) == [
        ("lid", 1, pytest.approx(1, abs=0.01), 4),
        ("long gone", 0, pytest.approx(0, abs=0.01), 4),
        ("pot", 4, pytest.approx(4, abs=0.01), 4),
    ]


def test_forecast_beats_naive_baseline_without_leakage(facts):
    valid_df = facts.filter("product_id IS NOT NULL AND quantity BETWEEN 1 AND 5")
    weekly_df = valid_df.selectExpr(
        "product_id", "trunc(date_key, 'week') AS week", "quantity"
    )
    weekly_df = weekly_df.groupBy("product_id", "week").sum()
    units = Counter(
        {(product, week): total for product, week, total in weekly_df.collect()}
    )

    forecast_df = demand.product_demand_forecast(facts)
    products, weeks, actual, forecast = zip(*rows(forecast_df))
    assert list(actual) == [units[key] for key in zip(products, weeks)]

    def compute_mean_rmse(predictions):
        return np.sqrt(
            (np.subtract(predictions, actual).reshape(-1, 4) ** 2).mean(axis=1)
        ).mean()

    assert compute_mean_rmse(forecast) <= 0.9 * compute_mean_rmse(
        [units[product, date(2025, 11, 24)] for product in products]
    )
    assert sum(forecast) == pytest.approx(sum(actual), rel=0.4)
    pre_cutoff_forecast_df = demand.product_demand_forecast(
        facts.filter("date_key < '2025-12-01'")
    )
    assert_same_rows(
        pre_cutoff_forecast_df.drop("actual_units").collect(),
        forecast_df.drop("actual_units").collect(),
    )
