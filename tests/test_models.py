"""Test the models against simple baselines on held-out data, and on empty or degenerate inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import AS_OF, create_dataframe, make_history_line, to_sorted_tuples
from tests.comparison import get_sample_data_dir
from tillhouse.models import categories, demand, jobs, repeat_purchase, segments
from tillhouse.models.recommendations import POPULARITY_WEIGHT, Recommender
from tillhouse.plans.datasets import Datasets

CUTOFF_DATE = date(2025, 3, 31)


@pytest.fixture
def data(spark):
    return Datasets(spark, get_sample_data_dir("sf0.01"), AS_OF)


def area_under_roc(scores, labels):
    scores = np.array(scores, float)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def test_category_model_beats_majority_class_per_brand_baseline(spark, warehouse, data):
    brand_by_sku = dict(data.products.select("sku", "brand").collect())
    predictions = jobs.predict_product_category(
        spark, data.data_dir, warehouse.root.path
    ).collect()
    counts_by_brand = defaultdict(Counter)
    overall_counts = Counter()
    for row in predictions:
        if row.data_split == "train":
            counts_by_brand[brand_by_sku[row.sku]][row.category] += 1
            overall_counts[row.category] += 1
    counts_by_brand.pop(None, None)

    test_rows = [row for row in predictions if row.data_split == "test"]
    accuracy = np.mean([row.predicted_category == row.category for row in test_rows])
    baseline_hits = [
        counts_by_brand.get(brand_by_sku[row.sku], overall_counts).most_common(1)[0][0]
        == row.category
        for row in test_rows
    ]
    assert accuracy > np.mean(baseline_hits)
    assert {row.predicted_category for row in predictions} <= set(overall_counts)
    assert to_sorted_tuples(warehouse.read("models/category_test")) == [
        (len(test_rows), pytest.approx(accuracy))
    ]


def test_category_falls_back_to_majority_class_or_null_without_training_data(spark):
    schema = "sku string, category string, product_name string, brand string, price decimal(10,2)"
    train_df = create_dataframe(
        spark,
        schema,
        [{"category": name, "product_name": name} for name in ("Home", "Toys", "Toys")],
    )
    unlabeled_df = create_dataframe(
        spark, schema, [{"sku": "blank"}, {"sku": "named", "product_name": "HOME!"}]
    )
    assert to_sorted_tuples(
        categories.predict(categories.fit(train_df), unlabeled_df),
        "sku",
        "predicted_category",
    ) == [
        ("blank", "Toys"),
        ("named", "Home"),
    ]
    assert (
        to_sorted_tuples(
            categories.predict(categories.fit(train_df.limit(0)), unlabeled_df),
            "predicted_category",
        )
        == [(None,)] * 2
    )


def test_forecast_beats_seasonal_naive_baseline(spark, warehouse, data):
    rows = jobs.forecast_category_units(
        spark, data.data_dir, warehouse.root.path
    ).collect()
    errors = warehouse.read("models/forecast_test").first()
    assert errors.forecast_error == pytest.approx(
        sum(abs(row.forecast_units - row.actual_units) for row in rows)
    )
    assert errors.forecast_error < errors.baseline_error


def test_forecast_follows_weekly_seasonality_without_data_leakage(spark):
    cutoff = date(2025, 6, 2)
    lines = [
        make_history_line(order_date=cutoff - timedelta(weeks=n), quantity=6)
        for n in range(5)
    ]
    lines += [
        make_history_line(order_date=cutoff + timedelta(1), quantity=99, category=name)
        for name in ("Home", "New")
    ]
    forecast = to_sorted_tuples(
        demand.forecast_units(create_dataframe(spark, "hist_sales_raw", lines), cutoff)
    )
    expected_units = {n: 6 if n % 7 == 0 else 0 for n in range(1, 29)}
    assert forecast == [
        (
            "Home",
            cutoff + timedelta(n),
            99 if n == 1 else 0,
            units,
            pytest.approx(units),
        )
        for n, units in expected_units.items()
    ]


def test_segments_converge_to_compact_clusters(spark, warehouse, data):
    rows = jobs.customer_segments(spark, data.data_dir, warehouse.root.path).collect()
    features = np.log1p(
        [[row.recency_days, row.orders, float(row.revenue)] for row in rows]
    )
    features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row.segment for row in rows])
    centroids = np.array([features[labels == segment].mean(0) for segment in range(5)])
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_labels == labels).mean() > 0.97
    assert ((features - centroids[labels]) ** 2).sum() < 0.4 * (features**2).sum()
    stored_centroids = [
        centroid
        for _, centroid in to_sorted_tuples(
            warehouse.read("models/segment_centres"), "segment", "centre"
        )
    ]
    assert np.allclose(stored_centroids, centroids)


@pytest.mark.parametrize(
    "revenues, distinct", [([], 0), ([5, 5, 5], 1), ([5, 5, 9], 2)]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, revenues, distinct
):
    lines = [
        make_history_line(customer_id=str(n), revenue=revenue)
        for n, revenue in enumerate(revenues)
    ]
    labels = to_sorted_tuples(
        segments.segment_customers(
            create_dataframe(spark, "hist_sales_raw", lines), AS_OF
        ),
        "segment",
    )
    assert (len(labels), len(set(labels))) == (len(revenues), distinct)


def test_repeat_purchase_auc_is_competitive_with_baselines_without_data_leakage(
    spark, warehouse, data
):
    rows = jobs.predict_repeat_purchase(
        spark, data.data_dir, warehouse.root.path
    ).collect()
    labels = [row.bought_again for row in rows]
    auc = area_under_roc([row.score for row in rows], labels)
    assert auc > area_under_roc([-row.recency_days for row in rows], labels) - 0.02
    assert auc > area_under_roc([row.orders for row in rows], labels) - 0.02
    assert warehouse.read(
        "models/repeat_purchase_test"
    ).first().area_under_roc == pytest.approx(auc)

    pre_cutoff_scores_df = repeat_purchase.score_customers(
        data.history.filter(data.history.order_date <= CUTOFF_DATE), CUTOFF_DATE, AS_OF
    )
    assert dict(
        to_sorted_tuples(pre_cutoff_scores_df, "customer_id", "score")
    ) == pytest.approx({row.customer_id: row.score for row in rows})


def test_repeat_purchase_handles_empty_training_period(spark):
    lines = [
        make_history_line(customer_id=customer_id, order_date=CUTOFF_DATE)
        for customer_id in ("7", "", None)
    ]
    (row,) = repeat_purchase.score_customers(
        create_dataframe(spark, "hist_sales_raw", lines), CUTOFF_DATE, AS_OF
    ).collect()
    assert row[:4] == ("7", 1, 0, False)
    assert 0 < row.score < 1


def test_recommends_top_scoring_unpurchased_products(spark):
    rng = random.Random(0)
    category_by_sku = {
        f"P{n:03}": rng.choice(["Home", "Toys", None]) for n in range(90)
    }
    purchased_skus = {
        str(n): set(rng.sample(sorted(category_by_sku), rng.randint(1, 12)))
        for n in range(30)
    }
    purchased_skus |= {
        f"wholesaler {size}": set(rng.sample(sorted(category_by_sku), size))
        for size in (84, 87, 90)
    }
    purchases = [
        (customer_id, sku)
        for customer_id, skus in purchased_skus.items()
        for sku in skus
    ]
    sku_counts = Counter(sku for _, sku in purchases)
    category_counts = Counter(category_by_sku[sku] for _, sku in purchases)

    def compute_score(customer_id, sku):
        category_purchases = sum(
            category_by_sku[other] == category_by_sku[sku]
            for other in purchased_skus[customer_id]
        )
        prior = (
            POPULARITY_WEIGHT * category_counts[category_by_sku[sku]] / len(purchases)
        )
        return (
            (category_purchases + prior)
            / (len(purchased_skus[customer_id]) + POPULARITY_WEIGHT)
            * sku_counts[sku]
            / category_counts[category_by_sku[sku]]
        )

    lines = [
        make_history_line(
            customer_id=customer_id, product_id=sku, category=category_by_sku[sku]
        )
        for customer_id, sku in purchases
    ]
    recommendations = to_sorted_tuples(
        Recommender(
            create_dataframe(spark, "hist_sales_raw", lines), CUTOFF_DATE
        ).picks()
    )
    for customer_id, skus in purchased_skus.items():
        top_scores = sorted(
            (compute_score(customer_id, sku) for sku in category_by_sku.keys() - skus),
            reverse=True,
        )[:5]
        customer_recs = [rec for rec in recommendations if rec[0] == customer_id]
        assert [score for *_, score in customer_recs] == pytest.approx(top_scores)
        assert [
            compute_score(customer_id, sku) for _, _, sku, _ in customer_recs
        ] == pytest.approx(top_scores)
        assert len({sku for _, _, sku, _ in customer_recs} - skus) == len(top_scores)


def test_ranking_parallelism_scales_with_candidate_count(monkeypatch, spark):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "tillhouse.models.recommendations.CANDIDATES_PER_TASK", 100, raising=False
    )
    lines = [
        make_history_line(customer_id=str(n), product_id=f"P{n % 10}")
        for n in range(20 * cores)
    ]
    recommendations_df = Recommender(
        create_dataframe(spark, "hist_sales_raw", lines), CUTOFF_DATE
    ).picks()
    assert len(recommendations_df.inputFiles()) > 2 * cores
    assert recommendations_df.count() == 5 * len(lines)


def test_recommendations_are_competitive_with_popularity_baseline(
    spark, warehouse, data
):
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for line in data.history.filter(
        "customer_id <> '' AND product_id IS NOT NULL"
    ).collect():
        (train_skus if line.order_date <= CUTOFF_DATE else holdout_skus)[
            line.customer_id
        ].add(line.product_id)
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    ranked_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline_recs = {
        customer_id: [sku for sku in ranked_skus if sku not in purchased][:5]
        for customer_id, purchased in train_skus.items()
    }
    baseline_hits = sum(
        not holdout_skus[customer_id].isdisjoint(skus)
        for customer_id, skus in baseline_recs.items()
    )

    recommendations = jobs.recommend_products(
        spark, data.data_dir, warehouse.root.path
    ).collect()
    hits = len(
        {
            rec.customer_id
            for rec in recommendations
            if rec.product_id in holdout_skus[rec.customer_id]
        }
    )
    assert len(recommendations) == 5 * len(train_skus)
    assert hits > 0.8 * baseline_hits
    assert to_sorted_tuples(warehouse.read("models/recommendation_test")) == [
        (hits, baseline_hits)
    ]
