"""Test predictions for holdout accuracy, data leakage and handling of sparse training data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from shopmart.predictions import jobs
from shopmart.sql_definitions import compile_definition
from tests import shop
from tests.shop import timestamp_at
from tests.support import assert_rows_equal, read_raw_rows, rows, sql

SOLD_LINES_SQL = compile_definition("sold_lines")


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def copy_with_filter(source_dir: str, target_dir, table: str, predicate: str) -> str:
    """Copy the raw tables, keeping only the rows of `table` that match `predicate`."""
    names = ("products", "orders", "order_items", "events")
    tables = {
        name: read_raw_rows(source_dir, name, predicate if name == table else "true")
        for name in names
    }
    return shop.write(target_dir, **tables)


def split_purchases_at_cutoff(raw_dir: str) -> tuple[dict, dict]:
    """Split each user's products into training and holdout sets by first purchase date."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    first_purchase_sql = f"select user_id, product_id, min(created_at) < '2024-07-01' from ({SOLD_LINES_SQL}) group by all"
    for user, product, is_before_cutoff in sql(raw_dir, first_purchase_sql).fetchall():
        (train if is_before_cutoff else holdout)[user].add(product)
    return train, holdout


def get_validated_recommendations(spark, raw_dir: str) -> dict[int, set]:
    train, _ = split_purchases_at_cutoff(raw_dir)
    catalogue = {product["id"] for product in read_raw_rows(raw_dir, "products")}
    recs_by_user = defaultdict(list)
    for user, *rec in sorted(jobs.product_recommendations(spark, raw_dir).collect()):
        recs_by_user[user].append(rec)
    assert set(recs_by_user) == {
        user for user, purchased in train.items() if catalogue - purchased
    }
    for user, recs in recs_by_user.items():
        ranks, products, scores = map(list, zip(*recs, strict=True))
        assert ranks == list(range(1, min(10, len(catalogue - train[user])) + 1))
        assert len(set(products) & catalogue - train[user]) == len(ranks)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return {
        user: {product for _, product, _ in recs} for user, recs in recs_by_user.items()
    }


def test_forecast_outperforms_recent_mean_baseline(spark, large):
    weekly_sql = f"""
        select category, date_trunc('week', created_at)::date as week, count(*) as units
        from ({SOLD_LINES_SQL}) join raw_products on id = product_id where category is not null group by all
    """
    units = {
        (category, week): n for category, week, n in sql(large, weekly_sql).fetchall()
    }
    recent_mean_sql = f"""
        select category, sum(units) / 12 from ({weekly_sql})
        where week between '2024-08-05' and '2024-10-21' group by all
    """
    recent_mean = dict(sql(large, recent_mean_sql).fetchall())
    forecast = jobs.demand_forecast(spark, large).collect()
    assert len(forecast) == 12 * len(recent_mean)
    assert all(
        row.actual_units == units.get((row.category, row.week_start), 0)
        for row in forecast
    )
    error = sum(abs(row.forecast_units - row.actual_units) for row in forecast)
    assert error < 0.75 * sum(
        abs(recent_mean[row.category] - row.actual_units) for row in forecast
    )


def test_forecast_equals_mean_demand_for_short_history(spark, tmp_path):
    lines = [{"created_at": timestamp_at(days=day)} for day in (288, 290, 300, 301)]
    products = [{"category": "Hats"}, {"category": "Unsold"}]
    raw_dir = shop.write(
        tmp_path, orders=[{"order_id": 1}], order_items=lines, products=products
    )
    forecast = rows(
        jobs.demand_forecast(spark, raw_dir),
        "category",
        "actual_units",
        "forecast_units",
    )
    assert forecast == [("Hats", 0, 1.5)] * 11 + [("Hats", 1, 1.5)]


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, large):
    result = jobs.customer_segments(spark, large).toPandas()
    expected_sql = f"select user_id, recency_days, frequency from ({compile_definition('kpi_rfm')})"
    assert_rows_equal(
        result.iloc[:, :3].values.tolist(), sql(large, expected_sql).fetchall()
    )
    features = np.c_[
        result.recency_days, np.log1p(result.frequency), np.log1p(result.monetary)
    ]
    features = (features - features.mean(0)) / features.std(0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == result.segment).mean() >= 0.97
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


def test_segments_remain_compact_with_an_outlier(spark, tmp_path):
    buyers = [*range(3000), *[0] * 29]
    orders = [
        {"order_id": n, "user_id": user, "created_at": timestamp_at(days=user % 365)}
        for n, user in enumerate(buyers)
    ]
    lines = [
        {"order_id": n, "sale_price": 20.0 + n * 7 % 61} for n in range(len(buyers))
    ]
    raw_dir = shop.write(tmp_path, orders=orders, order_items=lines)
    result = jobs.customer_segments(spark, raw_dir).toPandas()
    features = np.c_[
        result.recency_days, np.log1p(result.frequency), np.log1p(result.monetary)
    ]
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[result.segment == segment].mean(0) for segment in range(5)]
    )
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


def test_session_model_learns_conversion_rate_of_rare_browser(spark, tmp_path):
    visits = [
        (f"browser {n}", visit % 10 == 0) for n in range(24) for visit in range(100)
    ]
    visits += [("rare", visit % 10 != 0) for visit in range(60)]
    events = [
        {
            "session_id": str(n),
            "browser": browser,
            "event_type": event_type,
            "created_at": timestamp_at(hours=hour),
        }
        for n, (browser, purchased) in enumerate(visits)
        for hour, event_type in enumerate(["home", "purchase"][: 1 + purchased])
    ]
    events += [
        {
            "session_id": name,
            "browser": name,
            "event_type": "home",
            "created_at": timestamp_at(days=300),
        }
        for name in ("browser 0", "rare")
    ]
    scored = jobs.session_purchase_model(spark, shop.write(tmp_path, events=events))
    probabilities = dict(rows(scored, "session_id", "purchase_probability"))
    assert probabilities == pytest.approx({"browser 0": 0.1, "rare": 0.9}, abs=0.1)


def test_identical_customers_share_a_segment(spark, tmp_path):
    raw_dir = shop.write(
        tmp_path, orders=[{"order_id": n, "user_id": n} for n in (1, 2, 3)]
    )
    assert rows(jobs.customer_segments(spark, raw_dir)) == [
        (n, 0, 1, 0.0, 0) for n in (1, 2, 3)
    ]


def test_session_model_meets_auc_threshold_and_is_calibrated(spark, large):
    scored = jobs.session_purchase_model(spark, large).toPandas()
    expected_sql = """
        select session_id, bool_or(event_type is not distinct from 'purchase') from raw_events
        group by all having min(created_at) >= '2024-07-01'
    """
    assert_rows_equal(
        scored.iloc[:, :2].values.tolist(), sql(large, expected_sql).fetchall()
    )
    assert roc_auc(scored.purchased, scored.purchase_probability) >= 0.72
    assert scored.purchase_probability.mean() == pytest.approx(
        scored.purchased.mean(), rel=0.1
    )


def test_repeat_model_meets_auc_threshold_and_is_calibrated(spark, large):
    scored = jobs.repeat_purchase_model(spark, large).toPandas()
    expected_sql = """
        select user_id, bool_or(created_at >= '2024-07-01' and created_at < '2024-12-28')
        from raw_orders where order_id is not null group by all
        having min(created_at) < '2024-07-01'
    """
    assert_rows_equal(
        scored.iloc[:, :2].values.tolist(), sql(large, expected_sql).fetchall()
    )
    assert roc_auc(scored.ordered_again, scored.repeat_probability) >= 0.8
    assert scored.repeat_probability.mean() == pytest.approx(
        scored.ordered_again.mean(), rel=0.15
    )


def test_models_predict_50_percent_without_training_data(spark, tmp_path):
    orders = [{"order_id": 1, "created_at": timestamp_at(days=181)}]
    raw_dir = shop.write(
        tmp_path, events=[{"created_at": timestamp_at(days=182)}], orders=orders
    )
    assert rows(jobs.session_purchase_model(spark, raw_dir)) == [("s", False, 0.5)]
    assert rows(jobs.repeat_purchase_model(spark, raw_dir)) == [(1, False, 0.5)]


def test_recommendations_outperform_popularity_baseline(spark, large):
    train, holdout = split_purchases_at_cutoff(large)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for user, recommended in get_validated_recommendations(spark, large).items():
        unseen = [
            p for p in best_sellers[: 10 + len(train[user])] if p not in train[user]
        ]
        hits += len(recommended & holdout[user])
        baseline_hits += len(set(unseen[:10]) & holdout[user])
    assert hits >= 1.5 * baseline_hits > 0


def test_returns_fewer_recommendations_only_when_catalogue_is_exhausted(
    spark, tmp_path, as_if_large
):
    purchases = {1: range(1, 198), 2: range(1, 201), 3: [404], 4: [1, 2]}
    raw_dir = shop.write(
        tmp_path,
        products=[{"category": ["Hats", "Coats", None][i % 3]} for i in range(200)],
        orders=[{"order_id": user, "user_id": user} for user in purchases],
        order_items=[
            {"order_id": user, "product_id": p}
            for user in purchases
            for p in purchases[user]
        ],
    )
    assert get_validated_recommendations(spark, raw_dir)[1] == {198, 199, 200}


@pytest.mark.parametrize(
    ("job", "outcome", "table", "kept"),
    [
        (
            jobs.demand_forecast,
            "actual_units",
            "order_items",
            "created_at < '2024-10-28'",
        ),
        (jobs.product_recommendations, "", "order_items", "created_at < '2024-07-01'"),
        (
            jobs.repeat_purchase_model,
            "ordered_again",
            "orders",
            "created_at < '2024-07-01'",
        ),
        (
            jobs.session_purchase_model,
            "purchased",
            "events",
            """created_at < '2024-07-01' or (session_id, created_at) in (
                select (session_id, min(created_at)) from raw_events group by session_id)""",
        ),
    ],
    ids=["forecast", "recommendations", "repeat", "session"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, data_dir, tmp_path, job, outcome, table, kept
):
    raw_dir = str(data_dir / "sf0.01")
    with_future = job(spark, raw_dir).drop(outcome).collect()
    without_future = (
        job(spark, copy_with_filter(raw_dir, tmp_path, table, kept))
        .drop(outcome)
        .collect()
    )
    assert with_future
    assert_rows_equal(without_future, with_future)
