"""Compare sampling, sketch-based and iterative estimates with exact results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopmart.models import jobs as models
from shopmart.reports import jobs as reports
from shopmart.sql_definitions import compile_definition
from shopmart.streaming import jobs as streaming
from tests import shop
from tests.support import read_raw_rows, sql


@pytest.fixture(scope="module")
def crowd(tmp_path_factory) -> str:
    """Write a dataset with more distinct users and pages than the sketches can count exactly."""
    rng = random.Random(2)
    events = [
        {
            "user_id": rng.randrange(1, 80_000),
            "created_at": shop.timestamp_at(days=rng.choice([-1, 0, 1])),
            "event_type": "product",
            "uri": f"/product/{rng.choice([i, int(rng.paretovariate(0.7))])}",
        }
        for i in range(120_000)
    ]
    raw_dir = tmp_path_factory.mktemp("crowd")
    shop.write(raw_dir, events=events[::2])
    return shop.write_raw_tables(raw_dir, events=events[1::2])


@pytest.fixture(params=["shop", "messy"])
def folder(request, data_dir, messy) -> str:
    return messy if request.param == "messy" else str(data_dir / "sf0.01")


def assert_counts_close(estimated, exact):
    estimated, exact = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketches_approximate_active_users_per_period(spark, crowd, messy):
    exact_sql = """
        select
            grain,
            if(grain = 'week', strftime(created_at, '%G-W%V'), strftime(created_at, '%Y-%m')),
            traffic_source,
            count(distinct user_id)
        from (select *, unnest(['week', 'month']) as grain from raw_events)
        where user_id is not null
        group by all
    """
    for raw_dir in (crowd, messy):
        estimated = reports.approx_active_users(spark, raw_dir).collect()
        assert_counts_close(estimated, sql(raw_dir, exact_sql).fetchall())


def test_streaming_dau_approximates_exact_counts(spark, crowd):
    estimated = (
        streaming.stream_dau(spark, crowd).select("date", "active_users").collect()
    )
    exact_sql = (
        "select created_at::date, count(distinct user_id) from raw_events group by all"
    )
    assert_counts_close(estimated, sql(crowd, exact_sql).fetchall())


def test_frequent_page_counts_are_within_error_bound(spark, crowd, messy, tmp_path):
    pageview_filter = (
        "uri is not null and event_type in ('home', 'department', 'product')"
    )
    for raw_dir in (crowd, messy, shop.write(tmp_path)):
        views = Counter(
            event["uri"] for event in read_raw_rows(raw_dir, "events", pageview_filter)
        )
        estimated = dict(reports.approx_frequent_pages(spark, raw_dir).collect())
        max_error = views.total() / 1000
        assert {uri for uri, n in views.items() if n >= 2 * max_error} <= set(estimated)
        assert all(
            views[uri] >= max_error >= abs(views[uri] - n)
            for uri, n in estimated.items()
        )


def test_lead_time_quantiles_are_within_rank_error(spark, folder):
    hours = defaultdict(list)
    lead_time_sql = f"""
        select product_distribution_center_id, epoch(delivered_at - created_at) / 3600
        from ({compile_definition("sold_lines")}) where delivered_at is not null
    """
    for center, value in sql(folder, lead_time_sql).fetchall():
        hours[center].append(round(value, 9))
    actual = reports.approx_lead_time_quantiles(spark, folder).collect()
    assert {row[0]: row.line_count for row in actual} == {
        c: len(v) for c, v in hours.items()
    }
    for center, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            estimate = round(estimate, 9)
            assert estimate in hours[center]
            assert (
                sum(value <= estimate for value in hours[center])
                >= (quantile - 0.001) * n - 1
            )
            assert (
                sum(value < estimate for value in hours[center])
                <= (quantile + 0.001) * n + 1
            )


def test_landing_sample_is_representative_of_population(spark, data_dir, messy):
    landings_sql = """
        select id, user_id, session_id, created_at, traffic_source, uri, event_type
        from raw_events where user_id is not null and sequence_number = 1
    """
    for raw_dir in (str(data_dir / "sf0.1"), messy):
        population = sql(raw_dir, landings_sql).fetchall()
        sample = [
            tuple(row) for row in models.sample_landing_events(spark, raw_dir).collect()
        ]
        assert len(sample) == min(1000, len(population))
        assert Counter(sample) <= Counter(population)
        for key_fn in (lambda row: row[3].year, lambda row: row[4]):
            sample_counts = Counter(map(key_fn, sample))
            for value, n in Counter(map(key_fn, population)).items():
                assert sample_counts[value] / len(sample) == pytest.approx(
                    n / len(population), abs=0.05
                )


def test_page_purchase_probabilities_match_exact_solution(spark, folder):
    transitions = sql(
        folder,
        """
        select uri, lead(uri) over walk, lead(buys) over walk
        from (select *, event_type is not distinct from 'purchase' as buys from raw_events)
        where uri is not null or buys
        window walk as (partition by session_id order by sequence_number, created_at, id, buys, uri)
        qualify not buys
        """,
    ).fetchall()
    counts = Counter(uri for uri, _, _ in transitions)
    uri_index = {uri: i for i, uri in enumerate(counts)}
    coefficients = np.diag(np.array(list(counts.values()), float))
    rhs = np.zeros(len(counts))
    for uri, next_uri, next_is_purchase in transitions:
        if next_is_purchase:
            rhs[uri_index[uri]] += 1
        elif next_uri is not None:
            coefficients[uri_index[uri], uri_index[next_uri]] -= 1
    exact = dict(zip(counts, np.linalg.solve(coefficients, rhs), strict=True))

    actual = reports.page_purchase_chance(spark, folder).collect()
    assert {row.uri: row.visits for row in actual} == counts
    assert {row.uri: row.purchase_chance for row in actual} == pytest.approx(
        exact, abs=1e-4
    )
