"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from shopmart.incremental import jobs as incremental
from shopmart.models import jobs as models
from shopmart.models.star import MARTS, Star
from shopmart.plans.dashboards import DASHBOARDS
from shopmart.predictions import jobs as predictions
from shopmart.predictions import recommendations
from shopmart.reports import jobs as reports
from shopmart.reports import sales
from shopmart.session import setting
from tests.support import get_query_plan

KPIS = [
    report for dashboard_reports in DASHBOARDS.values() for report in dashboard_reports
]


@pytest.fixture
def star(spark, messy):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield Star.from_raw(spark, messy)


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def assert_scalable(df):
    assert not [
        name
        for name in get_plan_operators(df)
        if re.search("Cartesian|Loop|Python", name)
    ]


@pytest.mark.parametrize("model", MARTS)
def test_marts_have_no_cross_joins_or_python_udfs(star, as_if_large, model):
    assert_scalable(star[model])


@pytest.mark.parametrize("report", KPIS)
def test_reports_have_no_cross_joins_or_forced_broadcasts(spark, messy, star, report):
    df = report(spark, messy)
    assert_scalable(df)
    assert "BroadcastExchange" not in get_plan_operators(df)


@pytest.mark.parametrize(
    ("model", "shuffles"),
    [
        ("int_events_uri_parsed", 0),
        ("fct_pageviews", 1),
        ("fct_sessions", 1),
        ("fct_purchase_funnels", 2),
        ("fct_orders", 4),
        ("fct_order_items", 4),
    ],
)
def test_shuffle_count_is_minimal_without_skew(star, model, shuffles):
    assert get_plan_operators(star[model]).count("Exchange") == shuffles


def test_email_deduplication_applies_group_limit_before_shuffle(star):
    operators = get_plan_operators(star.stg_users)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_hot_session_is_excluded_from_window(star, as_if_large):
    assert "Not(EqualTo(session_id,session-1))" in get_query_plan(star.fct_pageviews)


def test_sales_cube_salts_hot_product_key(star, as_if_large):
    lines = star.sold_lines(by_user=True, with_units=True)
    plan = get_query_plan(
        sales.sales_cube(lines, star.user_attributes, star.dim_products)
    )
    assert re.search(r"hashpartitioning\(product_id#\w+, _salt", plan)


def test_recommendations_salt_join_on_top_ranked_positions(spark, messy, as_if_large):
    plan = get_query_plan(predictions.product_recommendations(spark, messy, count=2))
    assert re.search(r"hashpartitioning\(shelf#\w+, place#\w+, _salt", plan)


def test_candidates_are_not_broadcast_and_are_ranked_in_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 40)
    purchases = spark.range(100).selectExpr("id as user_id", "id % 10 as product_id")
    products = spark.range(10).selectExpr("id as product_id", "'Hats' as category")
    recommended = recommendations.recommend(purchases, products, count=2)
    assert "BroadcastExchange" not in get_plan_operators(recommended)
    # Each user gets two candidates from each of two ranked product lists (`shelf`).
    assert re.search(
        r"hashpartitioning\(user_id#\w+, 10\)", get_query_plan(recommended)
    )
    assert recommended.count() == 200


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy):
    funnel_plan = get_query_plan(reports.kpi_funnel_dropoff(spark, messy))
    assert "PushedFilters: [In(event_type" in funnel_plan
    assert "ReadSchema: struct<session_id:string,event_type:string>" in funnel_plan
    assert "LessThan(created_at" in get_query_plan(models.inventory_as_of(spark, messy))


def test_reports_do_not_scan_unused_tables(spark, messy):
    assert "inventory_items" not in get_query_plan(
        reports.kpi_gmv_by_month(spark, messy)
    )
    assert "order_items" not in get_query_plan(
        reports.kpi_cancel_return_rate(spark, messy)
    )


def test_late_row_audit_avoids_sort_merge_join(spark, messy, star):
    assert "SortMergeJoin" not in get_plan_operators(
        incremental.late_row_audit(spark, messy)
    )
