"""Test the models' business rules on small datasets."""

from datetime import date

import pytest

from shopmart.models import dimensions, inventory, web
from shopmart.models.star import Star
from tests import shop
from tests.shop import timestamp_at
from tests.support import assert_matches_sql_definition, rows


@pytest.fixture
def star(spark, tmp_path):
    return lambda **tables: Star.from_raw(spark, shop.write(tmp_path, **tables))


def test_date_dim_extends_two_years_past_today(spark, messy):
    assert_matches_sql_definition(
        dimensions.build_date_dim(spark, date(2026, 12, 4)), messy, "dim_date"
    )
    assert rows(dimensions.build_date_dim(spark, date(2022, 1, 1)))[-2] == (
        *(20241230, date(2024, 12, 30), 2024, 12, 30),
        *("2025-W01", "2024-12", "Monday", "月", False),
    )


def test_user_dim_keeps_latest_account_per_email_and_infers_referenced_users(star):
    # Synthetic accounts.
    users = [
        {"id": 1, "email": "a@x.example", "created_at": timestamp_at(days=2)},
        {"id": 2, "email": "a@x.example", "created_at": timestamp_at(days=2)},
        {"id": 3, "email": "a@x.example", "created_at": None},
        {"id": 4, "email": None},
        {"id": 5, "email": None},
    ]
    orders = [{"order_id": 1, "user_id": 8}, {"order_id": None, "user_id": 9}]
    dim_users = star(users=users, orders=orders, events=[{"user_id": 1}, {}]).dim_users
    assert sorted(rows(dim_users, "user_id", "user_type", "email_domain")) == [
        (-1, "unknown", None),
        (1, "inferred", None),
        (2, "registered", "x.example"),
        (5, "registered", None),
        (8, "inferred", None),
    ]


def test_order_without_lines_has_zero_totals_and_one_empty_line(star):
    models = star(
        orders=[{"order_id": 1}], order_items=[{"order_id": 2, "sale_price": 5.0}]
    )
    assert rows(models.fct_orders, "order_total_sale", "order_gross_profit") == [
        (0.0, 0.0)
    ]
    assert rows(models.fct_order_items) == [(None, 1, 1, *[None] * 11)]


def test_missing_inventory_item_nulls_line_profit_but_not_order_profit(star):
    models = star(
        orders=[{"order_id": 1}],
        order_items=[
            {"inventory_item_id": item_id, "sale_price": 10.0} for item_id in (1, 404)
        ],
        inventory_items=[{"id": 1, "cost": 4.0}],
        products=[{"id": 1, "cost": 9.0}],
    )
    profits = rows(models.fct_order_items, "inventory_item_id", "gross_profit")
    assert profits == [(None, None), (1, 6.0)]
    assert rows(models.fct_orders, "order_gross_profit") == [(16.0,)]


def test_status_flags_are_case_sensitive_and_propagate_nulls(star):
    orders = [
        {"order_id": 1, "status": status} for status in (None, "Cancelled", "cancelled")
    ]
    flags = rows(star(orders=orders).fct_orders, "status", "is_cancelled")
    assert flags == [(None, None), ("Cancelled", True), ("cancelled", False)]


def test_days_in_stock_uses_latest_activity_or_as_of_date(star):
    items = [
        {},
        {"sold_at": timestamp_at(days=10)},
        {"created_at": timestamp_at(days=6), "sold_at": timestamp_at(days=5)},
    ]
    models = star(inventory_items=items)
    columns = ("inventory_item_id", "days_in_stock", "is_sold")
    assert rows(models.fct_inventory_items, *columns) == [
        (1, 10, False),
        (2, 10, True),
        (3, -1, True),
    ]
    snapshot = inventory.build_inventory_fact(
        models.stg_inventory_items, date(2024, 1, 4)
    )
    assert rows(snapshot, *columns) == [(1, 3, False), (2, 3, False)]


def test_last_pageview_is_flagged_as_exit_including_ties(star, either_size):
    steps = [(1, "product"), (2, "product"), (2, "home"), (3, "cart")]
    models = star(
        events=[
            {"sequence_number": n, "event_type": event_type} for n, event_type in steps
        ]
    )
    flags = rows(models.fct_pageviews, "event_id", "is_landing", "is_exit")
    assert flags == [(1, True, False), (2, False, True), (3, False, True)]


def test_session_uses_first_non_null_values_and_cancel_overrides_purchase(star):
    events = [
        {"created_at": timestamp_at(seconds=0.9), "event_type": "purchase"},
        {"created_at": timestamp_at(seconds=1), "uri": "/b", "traffic_source": "Email"},
        {"created_at": timestamp_at(seconds=1), "uri": "/a", "traffic_source": "Ads"},
        {"created_at": timestamp_at(seconds=1.1), "event_type": "cancel"},
    ]
    columns = ("landed_uri", "exited_uri", "traffic_source", "session_duration_sec")
    sessions = rows(star(events=events).fct_sessions, *columns, "session_outcome")
    assert sessions == [("/b", "/a", "Email", 1, "cancelled")]


def test_funnel_dropoff_is_evaluated_over_entire_session(star, either_size):
    events = [
        {"event_type": "cancel", "created_at": timestamp_at(seconds=0)},
        {"event_type": "home", "created_at": timestamp_at(seconds=10)},
        {"event_type": "product", "created_at": timestamp_at(seconds=40)},
        {"event_type": "cart", "created_at": timestamp_at(seconds=20), "user_id": 5},
    ]
    columns = ("step_no", "user_id", "time_from_session_start_sec", "dropped_here")
    steps = rows(star(events=events).fct_purchase_funnels, *columns)
    assert steps == [(1, -1, 0, True), (3, -1, 30, False), (4, 5, 10, True)]


def test_gap_equal_to_timeout_continues_session(star):
    timestamps = [
        timestamp_at(),
        timestamp_at(minutes=30),
        timestamp_at(minutes=60, microseconds=1),
    ]
    events = star(
        events=[{"user_id": 1, "created_at": ts} for ts in timestamps]
    ).stg_events
    sessions = rows(web.sessionize_events(events), "session_no", "session_started_at")
    assert sessions == [(1, timestamps[0]), (1, timestamps[0]), (2, timestamps[2])]
