"""Check job outputs against hand-calculated results for a small synthetic dataset.

The data includes a duplicate order, an order without line items, an orphaned line item,
missing inventory items, null grouping keys, ties and a mid-session login.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopmart.cli import get_all_jobs
from tests import shop
from tests.shop import timestamp_at
from tests.support import assert_rows_equal

CENTER_KEY = "product_distribution_center_id"
HATS_URI = "/department/men/category/hats/brand/a"


def table(columns, *records):
    """Convert tuples to row dicts, treating integers in `*_at` columns as days from the base time."""

    def convert_value(column, value):
        return (
            timestamp_at(days=value)
            if column.endswith("_at") and isinstance(value, int)
            else value
        )

    return [
        {col: convert_value(col, v) for col, v in zip(columns.split(), record)}
        for record in records
    ]


def day(offset):
    return timestamp_at(days=offset).date()


TABLES = {
    "users": table(
        "id email country traffic_source created_at",
        (1, "a@x", "JP", "Ads", -10),
        (2, "a@x", "US", "Mail", -20),
        (3, None, "FR", None, -30),
    ),
    "user_updates": table(
        "id email country traffic_source created_at batch_no",
        (1, "a@x", "DE", "Ads", -10, 2),
    ),
    "products": table(
        "id department category brand retail_price cost sku distribution_center_id",
        (1, "Men", "Hats", "A", 20, 4, "h", 1),
        (2, "Men", None, "B", 0, 1, "s", 1),
    ),
    "distribution_centers": table("id name", (1, "North"), (2, None)),
    "inventory_items": table(
        f"id product_id created_at sold_at cost {CENTER_KEY}",
        (1, 1, 0, 2, 4, 1),
        (2, 1, 0, None, 6, 1),
        (3, 2, 5, 3, None, 7),
        (4, 2, 10, 40, 2, 1),
        (5, 9, 30, None, 3, None),
    ),
    "orders": table(
        "order_id user_id created_at status num_of_item shipped_at delivered_at batch_no",
        (10, 1, 0, "Complete", 2, 1, 4, 1),
        *[(20, 2, 0, "Cancelled", 1, None, None, 1)] * 2,
        (30, 1, 31, "lost", 0, 33, None, 2),
        (40, 4, 0, None, None, None, None, 2),
        (None, 3, 0, "Complete", 1, None, None, 1),
    ),
    "order_items": table(
        "id order_id product_id inventory_item_id sale_price created_at shipped_at batch_no",
        (1, 10, 1, 1, 10, 0, 1, 1),
        (2, 10, 2, 3, 5, 0, None, 1),
        (3, 20, 1, 2, 16, 0, None, 1),
        (4, 30, 1, None, None, 31, None, 2),
        (5, 30, 2, 8, 7, 31, None, 2),
        (6, 99, 1, 1, 100, 0, None, 1),
    ),
    "events": table(
        "id session_id user_id sequence_number created_at event_type uri traffic_source",
        (1, "a", None, 1, timestamp_at(), "home", "/", "Ads"),
        (2, "a", 1, 1, timestamp_at(minutes=1), "home", "/", "Mail"),
        (3, "a", 1, 3, timestamp_at(minutes=31), "product", "/product/1", "Mail"),
        (4, "b", 1, 1, timestamp_at(days=1), "department", HATS_URI, "Search"),
        *[
            (
                5,
                "b",
                1,
                2,
                timestamp_at(days=1, seconds=10),
                "purchase",
                "/purchase",
                "Search",
            )
        ]
        * 2,
        (6, "c", None, 1, timestamp_at(days=2), "product", "/product/01", None),
        (
            7,
            "c",
            None,
            2,
            timestamp_at(days=2, seconds=5),
            "purchase",
            "/purchase",
            None,
        ),
    ),
}

# Maps each job to its expected rows, or to a (query over `result`, expected rows) pair.
EXPECTED_RESULTS = {
    "stg_products": ("select product_id, product_cost from {result}", [(1, 4), (2, 1)]),
    "stg_orders": (
        "select order_id from {result}",
        [(10,), (20,), (20,), (30,), (40,)],
    ),
    "stg_order_items": (
        "select order_item_id, order_id from {result}",
        [(1, 10), (2, 10), (3, 20), (4, 30), (5, 30), (6, 99)],
    ),
    "int_orders_aggregated": [(10, 15, 4), (20, 16, 6), (30, 7, 0), (99, 100, 4)],
    "int_users_inferred_in_orders": [
        (1, timestamp_at(), timestamp_at(days=31)),
        (2, timestamp_at(), timestamp_at()),
    ],
    "dim_distribution_centers": [(1, "North"), (2, None)],
    "dim_users_history": (
        "select user_id, version_no, country, valid_from_batch, valid_to_batch from {result}",
        [
            (-1, 1, None, 1, None),
            (1, 1, "JP", 1, 2),
            (1, 2, "DE", 2, None),
            (2, 1, None, 1, None),
            (3, 1, "FR", 1, None),
            (4, 1, None, 2, None),
        ],
    ),
    "order_country_snapshot": [
        *[(order_item_id, 10, 1, "JP", "DE") for order_item_id in (1, 2)],
        *[(3, 20, 2, "US", "US")] * 2,
        *[(order_item_id, 30, 1, "DE", "DE") for order_item_id in (4, 5)],
    ],
    "merge_fct_orders": (
        "select order_id, order_total_sale, order_gross_profit from {result}",
        [(10, 15, 11), (20, 16, 10), (30, 7, 7), (40, 0, 0)],
    ),
    "stream_daily_sales": [
        (day(0), 1, 3, 42, 26),
        (day(0), 7, 1, 5, 0),
        (day(31), None, 2, 7, 0),
    ],
    "session_first_actions": [
        ("a", -1, timestamp_at(), None, None, None),
        ("a", 1, timestamp_at(minutes=1), None, None, None),
        ("b", 1, timestamp_at(days=1), None, timestamp_at(days=1, seconds=10), None),
        ("c", -1, timestamp_at(days=2), None, timestamp_at(days=2, seconds=5), None),
    ],
    "sessionize": (
        "select event_id, session_no from {result}",
        [(2, 1), (3, 1), (4, 2), (5, 2), (5, 2)],
    ),
    "check_unique": [
        ("stg_orders", "order_id", "20", 2),
        ("fct_orders", "order_id", "20", 2),
        ("fct_order_items", "order_item_id", "3", 2),
        ("stg_events", "event_id", "5", 2),
        ("int_events_uri_parsed", "event_id", "5", 2),
        ("fct_sessions", "session_id", "a", 2),
    ],
    "check_unique_combination": [
        ("fct_purchase_funnels", "session_id,step_no", "a", 1, 2)
    ],
    "check_not_null_staging": (
        "select model, sum(failures) from {result} where failures > 0 group by model",
        [
            ("stg_users", 1),
            ("stg_orders", 2),
            ("stg_distribution_centers", 1),
            ("stg_order_items", 2),
            ("stg_inventory_items", 22),
        ],
    ),
    "check_not_null_marts": (
        "select model, sum(failures) from {result} where failures > 0 group by model",
        [
            ("dim_distribution_centers", 1),
            ("fct_orders", 4),
            ("fct_order_items", 19),
            ("fct_inventory_items", 2),
        ],
    ),
    "check_accepted_values": [("fct_orders", "status", "lost", 1)],
    "check_relationships": [
        ("fct_inventory_items", "product_id", 9, 1),
        ("fct_inventory_items", CENTER_KEY, 7, 1),
        ("fct_order_items", CENTER_KEY, 7, 1),
    ],
    "check_expression": (
        "select rule, failures from {result} where failures > 0",
        [("has_items", 1), ("stock_age", 1)],
    ),
    "check_order_item_count": [(20, 1, 4), (30, 0, 2)],
    "quality_report": (
        "select kind, failures from {result} where model = 'stg_orders' and failures > 0",
        [("unique", 1), ("not_null", 1), ("not_null", 1)],
    ),
    "tracking_audit": (
        "select assumption, checked, violations from {result} where violations > 0",
        [
            ("session_views_a_product", 3, 1),
            # Sequence 1, 1, 3 has a gap and 1, 2, 2 does not. Both contain a duplicate.
            ("session_skips_no_number", 3, 1),
            ("session_repeats_no_number", 3, 2),
        ],
    ),
    "stock_sales_reconciliation": [
        (None, "missing_unit", 1, 0, 0, 0),
        (8, "missing_unit", 1, 0, 0, 0),
        (2, "repeated_order", 2, 12, 0, 12),
        (4, "sold_without_line", 0, 0, 2, -2),
    ],
    "kpi_gmv_by_month": (
        "select year_month, gmv from {result}",
        [("2024-01", 47), ("2024-02", 7)],
    ),
    "kpi_aov_by_month": [("2024-01", 4, 47, 11.75), ("2024-02", 1, 7, 7)],
    "kpi_profit_by_hierarchy": [
        (0, None, None, None, 6, 54, 26),
        (1, "Men", None, None, 6, 54, 26),
        (2, "Men", "Hats", None, 4, 42, 26),
        (2, "Men", None, None, 2, 12, 0),
        (3, "Men", "Hats", "A", 4, 42, 26),
        (3, "Men", None, "B", 2, 12, 0),
    ],
    "kpi_discount_rate": [("Hats", 3, 42, 60, 0.3), (None, 2, 12, 0, None)],
    "kpi_sales_by_center": [
        (1, "North", 3, 42, 26),
        (7, None, 1, 5, 0),
        (None, None, 2, 7, 0),
    ],
    "kpi_top_products": [(1, 1, "Hats", "A", 4, 42), (2, 2, None, "B", 2, 12)],
    "kpi_purchase_vs_orders": [
        (day(0), 0, 4, -4),
        (day(1), 2, 0, 2),
        (day(2), 1, 0, 1),
        (day(31), 0, 1, -1),
    ],
    "sales_calendar": (
        "select date_key, line_count, gmv from {result} where line_count > 0",
        [(20240101, 4, 47), (20240201, 2, 7)],
    ),
    "sales_cube": (
        "select line_count, buyers, gmv, gross_profit from {result} where rolled_up = 15",
        [(6, 2, 54, 26)],
    ),
    "products_bought_together": [(1, 2, 2, 3, 2, 1)],
    "kpi_new_vs_repeat": [("2024-01", 3, 0, 0), ("2024-02", 0, 1, 1)],
    "kpi_cohort_retention": [("2024-01", 0, 3, 3, 1), ("2024-01", 1, 1, 3, 1 / 3)],
    "kpi_purchase_by_channel": [("Ads", 2, 1, 22), ("(unknown)", 2, 2, 32)],
    "kpi_user_type_mix": [
        ("fct_orders", "registered", 2, 0.4),
        ("fct_orders", "inferred", 3, 0.6),
        ("fct_order_items", "registered", 4, 4 / 7),
        ("fct_order_items", "inferred", 3, 3 / 7),
        ("fct_pageviews", "registered", 3, 0.6),
        ("fct_pageviews", "unknown", 2, 0.4),
        ("fct_sessions", "registered", 2, 0.5),
        ("fct_sessions", "unknown", 2, 0.5),
    ],
    "user_month_summary": [
        (1, "2024-01", 1, 15, 4, 11, 15),
        (1, "2024-02", 1, 7, 0, 7, 22),
        (2, "2024-01", 2, 32, 12, 20, 32),
        (4, "2024-01", 1, 0, 0, 0, 0),
    ],
    "linked_accounts": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "kpi_dead_stock": [(1, 9, 0, 1, 3), (2, 1, 4, 1, 6)],
    "kpi_stock_age": [
        ("Hats", True, 1, 2, 2),
        ("Hats", False, 1, 40, 40),
        (None, True, 2, 14, 30),
        (None, False, 1, 10, 10),
    ],
    "kpi_unsold_units": [(1, "North", 1, 6), (None, None, 1, 3)],
    "kpi_inventory_turnover": [("Hats", 4, 6, 2 / 3), (None, 2, 3, 2 / 3)],
    "inventory_month_end": [(day(30), 1, 2, 8, 25), (day(30), None, 1, 3, 0)],
    "kpi_delivery_lead_time": [("2024-01", 1, 1, 1, 4), ("2024-02", 1, 0, 2, None)],
    "kpi_center_efficiency": [
        (1, "North", 3, 1, 1 / 3, 1),
        (7, None, 1, 0, 0, None),
        (None, None, 2, 0, 0, None),
    ],
    "kpi_active_users": [
        ("day", "2024-01-01", 1),
        ("day", "2024-01-02", 1),
        ("day", "2024-01-03", 0),
        ("week", "2024-W01", 1),
        ("month", "2024-01", 1),
    ],
    "rolling_active_users": [
        (day(0), 1, 1, 1, 1),
        (day(1), 1, 1, 1, 1),
        (day(2), 0, 1, 1, 0),
    ],
    "kpi_sessions_cvr": [
        (day(0), False, 1, 0, 0),
        (day(0), True, 1, 0, 0),
        (day(1), True, 1, 1, 1),
        (day(2), False, 1, 1, 1),
    ],
    "kpi_bounce_rate": [
        ("Ads", 1, 1, 1),
        ("Mail", 1, 0, 0),
        ("Search", 1, 1, 1),
        (None, 1, 1, 1),
    ],
    "funnel_step_times": [
        (1, "home", 2, 0, 60),
        (2, "department", 1, 0, 0),
        (3, "product", 2, 0, 1860),
        (5, "purchase", 2, 5, 10),
    ],
    "kpi_product_view_ranking": [(1, "01", 1, 1), (2, "1", 1, 1)],
    "kpi_landing_exit_pages": [
        ("/", 2, 2, 0, 0),
        ("/product/1", 1, 0, 1, 1),
        ("/product/01", 1, 1, 1, 1),
        (HATS_URI, 1, 1, 1, 1),
    ],
    "department_page_views": [("men", "hats", "a", 1, 1, 1)],
    "purchase_attribution": [
        ("2024-01", "Mail", 1, 0, 0.5),
        ("2024-01", "Search", 0, 1, 0.5),
        ("2024-01", None, 1, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory, request):
    """Run and check the selected jobs concurrently, since a single job leaves cores idle."""
    raw_dir = shop.write(tmp_path_factory.mktemp("worked"), **TABLES)

    def check_job_result(name):
        result_df = get_all_jobs()[name](spark, raw_dir)
        expected = EXPECTED_RESULTS[name]
        if isinstance(expected, tuple):
            result_df = spark.sql(expected[0], result=result_df)
            expected = expected[1]
        assert_rows_equal(result_df.collect(), expected)

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_job_result, name) for name in job_names}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_calculated_result(comparisons, name):
    comparisons[name].result()
