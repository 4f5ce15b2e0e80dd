"""Test the data quality suite, including violations that correct models never produce."""

from collections import Counter

from pyspark.sql.functions import lit

from shopmart.models.star import Star
from shopmart.quality import suite
from tests import shop
from tests.support import rows


def make_valid_star(spark, base_dir) -> Star:
    product_attrs = {
        "department": "Men",
        "category": "Hats",
        "sku": "h",
        "retail_price": 3.0,
    }
    product_attrs["distribution_center_id"] = 1
    denormalized_attrs = {
        f"product_{name}": value for name, value in product_attrs.items()
    }
    raw_dir = shop.write(
        base_dir,
        # Synthetic account.
        users=[{"email": "ann@mail.example"}],
        products=[{"cost": 1.0, **product_attrs}],
        distribution_centers=[{"name": "North"}],
        inventory_items=[{"cost": 1.0, **denormalized_attrs}],
        orders=[{"order_id": 1, "status": "Cancelled", "num_of_item": 1}],
        order_items=[{"inventory_item_id": 1, "sale_price": 2.0}],
        events=[{"event_type": "home"}, {"event_type": "purchase"}],
    )
    return Star.from_raw(spark, raw_dir)


def test_suite_declares_each_test_once():
    tests = [*suite.iter_declared_tests(), suite.ITEM_COUNT_TEST]
    assert len(set(tests)) == 161
    assert Counter(test_type for _, test_type, _ in tests) == {
        "not_null": 106,
        "unique": 20,
        "relationships": 19,
        "expression": 7,
        "accepted_values": 6,
        "unique_combination": 2,
        "item_count": 1,
    }


def test_clean_data_passes_every_test(spark, tmp_path):
    report = suite.run_data_tests(make_valid_star(spark, tmp_path))
    assert report.count() == 161
    suite.assert_all_passed(report)


def test_each_test_type_detects_violations_in_marts(spark, tmp_path):
    star = make_valid_star(spark, tmp_path)
    star.fct_orders = star.fct_orders.withColumn("is_cancelled", lit(False))
    star.order_headers = star.order_headers.withColumn("num_of_item", lit(2))
    star.fct_order_items = star.fct_order_items.withColumn("gross_profit", lit(9.0))
    star.fct_pageviews = star.fct_pageviews.withColumn("is_exit", lit(None))
    star.fct_sessions = star.fct_sessions.union(star.fct_sessions).withColumn(
        "user_id", lit(404)
    )
    star.fct_purchase_funnels = star.fct_purchase_funnels.withColumns(
        {"step_name": lit("Home"), "dropped_here": lit(True)}
    )
    assert rows(suite.run_data_tests(star).filter("not passed").drop("passed")) == [
        ("fct_order_items", "expression", "line_profit", 1),
        ("fct_orders", "expression", "cancelled_flag", 1),
        ("fct_orders", "item_count", "num_of_item", 1),
        ("fct_pageviews", "not_null", "is_exit", 1),
        ("fct_purchase_funnels", "accepted_values", "step_name", 1),
        ("fct_purchase_funnels", "expression", "last_step", 1),
        ("fct_purchase_funnels", "expression", "step_numbers", 2),
        ("fct_sessions", "relationships", "user_id", 2),
        ("fct_sessions", "unique", "session_id", 1),
        ("fct_sessions", "unique_combination", "session_id,user_id", 1),
    ]
