"""Jobs that run data tests.

`folder` is either a built warehouse, whose stored tables are tested, or a folder of raw tables,
from which the models are derived without being persisted. All jobs are read-only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmart.models.dimensions import PINNED_TODAY
from shopmart.models.star import Star
from shopmart.quality import expectations, reconciliation, suite, tracking


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values in columns that must be unique."""
    return suite.repeated_values(Star.open(spark, folder))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (session, user) and (session, step) keys in the session and funnel facts."""
    return suite.repeated_combinations(Star.open(spark, folder)).selectExpr(
        "model",
        "column_names",
        "session_id",
        "coalesce(user_id, step_no) as other_value",
        "row_count",
    )


def check_not_null_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column of the staging and intermediate models."""
    return suite.count_nulls(
        Star.open(spark, folder), expectations.STAGING_EXPECTATIONS
    )


def check_not_null_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column of the dimensions and facts."""
    return suite.count_nulls(Star.open(spark, folder), expectations.MART_EXPECTATIONS)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find statuses, types, outcomes and steps outside their accepted values."""
    return suite.unexpected_values(Star.open(spark, folder))


def check_relationships(
    spark: SparkSession, folder: str, today: date = PINNED_TODAY
) -> DataFrame:
    """Find foreign keys with no matching dimension row, and count the rows that use them."""
    return suite.orphans(Star.open(spark, folder, today))


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fact rows that violate each row-level rule."""
    return suite.count_expression_failures(Star.open(spark, folder))


def check_order_item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose item and line counts differ, due to missing lines or duplicate orders."""
    return suite.item_count_mismatches(Star.open(spark, folder))


def quality_report(
    spark: SparkSession, folder: str, today: date = PINNED_TODAY
) -> DataFrame:
    """Report the failure count of every data test. On raw tables, this is a pre-load dry run."""
    return suite.run_data_tests(Star.open(spark, folder, today))


def tracking_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often tracked URIs and sessions violate the assumptions of the web facts."""
    return tracking.audit_tracking(Star.open(spark, folder).int_events_uri_parsed)


def stock_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find units where order lines and inventory records disagree, with the cost difference.

    The differences sum to cost of goods sold (COGS) from order lines minus COGS from inventory.
    """
    star = Star.open(spark, folder)
    return reconciliation.reconcile_inventory_with_sales(
        star.staged_sold_lines(), star.stg_inventory_items
    )
