"""Jobs that build one model from a folder of raw tables.

Marts are written as tables under `output`, overwriting any existing data, and read back.
Staging and intermediate models are views and are not materialized.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopmart.models import inventory, web
from shopmart.models.star import Star
from shopmart.operators.sampling import uniform_sample
from shopmart.sources.table import get_output_table


def _view(spark: SparkSession, folder: str, model: str) -> DataFrame:
    star = Star.open(spark, folder)
    star.create_views([model])
    return star[model]


def _rebuild_mart(
    spark: SparkSession, folder: str, output: str | None, model: str
) -> DataFrame:
    return get_output_table(spark, output, model).replace(
        Star.from_raw(spark, folder)[model]
    )


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest account per email, with the address split into local part and domain."""
    return _view(spark, folder, "stg_users")


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product catalog without product names."""
    return _view(spark, folder, "stg_products")


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return order headers with a non-null id."""
    return _view(spark, folder, "stg_orders")


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order items, one row per unit."""
    return _view(spark, folder, "stg_order_items")


def stg_inventory_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return all inventory items, sold and unsold."""
    return _view(spark, folder, "stg_inventory_items")


def stg_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all web events."""
    return _view(spark, folder, "stg_events")


def int_events_uri_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Return web events with the unknown user filled in and the URI's product or department."""
    return _view(spark, folder, "int_events_uri_parsed")


def int_order_items_with_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order items with their inventory item's distribution center, cost and profit."""
    return _view(spark, folder, "int_order_items_with_cost")


def int_orders_aggregated(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate item sales and cost by order id, whether or not the order header has arrived."""
    return _view(spark, folder, "int_orders_aggregated")


def dim_distribution_centers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the distribution center dimension."""
    return _rebuild_mart(spark, folder, output, "dim_distribution_centers")


def dim_products(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the product dimension, with its department, category and brand hierarchy."""
    return _rebuild_mart(spark, folder, output, "dim_products")


def dim_users(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the user dimension: registered users, users inferred from facts, the unknown user."""
    return _rebuild_mart(spark, folder, output, "dim_users")


def fct_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the order fact: totals, profit, lead times and status flags."""
    return _rebuild_mart(spark, folder, output, "fct_orders")


def fct_order_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the order item fact: price, inventory item cost, profit and lead times."""
    return _rebuild_mart(spark, folder, output, "fct_order_items")


def fct_inventory_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the inventory item fact: days in stock until sale or the data's latest activity."""
    return _rebuild_mart(spark, folder, output, "fct_inventory_items")


def fct_pageviews(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the page view fact: viewed content and session entry and exit flags."""
    return _rebuild_mart(spark, folder, output, "fct_pageviews")


def fct_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the session fact: times, counts, entry and exit pages, traffic source and outcome."""
    return _rebuild_mart(spark, folder, output, "fct_sessions")


def fct_purchase_funnels(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the funnel fact: when a session first reached each step, and its drop-off step."""
    return _rebuild_mart(spark, folder, output, "fct_purchase_funnels")


def session_first_actions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a table of first cart, purchase and cancel times for each row of the session fact."""
    first_actions = web.get_first_action_times(
        Star.from_raw(spark, folder).int_events_uri_parsed
    )
    return get_output_table(spark, output, "session_first_actions").replace(
        first_actions
    )


def inventory_as_of(
    spark: SparkSession, folder: str, as_of: date = date(2024, 6, 30)
) -> DataFrame:
    """Return an end-of-day snapshot of the inventory item fact for `as_of`."""
    return inventory.build_inventory_fact(
        Star.open(spark, folder).stg_inventory_items, as_of
    )


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Assign logged-in users' events to sessions using a 30-minute inactivity timeout."""
    return web.sessionize_events(Star.open(spark, folder).stg_events)


def sample_landing_events(
    spark: SparkSession, folder: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of logged-in users' session-start events."""
    events = Star.open(spark, folder).stg_events
    landing_events = events.filter(
        col("user_id").isNotNull() & (col("sequence_number") == 1)
    )
    columns = [
        "event_id",
        "user_id",
        "session_id",
        "created_at",
        "traffic_source",
        "uri",
    ]
    return uniform_sample(landing_events.select(*columns, "event_type"), size, seed)
