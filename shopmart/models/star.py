"""All models by name, whether derived on the fly from raw tables or read from a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import cache, cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from shopmart.models import dimensions, inventory, orders, staging, web
from shopmart.operators.skew import find_hot_keys
from shopmart.sources.event_log import EventLog
from shopmart.sources.raw import read_raw
from shopmart.sources.schemas import EXPORT_SCHEMAS
from shopmart.sources.table import Partitioning, Table

STAGING_VIEWS = [f"stg_{table}" for table in EXPORT_SCHEMAS]

# Each table of seen users with the staging view that they were seen in.
SEEN_USER_TABLES = {
    "int_users_inferred_in_events": "stg_events",
    "int_users_inferred_in_orders": "stg_orders",
}

# Each dimension with its key.
DIMENSIONS = {
    "dim_date": "date_key",
    "dim_distribution_centers": "product_distribution_center_id",
    "dim_products": "product_id",
    "dim_users": "user_id",
}

# Each fact with the key of the date on which it happened.
FACTS = {
    "fct_orders": "created_date_key",
    "fct_order_items": "created_date_key",
    "fct_inventory_items": "created_date_key",
    "fct_pageviews": "created_date_key",
    "fct_sessions": "started_date_key",
    "fct_purchase_funnels": "reached_date_key",
}

MARTS = [*DIMENSIONS, *FACTS]
MATERIALIZED_MODELS = [*SEEN_USER_TABLES, "int_order_items_with_cost", *MARTS]


def _materialized_in(table: str | None = None):
    """Read a model from its table, or from `table`, where that is stored; else derive it."""

    def decorate(derive: Callable[[Star], DataFrame]) -> cached_property:
        @wraps(derive)
        def load(star: Star) -> DataFrame:
            name = table or derive.__name__
            return star.table(name).read() if name in star.stored else derive(star)

        return cached_property(load)

    return decorate


class Star:
    """The star schema and the layers below it, as lazy DataFrames.

    `raw` returns a raw table by name. The models named in `stored` are read from the
    `warehouse` folder; all others are derived when first asked for.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame],
        today: date | None = None,
        warehouse: str | None = None,
        stored: Collection[str] = (),
    ):
        self.spark = spark
        self.raw = cache(raw)
        self.today = today
        self.warehouse = warehouse
        self.stored = stored

    @classmethod
    def from_raw(
        cls, spark: SparkSession, folder: str, today: date | None = None
    ) -> Star:
        return cls(spark, lambda table: read_raw(spark, folder, table), today)

    @classmethod
    def from_warehouse(
        cls,
        spark: SparkSession,
        folder: str,
        today: date | None = None,
        stored: Collection[str] = MATERIALIZED_MODELS,
    ) -> Star:
        def raw(table: str) -> DataFrame:
            if table == "events":
                return EventLog(spark, folder).events()
            return Table(spark, f"{folder}/raw_{table}").read()

        return cls(spark, raw, today, folder, stored)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: Source, today: date | None = None
    ) -> Star:
        """The models of a built warehouse, or else of a folder of raw tables."""
        if isinstance(folder, Star):
            return folder
        if cls.is_built(spark, folder):
            return cls.from_warehouse(spark, folder)
        return cls.from_raw(spark, folder, today)

    @staticmethod
    def is_built(spark: SparkSession, folder: str) -> bool:
        return all(
            Table(spark, f"{folder}/{model}").exists() for model in MATERIALIZED_MODELS
        )

    def __getitem__(self, model: str) -> DataFrame:
        return getattr(self, model)

    def table(self, model: str, partitioning: Partitioning | None = None) -> Table:
        return Table(self.spark, f"{self.warehouse}/{model}", partitioning)

    def create_views(self, models: Iterable[str] = (*STAGING_VIEWS, *MARTS)) -> None:
        """Make models available to Spark SQL under their names."""
        for model in models:
            self[model].createOrReplaceTempView(model)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.users(self.raw("users"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.products(self.raw("products"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.orders(self.raw("orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.order_items(self.raw("order_items"))

    @cached_property
    def stg_inventory_items(self) -> DataFrame:
        return staging.inventory_items(self.raw("inventory_items"))

    @cached_property
    def stg_distribution_centers(self) -> DataFrame:
        return staging.distribution_centers(self.raw("distribution_centers"))

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.events(self.raw("events"))

    @cached_property
    def int_events_uri_parsed(self) -> DataFrame:
        return web.parse_events(self.stg_events)

    @_materialized_in()
    def int_order_items_with_cost(self) -> DataFrame:
        return orders.with_inventory_units(
            self.stg_order_items, self.stg_inventory_items
        )

    @cached_property
    def int_orders_aggregated(self) -> DataFrame:
        return orders.aggregate_order_totals(self.int_order_items_with_cost)

    @_materialized_in()
    def int_users_inferred_in_events(self) -> DataFrame:
        return dimensions.aggregate_seen_users(self.stg_events)

    @_materialized_in()
    def int_users_inferred_in_orders(self) -> DataFrame:
        return dimensions.aggregate_seen_users(self.stg_orders)

    @_materialized_in()
    def dim_date(self) -> DataFrame:
        return dimensions.build_date_dim(self.spark, self.today)

    @_materialized_in()
    def dim_distribution_centers(self) -> DataFrame:
        return dimensions.distribution_centers(self.stg_distribution_centers)

    @_materialized_in()
    def dim_products(self) -> DataFrame:
        return dimensions.build_product_dim(self.stg_products)

    @_materialized_in()
    def dim_users(self) -> DataFrame:
        return dimensions.build_user_dim(
            self.stg_users, *(self[table] for table in SEEN_USER_TABLES)
        )

    @_materialized_in()
    def fct_orders(self) -> DataFrame:
        return orders.build_order_fact(self.stg_orders, self.int_orders_aggregated)

    @_materialized_in()
    def fct_order_items(self) -> DataFrame:
        return orders.build_line_fact(
            self.stg_orders, self.int_order_items_with_cost, self._huge_orders
        )

    @_materialized_in()
    def fct_inventory_items(self) -> DataFrame:
        return inventory.build_inventory_fact(self.stg_inventory_items)

    @_materialized_in()
    def fct_pageviews(self) -> DataFrame:
        return web.page_view_fact(self.int_events_uri_parsed, self._huge_sessions)

    @_materialized_in()
    def fct_sessions(self) -> DataFrame:
        return web.build_session_fact(self.int_events_uri_parsed)

    @_materialized_in()
    def fct_purchase_funnels(self) -> DataFrame:
        return web.funnel_fact(self.funnel_hits, self._huge_sessions)

    # Narrow forms of the marts for reports. A warehouse answers them from the stored mart;
    # on raw tables they skip the joins and windows whose columns the report would not use.

    @_materialized_in("dim_users")
    def user_attributes(self) -> DataFrame:
        """The user dimension, possibly without the members that have no attributes."""
        return dimensions.select_registered_users(self.stg_users)

    @_materialized_in("fct_orders")
    def order_headers(self) -> DataFrame:
        """The order fact, possibly without its totals."""
        return orders.build_order_headers(self.stg_orders)

    @_materialized_in("fct_orders")
    def order_sales(self) -> DataFrame:
        """The order fact, possibly without cost and profit."""
        return orders.with_line_totals(self.order_headers, self.stg_order_items)

    @_materialized_in("fct_pageviews")
    def page_views(self) -> DataFrame:
        """The page view fact, possibly without the landing and exit flags."""
        return web.page_views(self.int_events_uri_parsed)

    @_materialized_in("fct_purchase_funnels")
    def funnel_hits(self) -> DataFrame:
        """The keys of the funnel fact, possibly repeated for every time a step was reached."""
        return web.funnel_hits(self.int_events_uri_parsed)

    def line_buyers(self) -> DataFrame:
        """The users of the line fact, each row standing for `copies` rows of it."""
        if "fct_order_items" in self.stored:
            return self.fct_order_items.selectExpr("user_id", "1L as copies")
        counted = orders.with_line_totals(self.stg_orders, self.stg_order_items)
        return counted.selectExpr("user_id", "greatest(order_lines, 1) as copies")

    def sold_lines(self, by_user: bool = False, with_units: bool = False) -> DataFrame:
        """The real lines of the line fact, each standing for `copies` rows of it."""
        if "fct_order_items" in self.stored:
            real = self.fct_order_items.filter("order_item_id is not null")
            return real.selectExpr("*", "1L as copies")
        return self.staged_sold_lines(by_user, with_units)

    def staged_sold_lines(
        self, by_user: bool = False, with_units: bool = False
    ) -> DataFrame:
        """Sold lines with their own status and exact times, which the line fact leaves out."""
        lines = self.int_order_items_with_cost if with_units else self.stg_order_items
        return orders.sold_lines(self.stg_orders, lines, by_user, self._huge_orders)

    @cached_property
    def _huge_orders(self) -> list[int]:
        return find_hot_keys(self.stg_order_items, "order_id")

    @cached_property
    def _huge_sessions(self) -> list[str]:
        return find_hot_keys(self.stg_events, "session_id")


# A folder of raw tables, a warehouse, or models that are already open and can be shared.
Source = str | Star
