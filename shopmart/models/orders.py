"""Order and order line fact tables, and their shared transformations.

Duplicate orders are deliberately preserved, and each duplicate joins to all of the order's
lines, so that the data tests can report them. Callers can pass `hot_order_ids` if they have
already computed the skewed order ids in the order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shopmart.functions.dates import date_key, days_between
from shopmart.functions.measures import total
from shopmart.operators.skew import find_hot_keys, salted_join

ORDER_FACT_COLUMNS = [
    "order_id",
    "user_id",
    "created_date_key",
    "status",
    "num_of_item",
    "order_total_sale",
    "order_total_cost",
    "order_gross_profit",
    "ship_lead_days",
    "deliver_lead_days",
    "is_cancelled",
    "is_returned",
]

LINE_FACT_COLUMNS = [
    "order_item_id",
    "order_id",
    "user_id",
    "product_id",
    "inventory_item_id",
    "product_distribution_center_id",
    "created_date_key",
    "sale_price",
    "inventory_item_cost",
    "shipped_date_key",
    "delivered_date_key",
    "gross_profit",
    "ship_lead_days",
    "deliver_lead_days",
]


def with_lead_times(df: DataFrame) -> DataFrame:
    """Add date keys and shipping and delivery lead times (calendar days) to orders or lines."""
    stages = ("created", "shipped", "delivered")
    return df.withColumns(
        {
            **{f"{stage}_date_key": date_key(f"{stage}_at") for stage in stages},
            "ship_lead_days": days_between("created_at", "shipped_at"),
            "deliver_lead_days": days_between("created_at", "delivered_at"),
        }
    )


def build_order_headers(orders: DataFrame) -> DataFrame:
    """Add the order fact columns that do not depend on order lines."""
    status = col("status")
    return with_lead_times(orders).withColumns(
        {"is_cancelled": status == "Cancelled", "is_returned": status == "Returned"}
    )


def with_inventory_units(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Add inventory unit columns and gross profit to each line; all null if no unit matches.

    Profit uses the cost of the specific unit sold, since purchase prices change over time.
    """
    unit_lookup = units.selectExpr(
        "inventory_item_id as _unit",
        "inventory_item_id",
        "product_distribution_center_id",
        "inventory_item_cost",
    )
    return (
        salted_join(
            lines.withColumnRenamed("inventory_item_id", "_unit"),
            unit_lookup,
            "_unit",
            "left",
        )
        .drop("_unit")
        .withColumn("gross_profit", col("sale_price") - col("inventory_item_cost"))
    )


def aggregate_order_totals(lines_with_units: DataFrame) -> DataFrame:
    return lines_with_units.groupBy("order_id").agg(
        total("sale_price").alias("order_total_sale"),
        total("inventory_item_cost").alias("order_total_cost"),
    )


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `order_total_sale` and `order_lines` (0 if no lines) without joining inventory."""
    totals = lines.groupBy("order_id").agg(
        F.sum("sale_price").alias("order_total_sale"),
        count(lit(1)).alias("order_lines"),
    )
    return salted_join(orders, totals, "order_id", "left").fillna(0, totals.columns[1:])


def build_order_fact(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row per staged order with its sales, cost and profit (0 if it has no lines)."""
    return as_order_fact(salted_join(orders, totals, "order_id", "left"))


def as_order_fact(orders_with_totals: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    filled = orders_with_totals.fillna(0.0, ["order_total_sale", "order_total_cost"])
    profit = col("order_total_sale") - col("order_total_cost")
    return (
        build_order_headers(filled)
        .withColumn("order_gross_profit", profit)
        .select(*ORDER_FACT_COLUMNS, *also)
    )


def join_order_lines(
    orders: DataFrame, lines: DataFrame, hot_order_ids: Sequence[int] | None = None
) -> DataFrame:
    """Left join orders to their lines, salting the hot order ids."""
    order_keys = orders.select("order_id", "user_id")
    if hot_order_ids is None:
        hot_order_ids = find_hot_keys(lines, "order_id")
    return salted_join(
        order_keys, lines, "order_id", "left", hot_in_other=hot_order_ids
    )


def build_line_fact(
    orders: DataFrame,
    lines_with_units: DataFrame,
    hot_order_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row per line of each staged order, using line-level dates."""
    return with_lead_times(
        join_order_lines(orders, lines_with_units, hot_order_ids)
    ).select(LINE_FACT_COLUMNS)


def sold_lines(
    orders: DataFrame,
    lines: DataFrame,
    by_user: bool = False,
    hot_order_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the lines that match an order, with that order's row count as `copies`.

    Weighting by `copies` reproduces the line fact's sums without join fan-out.
    """
    group_cols = ["order_id", "user_id"] if by_user else ["order_id"]
    order_counts = orders.groupBy(*group_cols).agg(count(lit(1)).alias("copies"))
    return salted_join(
        with_lead_times(lines), order_counts, "order_id", "inner", hot_order_ids
    )
