"""Aggregate daily sales from the order and order line streams.

An order and its lines can arrive arbitrarily far apart, so a stream-stream join would need
unbounded state. Instead, each micro-batch is aggregated per order and added to an arrivals
table, and the daily totals are incremented by the newly matched orders and lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shopmart.functions.dates import to_calendar_date
from shopmart.functions.measures import total
from shopmart.incremental.merge import upsert
from shopmart.models.orders import with_inventory_units
from shopmart.operators.combine import union_all
from shopmart.sources.table import Table

GROUP_KEYS = ["date", "product_distribution_center_id"]
MEASURES = ["line_count", "gmv", "gross_profit"]


def union_orders_and_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the order and order line streams. Rows with a null date are order headers."""
    sale_date = to_calendar_date("created_at").alias("date")
    line_items = lines.select("order_id", sale_date, "inventory_item_id", "sale_price")
    return union_all([line_items, orders.select("order_id")])


def add_sales(
    daily: Table, parts: DataFrame, step: int, arrivals: Table, units: DataFrame
) -> None:
    """Record a micro-batch from `union_orders_and_lines` and add newly matched sales to `daily`."""
    if not arrivals.has_applied(step):
        lines = with_inventory_units(parts.filter("date is not null"), units)
        lines_and_headers = union_all([lines, parts.filter("date is null")])
        order_totals = lines_and_headers.groupBy("order_id", *GROUP_KEYS).agg(
            count(lit(1)).alias("line_count"),
            total("sale_price").alias("gmv"),
            total("gross_profit").alias("gross_profit"),
        )
        new_arrivals = order_totals.withColumn("step", lit(step).cast("long"))
        upsert(
            arrivals, new_arrivals, lambda combined: combined, ["order_id"], step=step
        )
    if daily.has_applied(step):
        return
    if daily.exists():
        affected = arrivals.matching(parts.select("order_id"))
        sales = _compute_sales_deltas(affected, step).unionByName(daily.read())
    else:
        sales = _compute_sales_deltas(arrivals.read(), step)
    # With one row per day and centre, the table is small enough to overwrite in every batch.
    totals = sales.groupBy(*GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )
    daily.replace(totals, step=step)


def _compute_sales_deltas(arrivals: DataFrame, step: int) -> DataFrame:
    """Compute the sales added by this batch with an incremental join of lines to order headers.

    New lines count once per matching header, including duplicates; earlier lines count once per
    new header. The input is pre-aggregated, so even a very large order has only one row per
    batch, day and distribution centre.
    """
    is_new = col("step") == step
    header_counts = (
        arrivals.filter("date is null")
        .groupBy("order_id")
        .agg(
            F.sum("line_count").alias("all_copies"),
            F.sum(when(is_new, col("line_count"))).alias("new_copies"),
        )
    )
    weight = when(is_new, col("all_copies")).otherwise(col("new_copies"))
    return (
        arrivals.filter("date is not null")
        .join(header_counts, "order_id")
        .filter(weight > 0)
        .select(*GROUP_KEYS, *[(col(name) * weight).alias(name) for name in MEASURES])
    )
