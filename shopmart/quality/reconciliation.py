"""Reconciliation of cost of goods sold between order lines and inventory records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, zeroifnull

# Order matters: each unit is labelled with the first rule it matches.
DISCREPANCY_RULES = {
    "missing_unit": "is_stocked is null",
    "shared_unit": "is_shared",
    "repeated_order": "line_count > 1",
    "sold_without_line": "sold_at is not null and line_count = 0",
    "not_marked_sold": "sold_at is null and line_count > 0",
    "other_product": "product_id != line_product",
}


def reconcile_inventory_with_sales(
    sold_lines: DataFrame, units: DataFrame
) -> DataFrame:
    """Return each mismatched inventory item with its `finding` and its cost in both sources."""
    sales_per_unit = sold_lines.groupBy("inventory_item_id").agg(
        F.sum("copies").alias("line_count"),
        (F.min("order_item_id") < F.max("order_item_id")).alias("is_shared"),
        F.min("product_id").alias("line_product"),
    )
    discrepancy = coalesce(
        *[when(expr(rule), name) for name, rule in DISCREPANCY_RULES.items()]
    )
    cost = zeroifnull(col("inventory_item_cost").cast("double"))
    return (
        units.withColumn("is_stocked", lit(True))
        .join(sales_per_unit, "inventory_item_id", "full")
        .fillna(0, "line_count")
        .select(
            "inventory_item_id",
            discrepancy.alias("finding"),
            "line_count",
            (cost * col("line_count")).alias("line_cost"),
            when(col("sold_at").isNotNull(), cost).otherwise(0.0).alias("sold_cost"),
        )
        .filter("finding is not null")
        .withColumn("cost_difference", col("line_cost") - col("sold_cost"))
    )
