"""Product and inventory reports. `units` is the inventory item fact table.

Categories come from the product dimension, as the denormalized copy on each unit may be stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    date_add,
    desc,
    explode,
    greatest,
    last_day,
    least,
    lit,
    months_between,
    nullif,
    sequence,
    trunc,
    unix_date,
    when,
)

from shopmart.functions.dates import date_from_key, month_start_from_key
from shopmart.functions.measures import safe_divide, total
from shopmart.operators.ranking import get_top_n
from shopmart.reports.sales import (
    CENTER_KEY,
    compute_sales_by_product,
    with_center_name,
)


def _aggregate_unsold(units: DataFrame, group_col: str) -> DataFrame:
    return (
        units.filter(~col("is_sold"))
        .groupBy(group_col)
        .agg(
            F.count(lit(1)).alias("unsold_units"),
            total("inventory_item_cost").alias("unsold_value"),
        )
    )


def _with_category(product_metrics: DataFrame, products: DataFrame) -> DataFrame:
    return product_metrics.join(
        products.select("product_id", "category"), "product_id", "left"
    )


def compute_unsold_inventory(units: DataFrame, centers: DataFrame) -> DataFrame:
    return with_center_name(_aggregate_unsold(units, CENTER_KEY), centers)


def find_dead_stock(units: DataFrame, lines: DataFrame, count: int) -> DataFrame:
    in_stock_products = (
        _aggregate_unsold(units, "product_id")
        .join(compute_sales_by_product(lines), "product_id", "left")
        .fillna(0, "units_sold")
        .select("product_id", "units_sold", "unsold_units", "unsold_value")
    )
    return get_top_n(
        in_stock_products,
        count,
        asc("units_sold"),
        desc("unsold_units"),
        asc("product_id"),
    )


def stock_age(units: DataFrame, products: DataFrame) -> DataFrame:
    product_metrics = units.groupBy("product_id", "is_sold").agg(
        F.count(lit(1)).alias("units"),
        F.sum("days_in_stock").alias("days"),
        F.max("days_in_stock").alias("longest"),
    )
    return (
        _with_category(product_metrics, products)
        .groupBy("category", "is_sold")
        .agg(
            F.sum("units").alias("units"),
            safe_divide(F.sum("days"), F.sum("units")).alias("avg_days_in_stock"),
            F.max("longest").alias("max_days_in_stock"),
        )
    )


def compute_inventory_turnover(units: DataFrame, products: DataFrame) -> DataFrame:
    product_costs = units.groupBy("product_id", "is_sold").agg(
        F.sum("inventory_item_cost").alias("cost")
    )
    is_sold, cost = col("is_sold"), col("cost")
    return (
        _with_category(product_costs, products)
        .groupBy("category")
        .agg(
            total(when(is_sold, cost)).alias("sold_cost"),
            total(when(~is_sold, cost)).alias("held_cost"),
        )
        .withColumn("turnover", safe_divide("sold_cost", "held_cost"))
    )


def compute_month_end_inventory(units: DataFrame) -> DataFrame:
    """Compute month-end inventory snapshots per centre, through the latest activity date.

    Units are pre-aggregated into cohorts by month received and month sold, so only those few
    cohorts, not individual units, are exploded into one row per month on hand.
    """
    latest_date_key = F.max(greatest("created_date_key", "sold_date_key"))
    latest_date = units.agg(date_from_key(latest_date_key)).scalar()
    cohorts = units.groupBy(
        CENTER_KEY,
        month_start_from_key("created_date_key").alias("booked_in"),
        month_start_from_key("sold_date_key").alias("sold_in"),
    ).agg(
        F.count(lit(1)).alias("units"),
        F.sum("inventory_item_cost").alias("cost"),
        F.sum(unix_date(date_from_key("created_date_key"))).alias("booking_days"),
    )
    first_incomplete_month = trunc(date_add(latest_date, 1), "month")
    months_on_hand = months_between(
        least("sold_in", first_incomplete_month), "booked_in"
    ).cast("int")
    on_hand_cohorts = cohorts.withColumn("months", months_on_hand).filter("months > 0")
    cohort_months = on_hand_cohorts.withColumn(
        "month", explode(sequence(lit(0), col("months") - 1))
    )
    total_days_in_stock = unix_date("month_end") * F.sum("units") - F.sum(
        "booking_days"
    )
    return (
        cohort_months.withColumn(
            "month_end", last_day(add_months("booked_in", col("month")))
        )
        .groupBy("month_end", CENTER_KEY)
        .agg(
            F.sum("units").alias("units"),
            total("cost").alias("stock_value"),
            safe_divide(total_days_in_stock, F.sum("units")).alias("avg_days_in_stock"),
        )
    )


def product_performance(
    products: DataFrame, page_views: DataFrame, lines: DataFrame, units: DataFrame
) -> DataFrame:
    """Aggregate views, sales and unsold units to one row per product each, then join them.

    Viewed product ids that overflow a long match no product.
    """
    viewed_product_id = (
        nullif(col("viewed_product_id"), lit("")).try_cast("long").alias("product_id")
    )
    view_counts = page_views.groupBy(viewed_product_id).agg(
        F.count(lit(1)).alias("views")
    )
    performance = products.select("product_id")
    for metrics in (
        view_counts,
        compute_sales_by_product(lines),
        _aggregate_unsold(units, "product_id").drop("unsold_value"),
    ):
        performance = performance.join(metrics, "product_id", "left")
    return performance.fillna(0).withColumn(
        "units_per_view", safe_divide("units_sold", "views")
    )
