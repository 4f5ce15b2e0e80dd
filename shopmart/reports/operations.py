"""Cancellation, return and shipping reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from shopmart.functions.dates import to_calendar_date, hours_between
from shopmart.functions.measures import line_count, safe_divide
from shopmart.operators.ranking import approx_weighted_quantiles
from shopmart.reports.sales import CENTER_KEY, aggregate_by_month, with_center_name

LEAD_TIME_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_cancel_return_rate(orders: DataFrame) -> DataFrame:
    """Compute monthly cancellation and return rates; the rates exclude orders with a null status."""
    cancelled_count = count_if("is_cancelled")
    returned_count = count_if("is_returned")
    return aggregate_by_month(
        orders,
        count(lit(1)).alias("order_count"),
        cancelled_count.alias("cancelled_orders"),
        returned_count.alias("returned_orders"),
        safe_divide(cancelled_count, count("status")).alias("cancel_rate"),
        safe_divide(returned_count, count("status")).alias("return_rate"),
    )


def compute_delivery_lead_time(orders: DataFrame) -> DataFrame:
    return aggregate_by_month(
        orders,
        count("ship_lead_days").alias("shipped_orders"),
        count("deliver_lead_days").alias("delivered_orders"),
        avg("ship_lead_days").alias("avg_ship_lead_days"),
        avg("deliver_lead_days").alias("avg_deliver_lead_days"),
    )


def compute_center_efficiency(lines: DataFrame, centers: DataFrame) -> DataFrame:
    shipped_count = line_count(col("shipped_date_key").isNotNull())
    total_lead_days = F.sum(col("ship_lead_days") * col("copies"))
    center_metrics = lines.groupBy(CENTER_KEY).agg(
        line_count().alias("line_count"),
        shipped_count.alias("shipped_lines"),
        safe_divide(shipped_count, line_count()).alias("shipped_share"),
        safe_divide(total_lead_days, shipped_count).alias("avg_ship_lead_days"),
    )
    return with_center_name(center_metrics, centers)


def shipping_backlog(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Count open lines per day and centre, through the latest creation date in `all_lines`.

    Each line increments its centre's backlog on its creation date and decrements it on its ship
    date. Deltas are pre-aggregated, so the running sum sees one row per day regardless of volume.
    """
    created_date = to_calendar_date("created_at")
    shipped_date = to_calendar_date("shipped_at")
    backlog_lines = lines.filter(
        ~col("status").eqNullSafe("Cancelled")
        & coalesce(shipped_date > created_date, lit(True))
    )
    deltas = array(
        struct(created_date.alias("day"), col("copies").alias("change")),
        struct(shipped_date.alias("day"), (-col("copies")).alias("change")),
    )
    daily_deltas = (
        backlog_lines.select(CENTER_KEY, inline(deltas))
        .filter(col("day").isNotNull())
        .groupBy(CENTER_KEY, "day")
        .agg(F.sum("change").alias("change"))
    )
    center_window = Window.partitionBy(CENTER_KEY).orderBy("day")
    end_date_exclusive = all_lines.agg(
        date_add(to_calendar_date(F.max("created_at")), 1)
    ).scalar()
    backlog_intervals = daily_deltas.select(
        CENTER_KEY,
        "day",
        F.sum("change").over(center_window).alias("open_lines"),
        lead("day").over(center_window).alias("next_day"),
    ).withColumn("lasts", datediff(least("next_day", end_date_exclusive), "day"))
    return (
        backlog_intervals.filter("open_lines > 0 and lasts > 0")
        .withColumn("offset", explode(sequence(lit(0), col("lasts") - 1)))
        .select(date_add("day", col("offset")).alias("date"), CENTER_KEY, "open_lines")
    )


def estimate_lead_time_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate quantiles of hours from order to delivery, per distribution centre.

    Uses a mergeable sketch to avoid sorting each centre's rows.
    """
    delivered_lines = lines.filter(col("delivered_at").isNotNull())
    lead_times = delivered_lines.withColumn(
        "hours", hours_between("created_at", "delivered_at")
    )
    return approx_weighted_quantiles(
        lead_times,
        CENTER_KEY,
        "hours",
        "copies",
        LEAD_TIME_QUANTILES,
        QUANTILE_ACCURACY,
    ).withColumnRenamed("total_weight", "line_count")
