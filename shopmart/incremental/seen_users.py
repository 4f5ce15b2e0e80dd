"""Incremental tables of users seen in events or orders, used to derive inferred users.

Loads use a high watermark: each run only aggregates rows newer than the latest stored timestamp.
This drops late-arriving rows; `audit_late_rows` measures the loss and a full refresh recovers them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, every, expr

from shopmart.incremental.deliveries import DeliveryChanged, iter_pending_deliveries
from shopmart.incremental.merge import upsert
from shopmart.models.dimensions import aggregate_seen_users
from shopmart.sources.schemas import BATCH_COLUMN
from shopmart.sources.table import Table, partition_by_id_range

PARTITIONS = partition_by_id_range("user_id")

# Default watermark for an empty table.
MIN_WATERMARK = datetime(1900, 1, 1)


def get_high_watermark(table: Table, activity: DataFrame) -> datetime | None:
    """Return the latest stored timestamp, or None if the table is missing. Fails on schema mismatch."""
    if not table.exists():
        return None
    table.require_schema(aggregate_seen_users(activity))
    return table.read().agg(F.max("last_seen_at")).first()[0] or MIN_WATERMARK


def filter_after_watermark(
    activity: DataFrame, watermark: datetime | str | None
) -> DataFrame:
    return (
        activity
        if watermark is None
        else activity.filter(f"created_at > timestamp_ntz '{watermark}'")
    )


def merge_seen_users(table: Table, taken: DataFrame, **progress: object) -> None:
    """Upsert each user's first and last seen timestamps from the watermark-filtered rows in `taken`."""
    upsert(
        table, aggregate_seen_users(taken), _combine_seen_users, ["user_id"], **progress
    )


def merge_delivery(
    table: Table, activity: DataFrame, number: int, **progress: object
) -> None:
    """Merge a full or partial delivery using the watermark in effect when its first part arrived.

    A part may arrive after later deliveries, provided it would not have advanced their watermark.
    """
    watermarks = dict(table.progress.get("marks", []))
    later_watermarks = [
        watermarks[batch_id] for batch_id in sorted(watermarks) if batch_id > number
    ]
    if (
        later_watermarks
        and not filter_after_watermark(
            activity.dropna(subset="user_id"), later_watermarks[0]
        ).isEmpty()
    ):
        raise DeliveryChanged(f"rows of delivery {number} pass the mark of a later one")
    if number not in watermarks:
        watermark = (
            later_watermarks[0]
            if later_watermarks
            else get_high_watermark(table, activity)
        )
        watermarks[number] = watermark and str(watermark)
    new_activity = filter_after_watermark(activity, watermarks[number])
    merge_seen_users(table, new_activity, marks=list(watermarks.items()), **progress)


def merge_deliveries(table: Table, activity: DataFrame) -> None:
    """Merge the unprocessed rows in `activity` into the table, one delivery at a time."""
    for delivery in iter_pending_deliveries(table, activity=activity):
        merge_delivery(
            table, delivery.rows["activity"], delivery.number, **delivery.progress
        )


def audit_late_rows(activity: DataFrame) -> DataFrame:
    """Count the rows and users dropped by the watermark, per `source` and delivery.

    `late_rows` counts rows at or before the watermark (`mark`) set by earlier deliveries.
    `lost_users` counts users with a late row who are still missing from the table after the merge.
    """
    user_activity = activity.filter(col("user_id").isNotNull())
    batch_keys = ["source", BATCH_COLUMN]
    prior_batches = Window.partitionBy("source").orderBy(BATCH_COLUMN)
    prior_batches = prior_batches.rowsBetween(Window.unboundedPreceding, -1)
    # Safe to broadcast: one row per source and delivery, regardless of delivery size.
    watermarks = user_activity.groupBy(*batch_keys).agg(
        F.max(F.max("created_at")).over(prior_batches).alias("mark")
    )
    user_counts = (
        user_activity.join(broadcast(watermarks), batch_keys)
        .groupBy(*batch_keys, "mark", "user_id")
        .agg(expr("count(*) as rows"), expr("count_if(created_at <= mark) as late"))
    )
    cumulative_window = Window.partitionBy("source", "user_id").orderBy(BATCH_COLUMN)
    return (
        user_counts.withColumn(
            "lost", every(col("rows") == col("late")).over(cumulative_window)
        )
        .groupBy(*batch_keys, "mark")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("late").alias("late_rows"),
            count_if("lost").alias("lost_users"),
        )
    )


def _combine_seen_users(seen: DataFrame) -> DataFrame:
    return seen.groupBy("user_id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
