"""Streaming jobs that read raw table files from `folder` and update a table under `output`.

Each job processes the files that arrived since its last run with the same `output` and returns
the resulting table snapshot. If `every` is set to a trigger interval, such as "1 minute", the job
runs until stopped instead. `files_per_step` limits the number of files per micro-batch. If
`database` is set, a view of the table is kept in sync there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopmart.incremental import seen_users
from shopmart.models import dimensions, staging, web
from shopmart.models.star import Star
from shopmart.reports import traffic
from shopmart.sources.feed import parse_event_lines
from shopmart.sources.raw import read_raw, stream_raw
from shopmart.sources.schemas import BATCH_COLUMN
from shopmart.sources.table import (
    Table,
    partition_by_id_range,
    partition_by_month,
    get_output_table,
)
from shopmart.streaming import events, sales
from shopmart.streaming.runner import run_stream

MAX_FILES_PER_TRIGGER = 10_000
# The state has one row per day regardless of event volume, so a few state stores are enough.
DAILY_STATE_PARTITIONS = 8


def stream_event_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_step: int = MAX_FILES_PER_TRIGGER,
    database: str | None = None,
) -> DataFrame:
    """Parse and deduplicate events from the feed; malformed lines go to `event_quarantine`."""
    table = get_output_table(
        spark, output, "ingested_events", partition_by_month("created_at"), database
    )
    quarantine = get_output_table(spark, output, "event_quarantine", database=database)
    parsed = parse_event_lines(stream_raw(spark, folder, "event_feed", files_per_step))
    run_stream(
        parsed, table, partial(events.ingest_lines, quarantine=quarantine), every
    )
    return table.read()


def stream_csv_pageviews(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_step: int = MAX_FILES_PER_TRIGGER,
    database: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Backfill the page view fact table from raw events, then update it from incoming CSV files.

    Files are read from `arrivals`, which defaults to `<folder>/arriving_events`. A later page view
    updates its session's exit page. Headers and malformed lines go to `pageview_quarantine` with
    their source file name.
    """
    table = get_output_table(
        spark, output, "streamed_pageviews", partition_by_month("created_at"), database
    )
    quarantine = get_output_table(
        spark, output, "pageview_quarantine", database=database
    )
    if not table.exists():
        table.append(Star.from_raw(spark, folder).fct_pageviews)
    lines = (
        spark.readStream.option("maxFilesPerTrigger", files_per_step)
        .text(arrivals or f"{folder}/arriving_events")
        .selectExpr("_metadata.file_name as file", "value as csv_line")
    )
    add_page_views = partial(events.add_page_views, quarantine=quarantine)
    run_stream(parse_event_lines(lines, ["file"]), table, add_page_views, every)
    return table.read()


def stream_inferred_users(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_step: int = MAX_FILES_PER_TRIGGER,
    database: str | None = None,
) -> DataFrame:
    """Infer users from events with the same merge as the scheduled job, ignoring late events.

    Each delivery uses its own high-water mark, however its files are split across micro-batches.
    """
    table = get_output_table(
        spark, output, "streamed_inferred_users", seen_users.PARTITIONS, database
    )
    raw_events = stream_raw(spark, folder, "events", files_per_step, deliveries=True)
    activity = raw_events.select("user_id", "created_at", BATCH_COLUMN)
    run_stream(activity, table, events.infer_users, every)
    return table.read()


def stream_first_last_seen(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_step: int = MAX_FILES_PER_TRIGGER,
    database: str | None = None,
) -> DataFrame:
    """Track each user's first-seen and last-seen timestamps, including late events."""
    table = get_output_table(
        spark, output, "first_last_seen", seen_users.PARTITIONS, database
    )
    first_last_seen = dimensions.aggregate_seen_users(
        stream_raw(spark, folder, "events", files_per_step)
    )
    run_stream(first_last_seen, table, partial(_upsert_batch, key="user_id"), every)
    return table.read()


def stream_dau(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_step: int = MAX_FILES_PER_TRIGGER,
    database: str | None = None,
) -> DataFrame:
    """Compute exact event counts and approximate active user counts per day."""
    table = get_output_table(spark, output, "daily_activity", database=database)
    daily = traffic.daily_activity(stream_raw(spark, folder, "events", files_per_step))
    run_stream(
        daily, table, partial(_upsert_batch, key="date"), every, DAILY_STATE_PARTITIONS
    )
    return table.read()


def stream_sessionize(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_step: int = MAX_FILES_PER_TRIGGER,
    database: str | None = None,
) -> DataFrame:
    """Sessionize logged-in users' events with a 30-minute timeout, including open sessions."""
    table = get_output_table(
        spark, output, "timed_sessions", partition_by_month("started_at"), database
    )
    activity = stream_raw(spark, folder, "events", files_per_step).select(
        "user_id", "created_at"
    )
    run_stream(
        activity.filter("user_id is not null"), table, events.revise_sessions, every
    )
    return table.read()


def stream_purchase_funnel(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_step: int = MAX_FILES_PER_TRIGGER,
    database: str | None = None,
) -> DataFrame:
    """Update the funnel fact table; late events can clear a drop-off or move a session's start."""
    name = "streamed_purchase_funnels"
    table = get_output_table(
        spark, output, name, partition_by_month("reached_at"), database
    )
    parsed = web.parse_events(
        staging.events(stream_raw(spark, folder, "events", files_per_step))
    )
    run_stream(web.funnel_hits(parsed), table, events.revise_funnels, every)
    return table.read()


def stream_daily_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    files_per_step: int = MAX_FILES_PER_TRIGGER,
    database: str | None = None,
) -> DataFrame:
    """Aggregate line count, sales and gross profit per day and distribution centre.

    Order headers may arrive before or after their lines.
    """
    table = get_output_table(spark, output, "daily_sales", database=database)
    arrivals = get_output_table(
        spark, output, "order_arrivals", partition_by_id_range("order_id")
    )
    lines = staging.order_items(
        stream_raw(spark, folder, "order_items", files_per_step)
    )
    inventory_items = staging.inventory_items(
        read_raw(spark, folder, "inventory_items")
    )
    orders = staging.orders(stream_raw(spark, folder, "orders", files_per_step))
    add_sales = partial(sales.add_sales, arrivals=arrivals, units=inventory_items)
    run_stream(sales.union_orders_and_lines(orders, lines), table, add_sales, every)
    return table.read()


def _upsert_batch(table: Table, updated: DataFrame, step: int, key: str) -> None:
    """Upsert the rows updated by a streaming aggregation.

    Replayed batches are not skipped: the upsert is idempotent, and Spark only commits the
    aggregation state when the batch's rows are consumed.
    """
    table.upsert(updated, [key], step=step)
