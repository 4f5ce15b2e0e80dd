"""Sessionization of timestamped events by inactivity timeout.

Events less than a timeout apart always share a session, so they are pre-aggregated to one span
per key and timeout-sized time bucket. Window functions then process only spans: at most 48 per
key per day with a 30-minute timeout, regardless of event volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shopmart.functions.dates import int_div, to_whole_seconds
from shopmart.operators.skew import salted_join


def _time_bucket(time_col: str, timeout: timedelta) -> Column:
    return int_div(to_whole_seconds(time_col), int(timeout.total_seconds())).alias(
        "slot"
    )


def aggregate_activity_spans(
    events: DataFrame, key: str, time_col: str, timeout: timedelta
) -> DataFrame:
    """Return one row per key and time bucket, with `started_at`, `ended_at` and `event_count`."""
    return events.groupBy(key, _time_bucket(time_col, timeout)).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        count(lit(1)).alias("event_count"),
    )


def assign_session_numbers(spans: DataFrame, key: str, timeout: timedelta) -> DataFrame:
    """Add a 1-based `session_no` and `session_started_at` to spans, which may overlap.

    A span starts a new session if it begins more than `timeout` after all earlier spans ended.
    """
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    last_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = coalesce(col("started_at") > last_end + lit(timeout), lit(True))
    return (
        spans.withColumn("_opened_at", when(is_new_session, col("started_at")))
        .withColumn("session_no", count("_opened_at").over(window))
        .withColumn("session_started_at", F.max("_opened_at").over(window))
        .drop("_opened_at")
    )


def sessionize(
    events: DataFrame, key: str, time_col: str, timeout: timedelta
) -> DataFrame:
    """Add each event's `session_no` and `session_started_at`."""
    bucket_sessions = assign_session_numbers(
        aggregate_activity_spans(events, key, time_col, timeout), key, timeout
    ).select(key, "slot", "session_no", "session_started_at")
    bucketed_events = events.select("*", _time_bucket(time_col, timeout))
    return salted_join(bucketed_events, bucket_sessions, [key, "slot"], "left").select(
        *events.columns, "session_no", "session_started_at"
    )
