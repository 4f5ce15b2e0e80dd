"""Micro-batch handlers that apply events to target tables.

Events can arrive months late and none may be dropped, so a watermark cannot safely evict session
or event state. The target table acts as the state store instead: each micro-batch looks up the
affected rows and rewrites only their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, lit

from shopmart.incremental.merge import upsert
from shopmart.incremental.seen_users import merge_delivery
from shopmart.models import staging, web
from shopmart.models.vocabulary import SESSION_TIMEOUT
from shopmart.operators.sessions import aggregate_activity_spans, assign_session_numbers
from shopmart.sources.feed import get_accepted_events, get_rejected_lines
from shopmart.sources.raw import get_batch, list_batch_numbers
from shopmart.sources.scratch import materialized
from shopmart.sources.table import PARTITION_COLUMN, Table

TIMED_SESSION_KEY = ["user_id", "started_at"]


def ingest_lines(
    events: Table, parsed: DataFrame, step: int, quarantine: Table
) -> None:
    """Append events, deduplicated against the table, and quarantine malformed lines."""
    if events.has_applied(step):
        return
    with materialized(parsed) as lines:
        _quarantine_rejected_lines(quarantine, lines, step)
        new_events = get_accepted_events(lines).distinct()
        if events.exists():
            existing = events.matching(
                get_accepted_events(lines).select("id", "created_at")
            )
            condition = [
                new_events[name].eqNullSafe(existing[name])
                for name in new_events.columns
            ]
            new_events = new_events.join(existing, condition, "left_anti")
        events.append(new_events, step=step)


def add_page_views(
    table: Table, parsed: DataFrame, step: int, quarantine: Table
) -> None:
    """Upsert page views from the parsed lines and recompute their sessions' exit pages."""
    if table.has_applied(step):
        return
    with materialized(parsed) as lines:
        _quarantine_rejected_lines(quarantine, lines, step)
        page_views = web.page_view_fact(
            web.parse_events(staging.events(get_accepted_events(lines)))
        )
        upsert(table, page_views, web.page_view_fact, ["session_id"], step=step)


def infer_users(table: Table, activity: DataFrame, step: int) -> None:
    """Merge each delivery in the micro-batch into the inferred users table.

    The merge is idempotent, so the batch ID (`step`) does not need to be recorded.
    """
    for batch_number in list_batch_numbers(activity):
        merge_delivery(table, get_batch(activity, batch_number), batch_number)


def revise_funnels(table: Table, hits: DataFrame, step: int) -> None:
    """Recompute funnels for the affected sessions from their existing and new funnel steps."""
    if not table.has_applied(step):
        upsert(table, web.funnel_fact(hits), web.funnel_fact, ["session_id"], step=step)


def revise_sessions(table: Table, events: DataFrame, step: int) -> None:
    """Extend, merge or create user sessions based on the inactivity timeout.

    A session's old row is deleted if its start moves earlier or it merges into an earlier session.
    """
    if table.has_applied(step):
        return
    spans = aggregate_activity_spans(
        events, "user_id", "created_at", SESSION_TIMEOUT
    ).drop("slot")
    with materialized(spans.withColumn("is_new", lit(True))) as spans:
        if table.exists() and not spans.isEmpty():
            candidates = _read_candidate_sessions(table, spans).withColumn(
                "is_new", lit(False)
            )
            spans = spans.unionByName(candidates)
        has_new_events = bool_or("is_new").over(
            Window.partitionBy("user_id", "session_no")
        )
        sessionized = assign_session_numbers(spans, "user_id", SESSION_TIMEOUT)
        with materialized(
            sessionized.withColumn("has_news", has_new_events).filter("has_news")
        ) as affected:
            _upsert_sessions(table, affected, step)


def _quarantine_rejected_lines(quarantine: Table, lines: DataFrame, step: int) -> None:
    if not quarantine.has_applied(step):
        quarantine.append(get_rejected_lines(lines), step=step)


def _read_candidate_sessions(table: Table, spans: DataFrame) -> DataFrame:
    """Read the existing sessions that could merge with the same users' new `spans`.

    Monthly partitions are pruned with a lookback of the longest known session plus the timeout.
    """
    margin_days = SESSION_TIMEOUT.days + 1
    lower = f"trunc(date_sub(date(started_at), {table.progress['longest_days'] + margin_days}), 'month')"
    upper = f"date_add(date(ended_at), {margin_days})"
    month_starts = spans.selectExpr(
        f"explode(sequence({lower}, {upper}, interval 1 month))"
    ).distinct()
    months = [start.year * 100 + start.month for (start,) in month_starts.collect()]
    return table.read(col(PARTITION_COLUMN).isin(months)).join(
        spans, "user_id", "left_semi"
    )


def _upsert_sessions(table: Table, affected: DataFrame, step: int) -> None:
    sessions = affected.groupBy(
        "user_id", col("session_started_at").alias("started_at")
    ).agg(
        F.max("ended_at").alias("ended_at"), F.sum("event_count").alias("event_count")
    )
    max_days = (
        affected.agg(F.max(datediff("ended_at", "session_started_at"))).first()[0] or 0
    )
    progress = {
        "step": step,
        "longest_days": max(max_days, table.progress.get("longest_days", 0)),
    }
    if table.exists():
        superseded_keys = affected.filter("not is_new").select(TIMED_SESSION_KEY)
        table.revise(superseded_keys, lambda _: sessions, **progress)
    else:
        table.append(sessions, **progress)
