"""Web fact tables: page views, sessions and funnel steps.

A bot can generate millions of events in one session, so these hot sessions are processed with
aggregations only, never window functions. Callers can pass `huge_sessions` if they have already
computed the hot session ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from shopmart.functions.dates import date_key, seconds_between
from shopmart.functions.text import parse_page_uri
from shopmart.models.vocabulary import (
    DEFAULT_OUTCOME,
    FUNNEL_STEP_NUMBERS,
    FUNNEL_STEPS,
    PAGE_VIEW_TYPES,
    SESSION_OUTCOMES,
    SESSION_TIMEOUT,
    UNKNOWN_USER_ID,
)
from shopmart.operators.sessions import sessionize
from shopmart.operators.skew import find_hot_keys, isin_null_safe, with_group_aggregates
from shopmart.session import estimate_num_partitions

SESSION_KEY = ["session_id", "user_id"]
FUNNEL_KEY = ["session_id", "user_id", "step_no"]

# Number of events that a single task can sort in memory.
EVENTS_PER_TASK = 1_000_000

# Event columns required by the three fact tables.
_FACT_INPUT_COLUMNS = [
    *SESSION_KEY,
    "event_id",
    "sequence_number",
    "created_at",
    "event_type",
    "uri",
    "traffic_source",
    "browser_name",
]

_ACTION_TYPES = ["cart", "purchase", "cancel"]
_FLAGGED_TYPES = ["product", *_ACTION_TYPES]

# Aggregate function for each session column, applied to both events and partial summaries.
_SESSION_AGGREGATES = {
    "started_at": F.min,
    "ended_at": F.max,
    "event_count": F.sum,
    "page_view_count": F.sum,
    **{f"has_{event_type}": bool_or for event_type in _FLAGGED_TYPES},
    "landed_uri": F.min,
    "exited_uri": F.max,
    "traffic_source": F.min,
    "browser_name": F.min,
}

# Session attributes taken from the first or last non-null value of an event column.
SESSION_ATTRIBUTE_SOURCES = {
    "landed_uri": "uri",
    "exited_uri": "uri",
    "traffic_source": "traffic_source",
    "browser_name": "browser_name",
}


def is_page_view() -> Column:
    return col("event_type").isin(PAGE_VIEW_TYPES)


def known_user_id() -> Column:
    """Return the user id, or null for the unknown user so it is not counted as one person."""
    return nullif(col("user_id"), lit(UNKNOWN_USER_ID))


def parse_events(events: DataFrame) -> DataFrame:
    """Fill null user ids with `UNKNOWN_USER_ID` and parse the URI's product or department."""
    user_id = coalesce("user_id", lit(UNKNOWN_USER_ID))
    return events.withColumns({"user_id": user_id, **parse_page_uri(col("uri"))})


def sessionize_events(events: DataFrame) -> DataFrame:
    """Sessionize logged-in events by inactivity timeout, for logs without usable session ids."""
    user_events = events.filter(col("user_id").isNotNull()).select(
        "event_id", "user_id", "created_at"
    )
    return sessionize(user_events, "user_id", "created_at", SESSION_TIMEOUT)


def page_views(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_page_view()).withColumn(
        "created_date_key", date_key("created_at")
    )


def page_view_fact(
    parsed: DataFrame, huge_sessions: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per page view. The exit is a session's last page view, not its last event."""
    sequence_number = col("sequence_number")
    views = parsed.filter(is_page_view())
    views = with_group_aggregates(
        views, "session_id", {"last": F.max(sequence_number)}, huge_sessions
    )
    # Derive row-level columns after the shuffle to reduce shuffle size.
    return views.select(
        "event_id",
        *SESSION_KEY,
        date_key("created_at").alias("created_date_key"),
        "created_at",
        sequence_number,
        "event_type",
        "uri",
        *[column.alias(name) for name, column in parse_page_uri(col("uri")).items()],
        (sequence_number == 1).alias("is_landing"),
        (sequence_number == col("last")).alias("is_exit"),
    )


def summarize_sessions(parsed: DataFrame) -> DataFrame:
    """Aggregate events by session and user into summaries that can be merged with later ones.

    Attributes are stored with their event's timestamp and id, which determine first and last.
    """

    def with_sort_key(column: str) -> Column:
        value = col(column)
        return when(
            value.isNotNull(), struct("created_at", "event_id", value.alias("value"))
        )

    event_exprs = {
        "started_at": col("created_at"),
        "ended_at": col("created_at"),
        "event_count": lit(1),
        "page_view_count": when(is_page_view(), 1).otherwise(0),
        **{
            f"has_{event_type}": col("event_type").eqNullSafe(event_type)
            for event_type in _FLAGGED_TYPES
        },
        **{
            name: with_sort_key(source)
            for name, source in SESSION_ATTRIBUTE_SOURCES.items()
        },
    }
    return parsed.groupBy(*SESSION_KEY).agg(
        *[
            agg_func(event_exprs[name]).alias(name)
            for name, agg_func in _SESSION_AGGREGATES.items()
        ]
    )


def combine_sessions(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per session and user."""
    return summaries.groupBy(*SESSION_KEY).agg(
        *[agg_func(name).alias(name) for name, agg_func in _SESSION_AGGREGATES.items()]
    )


def as_session_fact(sessions: DataFrame) -> DataFrame:
    outcomes = [
        when(col(f"has_{event_type}"), name)
        for event_type, name in SESSION_OUTCOMES.items()
    ]
    return sessions.withColumns(
        {
            **{name: col(name)["value"] for name in SESSION_ATTRIBUTE_SOURCES},
            "started_date_key": date_key("started_at"),
            "session_duration_sec": seconds_between("started_at", "ended_at"),
            "session_outcome": coalesce(*outcomes, lit(DEFAULT_OUTCOME)),
        }
    )


def build_session_fact(parsed: DataFrame) -> DataFrame:
    """Return one row per session and user, so a mid-session login produces two rows."""
    return as_session_fact(summarize_sessions(parsed))


def get_first_action_times(parsed: DataFrame) -> DataFrame:
    """Return the first cart, purchase and cancel timestamps for each session and user."""
    first_times = [
        F.min(when(col("event_type") == action, col("created_at"))).alias(
            f"first_{action}_at"
        )
        for action in _ACTION_TYPES
    ]
    return parsed.groupBy(*SESSION_KEY).agg(
        F.min("created_at").alias("started_at"), *first_times
    )


def step_name(step_no: Column) -> Column:
    return get(lit(FUNNEL_STEPS), step_no - 1)


def reached_steps_bitmask() -> Column:
    """Aggregate `step_no` into a bitmask with one bit set per step reached."""
    return expr("bit_or(shiftleft(1, step_no))")


def drops_off_at(steps_bitmask: Column, step_no: Column) -> Column:
    """Return whether a session that reached `step_no` never reached the step directly after it."""
    return (step_no < len(FUNNEL_STEPS)) & (bit_get(steps_bitmask, step_no + 1) == 0)


def funnel_hits(parsed: DataFrame) -> DataFrame:
    """Return every funnel event with its `step_no` and `reached_at`."""
    step_no = array_position(lit(FUNNEL_STEPS), col("event_type")).cast("int")
    return parsed.filter(col("event_type").isin(FUNNEL_STEPS)).select(
        *SESSION_KEY, step_no.alias("step_no"), col("created_at").alias("reached_at")
    )


def funnel_fact(
    hits: DataFrame, huge_sessions: Sequence[str] | None = None
) -> DataFrame:
    """Return the time each funnel step was first reached, per session and user.

    Start time and drop-off are computed across all users of a session, so that logging in
    mid-funnel does not count as a drop-off. The steps of each session and user are shuffled
    as a single row and only exploded at the end.
    """
    step_no = col("step_no")
    reached_at = col("reached_at")
    first_times = [F.min(when(step_no == n, reached_at)) for n in FUNNEL_STEP_NUMBERS]
    user_sessions = hits.groupBy(*SESSION_KEY).agg(
        array(*first_times).alias("times"), reached_steps_bitmask().alias("own_steps")
    )
    session_aggs = {
        "entered_at": F.min(array_min("times")),
        "steps": bit_or("own_steps"),
    }
    if huge_sessions is None:
        huge_sessions = find_hot_keys(hits, "session_id")
    reached_steps = (
        with_group_aggregates(user_sessions, "session_id", session_aggs, huge_sessions)
        .select("*", posexplode("times").alias("place", "reached_at"))
        .filter(reached_at.isNotNull())
        .withColumn("step_no", col("place") + 1)
    )
    return reached_steps.select(
        "session_id",
        step_no,
        "user_id",
        date_key(reached_at).alias("reached_date_key"),
        step_name(step_no).alias("step_name"),
        reached_at,
        seconds_between("entered_at", reached_at).alias("time_from_session_start_sec"),
        drops_off_at(col("steps"), step_no).alias("dropped_here"),
    )


@contextmanager
def facts_from_one_shuffle(parsed: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Yield the three web facts by name, sharing one shuffle by session within the context.

    Partitions that do not stay cached are reread from the shuffle files, avoiding a second copy
    on disk. Hot sessions are excluded from this shuffle and processed separately for each fact.
    """
    events = parsed.select(_FACT_INPUT_COLUMNS)
    huge_sessions = find_hot_keys(events, "session_id")
    is_hot = isin_null_safe("session_id", huge_sessions)
    num_partitions = estimate_num_partitions(
        events.sparkSession, events.count(), EVENTS_PER_TASK
    )
    regular_events = events.filter(~is_hot).repartition(num_partitions, "session_id")
    regular_events = regular_events.sortWithinPartitions(*SESSION_KEY).persist(
        StorageLevel.MEMORY_ONLY
    )
    try:
        # Materialize the cache, since Spark only knows its partitioning once it is computed.
        regular_events.count()
        facts = _build_web_facts(regular_events, [])
        if huge_sessions:
            hot_facts = _build_web_facts(events.filter(is_hot), huge_sessions)
            facts = {
                name: df.unionByName(hot_facts[name]) for name, df in facts.items()
            }
        yield facts
    finally:
        regular_events.unpersist()


def _build_web_facts(
    parsed: DataFrame, huge_sessions: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        "fct_pageviews": page_view_fact(parsed, huge_sessions),
        "fct_sessions": build_session_fact(parsed),
        "fct_purchase_funnels": funnel_fact(funnel_hits(parsed), huge_sessions),
    }
