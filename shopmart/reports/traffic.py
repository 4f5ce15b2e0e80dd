"""Web traffic reports. The unknown user represents many visitors and is excluded from user counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_get,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    when,
    zeroifnull,
)

from shopmart.functions.dates import (
    date_from_key,
    to_calendar_date,
    iso_year_week,
    int_div,
    year_month,
)
from shopmart.functions.measures import safe_divide
from shopmart.models import web
from shopmart.models.vocabulary import FUNNEL_STEP_NUMBERS
from shopmart.operators.absorption import compute_absorption_probabilities
from shopmart.operators.combine import union_all
from shopmart.operators.ranking import get_top_n, with_cumulative_weight
from shopmart.operators.successors import count_transitions
from shopmart.sources.scratch import materialize

# Rolling window lengths, in days.
ROLLING_DAYS = {"dau": 1, "wau": 7, "mau": 30}

# Log2 of the HyperLogLog register count: 8 kB per sketch and a standard error below 1%.
HLL_LG_CONFIG_K = 14

_DEPARTMENT_PAGE_COLUMNS = [
    "viewed_department_gender",
    "viewed_category",
    "viewed_brand",
]
_PERIOD_LABELS = {
    "day": lambda day: day.cast("string"),
    "week": iso_year_week,
    "month": year_month,
}
_SKETCH_FAN_IN = 256


def _get_active_user_days(events: DataFrame) -> DataFrame:
    """Return one row per user and day. A day's logged-out events yield one null-user row."""
    return events.select(
        "user_id", to_calendar_date("created_at").alias("date")
    ).distinct()


def _explode_by_grain(daily: DataFrame, grains: list[str]) -> DataFrame:
    """Explode each row into one row per grain, replacing `date` with the period start."""
    period_starts = [
        struct(
            lit(grain).alias("grain"),
            (col("date") if grain == "day" else trunc("date", grain)).alias("period"),
        )
        for grain in grains
    ]
    return daily.select(inline(array(*period_starts)), "*").drop("date")


def _with_period_label(periods: DataFrame) -> DataFrame:
    labels = [
        when(col("grain") == grain, format_label(col("period")))
        for grain, format_label in _PERIOD_LABELS.items()
    ]
    return periods.withColumn("period", coalesce(*labels))


def active_users(events: DataFrame) -> DataFrame:
    by_period = _explode_by_grain(
        _get_active_user_days(events), ["day", "week", "month"]
    ).groupBy("grain", "period")
    return _with_period_label(
        by_period.agg(count_distinct("user_id").alias("active_users"))
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count exact distinct users over rolling windows without exploding user-level rows.

    Each user is counted through their most recent active day. It is therefore enough to group
    users by active day and days until their next activity, then explode the aggregated counts.
    """
    max_window_days = max(ROLLING_DAYS.values())
    next_active_date = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    interval_counts = (
        _get_active_user_days(events)
        .withColumn(
            "days", least(datediff(next_active_date, "date"), lit(max_window_days))
        )
        .groupBy("date", "days")
        .agg(count("user_id").alias("users"))
    )
    counts_by_age = interval_counts.withColumn(
        "age", explode(sequence(lit(0), col("days") - 1))
    )
    date_range = events.selectExpr(
        "date(min(created_at)) as date", "date(max(created_at)) as last"
    )
    date_spine = date_range.withColumn(
        "age", explode(sequence(lit(0), datediff("last", "date")))
    )
    rolling_counts = [
        zeroifnull(F.sum(when(col("age") < days, col("users")))).alias(name)
        for name, days in ROLLING_DAYS.items()
    ]
    return (
        union_all([counts_by_age, date_spine])
        .groupBy(date_add("date", col("age")).alias("date"))
        .agg(*rolling_counts, expr("count(last) > 0 as in_calendar"))
        .filter("in_calendar")
        .select("date", *ROLLING_DAYS, safe_divide("dau", "mau").alias("stickiness"))
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of users per day and traffic source."""
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy(to_calendar_date("created_at").alias("date"), "traffic_source")
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"))
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Count daily events (exact) and users (approximate). Streaming keeps one state row per day."""
    estimated_users = hll_sketch_estimate(hll_sketch_agg("user_id", HLL_LG_CONFIG_K))
    return events.groupBy(to_calendar_date("created_at").alias("date")).agg(
        count(lit(1)).alias("event_count"),
        count_if(col("user_id").isNull()).alias("logged_out_events"),
        estimated_users.alias("active_users"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    by_period = _explode_by_grain(sketches, ["week", "month"]).groupBy(
        "grain", "period", "traffic_source"
    )
    estimated_users = hll_sketch_estimate(hll_union_agg("users"))
    return _with_period_label(by_period.agg(estimated_users.alias("active_users")))


def compute_session_cvr(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy(
            date_from_key("started_date_key").alias("date"),
            web.known_user_id().isNotNull().alias("logged_in"),
        )
        .agg(
            count(lit(1)).alias("sessions"),
            count_if("has_purchase").alias("purchase_sessions"),
        )
        .withColumn("cvr", safe_divide("purchase_sessions", "sessions"))
    )


def compute_bounce_rate(sessions: DataFrame) -> DataFrame:
    bounces = count_if(col("page_view_count") == 1)
    return (
        sessions.groupBy("traffic_source")
        .agg(count(lit(1)).alias("sessions"), bounces.alias("bounces"))
        .withColumn("bounce_rate", safe_divide("bounces", "sessions"))
    )


def compute_funnel_dropoff(funnel: DataFrame) -> DataFrame:
    """Compute drop-off per step, counting a session once even if several of its users reached it."""
    sessions = funnel.groupBy("session_id").agg(
        web.reached_steps_bitmask().alias("steps")
    )
    bitmask_counts = sessions.groupBy("steps").count()
    steps_bitmask = col("steps")
    step_no = col("step_no")
    dropped_sessions = when(
        web.drops_off_at(steps_bitmask, step_no), col("count")
    ).otherwise(0)
    return (
        bitmask_counts.withColumn("step_no", explode(lit(FUNNEL_STEP_NUMBERS)))
        .filter(bit_get(steps_bitmask, step_no) == 1)
        .groupBy("step_no", web.step_name(step_no).alias("step_name"))
        .agg(
            F.sum("count").alias("reached_sessions"),
            F.sum(dropped_sessions).alias("dropped_sessions"),
        )
        .withColumn("drop_rate", safe_divide("dropped_sessions", "reached_sessions"))
    )


def funnel_step_times(funnel: DataFrame) -> DataFrame:
    """Compute exact time-to-step percentiles from a histogram with one row per step and second."""
    seconds = col("time_from_session_start_sec")
    histogram = funnel.groupBy("step_no", seconds).count()
    cumulative_histogram = with_cumulative_weight(
        materialize(histogram),
        ["step_no"],
        int_div(seconds, 3600),
        [seconds],
        col("count"),
    )

    def percentile(percent: int) -> Column:
        scaled_cumulative_count = 100 * (col("weight_before") + col("count"))
        return F.min(
            when(scaled_cumulative_count >= percent * col("group_weight"), seconds)
        )

    return cumulative_histogram.groupBy(
        "step_no", web.step_name(col("step_no")).alias("step_name")
    ).agg(
        F.sum("count").alias("visits"),
        percentile(50).alias("median_sec"),
        percentile(90).alias("p90_sec"),
    )


def rank_products_by_views(page_views: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` products by views. Only these get the costly distinct session count."""
    product_views = page_views.filter(col("viewed_product_id") != "")
    view_counts = product_views.groupBy("viewed_product_id").agg(
        count(lit(1)).alias("views")
    )
    top_products = get_top_n(
        view_counts, limit, desc("views"), asc("viewed_product_id")
    )
    return (
        product_views.join(top_products, "viewed_product_id")
        .groupBy(*top_products.columns)
        .agg(count_distinct("session_id").alias("sessions"))
    )


def department_page_views(page_views: DataFrame) -> DataFrame:
    return (
        page_views.filter(col("viewed_department_gender") != "")
        .groupBy(*_DEPARTMENT_PAGE_COLUMNS)
        .agg(
            count(lit(1)).alias("views"),
            count_distinct("session_id").alias("sessions"),
            count_distinct(web.known_user_id()).alias("users"),
        )
    )


def count_landings_and_exits(page_views: DataFrame) -> DataFrame:
    return (
        page_views.groupBy("uri")
        .agg(
            count(lit(1)).alias("views"),
            count_if("is_landing").alias("landings"),
            count_if("is_exit").alias("exits"),
        )
        .withColumn("exit_rate", safe_divide("exits", "views"))
    )


def find_frequent_pages(
    page_views: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Return all pages with at least `min_share` of views, and none below `min_share - max_error`.

    Runs in one pass with fixed memory, regardless of URI cardinality. The count error is less
    than half of `max_error` times total views. Per-task sketches are merged in two stages.
    """
    # A frequent-items sketch with n counters has an error of at most 3.5 / n of its input size.
    num_counters = int(8 / max_error)
    share_threshold = min_share - max_error / 2
    sketches = (
        page_views.filter(col("uri").isNotNull())
        .groupBy(spark_partition_id() % _SKETCH_FAN_IN)
        .agg(
            expr(f"approx_top_k_accumulate(uri, {num_counters})").alias("sketch"),
            count(lit(1)).alias("views"),
        )
    )
    # Combining sketches fails on empty input. Grouping by a constant makes Spark skip that case.
    merged_sketch = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("views").alias("all_views"),
    )
    top_pages = expr(
        f"approx_top_k_estimate(sketch, {int(1 / (min_share - max_error)) + 1})"
    )
    return (
        merged_sketch.select("all_views", inline(top_pages))
        .filter(col("count") >= share_threshold * col("all_views"))
        .select(col("item").alias("uri"), col("count").alias("views"))
    )


def compute_page_purchase_probability(events: DataFrame, tolerance: float) -> DataFrame:
    """Compute each page's eventual purchase probability from a Markov chain of page transitions."""
    is_purchase = col("event_type").eqNullSafe("purchase")
    page_events = events.filter(col("uri").isNotNull() | is_purchase).select(
        "session_id",
        "sequence_number",
        "created_at",
        "event_id",
        struct(is_purchase.alias("is_purchase"), "uri").alias("page"),
    )
    order_by = ["sequence_number", "created_at", "event_id", "page"]
    next_is_purchase = col("successor.is_purchase").eqNullSafe(True)
    transitions = materialize(
        count_transitions(page_events, "session_id", order_by, "page")
        .filter(~col("page.is_purchase"))
        .select(
            col("page.uri").alias("state"),
            when(~next_is_purchase, col("successor.uri")).alias("target"),
            next_is_purchase.alias("wins"),
            "count",
        )
    )
    visits = transitions.groupBy("state").agg(F.sum("count").alias("visits"))
    page_probabilities = visits.join(
        compute_absorption_probabilities(transitions, tolerance), "state"
    )
    return page_probabilities.selectExpr(
        "state as uri", "visits", "chance as purchase_chance"
    )
