"""Customer reports, covering users with or without an account.

Window functions run over monthly aggregates per user, never over individual orders, so an
automated account with millions of orders does not skew the window partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    months_between,
    when,
)

from shopmart.functions.dates import (
    date_from_key,
    days_between,
    month_start_from_key,
    year_month,
)
from shopmart.functions.measures import weighted_line_sum, safe_divide, total
from shopmart.models.vocabulary import UNKNOWN_USER_ID
from shopmart.operators.combine import union_all
from shopmart.operators.components import find_connected_components, build_group_edges
from shopmart.operators.ranking import with_quantile_scores
from shopmart.operators.skew import find_hot_keys, adaptive_skew_join, salted_join
from shopmart.sources.scratch import materialize

# Default channel for buyers with no account or no traffic source.
UNKNOWN_CHANNEL = "(unknown)"
RFM_LEVELS = 5


def compute_new_vs_repeat(orders: DataFrame) -> DataFrame:
    """Count new and repeat orders per month, after deduplicating orders.

    Each user has exactly one new order, in the month of their first purchase.
    """
    deduped_orders = orders.groupBy("user_id", "order_id").agg(
        F.min("created_date_key").alias("day")
    )
    user_months = deduped_orders.groupBy(
        "user_id", month_start_from_key("day").alias("month")
    ).count()
    is_first_month = col("month") == F.min("month").over(Window.partitionBy("user_id"))
    return (
        user_months.withColumn("is_first", is_first_month)
        .groupBy(year_month("month").alias("year_month"))
        .agg(count_if("is_first").alias("new_orders"), F.sum("count").alias("orders"))
        .withColumn("repeat_orders", col("orders") - col("new_orders"))
        .withColumn("repeat_share", safe_divide("repeat_orders", "orders"))
        .drop("orders")
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    user_months = orders.select(
        "user_id", month_start_from_key("created_date_key").alias("month")
    ).distinct()
    cohort_counts = (
        user_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort", "month")
        .agg(count(lit(1)).alias("buyers"))
    )
    # Every cohort member buys in the first month, so the maximum buyer count is the cohort size.
    return cohort_counts.select(
        year_month("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "buyers",
        F.max("buyers").over(Window.partitionBy("cohort")).alias("cohort_size"),
    ).withColumn("retention", safe_divide("buyers", "cohort_size"))


def compute_lifetime_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute lifetime order count, sales and gross profit per customer.

    Orders are counted from the headers, so a customer with no lines has zero sales and profit.
    """
    line_amounts = lines.select("user_id", "sale_price", "gross_profit", "copies")
    distinct_orders = orders.select("user_id", "order_id").distinct()
    return (
        union_all([distinct_orders, line_amounts])
        .groupBy("user_id")
        .agg(
            count("order_id").alias("order_count"),
            weighted_line_sum("sale_price").alias("total_sale"),
            weighted_line_sum("gross_profit").alias("gross_profit"),
        )
    )


def _aggregate_orders_by_user(orders: DataFrame, *extra_aggs) -> DataFrame:
    return orders.groupBy("user_id").agg(
        count_distinct("order_id").alias("order_count"),
        total("order_total_sale").alias("total_sale"),
        *extra_aggs,
    )


def compute_rfm(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer.

    Recency is relative to the latest order date in the data, not the run date.
    """
    buyers = materialize(
        _aggregate_orders_by_user(orders, F.max("created_date_key").alias("last_day"))
    )
    latest_order_date = buyers.agg(date_from_key(F.max("last_day"))).scalar()
    return buyers.select(
        "user_id",
        days_between(date_from_key("last_day"), latest_order_date).alias(
            "recency_days"
        ),
        col("order_count").alias("frequency"),
        col("total_sale").alias("monetary"),
    )


def with_rfm_scores(customers: DataFrame) -> DataFrame:
    score_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": F.round(col("monetary") * 100),
    }
    rounded_rfm = customers.withColumn("monetary", F.round("monetary", 2))
    return with_quantile_scores(rounded_rfm, score_exprs, RFM_LEVELS)


def aggregate_purchases_by_channel(orders: DataFrame, users: DataFrame) -> DataFrame:
    order_totals = orders.groupBy("user_id", "order_id").agg(
        total("order_total_sale").alias("sale")
    )
    channels = users.select("user_id", "traffic_source")
    return (
        salted_join(
            order_totals, channels, "user_id", "left", find_hot_keys(orders, "user_id")
        )
        .fillna(UNKNOWN_CHANNEL, "traffic_source")
        .groupBy("traffic_source")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("user_id").alias("buyers"),
            total("sale").alias("gmv"),
        )
    )


def user_month_summary(orders: DataFrame) -> DataFrame:
    user_months = orders.groupBy(
        "user_id", month_start_from_key("created_date_key").alias("month")
    ).agg(
        count(lit(1)).alias("order_count"),
        total("order_total_sale").alias("total_sale"),
        total("order_total_cost").alias("total_cost"),
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("month")
    return user_months.select(
        "user_id",
        year_month("month").alias("year_month"),
        "order_count",
        "total_sale",
        "total_cost",
        (col("total_sale") - col("total_cost")).alias("gross_profit"),
        F.sum("total_sale").over(cumulative_window).alias("cumulative_sale"),
    )


def customer_profile(
    users: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Aggregate orders and sessions to one row per user each, then combine them into profiles."""
    order_metrics = _aggregate_orders_by_user(
        orders, F.max("created_at").alias("last_order_at")
    )
    session_metrics = (
        sessions.filter(col("user_id") != UNKNOWN_USER_ID)
        .groupBy("user_id")
        .agg(
            count(lit(1)).alias("sessions"),
            F.sum("page_view_count").alias("page_views"),
            F.max("ended_at").alias("last_seen_at"),
        )
    )
    registered_users = users.filter(col("user_type") == "registered").select(
        "user_id", "user_type"
    )
    # Use a union and a single aggregation to avoid two full outer joins.
    unioned = union_all([registered_users, order_metrics, session_metrics])
    profiles = unioned.groupBy("user_id").agg(
        *[F.max(c).alias(c) for c in unioned.columns[1:]]
    )
    metric_cols = ["order_count", "total_sale", "sessions", "page_views"]
    return profiles.fillna({"user_type": "inferred", **dict.fromkeys(metric_cols, 0)})


def compute_user_type_mix(
    users: DataFrame, facts: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each fact table's rows by user type, weighted by `copies` where present.

    Facts are pre-aggregated per user to avoid join skew: most web rows belong to the unknown user.
    """
    fact_rows = union_all(
        fact.selectExpr(
            f"'{name}' as fact",
            "user_id",
            "copies" if "copies" in fact.columns else "1L as copies",
        )
        for name, fact in facts.items()
    )
    fact_row_count = F.sum("row_count").over(Window.partitionBy("fact"))
    fallback_user_type = when(col("user_id") == UNKNOWN_USER_ID, "unknown").otherwise(
        "inferred"
    )
    return (
        fact_rows.groupBy("fact", "user_id")
        .agg(F.sum("copies").alias("count"))
        .join(users.select("user_id", "user_type"), "user_id", "left")
        .groupBy("fact", coalesce("user_type", fallback_user_type).alias("user_type"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn("share", safe_divide("row_count", fact_row_count))
    )


def linked_accounts(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Group users transitively linked by a shared email or session.

    `accounts` is the raw users table.
    """
    account_users = accounts.withColumnRenamed("id", "user_id")
    email_edges = build_group_edges(account_users, "email", "user_id")
    session_edges = build_group_edges(events, "session_id", "user_id")
    components = find_connected_components(email_edges.unionByName(session_edges)).toDF(
        "user_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (count(lit(1)) + 1).alias("group_size")
    )
    users = (
        union_all(df.select("user_id") for df in (account_users, events))
        .dropna()
        .distinct()
    )
    user_groups = users.join(components, "user_id", "left").withColumn(
        "group_id", coalesce("group_id", "user_id")
    )
    users_with_group_size = adaptive_skew_join(
        user_groups, group_sizes, "group_id"
    ).fillna(1, "group_size")
    return users_with_group_size.select("user_id", "group_id", "group_size")
