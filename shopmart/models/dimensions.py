"""The four conformed dimensions shared by the fact tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    dayofmonth,
    get,
    lit,
    month,
    when,
    year,
)

from shopmart.functions.dates import date_key, iso_year_week, year_month
from shopmart.models.vocabulary import UNKNOWN_USER_ID
from shopmart.operators.combine import union_all

# The date dimension spans FIRST_DAY through December 31 of the current year + YEARS_AHEAD.
FIRST_DAY = date(2016, 1, 1)
YEARS_AHEAD = 2
# Fixed current date for jobs whose output would otherwise depend on the run date.
PINNED_TODAY = date(2026, 12, 4)

# Weekday names from Monday to Sunday, in English and Japanese.
WEEKDAYS_EN = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
WEEKDAYS_JA = ["月", "火", "水", "木", "金", "土", "日"]

USER_ATTRIBUTES = ["email_domain", "country", "traffic_source", "created_at"]


def build_date_dim(spark: SparkSession, today: date | None = None) -> DataFrame:
    """Build the date dimension, one row per day. No other model depends on the run date."""
    last_day = date((today or datetime.now(UTC)).year + YEARS_AHEAD, 12, 31)
    days = spark.range(0, (last_day - FIRST_DAY).days + 1, numPartitions=1)
    weekday = F.weekday("date")
    return days.select(
        date_add(lit(FIRST_DAY), col("id").cast("int")).alias("date")
    ).select(
        date_key("date").alias("date_key"),
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        dayofmonth("date").alias("day"),
        iso_year_week("date").alias("iso_year_week"),
        year_month("date").alias("year_month"),
        get(lit(WEEKDAYS_EN), weekday).alias("day_of_week_en"),
        get(lit(WEEKDAYS_JA), weekday).alias("day_of_week_ja"),
        (weekday >= WEEKDAYS_EN.index("Saturday")).alias("is_weekend"),
    )


def distribution_centers(distribution_centers: DataFrame) -> DataFrame:
    return distribution_centers.drop("latitude", "longitude")


def build_product_dim(products: DataFrame) -> DataFrame:
    hierarchy_columns = ["department", "category", "brand", "sku"]
    return products.select(
        "product_id",
        *hierarchy_columns,
        "retail_price",
        "product_cost",
        "distribution_center_id",
    )


def aggregate_seen_users(activity: DataFrame) -> DataFrame:
    """Return each user's first-seen and last-seen timestamps in events or orders."""
    return (
        activity.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("first_seen_at"),
            F.max("created_at").alias("last_seen_at"),
        )
    )


def select_registered_users(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "user_id", *USER_ATTRIBUTES, lit("registered").alias("user_type")
    )


def build_user_dim(accounts: DataFrame, *activity_dfs: DataFrame) -> DataFrame:
    """Build one row for every user a fact can reference, so joins never drop sales or visits.

    Staged accounts are `registered`. Other users in `activity_dfs` are `inferred`, and a single
    `unknown` member represents all anonymous visitors; both have null attributes.
    """
    unknown_member = accounts.sparkSession.range(
        UNKNOWN_USER_ID, UNKNOWN_USER_ID + 1, numPartitions=1
    )
    referenced_ids = union_all(
        [*(df.select("user_id") for df in activity_dfs), unknown_member.toDF("user_id")]
    )
    fallback_type = when(col("user_id") == UNKNOWN_USER_ID, "unknown").otherwise(
        "inferred"
    )
    members = select_registered_users(accounts).join(
        referenced_ids.distinct(), "user_id", "full"
    )
    return members.withColumn("user_type", coalesce("user_type", fallback_type))
