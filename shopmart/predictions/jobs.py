"""Prediction jobs that run on a built warehouse or a folder of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopmart.functions.dates import date_key
from shopmart.models.star import Star
from shopmart.predictions import demand, propensity, recommendations, segments
from shopmart.reports.customers import compute_rfm

# By default, data on or after this date is held out from training.
DEFAULT_CUTOFF = date(2024, 7, 1)


def demand_forecast(
    spark: SparkSession, folder: str, start: date = date(2024, 10, 28), weeks: int = 12
) -> DataFrame:
    """Return forecast and actual units per category for `weeks` from `start`, usually a Monday."""
    star = Star.open(spark, folder)
    return demand.forecast_demand(star.sold_lines(), star.dim_products, start, weeks)


def customer_segments(
    spark: SparkSession, folder: str, count: int = 5, seed: int = 42
) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) values and assigned segment."""
    customers = compute_rfm(Star.open(spark, folder).order_sales)
    return segments.with_segments(customers, count, seed)


def session_purchase_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict purchase probability from the first event of each session on or after `cutoff`.

    `purchased` holds the actual outcome.
    """
    return propensity.predict_session_purchase(
        Star.open(spark, folder).stg_events, cutoff
    )


def repeat_purchase_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF, days: int = 180
) -> DataFrame:
    """Predict the probability that each customer as of `cutoff` orders again within `days`.

    `ordered_again` holds the actual outcome.
    """
    return propensity.predict_repeat_purchase(
        Star.open(spark, folder).order_headers, cutoff, days
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend the products that each customer as of `cutoff` is most likely to buy next.

    Only catalogue products that the customer had not bought by then are recommended.
    """
    star = Star.open(spark, folder)
    order_lines = star.sold_lines(by_user=True)
    train_df = order_lines.filter(col("created_date_key") < date_key(lit(cutoff)))
    return recommendations.recommend(train_df, star.dim_products, count)
