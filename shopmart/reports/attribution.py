"""Attribution of purchases to the traffic sources of the sessions that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date, when

from shopmart.functions.dates import year_month
from shopmart.models.vocabulary import UNKNOWN_USER_ID
from shopmart.models.web import SESSION_KEY
from shopmart.operators.combine import union_all
from shopmart.operators.ranking import with_cumulative_weight

_ATTRIBUTION_MODELS = ["first_touch", "last_touch", "equal_share"]


def purchase_attribution(sessions: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per month and traffic source.

    A journey is a purchasing session plus the user's sessions since their previous purchase. It
    is counted in the month of the purchase. An anonymous purchase is a single-session journey.
    """
    touchpoints = sessions.select(
        *SESSION_KEY, "started_at", "traffic_source", "has_purchase"
    )
    is_anonymous = col("user_id") == UNKNOWN_USER_ID
    anonymous_credits = touchpoints.filter(
        is_anonymous & col("has_purchase")
    ).selectExpr(
        "started_at as purchased_at",
        "traffic_source",
        *[f"1 as {name}" for name in _ATTRIBUTION_MODELS],
    )
    return (
        union_all(
            [
                _compute_journey_credits(touchpoints.filter(~is_anonymous)),
                anonymous_credits,
            ]
        )
        .groupBy(year_month("purchased_at").alias("year_month"), "traffic_source")
        .agg(*[F.sum(name).alias(name) for name in _ATTRIBUTION_MODELS])
    )


def _compute_journey_credits(touchpoints: DataFrame) -> DataFrame:
    """Compute attribution credits per journey and traffic source.

    A journey is identified by the user's running count of earlier purchases. The count is
    bucketed by day and journeys are pre-aggregated to one row per source, so no window partition
    holds all sessions of a highly active user.
    """
    order_by = [col("started_at"), col("session_id")]
    purchase_flag = col("has_purchase").cast("int")
    journey_sessions = with_cumulative_weight(
        touchpoints, ["user_id"], to_date("started_at"), order_by, purchase_flag
    )
    per_source = (
        journey_sessions.filter("weight_before < group_weight")
        .groupBy("user_id", "weight_before", "traffic_source")
        .agg(
            count(lit(1)).alias("visits"),
            F.min(struct(*order_by)).alias("first_visit"),
            F.max(when(col("has_purchase"), col("started_at"))).alias("own_purchase"),
        )
    )
    journey_window = Window.partitionBy("user_id", "weight_before")
    is_first_touch = col("first_visit") == F.min("first_visit").over(journey_window)
    return per_source.select(
        F.max("own_purchase").over(journey_window).alias("purchased_at"),
        "traffic_source",
        is_first_touch.cast("int").alias("first_touch"),
        col("own_purchase").isNotNull().cast("int").alias("last_touch"),
        (col("visits") / F.sum("visits").over(journey_window)).alias("equal_share"),
    )
