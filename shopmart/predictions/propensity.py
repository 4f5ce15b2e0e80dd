"""Logistic regression models for session purchase and repeat purchase propensity.

Identical training rows are aggregated into one weighted row, so training iterates over the
aggregate rather than over every session or customer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    expr,
    floor,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from shopmart.functions.dates import date_from_key
from shopmart.sources.scratch import materialize, materialized

# Each session feature value is hashed to one of this many coefficients.
NUM_HASH_FEATURES = 1 << 16

_SESSION_FEATURES = ["traffic_source", "browser_name", "event_type", "login"]
_CUSTOMER_FEATURES = ["order_days", "weeks_silent", "months_known"]


def predict_session_purchase(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the purchase probability of each session that starts on or after `cutoff`.

    Features come from the session's first event. The model is trained on events before `cutoff`.
    """
    is_before_cutoff = col("created_at") < lit(cutoff).cast("timestamp_ntz")
    is_purchase = col("event_type").eqNullSafe("purchase")
    first_event = F.min(struct("created_at", "sequence_number", *_SESSION_FEATURES))
    sessions = materialize(
        events.withColumn("login", when(col("user_id").isNull(), "out").otherwise("in"))
        .groupBy("session_id")
        .agg(
            first_event.alias("first_event"),
            bool_or(is_purchase).alias("purchased"),
            bool_or(is_purchase & is_before_cutoff).alias("label"),
        )
        .select("session_id", "first_event.*", "purchased", "label")
    )
    train_df = (
        sessions.filter(is_before_cutoff).groupBy(*_SESSION_FEATURES, "label").count()
    )
    predictions = _fit_and_predict(
        sessions.filter(~is_before_cutoff), train_df, _with_session_features
    )
    return predictions.selectExpr(
        "session_id", "purchased", "chance as purchase_probability"
    )


def predict_repeat_purchase(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict the probability that each customer as of `cutoff` orders within `horizon_days`.

    The model is trained on a snapshot from a year earlier to match seasonality. If there is not
    enough history, it falls back to the snapshot from `horizon_days` before `cutoff`.
    """
    year_ago, fallback_date = (
        cutoff - timedelta(days=lookback)
        for lookback in (max(365, horizon_days), horizon_days)
    )
    snapshots = materialize(
        _build_customer_snapshots(
            orders, sorted({year_ago, fallback_date, cutoff}), horizon_days
        )
    )

    def get_snapshot(snapshot_date: date) -> DataFrame:
        return snapshots.filter(col("as_of") == lit(snapshot_date))

    train_snapshot = get_snapshot(
        fallback_date if get_snapshot(year_ago).isEmpty() else year_ago
    )
    train_df = train_snapshot.groupBy(*_CUSTOMER_FEATURES, "label").count()
    predictions = _fit_and_predict(
        get_snapshot(cutoff), train_df, _with_customer_features
    )
    return predictions.selectExpr(
        "user_id", "label as ordered_again", "chance as repeat_probability"
    )


def _build_customer_snapshots(
    orders: DataFrame, snapshot_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build customer features as of the start of each snapshot date, with repeat purchase labels.

    Orders are deduplicated by customer and day, which also handles duplicate source records.
    """
    order_days = orders.select(
        "user_id", date_from_key("created_date_key").alias("day")
    ).distinct()

    def build_snapshot(snapshot_date: date) -> Column:
        days_since_order = datediff(lit(snapshot_date), "day")
        return struct(
            lit(snapshot_date).alias("as_of"),
            count_if(days_since_order > 0).alias("order_days"),
            floor(F.min(when(days_since_order > 0, days_since_order)) / 7).alias(
                "weeks_silent"
            ),
            floor(F.max(days_since_order) / 30).alias("months_known"),
            bool_or(days_since_order.between(1 - horizon_days, 0)).alias("label"),
        )

    return (
        order_days.groupBy("user_id")
        .agg(array(*map(build_snapshot, snapshot_dates)).alias("snapshots"))
        .select("user_id", inline("snapshots"))
        .filter("order_days > 0")
    )


def _with_session_features(sessions: DataFrame) -> DataFrame:
    """Add hashed `features`, encoding nulls as a sentinel because `FeatureHasher` ignores them."""
    encoded_cols = {
        name: expr(f"ifnull('=' || {name}, '')") for name in _SESSION_FEATURES
    }
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=_SESSION_FEATURES, outputCol="features"
    )
    return hasher.transform(sessions.withColumns(encoded_cols))


def _with_customer_features(customers: DataFrame) -> DataFrame:
    features = array(*map(log1p, _CUSTOMER_FEATURES), col("weeks_silent") / 52)
    return customers.withColumn("features", array_to_vector(features))


def _fit_and_predict(
    df: DataFrame, train_df: DataFrame, with_features: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Fit on `train_df`, weighted by `count`, and add the positive-class probability as `chance`."""
    with materialized(train_df) as train_df:
        label_counts = dict(train_df.groupBy("label").agg(F.sum("count")).collect())
        num_examples = sum(label_counts.values())
        if len(label_counts) < 2:
            # With fewer than two classes, fall back to the Laplace-smoothed base rate.
            return df.withColumn(
                "chance", lit((label_counts.get(True, 0) + 1) / (num_examples + 2))
            )
        # A standard normal prior on each coefficient (L2) shrinks rare values towards the average.
        estimator = LogisticRegression(
            weightCol="count", regParam=1 / num_examples, standardization=False
        )
        labelled_df = train_df.withColumn("label", col("label").cast("double"))
        model = estimator.fit(with_features(labelled_df))
    probability = vector_to_array(col("probability"))[1]
    return model.transform(with_features(df)).withColumn("chance", probability)
