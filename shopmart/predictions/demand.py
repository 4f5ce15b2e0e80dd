"""Weekly unit demand forecast per category: recent level times a shop-wide seasonal index.

Weekly sales per category are too sparse to estimate seasonality, so it is pooled across all
categories. Everything after the first aggregation works on one row per category and week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    when,
)

from shopmart.functions.dates import date_from_key
from shopmart.functions.measures import line_count, safe_divide
from shopmart.sources.scratch import materialize

WEEKS_PER_YEAR = 52
# The demand level is the mean over this many weeks before the forecast starts.
LEVEL_WEEKS = 26
# Holidays shift between weeks from year to year, so each past week is smoothed with its neighbours.
NEIGHBOUR_WEIGHTS = {-1: 0.25, 0: 0.5, 1: 0.25}


def forecast_demand(
    order_lines: DataFrame, products: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Return forecast and actual units for `weeks` from `start`, per category with prior sales."""
    weekly_units = materialize(_aggregate_weekly_units(order_lines, products, start))
    week, units = col("week"), col("units")
    history = weekly_units.filter(week < 0)
    first_week = history.agg(F.min(week)).scalar()

    recent_units = F.sum(when(week >= -LEVEL_WEEKS, units).otherwise(0))
    levels = history.groupBy("category").agg(recent_units.alias("recent_units"))
    forecast_grid = levels.withColumn("week", explode(lit(list(range(weeks)))))
    actuals = weekly_units.toDF("actual_category", "actual_week", "actual_units")
    join_condition = expr("category <=> actual_category and week = actual_week")
    level = col("recent_units") / least(-first_week, lit(LEVEL_WEEKS))
    return (
        forecast_grid.join(_compute_seasonal_indices(history, weeks), "week", "left")
        .join(actuals, join_condition, "left")
        .select(
            "category",
            date_add(lit(start), 7 * week).alias("week_start"),
            coalesce("actual_units", lit(0)).alias("actual_units"),
            (level * coalesce("index", lit(1.0))).alias("forecast_units"),
        )
    )


def _aggregate_weekly_units(
    order_lines: DataFrame, products: DataFrame, start: date
) -> DataFrame:
    """Sum units per category and `week`, where week 0 begins at `start`."""
    week = floor(datediff(date_from_key("created_date_key"), lit(start)) / 7).cast(
        "int"
    )
    return (
        order_lines.groupBy("product_id", week.alias("week"))
        .agg(line_count().alias("units"))
        .join(products.filter(col("category").isNotNull()), "product_id")
        .groupBy("category", "week")
        .agg(F.sum("units").alias("units"))
    )


def _compute_seasonal_indices(history: DataFrame, weeks: int) -> DataFrame:
    """Return each forecast `week`'s ratio of prior-year demand to the preceding demand level.

    Only years whose `LEVEL_WEEKS` lookback is fully covered by the data are included.
    """
    week, units = col("week"), col("units")
    num_years = floor(
        (-history.agg(F.min(week)).scalar() - LEVEL_WEEKS) / WEEKS_PER_YEAR
    )
    # Shift prior years forward to align their weeks with the forecast year.
    aligned_df = (
        history.groupBy(week)
        .agg(F.sum(units).alias("units"))
        .withColumn("years", num_years.cast("int"))
        .filter("years >= 1")
        .withColumn("year", explode(sequence(lit(1), col("years"))))
        .select((week + WEEKS_PER_YEAR * col("year")).alias("past_week"), units)
        .withColumn("week", explode(lit(list(range(weeks)))))
    )
    past_week = col("past_week")
    weights = [
        when(past_week == week + offset, weight)
        for offset, weight in NEIGHBOUR_WEIGHTS.items()
    ]
    level = F.sum(when(past_week.between(-LEVEL_WEEKS, -1), units)) / LEVEL_WEEKS
    smoothed_units = F.sum(coalesce(*weights, lit(0.0)) * units)
    return aligned_df.groupBy(week).agg(
        safe_divide(smoothed_units, level).alias("index")
    )
