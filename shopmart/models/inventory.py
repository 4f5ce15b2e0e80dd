"""The inventory item fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, greatest, lit, when

from shopmart.functions.dates import date_key, to_calendar_date, days_between


def build_inventory_fact(units: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build one row per inventory item, with its days in stock.

    Unsold items are aged to the latest receipt or sale in the data rather than the run date, so
    the output is deterministic. With `as_of`, returns a point-in-time snapshot at the end of that
    day: items received later are excluded and items sold later are treated as unsold.
    """
    if as_of is None:
        last_activity = units.agg(F.max(greatest("created_at", "sold_at"))).scalar()
        return _build_fact_as_of(units, to_calendar_date(last_activity))
    as_of_date = lit(as_of)
    received_units = units.filter(
        col("created_at") < date_add(as_of_date, 1).cast("timestamp_ntz")
    )
    sold_at = when(to_calendar_date("sold_at") <= as_of_date, col("sold_at"))
    return _build_fact_as_of(received_units.withColumn("sold_at", sold_at), as_of_date)


def _build_fact_as_of(units: DataFrame, as_of_date: Column) -> DataFrame:
    return units.select(
        "inventory_item_id",
        "product_id",
        "product_distribution_center_id",
        date_key("created_at").alias("created_date_key"),
        "inventory_item_cost",
        date_key("sold_at").alias("sold_date_key"),
        days_between(
            "created_at", coalesce(to_calendar_date("sold_at"), as_of_date)
        ).alias("days_in_stock"),
        col("sold_at").isNotNull().alias("is_sold"),
    )
