"""Shared aggregate expressions that keep metric definitions consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def total(amount: Column | str) -> Column:
    """Sum a monetary amount, ignoring nulls. Return 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is 0."""
    return try_divide(numerator, denominator)


def line_count(condition: Column | None = None) -> Column:
    """Count sold lines, weighted by their order's `copies` and filtered by `condition` if given."""
    copies = col("copies") if condition is None else when(condition, col("copies"))
    return coalesce(F.sum(copies), lit(0))


def weighted_line_sum(amount_col: str) -> Column:
    """Sum `amount_col` over sold lines, weighted by their order's `copies`."""
    return total(col(amount_col).cast("double") * col("copies"))


def sales_measures() -> list[Column]:
    """Return line count, GMV and gross profit aggregates for sold lines joined to inventory units."""
    return [
        line_count().alias("line_count"),
        weighted_line_sum("sale_price").alias("gmv"),
        weighted_line_sum("gross_profit").alias("gross_profit"),
    ]
