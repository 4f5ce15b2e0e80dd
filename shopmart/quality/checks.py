"""Generic DataFrame checks. Each returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit
from pyspark.sql.types import LongType

from shopmart.functions.measures import line_count
from shopmart.operators.combine import union_all
from shopmart.sources.scratch import materialize


def find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return the `rule` name for every row where its SQL condition is false. Null results pass.

    All rules are evaluated in a single scan that only emits failing rows.
    """
    invalid_df = df.filter(
        " or ".join(f"not ({condition})" for condition in rules.values())
    )
    rule_names_sql = ", ".join(
        f"if(not ({condition}), '{name}', null)" for name, condition in rules.items()
    )
    return invalid_df.selectExpr(f"explode(array({rule_names_sql})) as rule").filter(
        "rule is not null"
    )


def build_not_null_rules(columns: Sequence[str]) -> dict[str, str]:
    return {column: f"{column} is not null" for column in columns}


def find_duplicate_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicate combination of `columns` with its `row_count`."""
    return _count_by(df, *columns).filter("row_count > 1")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicate `value` in a column with its `row_count`. Nulls are ignored."""
    values = df.selectExpr(f"{column} as value").filter("value is not null")
    if not isinstance(values.schema["value"].dataType, LongType):
        return find_duplicate_combinations(values, ["value"])
    # Nearly all ids are unique, so partial aggregation by id does not reduce the shuffle. Ids
    # are mostly sequential, so pack the counts of eight consecutive ids into one row.
    counters_sql = ", ".join(f"count_if((value & 7) = {offset})" for offset in range(8))
    return (
        values.groupBy(expr("value & -8 as lowest"))
        .agg(expr(f"array({counters_sql}) as counters"))
        .selectExpr("lowest", "posexplode(counters) as (place, row_count)")
        .filter("row_count > 1")
        .selectExpr("lowest + place as value", "row_count")
    )


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return each `value` not in `accepted_values` with its `row_count`. Nulls are ignored."""
    values = df.selectExpr(f"{column} as value")
    return _count_by(values.filter(~col("value").isin(list(accepted_values))), "value")


def count_foreign_keys(df: DataFrame, relationships: Mapping[str, str]) -> DataFrame:
    """Return the `row_count` of each non-null `value` in the integer foreign key columns.

    `relationships` maps each `column_name` to its `parent` table. Pre-aggregating leaves one
    lookup per distinct key, regardless of how many rows reference it.
    """
    keys_sql = ", ".join(f"bigint({column})" for column in relationships)
    values = df.selectExpr(f"posexplode(array({keys_sql})) as (place, value)")
    return _count_by(values.filter("value is not null"), "place", "value").select(
        get(lit(list(relationships)), "place").alias("column_name"),
        get(lit(list(relationships.values())), "place").alias("parent"),
        "value",
        "row_count",
    )


def find_orphan_keys(
    key_counts: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows from `count_foreign_keys` whose value is missing from the parent table.

    `parent_keys` holds a single-column DataFrame per parent. Each parent is joined separately
    so that Spark can broadcast the small ones.
    """
    key_counts = materialize(key_counts)
    return union_all(
        key_counts.filter(col("parent") == parent).join(
            keys.toDF("value"), "value", "left_anti"
        )
        for parent, keys in parent_keys.items()
    )


def find_item_count_mismatches(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return orders whose `num_of_item` differs from the number of lines joined to them.

    Each order row matches all of its `order_lines`, so duplicate orders are also reported.
    Both sides are pre-aggregated and their counts multiplied to avoid join fan-out.
    """
    order_counts = _count_by(
        orders.filter("num_of_item is not null"), "order_id", "num_of_item"
    )
    line_counts = order_lines.groupBy("order_id").agg(line_count().alias("lines"))
    return (
        order_counts.join(line_counts, "order_id", "left")
        .selectExpr(
            "order_id",
            "num_of_item as num_of_item_in_orders",
            "row_count * coalesce(lines, 0) as actual_items",
        )
        .filter("num_of_item_in_orders != actual_items")
    )


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(expr("count(*) as row_count"))
