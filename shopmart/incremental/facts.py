"""Incremental upserts for the order and session fact tables.

Each stored row has one internal column, prefixed with `_`, that holds the state needed to merge
it with later rows. The catalog views exclude this column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shopmart.incremental.merge import upsert
from shopmart.models import orders, web
from shopmart.operators.combine import union_all
from shopmart.sources.schemas import BATCH_COLUMN
from shopmart.sources.table import Partitioning, Table, partition_by_month

SESSION_PARTITIONS = partition_by_month("started_at")
ORDER_PARTITIONS = Partitioning(
    "created_date_key", "coalesce(created_date_key div 100, 0)"
)
HAS_HEADER = "_header is not null"

_ORDER_TOTALS = ["order_total_sale", "order_total_cost"]


def merge_sessions(table: Table, events: DataFrame, **progress: object) -> None:
    """Merge staged events into their sessions, regardless of when those sessions started."""
    updates = _to_stored_sessions(web.summarize_sessions(web.parse_events(events)))
    upsert(table, updates, _combine_sessions, web.SESSION_KEY, **progress)


def read_session_fact(table: Table) -> DataFrame:
    return table.read().drop("_picked")


def merge_orders(
    table: Table, headers: DataFrame, lines_with_units: DataFrame, **progress: object
) -> None:
    """Upsert one delivery, replacing earlier order headers and adding line amounts to the totals.

    Totals for lines that arrive before their order are stored in a row with a null header.
    Conflicting headers in one delivery resolve to the maximum, so row order does not matter.
    """
    header_cols = [
        name for name in headers.columns if name not in ("order_id", BATCH_COLUMN)
    ]
    amounts = lines_with_units.selectExpr(
        "order_id",
        "sale_price as order_total_sale",
        "inventory_item_cost as order_total_cost",
    )
    parts = [
        headers.select("order_id", struct(BATCH_COLUMN, *header_cols).alias("_header")),
        amounts,
    ]
    upsert(
        table,
        _combine_orders(union_all(parts)),
        _combine_orders,
        ["order_id"],
        **progress,
    )


def read_order_fact(table: Table) -> DataFrame:
    """Read the order fact table, returning one row per order whose header has arrived."""
    return table.read().filter(HAS_HEADER).drop("_header")


def _to_stored_sessions(summaries: DataFrame) -> DataFrame:
    return web.as_session_fact(
        summaries.withColumn("_picked", struct(*web.SESSION_ATTRIBUTE_SOURCES))
    )


def _combine_sessions(stored: DataFrame) -> DataFrame:
    summaries = stored.drop(*web.SESSION_ATTRIBUTE_SOURCES).select("*", "_picked.*")
    return _to_stored_sessions(web.combine_sessions(summaries))


def _combine_orders(parts: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in _ORDER_TOTALS]
    combined = parts.groupBy("order_id").agg(F.max("_header").alias("_header"), *totals)
    return orders.as_order_fact(combined.select("*", "_header.*"), also=["_header"])
