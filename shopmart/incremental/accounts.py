"""Account update processing. Each update is a full snapshot of the account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, desc_nulls_last, struct

from shopmart.incremental.deliveries import iter_pending_deliveries
from shopmart.incremental.merge import upsert
from shopmart.models.orders import join_order_lines
from shopmart.operators.combine import union_all
from shopmart.operators.ranking import get_top_n_per_group
from shopmart.operators.skew import adaptive_skew_join
from shopmart.sources.schemas import BATCH_COLUMN
from shopmart.sources.table import Table


def apply_updates(
    table: Table, initial_accounts: DataFrame, updates: DataFrame
) -> None:
    """Upsert accounts from pending deliveries without keeping history (SCD Type 1)."""
    if not table.exists():
        table.append(union_all([initial_accounts, updates.limit(0)]))
    for delivery in iter_pending_deliveries(table, updates=updates):
        upsert(
            table, delivery.rows["updates"], latest_states, ["id"], **delivery.progress
        )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest record for each account. Initial records have a null batch ID."""
    return get_top_n_per_group(states, ["id"], [desc_nulls_last(BATCH_COLUMN)]).drop(
        "rank"
    )


def with_country_at_purchase(
    lines: DataFrame, orders: DataFrame, initial_accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each order row to its lines and add the buyer's purchase-time and current country.

    The lookup is as of the line's delivery, so later country changes never restate past sales.
    """
    # An account has at most one state per delivery. The initial state has a null batch ID,
    # so it sorts first.
    states = union_all(
        [
            initial_accounts.select("id", "country"),
            updates.select("id", BATCH_COLUMN, "country"),
        ]
    )
    country_history = states.groupBy(col("id").alias("user_id")).agg(
        collect_list(struct(BATCH_COLUMN, "country")).alias("states")
    )
    order_lines = join_order_lines(orders, lines).filter("order_item_id is not null")
    states_as_of_purchase = F.filter(
        "states",
        lambda state: state[BATCH_COLUMN].isNull()
        | (state[BATCH_COLUMN] <= col(BATCH_COLUMN)),
    )
    return adaptive_skew_join(order_lines, country_history, "user_id").select(
        "order_item_id",
        "order_id",
        "user_id",
        array_max(states_as_of_purchase)["country"].alias("user_country_at_purchase"),
        array_max("states")["country"].alias("current_country"),
    )
