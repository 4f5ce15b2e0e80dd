"""Jobs that incrementally load deliveries from a folder of raw tables into tables under `output`.

Each job applies only unprocessed data, in delivery order, so it is safe to run whenever files land
and to rerun after an interruption. It returns the updated table. If `database` is given, the table
is also published there as a view that stays up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopmart.incremental import accounts, facts, history, seen_users
from shopmart.incremental.deliveries import iter_pending_deliveries
from shopmart.models import dimensions, orders, staging
from shopmart.models.star import SEEN_USER_TABLES, Star
from shopmart.operators.combine import union_all
from shopmart.session import setting
from shopmart.sources.raw import get_batch, read_deliveries, read_raw
from shopmart.sources.schemas import BATCH_COLUMN
from shopmart.sources.scratch import materialized
from shopmart.sources.table import partition_by_id_range, get_output_table


def int_users_inferred_in_events(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Track when each user was first and last seen in events, excluding late-arriving events."""
    name = "int_users_inferred_in_events"
    table = get_output_table(spark, output, name, seen_users.PARTITIONS, database)
    seen_users.merge_deliveries(table, read_deliveries(spark, folder, "events"))
    return table.read()


def int_users_inferred_in_orders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Track when each user was first and last seen in orders, excluding late-arriving orders."""
    name = "int_users_inferred_in_orders"
    table = get_output_table(spark, output, name, seen_users.PARTITIONS, database)
    seen_users.merge_deliveries(
        table, staging.orders(read_deliveries(spark, folder, "orders"))
    )
    return table.read()


def late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late-arriving rows and users missing from the two seen-user tables, per delivery."""
    sources = {
        "events": read_deliveries(spark, folder, "events"),
        "orders": staging.orders(read_deliveries(spark, folder, "orders")),
    }
    return seen_users.audit_late_rows(
        union_all(
            df.select(lit(name).alias("source"), BATCH_COLUMN, "user_id", "created_at")
            for name, df in sources.items()
        )
    )


def dim_users_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the user dimension with all account updates, adding each user's type at initial load.

    A new account promotes an inferred user, and an email change can demote another user.
    """
    star = Star.from_raw(spark, folder)
    accounts_table = get_output_table(
        spark, output, "accounts", partition_by_id_range("id")
    )
    updates = read_deliveries(spark, folder, "user_updates")
    accounts.apply_updates(accounts_table, star.raw("users"), updates)
    user_ids = union_all(
        star[view].select("user_id") for view in SEEN_USER_TABLES.values()
    )
    with materialized(user_ids.dropna().distinct()) as seen_user_ids:
        current_dim = dimensions.build_user_dim(
            staging.users(accounts_table.read()), seen_user_ids
        )
        previous_dim = dimensions.build_user_dim(star.stg_users, seen_user_ids)
        previous_types = previous_dim.selectExpr(
            "user_id", "user_type as previous_user_type"
        )
        refreshed_dim = current_dim.join(previous_types, "user_id", "left")
        return get_output_table(spark, output, "dim_users", database=database).replace(
            refreshed_dim
        )


def dim_users_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Update the SCD Type 2 user history, with validity ranges expressed as batch IDs.

    This supports point-in-time reporting on facts. A version is closed when an attribute or
    the user's type changes, or when the user is removed from the dimension.
    """
    table = get_output_table(
        spark, output, "dim_users_history", history.PARTITIONS, database
    )
    visitors = read_deliveries(spark, folder, "events").select("user_id", BATCH_COLUMN)
    buyers = read_deliveries(spark, folder, "orders").selectExpr(
        "if(order_id is null, null, user_id) as user_id", BATCH_COLUMN
    )
    updates = read_deliveries(spark, folder, "user_updates")
    initial_accounts = read_raw(spark, folder, "users")
    history.apply_deliveries(
        table, initial_accounts, updates, visitors.unionByName(buyers)
    )
    return table.read()


def order_country_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with the buyer's country at load time and their current country."""
    return accounts.with_country_at_purchase(
        staging.order_items(read_deliveries(spark, folder, "order_items")),
        staging.orders(read_raw(spark, folder, "orders")),
        read_raw(spark, folder, "users"),
        read_deliveries(spark, folder, "user_updates"),
    )


def merge_fct_orders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert the order fact table: one row per order with its latest header and line totals."""
    table = get_output_table(spark, output, "merged_orders", facts.ORDER_PARTITIONS)
    if database:
        table.publish(f"{database}.merged_orders", facts.HAS_HEADER)
    headers = staging.orders(read_deliveries(spark, folder, "orders"))
    lines = staging.order_items(read_deliveries(spark, folder, "order_items"))
    units = staging.inventory_items(read_raw(spark, folder, "inventory_items"))
    if pending := list(iter_pending_deliveries(table, headers=headers, lines=lines)):
        costed_lines = orders.with_inventory_units(
            union_all(delivery.rows["lines"] for delivery in pending), units
        )
        amounts = costed_lines.select(
            "order_id", BATCH_COLUMN, "sale_price", "inventory_item_cost"
        )
        with materialized(amounts) as amounts:
            for delivery in pending:
                batch_amounts = get_batch(amounts, delivery.number)
                facts.merge_orders(
                    table, delivery.rows["headers"], batch_amounts, **delivery.progress
                )
    return facts.read_order_fact(table)


def merge_fct_sessions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Merge all events into the session fact table, updating only the sessions a delivery affects."""
    table = get_output_table(
        spark, output, "merged_sessions", facts.SESSION_PARTITIONS, database
    )
    events = staging.events(read_deliveries(spark, folder, "events"))
    # Request more splits: Spark sizes them from all files, but a later delivery is a small fraction.
    min_partitions = 8 * spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.files.minPartitionNum", str(min_partitions)):
        for delivery in iter_pending_deliveries(table, events=events):
            facts.merge_sessions(table, delivery.rows["events"], **delivery.progress)
    return facts.read_session_fact(table)
