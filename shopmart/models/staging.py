"""Staging models: one view per raw table, with id columns prefixed by entity name.

Input rows are already typed. Staging deduplicates users by email and drops orders with a null
id. Nothing else is filtered or cleaned, so that the data tests see the source data as received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from shopmart.functions.text import email_domain, email_local
from shopmart.operators.ranking import get_top_n_per_group
from shopmart.sources.schemas import EXPORT_SCHEMAS

# Raw-to-staging column names for each table. Columns mapped to None are dropped.
_COLUMN_RENAMES = {
    "users": {"id": "user_id"},
    "products": {"id": "product_id", "cost": "product_cost", "name": None},
    "orders": {},
    "order_items": {"id": "order_item_id"},
    "inventory_items": {"id": "inventory_item_id", "cost": "inventory_item_cost"},
    "distribution_centers": {
        "id": "product_distribution_center_id",
        "name": "product_distribution_center_name",
    },
    "events": {"id": "event_id", "browser": "browser_name"},
}

# Raw tables whose rows are filtered during staging.
FILTERED_TABLES = ["users", "orders"]


def users(raw: DataFrame) -> DataFrame:
    """Deduplicate users by email, keeping the latest account. Null emails form one group."""
    latest_users = get_top_n_per_group(
        raw, ["email"], [desc_nulls_last("created_at"), desc("id")]
    )
    email = col("email")
    return _rename_columns(latest_users.drop("rank"), "users").withColumns(
        {"email_domain": email_domain(email), "email_local": email_local(email)}
    )


def products(raw: DataFrame) -> DataFrame:
    return _rename_columns(raw, "products")


def orders(raw: DataFrame) -> DataFrame:
    return raw.filter(col("order_id").isNotNull())


def order_items(raw: DataFrame) -> DataFrame:
    return _rename_columns(raw, "order_items")


def inventory_items(raw: DataFrame) -> DataFrame:
    return _rename_columns(raw, "inventory_items")


def distribution_centers(raw: DataFrame) -> DataFrame:
    return _rename_columns(raw, "distribution_centers")


def events(raw: DataFrame) -> DataFrame:
    return _rename_columns(raw, "events")


def view_sql(table: str, raw_query: str) -> str:
    """Return the staging SQL for `table` over `raw_query`, since catalog views require SQL text."""
    column_mapping = {
        column: _COLUMN_RENAMES[table].get(column, column)
        for column in EXPORT_SCHEMAS[table].names
    }
    columns = ", ".join(f"{old} as {new}" for old, new in column_mapping.items() if new)
    if table == "orders":
        return f"select {columns} from ({raw_query}) where order_id is not null"
    if table == "users":
        rank_expr = "row_number() over (partition by email order by created_at desc nulls last, id desc)"
        return (
            f"select {columns}, get(split(email, '@'), 1) as email_domain, "
            "get(split(email, '@'), 0) as email_local "
            f"from (select *, {rank_expr} as rank from ({raw_query})) where rank = 1"
        )
    return f"select {columns} from ({raw_query})"


def _rename_columns(raw: DataFrame, table: str) -> DataFrame:
    renames = {old: new for old, new in _COLUMN_RENAMES[table].items() if new}
    return raw.drop(*_COLUMN_RENAMES[table].keys() - renames).withColumnsRenamed(
        renames
    )
