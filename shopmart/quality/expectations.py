"""Data quality expectations for each model. Declare new data tests here."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from shopmart.models import vocabulary


@dataclass(frozen=True)
class Expectations:
    """The data tests declared for one model.

    `relationships` maps each foreign key column to the dimension it references. `expressions`
    holds named SQL conditions that must not evaluate to false for any row.
    """

    unique: Sequence[str] = ()
    unique_combination: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence] = field(default_factory=dict)
    relationships: Mapping[str, str] = field(default_factory=dict)
    expressions: Mapping[str, str] = field(default_factory=dict)


_CENTER_EXPECTATIONS = Expectations(
    unique=["product_distribution_center_id"],
    not_null=["product_distribution_center_id", "product_distribution_center_name"],
)
_SEEN_USER_EXPECTATIONS = Expectations(
    unique=["user_id"], not_null=["user_id", "first_seen_at", "last_seen_at"]
)
_STEPS_MATCH_NAMES = " or ".join(
    f"(step_no = {number} and step_name = '{name}')"
    for number, name in enumerate(vocabulary.FUNNEL_STEPS, start=1)
)

STAGING_EXPECTATIONS = {
    "stg_users": Expectations(
        unique=["user_id", "email"], not_null=["user_id", "email"]
    ),
    "stg_products": Expectations(
        unique=["product_id"],
        not_null=[
            "product_id",
            "product_cost",
            "retail_price",
            "department",
            "sku",
            "distribution_center_id",
        ],
    ),
    "stg_orders": Expectations(
        unique=["order_id"], not_null=["order_id", "user_id", "num_of_item", "status"]
    ),
    "stg_order_items": Expectations(
        unique=["order_item_id"],
        not_null=[
            "order_item_id",
            "order_id",
            "product_id",
            "inventory_item_id",
            "created_at",
            "sale_price",
        ],
    ),
    "stg_inventory_items": Expectations(
        unique=["inventory_item_id"],
        not_null=[
            "inventory_item_id",
            "product_id",
            "created_at",
            "inventory_item_cost",
            "product_retail_price",
            "product_department",
            "product_category",
            "product_sku",
            "product_distribution_center_id",
        ],
    ),
    "stg_distribution_centers": _CENTER_EXPECTATIONS,
    "stg_events": Expectations(
        unique=["event_id"],
        not_null=["event_id", "session_id", "sequence_number", "created_at"],
    ),
    "int_events_uri_parsed": Expectations(
        unique=["event_id"],
        not_null=[
            "event_id",
            "session_id",
            "user_id",
            "created_at",
            "sequence_number",
            "event_type",
        ],
    ),
    "int_users_inferred_in_events": _SEEN_USER_EXPECTATIONS,
    "int_users_inferred_in_orders": _SEEN_USER_EXPECTATIONS,
}

MART_EXPECTATIONS = {
    "dim_date": Expectations(unique=["date_key"], not_null=["date_key"]),
    "dim_distribution_centers": _CENTER_EXPECTATIONS,
    "dim_products": Expectations(
        unique=["product_id"],
        not_null=["product_id", "distribution_center_id"],
        relationships={"distribution_center_id": "dim_distribution_centers"},
    ),
    "dim_users": Expectations(
        unique=["user_id"],
        not_null=["user_id", "user_type"],
        accepted_values={"user_type": vocabulary.USER_TYPES},
    ),
    "fct_orders": Expectations(
        unique=["order_id"],
        not_null=[
            "order_id",
            "user_id",
            "created_date_key",
            "num_of_item",
            "status",
            "is_cancelled",
            "is_returned",
        ],
        accepted_values={"status": vocabulary.ORDER_STATUSES},
        relationships={"user_id": "dim_users", "created_date_key": "dim_date"},
        expressions={
            "cancelled_flag": "is_cancelled = (status = 'Cancelled')",
            "returned_flag": "is_returned = (status = 'Returned')",
            "has_items": "num_of_item >= 1",
        },
    ),
    "fct_order_items": Expectations(
        unique=["order_item_id"],
        not_null=[
            "order_item_id",
            "order_id",
            "user_id",
            "product_id",
            "inventory_item_id",
            "product_distribution_center_id",
            "created_date_key",
            "sale_price",
            "inventory_item_cost",
            "gross_profit",
        ],
        relationships={
            "user_id": "dim_users",
            "product_id": "dim_products",
            "product_distribution_center_id": "dim_distribution_centers",
            "created_date_key": "dim_date",
            "shipped_date_key": "dim_date",
            "delivered_date_key": "dim_date",
        },
        expressions={"line_profit": "gross_profit = sale_price - inventory_item_cost"},
    ),
    "fct_inventory_items": Expectations(
        unique=["inventory_item_id"],
        not_null=[
            "inventory_item_id",
            "product_id",
            "product_distribution_center_id",
            "created_date_key",
            "inventory_item_cost",
            "days_in_stock",
            "is_sold",
        ],
        relationships={
            "product_id": "dim_products",
            "product_distribution_center_id": "dim_distribution_centers",
            "created_date_key": "dim_date",
            "sold_date_key": "dim_date",
        },
        expressions={"stock_age": "days_in_stock >= 0"},
    ),
    "fct_pageviews": Expectations(
        unique=["event_id"],
        not_null=[
            "event_id",
            "session_id",
            "user_id",
            "created_at",
            "created_date_key",
            "sequence_number",
            "event_type",
            "is_landing",
            "is_exit",
        ],
        accepted_values={"event_type": vocabulary.PAGE_VIEW_TYPES},
        relationships={"user_id": "dim_users", "created_date_key": "dim_date"},
    ),
    "fct_sessions": Expectations(
        unique=["session_id"],
        unique_combination=["session_id", "user_id"],
        not_null=[
            "session_id",
            "user_id",
            "started_at",
            "ended_at",
            "started_date_key",
            "session_duration_sec",
            "event_count",
            "page_view_count",
            "has_product",
            "has_cart",
            "has_purchase",
            "has_cancel",
            "session_outcome",
        ],
        accepted_values={
            "session_outcome": [
                *vocabulary.SESSION_OUTCOMES.values(),
                vocabulary.DEFAULT_OUTCOME,
            ]
        },
        relationships={"user_id": "dim_users", "started_date_key": "dim_date"},
    ),
    "fct_purchase_funnels": Expectations(
        unique_combination=["session_id", "step_no"],
        not_null=[
            "session_id",
            "step_no",
            "step_name",
            "user_id",
            "reached_at",
            "reached_date_key",
            "time_from_session_start_sec",
            "dropped_here",
        ],
        accepted_values={
            "step_no": vocabulary.FUNNEL_STEP_NUMBERS,
            "step_name": vocabulary.FUNNEL_STEPS,
        },
        relationships={"user_id": "dim_users", "reached_date_key": "dim_date"},
        expressions={
            "last_step": f"step_no != {len(vocabulary.FUNNEL_STEPS)} or not dropped_here",
            "step_numbers": _STEPS_MATCH_NAMES,
        },
    ),
}

ALL_EXPECTATIONS = {**STAGING_EXPECTATIONS, **MART_EXPECTATIONS}
