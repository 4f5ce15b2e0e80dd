"""Ad-hoc queries over the star schema with arbitrary measures, dimensions and filters.

Fact tables are never joined to each other: a purchase event is not an order, and joining
different grains causes fan-out. Each fact is aggregated separately by the shared dimensions,
and the results are then merged (drill-across).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shopmart.models.star import DIMENSIONS, Star
from shopmart.models.vocabulary import UNKNOWN_USER_ID
from shopmart.operators.combine import union_all
from shopmart.operators.skew import find_hot_keys, salted_join

# Queryable attributes of each dimension, as attribute name: source column.
ATTRIBUTES = {
    "dim_date": {
        "date": "date",
        "year": "year",
        "month": "month",
        "year_month": "year_month",
        "iso_year_week": "iso_year_week",
        "day_of_week": "day_of_week_en",
        "is_weekend": "is_weekend",
    },
    "dim_users": {
        "user_type": "user_type",
        "country": "country",
        "email_domain": "email_domain",
        "acquisition_channel": "traffic_source",
    },
    "dim_products": {name: name for name in ("department", "category", "brand", "sku")},
    "dim_distribution_centers": {"center": "product_distribution_center_name"},
}

# Dimensions that may be too large to broadcast.
_LARGE_DIMENSIONS = ("dim_users", "dim_products")


@dataclass(frozen=True)
class FactSpec:
    """A fact table's foreign key and measure SQL expressions, and its own attributes."""

    keys: Mapping[str, str]
    measures: Mapping[str, str]
    attributes: Sequence[str] = ()
    rows: str = "true"


FACTS = {
    "fct_orders": FactSpec(
        keys={"dim_date": "created_date_key", "dim_users": "user_id"},
        attributes=["status"],
        measures={
            "orders": "count(*)",
            "buyers": "count(distinct user_id)",
            "aov": "avg(order_total_sale)",
            "cancel_rate": "avg(int(is_cancelled))",
            "return_rate": "avg(int(is_returned))",
            "avg_ship_lead_days": "avg(ship_lead_days)",
            "avg_deliver_lead_days": "avg(deliver_lead_days)",
        },
    ),
    "fct_order_items": FactSpec(
        keys={
            "dim_date": "created_date_key",
            "dim_users": "user_id",
            "dim_products": "product_id",
            "dim_distribution_centers": "product_distribution_center_id",
        },
        rows="order_item_id is not null",
        measures={
            "units_sold": "count(*)",
            "gmv": "coalesce(sum(sale_price), 0)",
            "gross_profit": "coalesce(sum(gross_profit), 0)",
        },
    ),
    "fct_inventory_items": FactSpec(
        keys={
            "dim_date": "created_date_key",
            "dim_products": "product_id",
            "dim_distribution_centers": "product_distribution_center_id",
        },
        attributes=["is_sold"],
        measures={
            "units_booked": "count(*)",
            "unsold_units": "count_if(not is_sold)",
            "unsold_value": "coalesce(sum(if(is_sold, null, inventory_item_cost)), 0)",
            "avg_days_in_stock": "avg(days_in_stock)",
        },
    ),
    "fct_pageviews": FactSpec(
        keys={
            "dim_date": "created_date_key",
            "dim_users": "user_id",
            "dim_products": "try_cast(nullif(viewed_product_id, '') as bigint)",
        },
        attributes=["event_type", "uri"],
        measures={
            "page_views": "count(*)",
            "landings": "count_if(is_landing)",
            "exits": "count_if(is_exit)",
        },
    ),
    "fct_sessions": FactSpec(
        keys={"dim_date": "started_date_key", "dim_users": "user_id"},
        attributes=["traffic_source", "browser_name", "session_outcome"],
        measures={
            "sessions": "count(*)",
            "visitors": f"count(distinct nullif(user_id, {UNKNOWN_USER_ID}))",
            "cvr": "avg(int(has_purchase))",
            "bounce_rate": "avg(int(page_view_count = 1))",
            "avg_session_duration_sec": "avg(session_duration_sec)",
        },
    ),
    "fct_purchase_funnels": FactSpec(
        keys={"dim_date": "reached_date_key", "dim_users": "user_id"},
        attributes=["step_no", "step_name"],
        measures={"steps_reached": "count(*)", "drop_rate": "avg(int(dropped_here))"},
    ),
}


@dataclass(frozen=True)
class Request:
    """The measures to compute, the dimensions to group by and the filters to apply.

    A filter is a single value, a list of values, None to match nulls, or a mapping with
    inclusive bounds "from" and "to".
    """

    measures: Sequence[str]
    dimensions: Sequence[str] = ()
    filters: Mapping[str, object] = field(default_factory=dict)


def run_query(star: Star, request: Request) -> DataFrame:
    """Return one row per dimension value combination, with nulls where a fact has no rows."""
    supported_measures = {
        measure for fact in FACTS.values() for measure in fact.measures
    }
    if not request.measures or not supported_measures.issuperset(request.measures):
        raise ValueError(
            f"ask for measures among {sorted(supported_measures)}, not {list(request.measures)}"
        )
    required_facts = [
        name
        for name, fact in FACTS.items()
        if set(fact.measures) & set(request.measures)
    ]
    result = union_all(_aggregate_fact(star, name, request) for name in required_facts)
    if len(required_facts) > 1:
        # Unlike a join, grouping also merges rows whose dimension value is null.
        measures = [F.max(name).alias(name) for name in request.measures]
        result = result.groupBy(*request.dimensions).agg(*measures)
    return result.select(*request.dimensions, *request.measures)


def _aggregate_fact(star: Star, fact_name: str, request: Request) -> DataFrame:
    fact = FACTS[fact_name]
    measures = [measure for measure in request.measures if measure in fact.measures]
    required_attributes = {*request.dimensions, *request.filters}
    missing = required_attributes.difference(
        fact.attributes, *(ATTRIBUTES[dim] for dim in fact.keys)
    )
    if missing:
        raise ValueError(
            f"{measures} come from {fact_name}, which has no {sorted(missing)}"
        )

    def apply_filters(df: DataFrame, attributes: Iterable[str]) -> DataFrame:
        for attribute in attributes:
            if attribute in request.filters:
                df = df.filter(
                    _build_filter_condition(col(attribute), request.filters[attribute])
                )
        return df

    # Spark does not push predicates below the salt, so apply each as soon as its column exists.
    df = apply_filters(star[fact_name].filter(fact.rows), fact.attributes)
    for dimension, foreign_key in fact.keys.items():
        columns = [
            f"{c} as {alias}"
            for alias, c in ATTRIBUTES[dimension].items()
            if alias in required_attributes
        ]
        if columns:
            dimension_df = star[dimension].selectExpr(
                f"{DIMENSIONS[dimension]} as _key", *columns
            )
            keyed_df = df.withColumn("_key", expr(foreign_key))
            df = salted_join(
                keyed_df,
                dimension_df,
                "_key",
                "left",
                _find_hot_dimension_keys(star, fact_name, dimension),
            )
            df = apply_filters(df, ATTRIBUTES[dimension])
    aggregates = [expr(fact.measures[measure]).alias(measure) for measure in measures]
    return df.groupBy(*request.dimensions).agg(*aggregates)


def _find_hot_dimension_keys(star: Star, fact_name: str, dimension: str) -> list:
    if dimension not in _LARGE_DIMENSIONS:
        return []
    return find_hot_keys(
        star[fact_name].selectExpr(f"{FACTS[fact_name].keys[dimension]} as member"),
        "member",
    )


def _build_filter_condition(column: Column, filter_spec: object) -> Column:
    if isinstance(filter_spec, Mapping):
        if not filter_spec or set(filter_spec) - {"from", "to"}:
            raise ValueError(
                f'a range has the bounds "from" and "to", not {list(filter_spec)}'
            )
        return column.between(
            filter_spec.get("from", column), filter_spec.get("to", column)
        )
    values = (
        list(filter_spec)
        if isinstance(filter_spec, (list, tuple, set))
        else [filter_spec]
    )
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values
