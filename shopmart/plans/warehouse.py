"""Build the star schema warehouse from raw tables.

Each table update is atomic and every step is idempotent, so an interrupted run can safely be
restarted.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from itertools import pairwise
from operator import call

from pyspark.sql import DataFrame, SparkSession

from shopmart.incremental import seen_users
from shopmart.models import staging, web
from shopmart.models.star import FACTS, MARTS, SEEN_USER_TABLES, STAGING_VIEWS, Star
from shopmart.operators.combine import union_all
from shopmart.session import map_concurrently
from shopmart.sources.event_log import EventLog
from shopmart.sources.raw import load_raw
from shopmart.sources.schemas import EXPORT_SCHEMAS
from shopmart.sources.table import Partitioning, Table

# Models published to the catalog, by layer.
PUBLISHED_MODELS = {
    "staging": STAGING_VIEWS,
    "intermediate": list(SEEN_USER_TABLES),
    "mart": MARTS,
}

# Independent chains of stages that run concurrently with each other and with the web facts. Each
# stage reads the tables materialized by the previous stage.
_DEPENDENCY_CHAINS = [
    [list(SEEN_USER_TABLES), ["dim_users"]],
    [["int_order_items_with_cost"], ["fct_orders", "fct_order_items"]],
    [["dim_date", "dim_distribution_centers", "dim_products", "fct_inventory_items"]],
]


def build(
    spark: SparkSession,
    source: str,
    warehouse: str,
    today: date | None = None,
    feed: DataFrame | None = None,
    full_refresh: bool = False,
    database: str | None = None,
    by_date: bool = False,
    single_line: Collection[str] = (),
) -> Star:
    """Build or update the `warehouse` folder from the raw tables in `source`.

    Any `feed` lines are appended to the events first. The seen-user tables are upserted, or
    rebuilt with `full_refresh`, and all marts are overwritten. `today` sets the end of the date
    dimension. The staging views and marts are then registered in this session. If `database` is
    given, the models are also published there so that any session can query them.

    For large datasets, set `by_date` to partition each fact table by day, and list the CSV tables
    without multiline fields in `single_line` so that their files can be split.
    """
    map_concurrently(
        spark,
        partial(_load_raw_table, spark, source, warehouse, single_line),
        EXPORT_SCHEMAS,
    )
    if feed is not None:
        EventLog(spark, warehouse).append(feed)

    def run_chain(chain: list[list[str]]) -> None:
        for upstream_models, models in pairwise([[], *chain]):
            star = Star.from_warehouse(spark, warehouse, today, upstream_models)
            map_concurrently(
                spark, partial(_write_model, star, full_refresh, by_date), models
            )

    web_facts_task = partial(
        _write_web_facts, Star.from_warehouse(spark, warehouse), by_date
    )
    map_concurrently(
        spark,
        call,
        [web_facts_task, *(partial(run_chain, chain) for chain in _DEPENDENCY_CHAINS)],
    )
    built_star = Star.from_warehouse(spark, warehouse)
    built_star.create_views()
    if database:
        publish(built_star, database)
    return built_star


def publish(star: Star, database: str) -> None:
    """Create a permanent catalog view for each published model, readable by any SQL client."""
    star.spark.sql(f"create database if not exists {database}")

    def create_view(model: str) -> None:
        if model in STAGING_VIEWS:
            name = model.removeprefix("stg_")
            is_event_log = name == "events"
            raw_table = (
                EventLog(star.spark, star.warehouse)
                if is_event_log
                else star.table(f"raw_{name}")
            )
            query = staging.view_sql(name, raw_table.sql())
        else:
            query = star.table(model).sql()
        star.spark.sql(f"create or replace view {database}.{model} as {query}")

    map_concurrently(
        star.spark,
        create_view,
        [model for layer in PUBLISHED_MODELS.values() for model in layer],
    )


def get_activity_after_watermark(star: Star, model: str) -> DataFrame:
    """Return activity after a seen-user table's watermark, pruning earlier months of events."""
    activity = star[SEEN_USER_TABLES[model]]
    watermark = seen_users.get_high_watermark(star.table(model), activity)
    if SEEN_USER_TABLES[model] == "stg_events":
        activity = EventLog(star.spark, star.warehouse).events(since=watermark)
    return seen_users.filter_after_watermark(activity, watermark)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each `model`."""
    return union_all(
        df.selectExpr(f"'{model}' as model", "count(*) as row_count")
        for model, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` and `null_count` of each column, scanning each `model` once."""

    def profile_model(model: str, df: DataFrame) -> DataFrame:
        null_count_args = ", ".join(
            f"'{column}', count(*) - count({column})" for column in df.columns
        )
        return df.selectExpr(
            "count(*) as row_count", f"map({null_count_args}) as nulls"
        ).selectExpr(
            f"'{model}' as model",
            "explode(nulls) as (column_name, null_count)",
            "row_count",
        )

    profiles = union_all(profile_model(model, df) for model, df in tables.items())
    return profiles.select("model", "column_name", "row_count", "null_count")


def _load_raw_table(
    spark: SparkSession,
    source: str,
    warehouse: str,
    single_line: Collection[str],
    name: str,
) -> None:
    if name == "events":
        table = EventLog(spark, warehouse).exported
    else:
        table = Table(spark, f"{warehouse}/raw_{name}")
    load_raw(table, source, name, multi_line=name not in single_line)


def _write_model(star: Star, full_refresh: bool, by_date: bool, model: str) -> None:
    if model not in SEEN_USER_TABLES:
        _overwrite_model(star, by_date, model, star[model])
    elif full_refresh:
        star.table(model, seen_users.PARTITIONS).replace(star[model])
    else:
        table = star.table(model, seen_users.PARTITIONS)
        seen_users.merge_seen_users(table, get_activity_after_watermark(star, model))


def _write_web_facts(star: Star, by_date: bool) -> None:
    with web.facts_from_one_shuffle(star.int_events_uri_parsed) as facts:
        map_concurrently(
            star.spark,
            lambda fact: _overwrite_model(star, by_date, *fact),
            facts.items(),
        )


def _overwrite_model(star: Star, by_date: bool, model: str, df: DataFrame) -> None:
    partitioning = Partitioning(FACTS[model]) if by_date and model in FACTS else None
    star.table(model, partitioning).replace(df)
