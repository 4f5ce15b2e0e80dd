"""Jobs that process a folder of raw tables into the warehouse at `output`."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopmart.models import staging
from shopmart.models.dimensions import PINNED_TODAY
from shopmart.models.star import MARTS, STAGING_VIEWS, Star
from shopmart.operators.combine import union_all
from shopmart.plans import dashboards, warehouse
from shopmart.quality import suite
from shopmart.session import map_concurrently
from shopmart.sources.event_log import EventLog
from shopmart.sources.raw import load_raw, read_raw
from shopmart.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)


def staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the seven staging views and return row and null counts for every column.

    A value that is invalid for its type fails the job, even in a row that staging filters out.
    """
    star = Star.open(spark, folder)
    for table in staging.FILTERED_TABLES:
        star.raw(table).write.format("noop").mode("overwrite").save()
    map_concurrently(spark, lambda view: star.create_views([view]), STAGING_VIEWS)
    return warehouse.profile_columns({view: star[view] for view in STAGING_VIEWS})


def warehouse_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = PINNED_TODAY,
    full_refresh: bool = False,
    database: str | None = None,
    by_date: bool = False,
    single_line: tuple[str, ...] = (),
) -> DataFrame:
    """Build the four dimension and six fact tables and return their row counts.

    Subsequent runs merge newly seen users; `full_refresh` also picks up users from late-arriving
    rows. If `database` is given, the models are also published as catalog views. `by_date`
    partitions the fact tables by day, and `single_line` lists the CSV tables whose files may be
    split at any line break.
    """
    output = output or create_scratch_dir(spark, "warehouse")
    star = warehouse.build(
        spark, folder, output, today, None, full_refresh, database, by_date, single_line
    )
    return warehouse.count_rows({mart: star[mart] for mart in MARTS})


def warehouse_incremental_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = PINNED_TODAY,
    full_refresh: bool = False,
    database: str | None = None,
    by_date: bool = False,
    single_line: tuple[str, ...] = (),
) -> DataFrame:
    """Append the event feed and update the warehouse, building it first if it does not exist.

    Returns each user in the user dimension with the timestamps at which they were seen in events.
    """
    output = output or create_scratch_dir(spark, "warehouse")
    build = partial(
        warehouse.build,
        spark,
        folder,
        output,
        today,
        by_date=by_date,
        single_line=single_line,
    )
    if not Star.is_built(spark, output):
        build()
    star = build(read_raw(spark, folder, "event_feed"), full_refresh, database)
    users = star.dim_users.select("user_id", "user_type")
    return users.join(star.int_users_inferred_in_events, "user_id", "left")


def warehouse_publish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = PINNED_TODAY,
    database: str = "shopmart",
) -> DataFrame:
    """Build the warehouse and publish its staging views, seen-user tables and marts to the catalog.

    Returns each `model` with its `layer` and `row_count`, queried with SQL from a new session.
    """
    output = output or create_scratch_dir(spark, "warehouse")
    warehouse.build(spark, folder, output, today, database=database)
    new_session = spark.newSession()
    columns = ["model", "layer", "row_count"]
    counts = union_all(
        new_session.sql(
            f"select '{model}', '{layer}', count(*) from {database}.{model}"
        ).toDF(*columns)
        for layer, models in warehouse.PUBLISHED_MODELS.items()
        for model in models
    )
    return spark.createDataFrame(counts.collect(), counts.schema)


def warehouse_test_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = PINNED_TODAY,
    strict: bool = False,
) -> DataFrame:
    """Run every data test on the stored warehouse, and report each as passed or failed.

    `folder` is a built warehouse, or raw tables to build one from. Test failures are logged as a
    warning, or raised as `DataTestsFailed` if `strict` is set.
    """
    star = Star.from_warehouse(spark, _ensure_warehouse(spark, folder, output, today))
    report = suite.run_data_tests(star)
    try:
        suite.assert_all_passed(report)
    except suite.DataTestsFailed as error:
        if strict:
            raise
        log.warning("%s", str(error).splitlines()[0])
    return report


def bi_dashboard_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = PINNED_TODAY,
) -> DataFrame:
    """Write the tables for all five dashboards from the stored marts and return their row counts.

    `folder` is a built warehouse, or raw tables to build one from. The tables are written to
    `dashboards` under `output`, which defaults to the warehouse directory.
    """
    warehouse_dir = _ensure_warehouse(spark, folder, output, today)
    return dashboards.refresh(
        spark, warehouse_dir, f"{output or warehouse_dir}/dashboards"
    )


def append_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the feed's well-formed lines to the stored raw events and quarantine the rest.

    The exported events are copied on the first run. Returns every line received so far, with
    whether it was accepted and, if so, its parsed fields.
    """
    event_log = EventLog(spark, output or create_scratch_dir(spark, "events"))
    if not event_log.exported.exists():
        load_raw(event_log.exported, folder, "events")
    event_log.append(read_raw(spark, folder, "event_feed"))
    return event_log.lines.read().drop("csv_line", "_digest")


def _ensure_warehouse(
    spark: SparkSession, folder: str, output: str | None, today: date
) -> str:
    """Return `folder` if it is a warehouse; otherwise build one in `output` and return its path."""
    if Star.is_built(spark, folder):
        return folder
    output = output or create_scratch_dir(spark, "warehouse")
    return warehouse.build(spark, folder, output, today).warehouse
