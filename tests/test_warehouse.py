"""End-to-end tests for warehouse builds, reruns, quality checks and reports on stored marts."""

import re
from datetime import date
from threading import Lock

import pytest
from pyspark.sql.functions import lit

from shopmart.cli import get_all_jobs
from shopmart.models import web
from shopmart.models.dimensions import PINNED_TODAY
from shopmart.models.star import MARTS, Star
from shopmart.plans import dashboards, jobs, warehouse
from shopmart.quality.suite import DataTestsFailed
from shopmart.reports import adhoc
from shopmart.sources.csv_files import write_csv
from shopmart.sources.raw import csv_path, read_raw
from shopmart.sources.schemas import EXPORT_SCHEMAS, SchemaChanged
from shopmart.sources.table import Table
from tests import shop
from tests.shop import timestamp_at
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    get_query_plan,
    rows,
    stopped_at,
)


@pytest.fixture(scope="module")
def built(spark, messy, tmp_path_factory) -> str:
    """Build a warehouse from CSV exports of the messy tables, rerunning after a simulated failure."""
    source_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("csv", "warehouse")
    )
    for table in EXPORT_SCHEMAS:
        write_csv(read_raw(spark, messy, table), csv_path(source_dir, table))
    with stopped_at("fct_orders"):
        warehouse.build(spark, source_dir, output_dir, date(2020, 1, 1))
    assert not Star.is_built(spark, output_dir)
    warehouse.build(spark, source_dir, output_dir, PINNED_TODAY)
    return output_dir


def test_dashboard_refresh_writes_all_kpis_from_stored_marts(spark, messy, built):
    summary_rows = jobs.bi_dashboard_refresh(spark, built).collect()
    assert {row.dashboard for row in summary_rows} == set(dashboards.DASHBOARDS)
    assert {row.kpi for row in summary_rows} == {
        name for name in get_all_jobs() if name.startswith("kpi_")
    }
    for dashboard, kpi, row_count in summary_rows:
        kpi_df = Table(spark, f"{built}/dashboards/{dashboard}/{kpi}").read()
        assert_matches_sql_definition(kpi_df, messy, kpi)
        assert kpi_df.count() == row_count


@pytest.mark.parametrize(
    "name",
    ["sales_cube", "customer_profile", "product_performance", "shipping_backlog"],
)
def test_non_kpi_reports_read_from_warehouse(spark, messy, built, name):
    assert_matches_sql_definition(get_all_jobs()[name](spark, built), messy, name)


def test_ad_hoc_results_match_between_stored_and_derived_marts(
    spark, messy, built, as_if_large
):
    request = adhoc.Request(
        ["gmv", "page_views"], ["user_type", "category", "is_weekend"]
    )
    stored_df, derived_df = (
        adhoc.run_query(Star.open(spark, path), request) for path in (built, messy)
    )
    assert_rows_equal(stored_df.collect(), derived_df.collect())


def test_strict_mode_error_lists_failed_quality_checks(spark, built):
    with pytest.raises(DataTestsFailed, match="fct_orders accepted_values status: 2"):
        jobs.warehouse_test_run(spark, built, strict=True)


def test_late_arriving_user_loads_into_facts_but_dimension_needs_full_refresh(
    spark, tmp_path
):
    # Synthetic event lines: one newer than the stored events and one older.
    lines = [
        "2,2,1,b,2024-01-01 09:00:01+09,,,,,,,/,home",
        "3,3,1,c,2023-01-01 00:00:00,,,,,,,/,",
    ]
    feed = [{"csv_line": line} for line in lines]
    raw_dir = shop.write(tmp_path, events=[{"user_id": 1}], event_feed=feed)
    output_dir = f"{tmp_path}/out"
    expected_users = [(-1, None), (1, timestamp_at()), (2, timestamp_at(seconds=1))]
    for _ in range(2):
        users_df = jobs.warehouse_incremental_run(spark, raw_dir, output_dir)
        assert rows(users_df, "user_id", "last_seen_at") == expected_users
        sessions_df = Star.open(spark, output_dir).fct_sessions
        assert rows(sessions_df, "user_id", "event_count") == [(1, 1), (2, 1), (3, 1)]

    inferred_users_table = Table(spark, f"{output_dir}/int_users_inferred_in_events")
    inferred_users_table.replace(
        inferred_users_table.read().withColumn("extra", lit(1))
    )
    with pytest.raises(SchemaChanged):
        jobs.warehouse_build(spark, raw_dir, output_dir)
    users_df = jobs.warehouse_incremental_run(
        spark, raw_dir, output_dir, full_refresh=True
    )
    assert rows(users_df, "user_id", "last_seen_at") == [
        *expected_users,
        (3, timestamp_at(days=-365)),
    ]


def test_facts_can_be_partitioned_by_date(spark, messy, tmp_path, as_if_large):
    star = warehouse.build(
        spark, messy, str(tmp_path), by_date=True, database="by_date"
    )
    assert_matches_sql_definition(
        spark.table("by_date.fct_order_items"), messy, "fct_order_items"
    )
    assert_matches_sql_definition(star.fct_order_items, messy, "fct_order_items")
    assert "PartitionFilters" in get_query_plan(
        star.fct_order_items.filter("created_date_key = 20240101")
    )

    request = adhoc.Request(
        ["orders"], ["country"], {"year": 2023, "status": "Complete"}
    )
    query_plan = get_query_plan(adhoc.run_query(star, request))
    assert "dynamicpruningexpression(created_date_key" in query_plan
    assert "EqualTo(status,Complete)" in query_plan


def test_web_facts_are_written_without_extra_shuffles(
    spark, messy, tmp_path, monkeypatch
):
    shuffle_origins = {}
    original_replace = Table.replace
    explain_lock = Lock()

    def record_shuffles_and_replace(table, df, **progress):
        with explain_lock:
            origins = re.findall(
                r"hashpartitioning\(session_id.*?\), ([A-Z_]+)", get_query_plan(df)
            )
        shuffle_origins[table.path.rpartition("/")[2]] = set(origins)
        return original_replace(table, df, **progress)

    monkeypatch.setattr(Table, "replace", record_shuffles_and_replace)
    warehouse.build(spark, messy, str(tmp_path))
    for fact in ["fct_pageviews", "fct_sessions", "fct_purchase_funnels"]:
        assert shuffle_origins[fact] == {"REPARTITION_BY_NUM"}


def test_single_shuffle_web_facts_match_sql_definitions(spark, messy, either_size):
    with web.facts_from_one_shuffle(
        Star.from_raw(spark, messy).int_events_uri_parsed
    ) as facts:
        for name, df in facts.items():
            assert_matches_sql_definition(df, messy, name)


def test_watermark_prunes_stored_event_partitions(spark, built):
    new_activity_df = warehouse.get_activity_after_watermark(
        Star.open(spark, built), "int_users_inferred_in_events"
    )
    assert re.search(
        r"PartitionFilters: .*part#\d+ >= 202\d{3}", get_query_plan(new_activity_df)
    )
    assert new_activity_df.isEmpty()


def test_new_files_are_visible_only_after_next_publish(spark, tmp_path):
    def publish():
        counts_df = jobs.warehouse_publish(
            spark, str(tmp_path), f"{tmp_path}/out", database="runs"
        )
        return {row.model: row.row_count for row in counts_df.collect()}

    shop.write(tmp_path, events=[{"user_id": 1}])
    first_counts = publish()
    initial_files = set(spark.table("runs.stg_events").inputFiles())
    shop.write_raw_tables(
        tmp_path,
        events=[{"user_id": 2}, {"user_id": 3, "created_at": timestamp_at(days=1)}],
    )
    assert spark.newSession().table("runs.stg_events").count() == 1
    second_counts = publish()
    assert len(first_counts) == 19 and initial_files < set(
        spark.table("runs.stg_events").inputFiles()
    )
    # User 2's timestamp equals the watermark, so it adds an event and a session but no dimension row.
    assert {
        model: second_counts[model] - n
        for model, n in first_counts.items()
        if second_counts[model] != n
    } == {
        "stg_events": 2,
        "int_users_inferred_in_events": 1,
        "dim_users": 1,
        "fct_sessions": 2,
    }
