"""Test incremental merges across deliveries, including interrupted runs and reruns."""

import pytest
from pyspark.sql.functions import col

from shopmart.incremental import facts, jobs
from shopmart.incremental.deliveries import DeliveryChanged
from shopmart.incremental.seen_users import merge_seen_users
from shopmart.models import staging
from shopmart.models.star import Star
from shopmart.sources.raw import read_deliveries
from shopmart.sources.schemas import SchemaChanged
from shopmart.sources.table import Table
from shopmart.streaming import jobs as streaming
from tests import shop
from tests.shop import timestamp_at
from tests.support import assert_matches_sql_definition, rows, stopped_at

MERGED_TABLES = {
    jobs.int_users_inferred_in_events: "int_users_inferred_in_events",
    jobs.merge_fct_orders: "merged_orders",
    jobs.merge_fct_sessions: "merged_sessions",
    jobs.dim_users_refresh: "accounts",
    jobs.dim_users_history: "dim_users_history",
}


@pytest.mark.parametrize("job", MERGED_TABLES)
def test_interrupted_runs_and_reruns_do_not_lose_or_duplicate_rows(
    spark, tmp_path, as_if_large, job
):
    tables = shop.generate_messy_tables(seed=11)
    output_dir = str(tmp_path / "out")
    first_part, second_part = shop.split_batch(shop.get_batch_tables(tables, 2))
    shop.write(tmp_path, **shop.get_batch_tables(tables, 1))
    raw_dir = shop.write_raw_tables(tmp_path, **first_part)
    assert_matches_sql_definition(
        job(spark, raw_dir, output_dir), raw_dir, job.__name__
    )

    for batch in (
        second_part,
        shop.get_batch_tables(tables, 3),
        shop.get_batch_tables(tables, 4),
    ):
        shop.write_raw_tables(tmp_path, **batch)
    with stopped_at(MERGED_TABLES[job], commits_allowed=1):
        job(spark, raw_dir, output_dir)
    job(spark, raw_dir, output_dir)
    assert_matches_sql_definition(
        job(spark, raw_dir, output_dir), raw_dir, job.__name__
    )


def test_rows_at_or_before_watermark_are_dropped_and_audited(spark, tmp_path):
    visits = [(1, 1, 5), (2, 1, 1), (2, 1, 7), (2, 2, 5), (2, 3, 4), (2, 3, 6)]
    events = [
        {"batch_no": n, "user_id": user, "created_at": timestamp_at(days=d)}
        for n, user, d in visits
    ]
    raw_dir = shop.write(tmp_path, events=events)
    assert rows(jobs.int_users_inferred_in_events(spark, raw_dir)) == [
        (1, timestamp_at(days=5), timestamp_at(days=7)),
        (3, timestamp_at(days=6), timestamp_at(days=6)),
    ]
    assert rows(jobs.late_row_audit(spark, raw_dir)) == [
        ("events", 1, None, 1, 0, 0),
        ("events", 2, timestamp_at(days=5), 5, 3, 1),
    ]


def test_watermark_defaults_to_1900_for_empty_table(spark, tmp_path):
    pre_1900_event = {
        "batch_no": 2,
        "user_id": 1,
        "created_at": timestamp_at(days=-50_000),
    }
    raw_dir = shop.write(
        tmp_path,
        events=[{"user_id": None}, pre_1900_event, {"batch_no": 2, "user_id": 2}],
    )
    assert rows(jobs.int_users_inferred_in_events(spark, raw_dir), "user_id") == [(2,)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.merge_fct_sessions, "merged_sessions"),
        (jobs.merge_fct_orders, "merged_orders"),
        (jobs.int_users_inferred_in_events, "int_users_inferred_in_events"),
        (streaming.stream_purchase_funnel, "streamed_purchase_funnels"),
        (streaming.stream_sessionize, "timed_sessions"),
    ],
)
def test_merge_rewrites_only_affected_partition_and_updates_view(
    spark, tmp_path, job, table
):
    def make_record(index, **overrides):
        created_at = timestamp_at(days=40 * index, minutes=len(overrides))
        row = {
            "user_id": 10_000 * index,
            "created_at": created_at,
            "event_type": "home",
            **overrides,
        }
        return {**row, "session_id": str(index), "order_id": index}

    def run_job(*records):
        raw_dir = shop.write(tmp_path, events=records, orders=records)
        return job(spark, raw_dir, str(tmp_path / "out"), database="default")

    before = run_job(make_record(1), make_record(2), make_record(3))
    after = run_job(
        make_record(3, batch_no=2, event_type="department", status="Shipped")
    )
    assert len(before.inputFiles()) == len(after.inputFiles()) == 3
    assert len(set(before.inputFiles()) & set(after.inputFiles())) == 2
    assert rows(spark.newSession().table(table)) == rows(after) != rows(before)


@pytest.mark.parametrize(
    "job", [jobs.int_users_inferred_in_events, streaming.stream_inferred_users]
)
def test_all_parts_of_a_delivery_use_the_same_watermark(spark, tmp_path, job):
    def run_job(batch_no, user_id, day):
        event = {
            "batch_no": batch_no,
            "user_id": user_id,
            "created_at": timestamp_at(days=day),
        }
        return rows(
            job(
                spark,
                shop.write_raw_tables(tmp_path, events=[event]),
                f"{tmp_path}/out",
            ),
            "user_id",
        )

    run_job(1, user_id=1, day=5)
    assert run_job(1, user_id=2, day=1) == [(1,), (2,)]
    run_job(2, user_id=3, day=9)
    with pytest.raises(Exception, match="pass the mark of a later one"):
        run_job(1, user_id=4, day=10)


def test_applied_delivery_can_be_reexported_but_not_changed(spark, tmp_path):
    def run_job(export_name, event_count):
        raw_dir = shop.write(tmp_path / export_name, events=[{}] * event_count)
        return rows(
            jobs.merge_fct_sessions(spark, raw_dir, f"{tmp_path}/out"), "event_count"
        )

    assert run_job("first", event_count=2) == run_job("again", event_count=2) == [(2,)]
    with pytest.raises(DeliveryChanged):
        run_job("changed", event_count=3)


def test_schema_mismatch_raises_and_leaves_tables_unchanged(spark, tmp_path, messy):
    star = Star.from_raw(spark, messy)
    users, orders = (Table(spark, str(tmp_path / name)) for name in ("users", "orders"))
    headers = staging.orders(read_deliveries(spark, messy, "orders"))
    merge_seen_users(users, headers)
    facts.merge_orders(orders, headers, star.int_order_items_with_cost, step=1)
    before = rows(users.read()), rows(facts.read_order_fact(orders))

    mismatched_df = headers.withColumn("user_id", col("user_id").cast("string"))
    with pytest.raises(SchemaChanged):
        merge_seen_users(users, mismatched_df)
    with pytest.raises(SchemaChanged):
        facts.merge_orders(
            orders, mismatched_df, star.int_order_items_with_cost, step=2
        )
    assert (rows(users.read()), rows(facts.read_order_fact(orders))) == before
