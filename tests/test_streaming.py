"""Tests for incremental file ingestion and failure recovery in streaming jobs."""

import shutil
import threading
import time

import pytest

from shopmart.sources.csv_files import write_csv
from shopmart.sources.raw import read_raw
from shopmart.sources.table import Table
from shopmart.streaming import jobs
from tests import shop
from tests.shop import timestamp_at
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    rows,
    sql,
    stopped_at,
)

# Maps each job to the last table it commits to in a micro-batch.
STREAMED_TABLES = {
    jobs.stream_inferred_users: "streamed_inferred_users",
    jobs.stream_first_last_seen: "first_last_seen",
    jobs.stream_sessionize: "timed_sessions",
    jobs.stream_purchase_funnel: "streamed_purchase_funnels",
    jobs.stream_daily_sales: "daily_sales",
    jobs.stream_event_ingest: "ingested_events",
}

DAILY_ACTIVITY_SQL = """
    select created_at::date, count(*), count(*) - count(user_id), count(distinct user_id)
    from raw_events group by all
"""


def run_with_restarts(spark, data_dir, job, table_name):
    """Run the job four times, the first three with a partially delivered batch.

    One run fails before its table commit. Another fails after the commit but before
    Spark records it in the checkpoint.
    """
    tables = shop.generate_messy_tables(seed=13)
    output_dir = str(data_dir / "out")
    lines = [
        {**line, "line_id": line_id}
        for line_id, line in enumerate(tables["event_feed"])
    ]
    pending_tables = {}
    for batch_no in (1, 2, 3, 4):
        shop.write_raw_tables(data_dir, **pending_tables)
        batch_tables = {
            **shop.get_batch_tables(tables, batch_no),
            "event_feed": lines[batch_no - 1 :: 4],
        }
        if batch_no < 4:
            batch_tables, pending_tables = shop.split_batch(batch_tables)
        raw_dir = shop.write_raw_tables(data_dir, **batch_tables)
        if batch_no in (2, 3):
            with stopped_at(table_name, just_after=batch_no == 3):
                job(spark, raw_dir, output_dir)
        else:
            result_df = job(spark, raw_dir, output_dir)
    return result_df


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_after_restarts(spark, tmp_path, as_if_large, job):
    result_df = run_with_restarts(spark, tmp_path, job, STREAMED_TABLES[job])
    assert_matches_sql_definition(result_df, tmp_path, job.__name__)


def test_csv_stream_updates_exit_flags_across_single_file_batches(spark, tmp_path):
    def write_event_file(file_name, *lines):
        (tmp_path / "arriving_events").mkdir(exist_ok=True)
        (tmp_path / "arriving_events" / file_name).write_text("\n".join(lines))

    def make_event_line(sequence_number, event_type):
        """Build a synthetic CSV event line for session "s"."""
        return f"{sequence_number},7,{sequence_number},s,2024-03-01 09:00:00+09,,,,,,,/,{event_type}"

    existing_events = [
        {"event_type": "home"},
        {"event_type": "home", "session_id": "other"},
    ]
    raw_dir = shop.write(tmp_path, events=existing_events)
    output_dir = str(tmp_path / "out")
    write_event_file(
        "a.csv", "id,user_id", make_event_line(3, "product"), make_event_line(4, "cart")
    )
    with stopped_at("streamed_pageviews", commits_allowed=1, just_after=True):
        jobs.stream_csv_pageviews(spark, raw_dir, output_dir)
    write_event_file("b.csv", make_event_line(2, "department"))
    write_event_file("c.csv", make_event_line(3, "product"))
    pageviews_df = jobs.stream_csv_pageviews(
        spark, raw_dir, output_dir, files_per_step=1
    )
    assert rows(
        pageviews_df, "session_id", "sequence_number", "created_date_key", "is_exit"
    ) == [
        ("other", 1, 20240101, True),
        ("s", 1, 20240101, False),
        ("s", 2, 20240301, False),
        *[("s", 3, 20240301, True)] * 2,
    ]
    assert Table(spark, f"{output_dir}/streamed_pageviews").progress == {"step": 2}
    assert rows(Table(spark, f"{output_dir}/pageview_quarantine").read()) == [
        ("a.csv", "id,user_id")
    ]


def test_stream_reads_csv_exports_incrementally(spark, messy, tmp_path):
    events_df = read_raw(spark, messy, "events")
    output_dir = str(tmp_path / "out")
    for half in (0, 1):
        write_csv(events_df.filter(f"id % 2 = {half}"), f"{tmp_path}/half{half}")
        shutil.copytree(
            tmp_path / f"half{half}", tmp_path / "events.csv", dirs_exist_ok=True
        )
        result_df = jobs.stream_purchase_funnel(spark, str(tmp_path), output_dir)
    assert_matches_sql_definition(result_df, messy, "stream_purchase_funnel")


def test_daily_activity_counts_late_events_once(spark, tmp_path):
    result_df = run_with_restarts(spark, tmp_path, jobs.stream_dau, "daily_activity")
    # The distinct-count sketch is exact at this low user cardinality.
    assert_rows_equal(result_df.collect(), sql(tmp_path, DAILY_ACTIVITY_SQL).fetchall())


def test_late_event_merges_two_sessions(spark, tmp_path):
    def ingest_and_sessionize(*minute_offsets):
        events = [
            {"user_id": 1, "created_at": timestamp_at(minutes=offset)}
            for offset in minute_offsets
        ]
        raw_dir = shop.write_raw_tables(tmp_path, events=events)
        return rows(jobs.stream_sessionize(spark, raw_dir, str(tmp_path / "out")))

    assert len(ingest_and_sessionize(10, 70, 500)) == 3
    assert ingest_and_sessionize(0, 40) == [
        (1, timestamp_at(), timestamp_at(minutes=70), 4),
        (1, *[timestamp_at(minutes=500)] * 2, 1),
    ]


def test_malformed_lines_are_quarantined_once(spark, tmp_path):
    raw_dir = shop.write(tmp_path, event_feed=[{"csv_line": "junk"}])
    output_dir = str(tmp_path / "out")
    with stopped_at("ingested_events"):
        jobs.stream_event_ingest(spark, raw_dir, output_dir)
    assert jobs.stream_event_ingest(spark, raw_dir, output_dir).isEmpty()
    assert rows(Table(spark, f"{output_dir}/event_quarantine").read()) == [(1, "junk")]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    raw_dir = shop.write(tmp_path, events=[{"user_id": 1}])
    output_dir = str(tmp_path / "out")
    table = Table(spark, f"{output_dir}/first_last_seen")

    def wait_for_commit(step):
        deadline = time.monotonic() + 120
        while not table.has_applied(step):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    job_args = (spark, raw_dir, output_dir, "1 second")
    job_thread = threading.Thread(target=jobs.stream_first_last_seen, args=job_args)
    job_thread.start()
    try:
        wait_for_commit(step=0)
        shop.write_raw_tables(
            tmp_path, events=[{"user_id": 1, "created_at": timestamp_at(days=-1)}]
        )
        wait_for_commit(step=1)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        job_thread.join()
    assert rows(table.read()) == [(1, timestamp_at(days=-1), timestamp_at())]
