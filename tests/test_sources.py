from datetime import datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from shopmart.plans import jobs
from shopmart.session import setting
from shopmart.sources import scratch
from shopmart.sources.csv_files import read_csv, write_csv
from shopmart.sources.event_log import EventLog
from shopmart.sources.feed import parse_event_lines
from shopmart.sources.raw import read_deliveries, stream_raw
from shopmart.sources.schemas import EXPORT_SCHEMAS, SchemaChanged
from tests import shop
from tests.support import rows, stopped_at

CSV_SCHEMA = "id long, note string, price float, at timestamp_ntz"

# A synthetic event in CSV format.
EVENT_LINE = '5,7,1,abc,2024-06-01 09:00:00+09,,"Port, Old",,00123,Fox,,/,home'


def read(spark, path, **options):
    return read_csv(spark, str(path), StructType.fromDDL(CSV_SCHEMA), **options)


def write_csv_file(directory: Path, content: str) -> Path:
    (directory / "table.csv").write_bytes(content.encode())
    return directory / "table.csv"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic edge cases that CSV readers often parse incorrectly.
    notes = [
        "",
        None,
        " padded ",
        "a,b",
        '"',
        'say "hi"',
        "two\nlines",
        "cr\rlf\r\n",
        "007",
    ]
    notes += [
        "back\\slash\\",
        '\\"',
        "null",
        "#hash",
        "\ttab",
        "日本語 \U0001f98a",
        "x" * 100_000,
    ]
    source_df = spark.createDataFrame(
        [(2**62, note, 0.1, datetime(2024, 3, 10, 2, 30, 0, 1)) for note in notes]
        + [(None, None, None, None), (-1, "small", 1e-30, datetime(1500, 1, 1))],
        CSV_SCHEMA,
    )
    write_csv(source_df, str(tmp_path / "table.csv"))
    assert rows(read(spark, tmp_path / "table.csv")) == rows(source_df)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "at,extra,price,note,id\r\n2024-01-01 09:00:00 UTC,x,1.5,hi,3\r\n"
    )
    assert rows(read(spark, path)) == [(3, "hi", 1.5, datetime(2024, 1, 1, 9))]


@pytest.mark.parametrize("header", ["id,price,at,note", '"id","price","at","note"'])
def test_crlf_csv_preserves_embedded_newlines(spark, tmp_path, header):
    lines = [header, '1,,,"a\r\nb\nc"', "2,,,plain ", "3,,,", '4,,,""', ""]
    df = read(spark, write_csv_file(tmp_path, "".join(f"{line}\r\n" for line in lines)))
    assert rows(df, "id", "note") == [
        (1, "a\r\nb\nc"),
        (2, "plain "),
        (3, None),
        (4, ""),
    ]


@pytest.mark.parametrize(
    "line",
    ["2.5,a,1,", "1,a,1,2024-02-30 00:00:00", "1,a"]
    + [f"1,a,{price}," for price in ("cheap", "1e50", "12f", "NaN", "Infinity")],
)
def test_csv_read_fails_on_malformed_record(spark, tmp_path, line):
    path = write_csv_file(tmp_path, f"id,note,price,at\n{line}\n")
    with pytest.raises(Exception, match="must be|MALFORMED"):
        read(spark, path).collect()


def test_csv_missing_column_raises_schema_mismatch(spark, tmp_path):
    with pytest.raises(SchemaChanged, match="price"):
        read(spark, write_csv_file(tmp_path, "id,note,at\n1,a,\n"))


def test_csv_is_splittable_only_when_multi_line_is_disabled(spark, tmp_path):
    path = write_csv_file(tmp_path, "id,note,price,at\n" + '1,"a,b",1,\n' * 2000)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        for multi_line in (True, False):
            partition_ids_df = read(spark, path, multi_line=multi_line).selectExpr(
                "spark_partition_id()"
            )
            assert partition_ids_df.count() == 2000
            assert (partition_ids_df.distinct().count() == 1) == multi_line


def test_staging_fails_on_invalid_value_even_when_order_id_is_null(spark, tmp_path):
    order = {"user_id": "oops", "created_at": "never"}
    for table, schema in EXPORT_SCHEMAS.items():
        line = (
            ",".join(order.get(name, "") for name in schema.names)
            if table == "orders"
            else ""
        )
        (tmp_path / f"{table}.csv").write_text(f"{','.join(schema.names)}\n{line}")
    with pytest.raises(Exception, match="user_id must be bigint but holds oops"):
        jobs.staging_views(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("reader", [read_deliveries, stream_raw])
def test_parquet_missing_column_raises_schema_mismatch(spark, tmp_path, reader):
    spark.range(1).write.parquet(str(tmp_path / "raw_events.parquet"))
    with pytest.raises(SchemaChanged, match="created_at"):
        reader(spark, str(tmp_path), "events")


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="orders.csv"):
        read_deliveries(spark, str(tmp_path), "orders")


def test_feed_accepts_only_well_formed_lines(spark):
    malformed_lines = [
        None,
        "",
        EVENT_LINE + ",extra",
        EVENT_LINE[2:],
        EVENT_LINE.replace("abc", '""'),
    ]
    malformed_lines += [
        EVENT_LINE.replace("5,7,1", ids)
        for ids in (",7,1", "5,guest,1", f"5,{2**63},1", "5,7,")
    ]
    lines_df = spark.createDataFrame(
        enumerate([EVENT_LINE, *malformed_lines]), "line_id long, csv_line string"
    )
    accepted, *rejected = rows(parse_event_lines(lines_df))
    assert accepted == (
        *(0, None, True, 5, 7, 1, "abc", datetime(2024, 6, 1)),
        *(None, "Port, Old", None, "00123", "Fox", None, "/", "home"),
    )
    assert rejected == [
        (n, line, False, *[None] * 13)
        for n, line in enumerate(malformed_lines, start=1)
    ]


def test_append_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    feed = [{"csv_line": EVENT_LINE}, {"csv_line": EVENT_LINE}, {"csv_line": "junk"}]
    raw_dir = shop.write(tmp_path, events=[{"id": 5}], event_feed=feed)
    output_dir = str(tmp_path / "out")
    with stopped_at("raw_event_lines"):
        jobs.append_events(spark, raw_dir, output_dir)
    jobs.append_events(spark, raw_dir, output_dir)
    # Write a second feed whose line IDs restart at 1.
    shop.write_raw_tables(
        tmp_path, event_feed=[{"line_id": 1, "csv_line": "6" + EVENT_LINE[1:]}]
    )
    assert jobs.append_events(spark, raw_dir, output_dir).count() == 4

    event_log = EventLog(spark, output_dir)
    assert rows(event_log.events(), "id", "session_id") == [
        (5, "abc"),
        (5, "abc"),
        (5, "s"),
        (6, "abc"),
    ]
    assert rows(event_log.quarantine()) == [(3, "junk")]


def test_materialized_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.materialized(spark.range(3)) as materialized_df:
        scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
        assert scratch_dir.parent == Path(urlparse(checkpoint_dir).path)
        assert materialized_df.count() == 3
    assert not scratch_dir.exists()


def test_checkpointer_deletes_previous_checkpoint_after_storing_next(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert rows(checkpointer.store(first_df.selectExpr("id + 1 as id"))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert not first_file.exists()


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_dir(mock_spark, "step")


def test_compressed_csv_round_trip_preserves_values(spark, tmp_path):
    notes = ["two\r\nlines", 'a "quote", too', "", None]
    source_df = spark.createDataFrame(enumerate(notes), "id long, note string")
    write_csv(source_df, str(tmp_path / "notes.csv"), compression="gzip")
    assert {file.suffix for file in tmp_path.glob("notes.csv/part-*")} == {".gz"}
    assert rows(read_csv(spark, str(tmp_path / "notes.csv"), source_df.schema)) == rows(
        source_df
    )
