import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, upper

from shopmart.sources.schemas import SchemaChanged
from shopmart.sources.table import Partitioning, Table
from tests.support import rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), Partitioning("key", "key div 10"))


@pytest.fixture
def frame(spark):
    return lambda *pairs: spark.createDataFrame(
        pairs, "key long, value string"
    ).coalesce(1)


def test_reading_a_missing_table_fails(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(table, frame):
    snapshot_df = table.replace(frame((1, "old")))
    table.replace(snapshot_df.withColumn("value", upper("value")))
    assert rows(snapshot_df) == [(1, "old")]
    assert rows(table.read()) == [(1, "OLD")]
    assert len(table.unused_folders()) == 1


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(table, frame):
    files_before = set(
        table.replace(frame((1, "a"), (11, "b"), (12, "c"), (21, "d"))).inputFiles()
    )
    table.upsert(frame((12, None), (13, "e")), ["key"])
    files_after = set(table.read().inputFiles())
    assert [path.split("/")[-2] for path in files_before ^ files_after] == [
        "part=1",
        "part=1",
    ]
    assert [folder.split("/")[-1] for folder in table.unused_folders()] == ["part=1"]

    rows_per_file = [
        pq.ParquetFile(urlparse(path).path).read().to_pylist() for path in files_after
    ]
    actual = sorted(
        tuple(row.values()) for file_rows in rows_per_file for row in file_rows
    )
    assert actual == [(1, "a"), (11, "b"), (12, None), (13, "e"), (21, "d")]


def test_matching_prunes_partitions_without_matching_keys(table, frame):
    table.replace(frame((1, "a"), (11, "b"), (12, "c")))
    for column in ("key", "value"):
        matched_df = table.matching(frame((11, "b")).select(column))
        assert rows(matched_df) == [(11, "b")] and len(matched_df.inputFiles()) == 1


def test_failed_write_leaves_rows_and_progress_unchanged(table, frame):
    table.replace(frame((1, "a")), step=1)
    failing_df = frame((1, "b")).withColumn("value", raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, ["key"], step=2)
    assert rows(table.read()) == [(1, "a")]
    assert table.has_applied(1) and not table.has_applied(2)


def test_upsert_and_append_reject_schema_mismatch(table, frame):
    table.replace(frame((1, "a")))
    with pytest.raises(SchemaChanged):
        table.upsert(frame((1, "b")).withColumn("key", col("key").cast("int")), ["key"])
    with pytest.raises(SchemaChanged):
        table.append(frame((1, "b")).drop("value"))
    assert rows(table.read()) == [(1, "a")]


def test_published_view_reflects_cross_partition_upserts(spark, tmp_path, frame):
    table = Table(
        spark, str(tmp_path / "table"), Partitioning("value", "length(value)")
    )
    table.publish("default.followed")
    table.replace(frame())
    rng, expected = random.Random(1), {}
    for step in range(5):
        assert rows(spark.newSession().sql("select * from followed")) == sorted(
            expected.items()
        )
        changes = {key: "x" * rng.randrange(4) for key in rng.sample(range(8), 3)}
        table.upsert(frame(*changes.items()), ["key"], step=step)
        expected |= changes
    reopened = Table(spark, table.path)
    assert rows(reopened.read()) == sorted(expected.items()) and reopened.has_applied(4)


def test_random_ids_are_compressed_on_disk(spark, tmp_path):
    ids_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "md5(string(id)) as session_id"
    )
    stored_df = Table(spark, str(tmp_path)).replace(ids_df)
    assert rows(stored_df) == rows(ids_df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.6 * 32 * 20_000
    )
