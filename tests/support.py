"""Test helpers for comparing results, inspecting query plans and injecting failures."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from shopmart import sql_definitions
from shopmart.operators import skew
from shopmart.session import setting
from shopmart.sources import files
from shopmart.sources.schemas import SCHEMAS


def sql(folder: str | Path, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the raw tables in `folder`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"raw_{table}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"create view raw_{table} as select * from '{pattern}'")
    return connection.sql(statement)


def read_raw_rows(folder: str | Path, table: str, where: str = "true") -> list[dict]:
    return (
        sql(folder, f"select * from raw_{table} where {where}")
        .to_arrow_table()
        .to_pylist()
    )


def sort_records(records: Iterable[Iterable]) -> list[tuple]:
    """Sort records with nulls first, using floats only to break ties as their rounding may differ."""

    def sort_key(record: tuple) -> tuple:
        exact_key = [(v is not None, 0 if isinstance(v, float) else v) for v in record]
        return exact_key, [round(v, 4) for v in record if isinstance(v, float)]

    return sorted(map(tuple, records), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_records(df.select(*columns or "*").collect())


def assert_rows_equal(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = sort_records(actual)
    expected = sort_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def assert_matches_sql_definition(
    df: DataFrame, folder: str | Path, definition: str
) -> None:
    expected = sql(folder, sql_definitions.compile_definition(definition))
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_rows_equal(df.collect(), expected.fetchall())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def routes_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold to a few rows and disable automatic broadcast joins."""
    with (
        patch.multiple(skew, MIN_HOT_ROWS=3),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@contextmanager
def stopped_at(
    table: str, commits_allowed: int = 0, just_after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a commit to `table` and expect the block to raise."""
    publish = files.publish_text
    remaining_commits = iter(range(commits_allowed))

    def publish_or_fail(spark, path: str, text: str) -> None:
        should_fail = f"/{table}/" in path and next(remaining_commits, None) is None
        if just_after or not should_fail:
            publish(spark, path, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(files, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
