"""Read and write CSV files with a header row, the shop's table export format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shopmart.functions.parsing import parse_finite_number, utc_time
from shopmart.sources.schemas import SchemaChanged

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark reads both an empty field and "" as null. A null marker that never occurs
# in the data distinguishes them: an empty field stays null and "" becomes an empty string.
_NULL_MARKER = "\x00null\x00"


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share a header and line ending into the declared schema.

    Columns are matched by name and extras are ignored. A wrong field count or a value that
    cannot be cast fails the read. With `multi_line`, fields may contain line breaks and each
    file is read by a single task; without it, large files are split across tasks.
    """
    options, has_trailing_cr = _build_reader_options(spark, path, multi_line)
    return _apply_schema(
        spark.read.options(**options).csv(path), schema, has_trailing_cr
    )


def stream_csv(
    spark: SparkSession, path: str, schema: StructType, **trigger_options: object
) -> DataFrame:
    """Stream CSV files, parsed as in `read_csv`. New files must match the existing header."""
    options, has_trailing_cr = _build_reader_options(spark, path, multi_line=True)
    header_schema = spark.read.options(**options).csv(path).schema
    raw_df = (
        spark.readStream.schema(header_schema)
        .options(**options, **trigger_options)
        .csv(path)
    )
    return _apply_schema(raw_df, schema, has_trailing_cr)


def write_csv(
    df: DataFrame,
    path: str,
    rows_per_file: int = 1_000_000,
    compression: str | None = None,
) -> None:
    """Write a new folder of CSV files that round-trip through `read_csv`.

    A `compression` codec such as "gzip" makes the files much smaller, but not splittable.
    """
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    formatted_df = df.withColumns(
        {name: col(name).cast("string") for name in timestamp_columns}
    )
    writer = formatted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(path, compression=compression)


def _build_reader_options(
    spark: SparkSession, path: str | Sequence[str], multi_line: bool
) -> tuple[dict, bool]:
    """Return the reader options and whether they leave a trailing carriage return on each row.

    With CRLF as the line separator, the parser would also rewrite CRLF inside quoted fields.
    Rows are therefore split on LF alone, and lines containing only a CR are skipped.
    """
    options = {
        **_CSV_OPTIONS,
        "nullValue": _NULL_MARKER,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    if not multi_line:
        return options, False
    header = spark.read.text(path, lineSep="\n").first()
    options |= {"multiLine": True, "lineSep": "\n", "comment": "\r"}
    return options, header is not None and header.value.endswith("\r")


def _apply_schema(
    raw_df: DataFrame, schema: StructType, has_trailing_cr: bool
) -> DataFrame:
    columns = {name.removesuffix("\r"): col(f"`{name}`") for name in raw_df.columns}
    if has_trailing_cr:
        name, last_column = columns.popitem()
        columns[name] = when(
            last_column != "\r", regexp_replace(last_column, r"\r\z", "")
        )
    missing = [name for name in schema.names if name not in columns]
    if missing:
        raise SchemaChanged(
            f"CSV files with the header {list(columns)} lack the columns {missing}"
        )
    return raw_df.select(
        [
            _cast_or_raise(columns[field.name], field).alias(field.name)
            for field in schema
        ]
    )


def _cast_or_raise(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return raw_value
    if isinstance(field.dataType, TimestampNTZType):
        # Some exporters append a time zone suffix.
        value = utc_time(replace(raw_value, lit(" UTC")))
    elif isinstance(field.dataType, FractionalType):
        value = parse_finite_number(raw_value, field.dataType)
    else:
        value = raw_value.try_cast(field.dataType)
    error_prefix = (
        f"CSV column {field.name} must be {field.dataType.simpleString()} but holds "
    )
    return when(
        raw_value != "",
        coalesce(value, raise_error(concat(lit(error_prefix), raw_value))),
    )
