"""Parse and validate the event feed, which consists of numbered, possibly malformed CSV lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, when

from shopmart.functions.parsing import csv_fields, parse_strict
from shopmart.sources.schemas import EXPORT_SCHEMAS

EVENT_SCHEMA = EXPORT_SCHEMAS["events"]
REQUIRED_FIELDS = ["id", "sequence_number", "session_id", "created_at"]


def parse_event_lines(
    lines: DataFrame, key_columns: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse each `csv_line` against the event schema, with timestamps in UTC.

    A line is `accepted` if its field count matches the schema, required fields are non-empty,
    and every non-empty field parses as its type. Accepted lines populate the event columns;
    rejected lines keep their `csv_line` instead. Both keep their `key_columns`.
    """
    split_df = lines.select(
        *key_columns, "csv_line", csv_fields(col("csv_line")).alias("fields")
    )
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(EVENT_SCHEMA.names)
    }
    typed_df = split_df.withColumns(
        {
            field.name: parse_strict(raw_fields[field.name], field.dataType)
            for field in EVENT_SCHEMA
        }
    )
    is_valid = size("fields").eqNullSafe(len(EVENT_SCHEMA))
    is_valid &= (raw_fields["user_id"] == "") | col("user_id").isNotNull()
    for name in REQUIRED_FIELDS:
        is_valid &= col(name).isNotNull()
    accepted = col("accepted")
    return typed_df.withColumn("accepted", is_valid).select(
        *key_columns,
        when(~accepted, col("csv_line")).alias("csv_line"),
        accepted,
        *[when(accepted, col(name)).alias(name) for name in EVENT_SCHEMA.names],
    )


def get_accepted_events(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("accepted").select(EVENT_SCHEMA.names)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("not accepted").drop("accepted", *EVENT_SCHEMA.names)
