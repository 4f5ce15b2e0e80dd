"""Raw event storage: exported events and appended feed lines, both partitioned by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from shopmart.sources.feed import (
    EVENT_SCHEMA,
    get_accepted_events,
    parse_event_lines,
    get_rejected_lines,
)
from shopmart.sources.table import PARTITION_COLUMN, Table, partition_by_month


class EventLog:
    """The raw events stored in `folder`.

    Accepted and rejected lines share one table, so each append commits atomically. Exported
    rows are never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.exported = Table(
            spark, f"{folder}/raw_events", partition_by_month("created_at")
        )
        self.lines = Table(
            spark, f"{folder}/raw_event_lines", partition_by_month("created_at")
        )

    def append(self, feed: DataFrame) -> None:
        """Parse and append `feed`, skipping lines whose ID and content hash are already stored.

        This makes reruns idempotent and lets another feed restart its line IDs at 1.
        """
        key_columns = ["line_id", "_digest"]
        feed = feed.withColumn("_digest", xxhash64("csv_line"))
        if self.lines.exists():
            feed = feed.join(
                self.lines.read().select(key_columns), key_columns, "left_anti"
            )
        self.lines.append(parse_event_lines(feed, key_columns))

    def events(self, since: datetime | None = None) -> DataFrame:
        """Return all events, or only those from the month of `since` onward."""
        partition_filter = (
            None
            if since is None
            else col(PARTITION_COLUMN) >= since.year * 100 + since.month
        )
        exported = self.exported.read(partition_filter)
        if not self.lines.exists():
            return exported
        return exported.unionByName(
            get_accepted_events(self.lines.read(partition_filter))
        )

    def sql(self) -> str:
        """Return a SQL query for the current snapshot of all events."""
        if not self.lines.exists():
            return self.exported.sql()
        feed_query = f"select {', '.join(EVENT_SCHEMA.names)} from ({self.lines.sql('accepted')})"
        return f"{self.exported.sql()} union all {feed_query}"

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their `line_id`."""
        return get_rejected_lines(self.lines.read().drop("_digest"))
