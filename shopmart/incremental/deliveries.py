"""Track which rows of each delivery have not yet been loaded into a table.

A delivery consists of many files, and a run may start while they are still landing. Each table
therefore records loaded row counts per delivery and file, so later runs load only the new files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from shopmart.sources.raw import get_batch
from shopmart.sources.schemas import BATCH_COLUMN
from shopmart.sources.table import Table


class DeliveryChanged(ValueError):
    """Raised when an already applied delivery has changed in a way that requires a full rebuild."""


@dataclass(frozen=True)
class PendingDelivery:
    """A delivery's new `rows` by source, and the `progress` metadata to commit with them."""

    number: int
    rows: dict[str, DataFrame]
    progress: dict


def iter_pending_deliveries(
    table: Table, **sources: DataFrame
) -> Iterator[PendingDelivery]:
    """Yield the rows in `sources` not yet loaded into `table`, one delivery at a time, in order.

    Files may be compacted or re-exported as long as the delivery's row count is unchanged.
    If all sources are empty, a new table gets one empty delivery so that it is still created.
    """
    source_counts = {name: count_rows_per_file(df) for name, df in sources.items()}
    applied = dict(table.progress.get("deliveries", {}))
    batch_ids = sorted(
        {batch_id for counts in source_counts.values() for batch_id in counts}
    )
    for batch_id in batch_ids or [0]:
        new_rows = {}
        for name, df in sources.items():
            progress_key = f"{name} {batch_id}"
            current = source_counts[name].get(batch_id, {})
            previous = applied.get(progress_key, {})
            if current.items() <= previous.items() or sum(current.values()) == sum(
                previous.values()
            ):
                continue
            if not previous.items() <= current.items():
                raise DeliveryChanged(
                    f"files of {progress_key} changed after {table.path} took them"
                )
            new_rows[name], applied[progress_key] = get_batch(df, batch_id), current
            if previous:
                new_rows[name] = new_rows[name].filter(
                    input_file_name().isin(set(current) - set(previous))
                )
        if new_rows or not table.exists():
            empty_sources = {name: df.limit(0) for name, df in sources.items()}
            yield PendingDelivery(
                batch_id, {**empty_sources, **new_rows}, {"deliveries": dict(applied)}
            )


def count_rows_per_file(df: DataFrame) -> dict[int, dict[str, int]]:
    """Return row counts by batch ID and input file. Only the batch column is read."""
    grouped = df.select(BATCH_COLUMN, input_file_name().alias("file")).groupBy(
        BATCH_COLUMN, "file"
    )
    counts = defaultdict(dict)
    for batch_id, file, count in grouped.count().collect():
        counts[batch_id][file] = count
    return counts
