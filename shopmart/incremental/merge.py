"""Upsert new rows into an aggregate table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shopmart.sources.scratch import materialized
from shopmart.sources.table import Table


def upsert(
    table: Table,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    **progress: object,
) -> None:
    """Upsert `updates` on `key`, using `merge_fn` to combine them with matching existing rows.

    Only affected partitions are rewritten. Creates the table if it does not exist, and
    fails without modifying it on a schema mismatch.
    """
    if not table.exists():
        table.append(updates, **progress)
        return
    table.require_schema(updates)
    with materialized(updates) as updates:
        keys = updates.select(*key)
        table.revise(
            keys, lambda existing: merge_fn(existing.unionByName(updates)), **progress
        )
