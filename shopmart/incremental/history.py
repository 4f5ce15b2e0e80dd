"""SCD Type 2 history of the user dimension, with validity ranges expressed as batch IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shopmart.incremental.accounts import latest_states
from shopmart.models import dimensions, staging
from shopmart.operators.combine import union_all
from shopmart.sources.schemas import BATCH_COLUMN
from shopmart.sources.scratch import materialized
from shopmart.sources.table import Partitioning, Table

FIRST_DELIVERY = 1
_CURRENT_PARTITION = 0

# Partition by the batch that closed each version, so a load only rewrites current versions.
PARTITIONS = Partitioning(
    "valid_to_batch", f"coalesce(valid_to_batch, {_CURRENT_PARTITION})"
)
_TRACKED_COLUMNS = [*dimensions.USER_ATTRIBUTES, "user_type"]


def apply_deliveries(
    table: Table, initial_accounts: DataFrame, updates: DataFrame, activity: DataFrame
) -> None:
    """Record the state of the user dimension after each delivery not yet applied to `table`.

    `activity` holds the `user_id` and batch ID of all events and orders. If a delivery has gained
    rows since it was applied, it is reprocessed along with all later deliveries.
    """
    grouped = union_all(
        [updates.select(BATCH_COLUMN), activity.select(BATCH_COLUMN)]
    ).groupBy(BATCH_COLUMN)
    row_counts = {FIRST_DELIVERY: 0, **dict(grouped.count().collect())}
    sizes = sorted(map(list, row_counts.items()))
    applied_sizes = table.progress.get("sizes", [])
    pending_positions = [
        pos for pos in range(1, len(sizes) + 1) if sizes[:pos] != applied_sizes[:pos]
    ]
    if not pending_positions:
        return
    first_seen = (
        activity.dropna()
        .groupBy("user_id")
        .agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
    )
    with materialized(first_seen) as first_seen:
        for pos in pending_positions:
            batch_id = sizes[pos - 1][0]
            as_of_batch = col(BATCH_COLUMN) <= batch_id
            accounts = latest_states(
                union_all([initial_accounts, updates.filter(as_of_batch)])
            )
            snapshot = dimensions.build_user_dim(
                staging.users(accounts), first_seen.filter(as_of_batch)
            )
            rollback_batches = [
                batch
                for batch, _ in table.progress.get("sizes", [])
                if batch >= batch_id
            ]
            versions = _build_scd2_updates(table, snapshot, batch_id)
            table.rewrite(
                [_CURRENT_PARTITION, *rollback_batches], versions, sizes=sizes[:pos]
            )


def _build_scd2_updates(table: Table, snapshot: DataFrame, batch_id: int) -> DataFrame:
    """Return new versions plus those open before `batch_id`, closing any that no longer apply."""
    snapshot = snapshot.select("user_id", struct(*_TRACKED_COLUMNS).alias("now"))
    if not table.exists():
        return _explode_versions(
            snapshot, _version_struct_sql("1", "now", batch_id, "null")
        )
    was_open = col("valid_to_batch").isNull() | (col("valid_to_batch") >= batch_id)
    latest_versions = (
        table.read()
        .filter(col("valid_from_batch") < batch_id)
        .groupBy("user_id")
        .agg(
            F.max("version_no").alias("last_no"),
            F.max("valid_from_batch").alias("last_from"),
            F.max(when(was_open, struct(*_TRACKED_COLUMNS))).alias("before"),
        )
    )
    return _explode_versions(
        snapshot.join(latest_versions, "user_id", "full"),
        _version_struct_sql(
            "last_no", "before", "last_from", f"if(before <=> now, null, {batch_id})"
        ),
        _version_struct_sql(
            "ifnull(last_no, 0) + 1", "if(before <=> now, null, now)", batch_id, "null"
        ),
    )


def _version_struct_sql(
    version_no: str, state: str, valid_from: int | str, valid_to: str
) -> str:
    return (
        f"struct({version_no} as version_no, {state} as state, "
        f"{valid_from} as valid_from_batch, int({valid_to}) as valid_to_batch)"
    )


def _explode_versions(users: DataFrame, *version_exprs: str) -> DataFrame:
    exploded = users.selectExpr("user_id", f"inline(array({', '.join(version_exprs)}))")
    return exploded.filter("state is not null").selectExpr(
        "user_id",
        "version_no",
        "state.*",
        "valid_from_batch",
        "valid_to_batch",
        "valid_to_batch is null as is_current",
    )
