"""Write a stream to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame

from shopmart.session import SHUFFLE_PARTITIONS_KEY, setting
from shopmart.sources.table import Table


def run_stream(
    stream_df: DataFrame,
    table: Table,
    apply_batch: Callable[[Table, DataFrame, int], None],
    trigger_interval: str | None = None,
    num_partitions: int | None = None,
) -> None:
    """Call `apply_batch(table, batch_df, batch_id)` for each micro-batch of `stream_df`.

    By default, process the data that arrived since the last run and return. With a
    `trigger_interval` such as "1 minute", run until stopped. The checkpoint is stored in the
    table's directory. On restart, Spark can replay the last micro-batch with the same batch ID,
    which `apply_batch` must skip if it is already committed. `num_partitions` overrides the
    session's number of shuffle partitions, each of which gets a state store.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: apply_batch(table, batch_df, batch_id))
        .option("checkpointLocation", f"{table.path}/checkpoint")
        .trigger(**trigger)
    )
    # A streaming query captures the session config when it starts.
    spark = stream_df.sparkSession
    with (
        setting(spark, SHUFFLE_PARTITIONS_KEY, str(num_partitions))
        if num_partitions
        else nullcontext()
    ):
        query = writer.start()
    query.awaitTermination()
