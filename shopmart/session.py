"""SparkSession configuration, partition sizing and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Parquet data expands severalfold in a shuffle; this much input still sorts in one task's memory.
INPUT_BYTES_PER_PARTITION = 64 << 20
# Beyond this many partitions, tracking shuffle blocks costs more than spilling does.
MAX_SHUFFLE_PARTITIONS = 100_000

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next stage then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per user, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A run generates hundreds of classes, and later steps reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config and any `overrides`."""
    builder = SparkSession.builder.appName("shopmart").config(
        map={**SPARK_CONFIG, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = min(
            input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            max(num_partitions, 2 * spark.sparkContext.defaultParallelism),
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Estimate the partitions needed to use every core with at most about `rows_per_task` rows each."""
    num_partitions = min(-(-row_count // rows_per_task), MAX_SHUFFLE_PARTITIONS)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run a Spark action on each item concurrently; wait for all, then raise the first error."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
