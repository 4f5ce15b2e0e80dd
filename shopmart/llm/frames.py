"""DataFrame helpers shared by several operators.

Operators first project their input onto fixed column names and carry the original row only as a
single struct, so extra input columns cannot collide with intermediate columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from shopmart.llm.arrays import Batches
from shopmart.sources.scratch import materialize

KEY_TYPE = "struct<id: long, digest: long>"

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ID = (1 << 63) - 1
_STRIPE_CELLS = 1 << 14
_STRIPE_SCHEMA = "start long, cells binary, values binary"
_PARTITIONS_PER_RUN = 1024


def document_key() -> Column:
    """Build a key that identifies and orders documents even if `doc_id` is null or duplicated.

    Keys sort by id, nulls last, and then by hash. Rows with the same id and text share a key.
    """
    doc_id = col("doc_id").cast("long")
    digest = xxhash64(doc_id, text_or_empty())
    # Match the materialized key type exactly, so joins need no cast and no second shuffle.
    return struct(coalesce(doc_id, lit(_MAX_ID)), digest).cast(KEY_TYPE)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `key`, `doc_id` and `text` for Python workers, replacing null text with "".

    Also sets the session's Arrow batch size limit, unless one is already configured.
    """
    if docs.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, 4 << 20)
    return docs.select(
        document_key().alias("key"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `key` and a `row` struct containing all input columns."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def bounded_sample(
    df: DataFrame, id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Return the `size` rows whose unique ids hash lowest, or all rows if there are fewer.

    Pre-filters to about twice that many rows, so the final sort does not grow with the input.
    """
    uniform_hash = shiftrightunsigned(xxhash64(id_column, lit(seed)), 1) * 2.0**-63
    return (
        df.filter(uniform_hash * df.count() <= 2 * size + 100)
        .orderBy(uniform_hash)
        .limit(size)
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], values: Mapping[str, Column]
) -> DataFrame:
    """Add a globally ordered running total of each value, including the current row.

    Rows are range-partitioned and materialized to fix the partition boundaries. Totals are computed
    within each partition and offset by the sums of earlier partitions. The offsets are broadcast,
    one row per partition.
    """
    partitioned = df.repartitionByRange(*order_by)
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_range")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            "_range",
            *[F.sum(name).over(offset_window).alias(f"_{name}") for name in values],
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.sum(value).over(running_window) + coalesce(f"_{name}", lit(0))).alias(name)
        for name, value in values.items()
    ]
    return partitioned.join(broadcast(offsets), "_range").select(*df.columns, *totals)


def sum_partition_vectors(
    df: DataFrame, vector_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `vector_fn` computes for each partition.

    Non-zero cells are shuffled in stripes and aggregated in two stages: by groups of partitions,
    then globally. The driver collects one float32 vector regardless of the partition count.
    """

    def emit_stripes(batches: Batches) -> Iterator[pa.RecordBatch]:
        vector = vector_fn(batches).ravel()
        starts = range(0, size, _STRIPE_CELLS)
        yield _stripes_to_batch(
            {start: vector[start : start + _STRIPE_CELLS] for start in starts}
        )

    stripe_sums = (
        df.mapInArrow(emit_stripes, _STRIPE_SCHEMA)
        .withColumn("run", floor(spark_partition_id() / _PARTITIONS_PER_RUN))
        .repartition("start", "run")
        .mapInArrow(_sum_stripes, _STRIPE_SCHEMA)
        .repartition("start")
        .mapInArrow(_sum_stripes, _STRIPE_SCHEMA)
    )
    total = np.zeros(size, np.float32)
    for start, cells, values in stripe_sums.collect():
        total[start:][np.frombuffer(cells, np.uint16)] = np.frombuffer(
            values, np.float32
        )
    return total


def _sum_stripes(batches: Batches) -> Iterator[pa.RecordBatch]:
    stripes = defaultdict(lambda: np.zeros(_STRIPE_CELLS))
    for batch in batches:
        for start, cells, values in zip(
            batch["start"], batch["cells"], batch["values"]
        ):
            indices = np.frombuffer(cells.as_buffer(), np.uint16)
            stripes[start.as_py()][indices] += np.frombuffer(
                values.as_buffer(), np.float32
            )
    yield _stripes_to_batch(stripes)


def _stripes_to_batch(stripes: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        start: np.flatnonzero(stripe)
        for start, stripe in stripes.items()
        if stripe.any()
    }
    cells = [indices.astype(np.uint16).tobytes() for indices in nonzero.values()]
    values = [
        stripes[start][nonzero[start]].astype(np.float32).tobytes() for start in nonzero
    ]
    schema = pa.schema(
        {"start": pa.int64(), "cells": pa.binary(), "values": pa.binary()}
    )
    return pa.record_batch([list(nonzero), cells, values], schema)
