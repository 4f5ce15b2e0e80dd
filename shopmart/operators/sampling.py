"""Deterministic uniform sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)


def uniform_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` rows without replacement; the result depends only on the data and the seed.

    Each row gets an exponentially distributed arrival time derived from its hash, and the earliest
    rows are selected. Duplicates are separate candidates that share a hash, so they are counted
    and their times generated in order: with n copies remaining, the next arrives at rate n. Only
    rows whose first copy is among the earliest `size` can contribute further copies.
    """
    columns = df.columns
    copy_index = col("_copy")
    num_copies = col("_copies")
    row_hash = xxhash64(lit(seed), copy_index, *columns, *map(isnull, columns))
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    interarrival_time = -log(uniform) / (num_copies - copy_index + 1)

    row_counts = df.groupBy(*columns).agg(count(lit(1)).alias("_copies"))
    candidates = (
        row_counts.withColumn("_copy", lit(1))
        .orderBy(interarrival_time, *columns)
        .limit(size)
    )
    copy_indices = sequence(lit(1), least(num_copies, lit(size)).cast("int"))
    return (
        candidates.withColumn("_copy", explode(copy_indices))
        .withColumn(
            "_time",
            F.sum(interarrival_time).over(
                Window.partitionBy(*columns).orderBy(copy_index)
            ),
        )
        .orderBy("_time", *columns)
        .limit(size)
        .select(columns)
    )
