"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its shuffled documents, repeated once per epoch. A document's virtual
finish time is the source's cumulative word count up to and including it, divided by the source's
weight. Sorting by finish time gives every contiguous range of the mix the target proportions, and
an exhausted source's share is redistributed to the others. See Demers et al., "Analysis and
Simulation of a Fair Queueing Algorithm" (1989). All running totals are range-partitioned, so a
source of any size is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from shopmart.llm.frames import document_key, text_or_empty, with_running_totals
from shopmart.llm.words import WORD_PATTERN
from shopmart.operators.skew import find_hot_keys, salted_join
from shopmart.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def build_schedule(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule every row once per epoch and flag the entries that fit within the budget.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a
    sequence assigned round-robin to the sources in code point order, nulls last. `budget` is a
    multiple of the total word count. Documents are never split, so a source may miss its target
    by about one document.

    Returns `row` (a unique id per input row), `key`, `doc_id`, `source`, `size` in words,
    `source_size`, the source's `target`, `epoch`, `position` (inclusive cumulative word count of
    the mix) and `is_taken`. A null text has size 0, a null source counts as its own source, and
    null or duplicate ids get no special handling. Other columns are ignored.
    """
    schedule, sources, word_budget = _build_queue(docs, weights, budget, epochs, seed)
    return schedule.select(
        "row",
        "key",
        "doc_id",
        _decode_source_key().alias("source"),
        "size",
        "source_size",
        _target_word_count(sources, word_budget, epochs).alias("target"),
        "epoch",
        "position",
        "is_taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by `build_schedule`, once per selection and in schedule order.

    Rows with the same id, text and source are all represented by one of them.
    """
    schedule, _, _ = _build_queue(docs, weights, budget, epochs, seed)
    schedule = materialize(
        schedule.filter("is_taken").select("key", "queue", "position")
    )
    row_struct = struct("*").alias("row")
    keyed_rows = docs.select(
        document_key().alias("key"), _encode_source_key().alias("queue"), row_struct
    )
    scheduled_rows = keyed_rows.dropDuplicates(["key", "queue"]).join(
        schedule, ["key", "queue"]
    )
    return scheduled_rows.orderBy("position", "key").select("row.*")


def _build_queue(
    docs: DataFrame, weights: Weights, budget: float, epochs: int, seed: int
) -> tuple[DataFrame, DataFrame, float]:
    """Return the queue (one entry per row and epoch), the weighted sources and the word budget."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) <= 0 or budget < 0 or epochs < 1:
        raise ValueError(
            "weights and epochs must be positive, and the budget not negative"
        )
    doc_sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            document_key().alias("key"),
            col("doc_id").cast("long"),
            _encode_source_key().alias("queue"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        )
    )
    word_budget = budget * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
    sources = materialize(_weighted_sources(doc_sizes, weights))

    doc_epochs = doc_sizes.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    queue_order = ["queue", "epoch", xxhash64("key", "epoch", lit(seed)), "row"]
    queued = with_running_totals(doc_epochs, queue_order, {"queued": col("size")})
    source_running_total = col("queued") - epochs * col("words_of_earlier_sources")
    with_finish_time = salted_join(
        queued, sources, "queue", "inner", find_hot_keys(doc_sizes, "queue")
    ).withColumn("finish", source_running_total / col("weight"))
    finish_order = [asc_nulls_last("finish"), *queue_order]
    schedule = with_running_totals(
        with_finish_time, finish_order, {"position": col("size")}
    )
    is_taken = col("finish").isNotNull() & (col("position") <= word_budget)
    return schedule.withColumn("is_taken", is_taken), sources, word_budget


def _encode_source_key() -> Column:
    """Encode `source` as a non-null join key that sorts a null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _decode_source_key() -> Column:
    return when(col("queue") != "1", substr("queue", lit(2)))


def _weighted_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = with_running_totals(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")),
        ["queue"],
        {"number": lit(1), "words_so_far": col("source_size")},
    )
    if isinstance(weights, Mapping):
        weight_cases = [
            when(_decode_source_key().eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        weight = coalesce(*weight_cases)
    else:
        weight_idx = ((col("number") - 1) % len(weights)).cast("int")
        weight = get(lit([float(w) for w in weights]), weight_idx)
    return sources.select(
        "queue",
        "source_size",
        weight.alias("weight"),
        (col("words_so_far") - col("source_size")).alias("words_of_earlier_sources"),
    )


def _target_word_count(sources: DataFrame, word_budget: float, epochs: int) -> Column:
    """Return the fractional word target of a row's source: its share, capped at its capacity.

    Sources are exhausted in order of capacity per unit weight. Assuming only the first n are
    exhausted gives a candidate virtual time at which the budget is spent; the actual time is the
    maximum over all n.
    """
    capacity = epochs * col("source_size")
    weight = col("weight")
    total_weight = sources.agg(F.sum(weight)).first()[0] or 0.0
    running_totals = with_running_totals(
        sources.filter(weight.isNotNull()),
        [capacity / weight, "queue"],
        {"supplied": capacity, "weight_so_far": weight},
    )
    remaining_weight = greatest(total_weight - col("weight_so_far") + weight, weight)
    end_time = running_totals.agg(
        F.max((word_budget - col("supplied") + capacity) / remaining_weight)
    ).first()[0]
    return least(capacity, coalesce(weight * (end_time or 0.0), lit(0.0)))
