from collections import Counter

import pytest

from shopmart.llm import mixing
from tests.llm.corpus import make_documents_df, with_clashing_columns


def make_corpus(spark, **documents_per_source):
    """Build a DataFrame with the given number of ten-word documents per source."""
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return make_documents_df(
        spark, [(n, "w " * 10, source) for n, source in enumerate(sources)]
    )


def count_selected_words(schedule):
    return sum(
        (Counter({row.source: row.size}) for row in schedule if row.is_taken), Counter()
    )


def test_exhausted_source_share_is_redistributed(spark):
    docs_df = make_corpus(spark, B=10, a=100, z=200, é=40, none=50).replace(
        "none", None, "source"
    )
    schedule = mixing.build_schedule(docs_df, (5, 2, 1), budget=1.5, epochs=2).collect()
    # Every source except z contributes two full epochs; z fills the rest of the 6,000-word budget.
    targets = {"B": 200, "a": 2000, "z": 2000, "é": 800, None: 1000}
    assert {row.source: row.target for row in schedule} == pytest.approx(targets)
    assert count_selected_words(schedule) == targets
    assert sorted(row.position for row in schedule) == list(range(10, 8001, 10))
    assert {row.epoch for row in schedule if row.source == "z" and row.is_taken} == {1}


def test_sources_are_interleaved_by_weight_regardless_of_partitioning(spark):
    docs_df = with_clashing_columns(make_corpus(spark, a=300, b=300, unwanted=200))
    mixed_df = mixing.mix_sources(docs_df, {"a": 3, "b": 1}, budget=0.25)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert "Python" not in mixed_df._jdf.queryExecution().toString()
    assert Counter(row.source for row in rows) == {"a": 150, "b": 50}
    for start in range(0, 200, 20):
        assert [row.source for row in rows[start : start + 20]].count("b") == 5
    assert (
        mixing.mix_sources(
            docs_df.repartition(7), {"a": 3, "b": 1}, budget=0.25
        ).collect()
        == rows
    )
    assert {row.doc_id for row in rows if row.source == "a"} != set(range(150))


def test_edge_case_rows_are_scheduled_normally(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (1, "a b", "t"), (None, "c\td\ne", None)]
    rows += [(2, None, "s"), (3, "", "void"), (4, "x " * 100_000, "s")]
    mixed = mixing.mix_sources(
        make_documents_df(spark, rows), [1], budget=5, epochs=2
    ).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in mixed) == Counter(
        rows * 2
    )


def test_empty_input_and_invalid_weights(spark):
    assert mixing.build_schedule(make_documents_df(spark, []), [1]).collect() == []
    with pytest.raises(ValueError):
        mixing.build_schedule(make_documents_df(spark, []), [0])
