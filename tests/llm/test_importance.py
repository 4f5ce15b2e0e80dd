import math

import pytest

from shopmart.llm import importance
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


def test_keeps_unlabelled_prose_and_drops_low_quality_text(spark):
    # Synthetic low-quality text: all caps, symbol-heavy, or a single repeated word.
    low_quality = [generate_text(n, 100).upper() for n in range(10)] + [
        "ka " * 300
    ] * 10
    low_quality += [generate_text(n, 100).replace(" ", "$$$ ") for n in range(10)]
    rows = list(
        enumerate([generate_text(n, 100 + n) for n in range(200)] + low_quality)
    )
    df = with_clashing_columns(make_documents_df(spark, rows))
    result = importance.filter_resampled(df, ids(spark, range(0, 200, 3)))
    assert result.columns == df.columns
    assert sorted(row.doc_id for row in result.collect()) == list(range(200))


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    df = make_documents_df(
        spark, [(n, "good" if n % 2 else "poor") for n in range(20_000)]
    )
    target_ids = ids(spark, [n for n in range(6000) if n % 2 or n % 4 == 0])
    result = (
        importance.resample(df, target_ids, 1000, nominal_words=1)
        .orderBy("doc_id")
        .collect()
    )
    # "good" is 2/3 of the target and 1/2 of the corpus for all three features: unigram, bigram
    # and ending.
    assert result[1].log_weight == pytest.approx(3 * math.log(4 / 3), abs=0.01)
    assert result[0].log_weight == pytest.approx(3 * math.log(2 / 3), abs=0.01)
    assert sum(row.kept for row in result) == 1000
    assert sum(row.kept for row in result[1::2]) == pytest.approx(1000 * 8 / 9, abs=40)
    assert [r.rank for r in sorted(result, key=lambda r: -r.perturbed)] == list(
        range(1, 20_001)
    )


def test_handles_edge_case_rows_and_unmatched_target_ids(spark):
    rows = [
        (None, "a"),
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (3, " "),
        (4, generate_text(1, 100_000)),
    ]
    result = importance.resample(
        make_documents_df(spark, rows), ids(spark, [None, 99])
    ).orderBy("doc_id")
    scored, unscored = (0, True), (None, False)
    assert result.select("log_weight", "kept").collect() == [
        *[scored] * 3,
        *[unscored] * 2,
        scored,
    ]
    assert (
        importance.resample(make_documents_df(spark, []), ids(spark, [])).collect()
        == []
    )
