import random

import numpy as np
import pytest

from shopmart.llm import substrings
from shopmart.llm.fm_index import FmIndex, WaveletTree
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    tokenize,
)


def brute_force_deduplicate(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = tokenize(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            [word for pos, word in enumerate(words) if pos not in removed],
            removed,
        )
    return results


def assert_matches_brute_force(spark, rows, window):
    expected = brute_force_deduplicate(rows, window)
    result = substrings.remove_duplicate_substrings(
        make_documents_df(spark, rows), window
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        expected_words, removed = expected[row.doc_id]
        assert tokenize(row.text) == expected_words
        assert {
            pos for start, end in row.removed for pos in range(start, end)
        } == removed
        assert (row.n_words, row.n_removed) == (
            len(expected_words) + len(removed),
            len(removed),
        )


def test_wavelet_tree_counts_match_linear_scan():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 37, 500)
    queries = rng.integers(0, 38, 200)
    bounds = np.sort(rng.integers(0, 501, (2, 200)), axis=0)
    tree = WaveletTree(values, 37)
    ranges = [values[start:end] for start, end in bounds.T]
    assert list(tree.count_below(queries, bounds)) == [
        sum(r < q) for r, q in zip(ranges, queries)
    ]
    start, end = tree.descend(queries, bounds)
    assert list(end - start) == [sum(r == q) for r, q in zip(ranges, queries)]


def test_matching_statistics_are_the_longest_matches_in_earlier_passages():
    rng = np.random.default_rng(1)
    passages = rng.integers(1, 4, (12, 30))
    stream = rng.integers(1, 4, 80)
    index = FmIndex(passages.ravel(), np.full(12, 30))
    ends = np.arange(1, 81)
    actual = index.matching_statistics(
        stream, ends, ends, np.full(80, 7), np.zeros(80, bool), 4
    )
    earlier_text = " ".join("".join(map(str, p)) for p in passages[:7])
    text = "".join(map(str, stream))
    match_lengths = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in ends
    ]
    assert list(actual) == [length if length >= 4 else 0 for length in match_lengths]


@pytest.mark.parametrize("crowded", [2, 512])
def test_duplicate_passages_and_periodic_text_match_brute_force(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(substrings, "CROWDED_PASSAGES", crowded)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 5000)
    passage = generate_text(0, 55)
    short_passage = generate_text(1, 19)
    rows = [
        (n, f"{generate_text(n, 30)}\n{passage}\t{generate_text(-n, n % 25)}")
        for n in range(10, 50)
    ]
    rows += [(n, f"a{n} {short_passage} b{n}") for n in range(50, 55)]
    rows += [
        (60, "la " * 700),
        (61, "é ü x " * 40),
        (62, passage.replace(" ", " \r\n")),
    ]
    rows += [
        (63, None),
        (64, ""),
        (65, " \n"),
        (66, passage.upper()),
        (67, "x" * 100_000),
    ]
    rows += [(70, generate_text(70, 60_000)), (71, "new " + generate_text(70, 60_000))]
    assert_matches_brute_force(spark, rows, 20)


@pytest.mark.parametrize("window", [1, 9])
def test_two_word_vocabulary_with_heavy_overlap_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(60)]
    assert_matches_brute_force(spark, rows, window)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\ty\na b  c\nz ")]
    result_df = substrings.remove_duplicate_substrings(
        make_documents_df(spark, rows), 3
    )
    assert sorted(row.text for row in result_df.collect()) == [" x\ty\nz ", "a b c"]


def test_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "a b c d"),
        (7, "p q r s"),
        (7, "p q r t"),
    ]
    result = substrings.remove_duplicate_substrings(
        with_clashing_columns(make_documents_df(spark, rows)), 3
    ).collect()
    removed_counts = sorted((row.doc_id or 99, row.n_removed) for row in result)
    assert removed_counts == [(5, 0), (5, 0), (7, 0), (7, 3), (99, 3)]


def test_empty_input(spark):
    assert (
        substrings.remove_duplicate_substrings(make_documents_df(spark, [])).collect()
        == []
    )
