import random
import re
from itertools import combinations

import numpy as np
import pytest

from shopmart.llm import forests, linking, near_duplicates
from shopmart.llm.signatures import MinHashScheme
from shopmart.sources import scratch
from tests.llm.corpus import (
    make_documents_df,
    ascii_lower,
    reference_connected_components,
    generate_text,
    with_clashing_columns,
    tokenize,
)
from tests.support import get_query_plan


def shingles(text, length):
    words = tokenize(ascii_lower(text))
    starts = range(max(len(words) - length + 1, bool(words)))
    return {tuple(words[start : start + length]) for start in starts}


def mutate_text(text, seed, num_changes):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_changes):
        words[index] = f"new{seed}"
    return " ".join(words)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 10)
    monkeypatch.setattr(linking, "PIVOTS", 3)
    monkeypatch.setattr(forests, "EDGES_PER_TASK", 40)


@pytest.fixture
def broadcast_columns(monkeypatch) -> set[str]:
    """Record the broadcast columns in the query plan of every materialized DataFrame."""
    columns = set()
    write_and_read = scratch._write_and_read

    def record_and_materialize(df, folder):
        for column_list in re.findall(
            r"\) BroadcastExchange\nInput \[\d+\]: (.*)", get_query_plan(df)
        ):
            columns.update(re.findall(r"(\w+)#", column_list))
        return write_and_read(df, folder)

    monkeypatch.setattr(scratch, "_write_and_read", record_and_materialize)
    return columns


def test_index_keys_and_signatures_are_never_broadcast(spark, broadcast_columns):
    signatures_df = spark.range(20).selectExpr(
        "id as node", "array_repeat(id % 2 - 1, 20) as signature"
    )
    edges = near_duplicates.build_hamming_edges(
        scratch.materialize(signatures_df), MinHashScheme()
    ).collect()
    assert reference_connected_components(range(20), edges) == {
        node: node % 2 for node in range(20)
    }
    assert not broadcast_columns


def test_texts_are_never_broadcast(spark, broadcast_columns):
    texts = [mutate_text(generate_text(1, 150), n, 1) for n in range(20)]
    docs_df = scratch.materialize(make_documents_df(spark, list(enumerate(texts))))
    assert {
        row.component_id for row in near_duplicates.components(docs_df).collect()
    } == {0}
    assert not broadcast_columns & {"text", "payload", "side"}


def test_components_match_brute_force(spark, small_blocks):
    texts = [mutate_text(generate_text(1, 150), n, 1 + n % 6) for n in range(120)]
    for step in range(30):
        texts.append(mutate_text(texts[-1] if step else generate_text(2, 200), step, 4))
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + n, 4 + n)}" for n in range(40)
    ]
    texts += [
        generate_text(4, 50),
        generate_text(4, 50).upper(),
        generate_text(4, 50).replace(" ", "\n\t"),
    ]
    texts += [
        None,
        "",
        " ",
        "",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a a a a a",
        "a a a a",
    ]
    texts += [
        "p q r s t u v",
        "p q r s t u v w",
        generate_text(5, 40_000),
        mutate_text(generate_text(5, 40_000), 0, 500),
    ]
    random.Random(0).shuffle(texts)
    sets = [shingles(text, 4) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 5 * overlap >= 4 * len(sets[a] | sets[b])
    ]
    expected = reference_connected_components(range(len(texts)), edges)

    result = near_duplicates.components(
        make_documents_df(spark, list(enumerate(texts))), 4
    ).collect()
    assert sorted(
        (r.doc_id, r.n_shingles, r.component_id, r.is_first) for r in result
    ) == [(n, len(sets[n]), expected[n], expected[n] == n) for n in range(len(texts))]


def test_hamming_join_connects_exactly_the_signatures_within_max_distance(spark):
    scheme = MinHashScheme(chunks=3, symbols=4, bits=2, chunk_errors=1)
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 4, (70, 12))
    packed = (symbols.reshape(70, 3, 4) << 2 * np.arange(4)).sum(axis=2)
    signatures_df = spark.createDataFrame(
        enumerate(packed.tolist()), "node long, signature array<long>"
    )
    expected = [
        p
        for p in combinations(range(70), 2)
        if sum(symbols[p[0]] != symbols[p[1]]) <= 5
    ]
    actual = near_duplicates.build_hamming_edges(signatures_df, scheme).collect()
    assert scheme.max_distance == 5 and len(expected) > 20
    assert reference_connected_components(
        range(70), actual
    ) == reference_connected_components(range(70), expected)


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (9, text + " more"),
        (9, other_text),
        (None, generate_text(3, 9)),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, (7, None), (8, None)])
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in deduplicated_df.orderBy("doc_id").collect()] == [
        (None, generate_text(3, 9)),
        (4, text),
        (7, None),
        (8, None),
        (9, other_text),
    ]


def test_empty_input(spark):
    assert near_duplicates.components(make_documents_df(spark, [])).collect() == []


def test_rejects_scheme_too_strict_for_similarity_threshold(spark):
    assert MinHashScheme().miss_chance(0.8) < 1e-5
    with pytest.raises(ValueError, match="too few errors"):
        near_duplicates.components(make_documents_df(spark, []), similarity=0.5)
