import math
import random
import tracemalloc
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shopmart.llm import context_mixing, tokens, unigrams, word_prefixes
from shopmart.llm.bit_mixer import ByteContexts, Mixer
from shopmart.llm.frames import to_keyed_texts
from tests.llm.corpus import (
    make_documents_df,
    ascii_lower,
    generate_text,
    with_clashing_columns,
    tokenize,
)

TRAINING_DOCS = [(n, generate_text(n, 400)) for n in range(150)]


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.train(make_documents_df(spark, TRAINING_DOCS), table_bits=18)


def score_documents(spark, model, rows, partitions=3):
    docs_df = with_clashing_columns(make_documents_df(spark, rows, partitions))
    return context_mixing.score(docs_df, model).orderBy("doc_id").collect()


def test_bits_per_byte_is_low_for_held_out_text_and_high_for_reversed_text(
    spark, model
):
    held_out = generate_text(999, 2000)
    char_counts = Counter(held_out)
    entropy = -sum(
        n * math.log2(n / len(held_out)) for n in char_counts.values()
    ) / len(held_out)
    held_out_score, reversed_score = score_documents(
        spark, model, [(1, held_out), (2, held_out[::-1])]
    )
    assert held_out_score.bits_per_byte < entropy / 2
    assert reversed_score.bits_per_byte > 3 * held_out_score.bits_per_byte


def make_shard(word_counts, query_words):
    rows = [
        {"text": word, "uses": count, "is_wanted": False}
        for word, count in word_counts.items()
    ]
    rows += [{"text": word, "uses": 1, "is_wanted": True} for word in query_words]
    table = pa.Table.from_pylist([{**row, "part": 0} for row in rows])
    return word_prefixes.Shard(table.to_batches(100), stem_bytes=4)


@pytest.mark.parametrize(("mixer", "inputs"), [("stem_mixer", 4), ("ending_mixer", 5)])
def test_trained_mixer_outperforms_uniform_weights(spark, model, mixer, inputs):
    uniform_model = replace(model, **{mixer: Mixer.untrained([1] * inputs)})
    rows = [(1, generate_text(999, 5000))]
    assert (
        score_documents(spark, model, rows)[0].bits
        < score_documents(spark, uniform_model, rows)[0].bits
    )


@pytest.mark.parametrize("history", [b" kal", b"zzzz"])
def test_stem_next_byte_probabilities_sum_to_one(model, history):
    events = (int.from_bytes(history) << 8 | np.arange(256)).astype(np.uint64)
    evidence = ByteContexts(model.counts, model.orders, leave_out=0).evidence(events)
    assert np.exp2(-model.stem_mixer.bits(evidence)).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("word", ["lomi", "lomine", "zzzzz"])
def test_suffix_next_byte_probabilities_sum_to_one(model, word):
    shard = make_shard(Counter(tokenize(generate_text(1, 5000))), [word])
    ((_, suffix),) = shard.wanted()
    events = suffix.events[-1] >> 8 << 8 | np.arange(256, dtype=np.uint64)
    all_next_bytes = replace(
        suffix, events=events, prefixes=suffix.prefixes[-1].repeat(256)
    )
    evidence = ByteContexts(model.counts, model.orders, leave_out=0).evidence(events)
    bits = model.ending_mixer.bits(
        evidence.with_counts(*shard.counts(all_next_bytes, slice(None)))
    )
    assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-5)


def test_word_prefix_counts_match_brute_force():
    def to_bit_string(word):
        return "".join(f"{byte:08b}" for byte in f"{word} ".encode())

    def count_prefix(prefix):
        return sum(
            count
            for word, count in word_counts.items()
            if to_bit_string(word).startswith(prefix)
        )

    word_counts = Counter(
        word for word in [*tokenize(generate_text(1, 2000)), "lomié"] if len(word) >= 4
    )
    query_words = ["lomi", "lomine", "lomiè", "unseen"]
    shard = make_shard(word_counts, query_words)
    ((_, suffixes),) = shard.wanted()
    actual = shard.counts(suffixes, suffixes.step_at)
    prefixes = [
        bits[:end]
        for bits in map(to_bit_string, query_words)
        for end in range(33, len(bits) + 1)
    ]
    sibling_prefixes = [bits[:-1] + str(1 - int(bits[-1])) for bits in prefixes]
    assert actual[0].T.ravel().tolist() == list(map(count_prefix, prefixes))
    assert actual[1].T.ravel().tolist() == list(map(count_prefix, sibling_prefixes))


def test_hot_stem_is_split_and_its_words_are_still_learned(spark, monkeypatch):
    monkeypatch.setattr(word_prefixes, "SHARD_BYTES", 2000)
    monkeypatch.setattr(word_prefixes, "PART_BYTES", 2000)
    # Synthetic URLs that the small short-context count table cannot distinguish.
    urls = [f"http://{random.Random(n).randbytes(8).hex()}" for n in range(512)]
    rows = list(enumerate(urls))
    skewed_model = context_mixing.train(
        make_documents_df(spark, rows * 20), table_bits=12
    )
    sharded_df = skewed_model.words.deal(skewed_model.words.counts.limit(0))
    assert (
        skewed_model.words.shards == 6 == sharded_df.select("part").distinct().count()
    )
    bits = np.array([row.bits for row in score_documents(spark, skewed_model, rows)])
    assert 0.25 < np.exp2(-bits).sum() <= 1


def test_frequent_word_keeps_low_bit_cost_when_its_stem_is_split(spark, monkeypatch):
    monkeypatch.setattr(word_prefixes, "PART_BYTES", 50)
    rows = [(n, f"http{n}") for n in range(500)] + [(500, "http")] * 9500
    split_model = context_mixing.train(make_documents_df(spark, rows), table_bits=16)
    assert 0 < score_documents(spark, split_model, rows[-1:])[0].bits < 1


@contextmanager
def allocating_less_than(megabytes):
    tracemalloc.start()
    try:
        yield
        peak_mb = tracemalloc.get_traced_memory()[1] >> 20
    finally:
        tracemalloc.stop()
    assert peak_mb < megabytes, f"{peak_mb} MB were allocated at once"


def test_training_and_scoring_a_large_partition_uses_bounded_memory(spark, monkeypatch):
    def map_with_memory_check(df, func, schema):
        def checked_func(batches):
            with allocating_less_than(megabytes=40):
                yield from func(batches)

        return map_in_arrow(df, checked_func, schema)

    texts = [text for _, text in TRAINING_DOCS]
    docs_df = make_documents_df(spark, list(enumerate(texts * 30)), partitions=1)
    map_in_arrow = type(docs_df).mapInArrow
    monkeypatch.setattr(type(docs_df), "mapInArrow", map_with_memory_check)
    monkeypatch.setattr(tokens, "BROADCAST_TOKENS", 2000)
    trained_model = context_mixing.train(docs_df, table_bits=16)
    scores = context_mixing.score(docs_df, trained_model).orderBy("doc_id").collect()

    assert trained_model.counts.sum(dtype=np.float64) == 8 * 4 * 30 * sum(
        len(text) + 2 for text in texts
    )
    token_counts = Counter(
        token for text in texts * 30 for token in [*tokenize(text), ""]
    )
    assert dict(trained_model.words.counts.collect()) == token_counts
    single_block_bits = [
        row.bits for row in score_documents(spark, trained_model, TRAINING_DOCS)
    ]
    assert [row.bits for row in scores] == pytest.approx(single_block_bits * 30)


def test_shard_with_a_single_split_stem_uses_bounded_memory():
    words = [f"http{chr(33 + n % 90)}{n}" for n in range(50_000)]
    base_row = {"uses": 1, "part": 0, "parts": 2, "stem_uses": 2 * len(words)}
    rows = [
        dict(base_row, text=word, is_wanted=is_query)
        for is_query in (False, True)
        for word in words
    ]
    batches = pa.Table.from_pylist(rows).to_batches(10_000)
    with allocating_less_than(megabytes=40):
        shard = word_prefixes.Shard(batches, stem_bytes=4)
        bits = np.concatenate(
            [shard.part_bits(*query_batch) for query_batch in shard.wanted()]
        )
    assert bits.tolist() == [1] * len(words)


def test_every_training_bit_is_counted(model):
    training_bytes = sum(len(f"{text} ") + 1 for _, text in TRAINING_DOCS)
    assert model.counts.sum(dtype=np.float64) == 8 * len(model.orders) * training_bytes


def test_edge_case_rows_are_scored_independently_of_adjacent_rows(spark, model):
    rows = [
        (None, "lo mi"),
        (1, " LO\t\n mi "),
        (1, " LO\t\n mi "),
        (2, None),
        (3, ""),
        (4, "É"),
    ]
    rows += [(5, generate_text(5, 200_000) + "w" * 100_000)]
    result = score_documents(spark, model, rows, partitions=1)
    assert [row.n_bytes for row in result] == [7, 7, 7, 1, 1, 4, len(rows[-1][1]) + 2]
    (isolated_score,) = score_documents(spark, model, rows[:1])
    assert [row.bits for row in result[:3]] == pytest.approx([isolated_score.bits] * 3)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_model = context_mixing.train(make_documents_df(spark, []), table_bits=10)
    assert score_documents(spark, empty_model, [(1, "abc abcdefg")])[
        0
    ].bits_per_byte == pytest.approx(8)
    assert score_documents(spark, empty_model, []) == []


@pytest.mark.parametrize("trained_on", [0, 25])
def test_unigram_scores_match_brute_force(spark, monkeypatch, trained_on):
    monkeypatch.setattr(tokens, "BROADCAST_TOKENS", 20)
    rows = [
        (50, None),
        (51, ""),
        (52, " \n"),
        (53, "É é LO\x0blo " + "w" * 99),
        (54, "lo\xa0mi "),
    ]
    rows += [(55, generate_text(1, 50))] * 2 + TRAINING_DOCS[:30]
    counts = Counter(
        t for _, text in rows[:trained_on] for t in [*tokenize(ascii_lower(text)), None]
    )
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    scores_df = unigrams.score(
        docs_df, tokens.count(make_documents_df(spark, rows[:trained_on]))
    )
    result = scores_df.join(to_keyed_texts(docs_df).distinct(), "key").collect()
    assert len(result) == len(rows)
    for row in result:
        frequencies = [
            counts[token] for token in [*tokenize(ascii_lower(row.text)), None]
        ]
        expected = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert (row.train_tokens, row.base_score) == (
            counts.total(),
            pytest.approx(expected),
        )
