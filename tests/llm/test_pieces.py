import math
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece

from shopmart.llm import pieces
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(spark, model_path):
    return pieces.load_vocabulary(spark, model_path)


def enumerate_segmentations(vocabulary, text):
    """Map every segmentation of an ASCII text to its probability."""
    ids = {s: n for n, s in enumerate(vocabulary.surfaces) if vocabulary.matchable[n]}

    def segment(suffix):
        lengths = [size for size in range(1, len(suffix) + 1) if suffix[:size] in ids]
        return (
            [(ids[suffix[:n]], *tail) for n in lengths for tail in segment(suffix[n:])]
            if suffix
            else [()]
        )

    weights = {
        seg: math.exp(vocabulary.log_weights[list(seg)].sum())
        for seg in segment(f" {text}".encode())
    }
    total = sum(weights.values())
    return {seg: weight / total for seg, weight in weights.items()}


def run_segmentation_sampling(spark, vocabulary, rows, partitions=3, **options):
    docs_df = with_clashing_columns(make_documents_df(spark, rows, partitions))
    return pieces.sample_segmentations(docs_df, vocabulary, **options)


def test_samples_are_distinct_and_decode_to_their_text(spark, vocabulary, model_path):
    texts = [
        None,
        "",
        " ",
        "7",
        "  two  spaces \n\tand\r\n",
        "naïve 梦 🙂 ▁ \x00 <s>",
        "ab" * 3000,
    ]
    rows = list(enumerate([*texts, generate_text(0, 50_000)]))
    sampled_df = run_segmentation_sampling(spark, vocabulary, rows, samples=3)
    result = sampled_df.withColumn(
        "decoded", pieces.decode("ids", vocabulary)
    ).collect()
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for row in result:
        assert row.round_trip
        assert (
            row.decoded
            == reference_tokenizer.decode(row.ids)
            == (rows[row.doc_id][1] or "")
        )
    assert len({(row.doc_id, *row.ids) for row in result}) == len(result)
    samples_per_doc = Counter(row.doc_id for row in result)
    assert [samples_per_doc[doc_id] for doc_id, _ in rows] == [1, 1, 2, 1, 3, 3, 3, 3]


def test_requesting_more_samples_than_exist_returns_all_segmentations(
    spark, vocabulary
):
    expected = enumerate_segmentations(vocabulary, "the cat")
    result = run_segmentation_sampling(
        spark, vocabulary, [(1, "the cat")], samples=len(expected) + 5
    ).collect()
    assert {tuple(r.ids): math.exp(r.log_probability) for r in result} == pytest.approx(
        expected
    )
    assert len(result) == len(expected) and {row.log_inclusion for row in result} == {0}
    assert [r.perturbed for r in result] == sorted(
        (r.perturbed for r in result), reverse=True
    )


def test_samples_follow_model_distribution_and_inclusion_weights_are_unbiased(
    spark, vocabulary
):
    text, runs = "eroning thest", 6000
    probs = enumerate_segmentations(vocabulary, text)
    result = run_segmentation_sampling(
        spark, vocabulary, [(n, text) for n in range(runs)], samples=3
    ).collect()
    sample_counts = Counter((row.sample, tuple(row.ids)) for row in result)
    estimated_probs = defaultdict(float)
    for row in result:
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / runs
        )
    for seg in sorted(probs, key=probs.get)[-5:]:
        second_sample_prob = sum(
            p * probs[seg] / (1 - p) for other, p in probs.items() if other != seg
        )
        assert sample_counts[1, seg] / runs == pytest.approx(probs[seg], abs=0.02)
        assert sample_counts[2, seg] / runs == pytest.approx(
            second_sample_prob, abs=0.02
        )
        assert estimated_probs[seg] == pytest.approx(probs[seg], abs=0.02)


def test_sampling_is_deterministic_per_row_and_seed(spark, vocabulary):
    rows = [(n, generate_text(1, 60)) for n in [None, 1, 2, 3]]

    def count_samples(rows, **options):
        return Counter(
            (r.doc_id, *r.ids)
            for r in run_segmentation_sampling(
                spark, vocabulary, rows, **options
            ).collect()
        )

    baseline = count_samples(rows)
    assert len({sample[1:] for sample in baseline}) == 8
    assert count_samples(rows * 2, partitions=1) == baseline + baseline
    assert not count_samples(rows, seed=1) & baseline
    assert not count_samples([])


def test_decode_handles_null_empty_and_invalid_ids(spark, vocabulary):
    invalid_utf8_id = int(vocabulary.byte_pieces[0xFF])
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, -4, 10**6, invalid_utf8_id],)], "ids array<int>"
    )
    decoded = ids_df.select(pieces.decode("ids", vocabulary)).collect()
    assert [row[0] for row in decoded] == [None, "", "�"]
