"""Tests for PII detection. All names, numbers, addresses and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from shopmart.llm import labelers, personal_data
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    luhn_digits = [
        d if n % 2 == 0 else 2 * d - 9 * (d > 4)
        for n, d in enumerate(extract_digits(text)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    (r"[0-9]([ -]?[0-9])+", is_card),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(extract_digits(text)) <= 15),
]


def collect_pii_spans(spark, rows):
    result_df = personal_data.find_personal_data(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    return [
        [span[:3] for span in row.spans]
        for row in result_df.orderBy("doc_id").collect()
    ]


def test_spans_flagged_certain_match_reference_rules_on_random_text():
    rng, seen_kinds = random.Random(0), set()
    tokens = [*"..  -+@@(aé٣", "1.", "007.", "256", "4111", "18", "x.y", "+1"]
    for _ in range(4000):
        text = "".join(rng.choices(tokens, k=50))
        expected = sorted(
            (match.start(), kind, match.end())
            for kind, (pattern, is_valid) in enumerate(REFERENCE_RULES)
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )
        candidates = labelers.find_candidates(text)
        assert [
            (c["start"], c["kind"], c["end"]) for c in candidates if c["certain"]
        ] == expected
        seen_kinds.update(kind for _, kind, _ in expected)
    assert len(seen_kinds) == 4


def test_expectation_maximisation_recovers_the_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.2, 1, -1)
    votes = true_labels * np.where(rng.random((20_000, 4)) < reliabilities, 1, -1)
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.8), axis=0, return_counts=True
    )
    estimated, class_prior, _ = personal_data.estimate_reliabilities(
        patterns, counts, counts < 0
    )
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    assert class_prior == pytest.approx(0.2, abs=0.02)


@pytest.mark.parametrize("size", [10, 10**7])
def test_predictions_are_independent_of_corpus_size(size):
    def predict(votes, counts):
        votes, counts = np.array(votes), np.array(counts)
        return list(
            personal_data.estimate_reliabilities(votes, counts, counts < 0)[2] > 0.5
        )

    assert predict([[1, 0]], [size]) == [True]
    assert predict([[-1, 0], [1, 1]], [size, 1]) == [False, True]


def test_classifier_detects_pii_in_context_without_false_positives(spark):
    cases = {
        "write to Dr. Maria Sampleton today": ("name", "Maria Sampleton"),
        "call (555) 010-2030 now": ("local_phone", "(555) 010-2030"),
        'token = "0a1b2c3d4e5f0a1b2c3d4e5f"': ("secret", "0a1b2c3d4e5f0a1b2c3d4e5f"),
        "IBAN: GB82 WEST 1234 5698 7654 32.": ("iban", "GB82 WEST 1234 5698 7654 32"),
        "SSN 123-45-6789": ("national_id", "123-45-6789"),
        "phone +1 (555) 010-2030": ("phone", "+1 (555) 010-2030"),
        "commit 0a1b2c3d4e5f0a1b2c3d4e5f": None,
        "the Pacific Ocean, 999.1.1.1, on 2024-01-02": None,
        "see 4111111111111112 there": None,
        generate_text(0, 300): None,
    }
    for text, spans in zip(
        cases, collect_pii_spans(spark, list(enumerate(cases))), strict=True
    ):
        expected = [cases[text]] if cases[text] else []
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_edge_case_rows(spark):
    long_text = "a" * 200_000 + " " + "1" * 200_000 + " x@example.com"
    rows = [(None, "🙂 10.0.0.1"), (1, None), (2, ""), (3, long_text), (3, long_text)]
    assert collect_pii_spans(spark, rows) == [
        [("ip", 2, 10)],
        [],
        [],
        *[[("email", 400_002, 400_015)]] * 2,
    ]
    assert collect_pii_spans(spark, []) == []
