"""PII detection using weak supervision, without manually labeled data.

Pattern, gazetteer and context labelers vote on every candidate span in the corpus.
Expectation-maximisation uses their agreement to estimate each labeler's reliability per PII type.
The resulting soft labels train a logistic span classifier, which makes the final prediction. See
Dawid and Skene (1979) and Ratner et al., "Data Programming" (2016).

Both models need only the count of each combination of votes and features. Counts are aggregated
over the whole corpus, and the number of combinations is bounded by the labelers, not the data size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exp,
    inline,
    lit,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shopmart.llm.arrays import Batches
from shopmart.llm.frames import to_keyed_texts
from shopmart.llm.labelers import FEATURES, PII_TYPES, LABELERS, find_candidates
from shopmart.llm.words import iter_text_blocks
from shopmart.sources.scratch import materialize

# Priors for labeler reliability and the positive rate, and their weight as a pseudo-count.
PRIOR_RELIABILITY = 0.85
PRIOR_SHARE = 0.3
PRIOR_STRENGTH = 20.0
# Floor on the positive rate, so two agreeing labelers can flag a span even if negatives dominate.
MIN_SHARE = 0.05

_ITERATIONS = 100
_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "kind": pa.int32(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int8()),
    }
)
_VOTES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "candidates": pa.list_(_CANDIDATE_TYPE)}
)


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights (votes, features, bias) for each PII type."""

    reliabilities: np.ndarray
    weights: np.ndarray


def find_personal_data(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Detect PII spans in each document.

    Returns `doc_id` and `spans`, each with `kind`, `start`, `end`, `probability` and `certain`.
    Offsets are in code points, `end` is exclusive, and spans are sorted by start, then kind.
    Well-formed emails, IP addresses, card numbers and international phone numbers are marked
    `certain` and always reported. Other spans are reported if their predicted probability exceeds
    `min_probability`.

    Texts are never truncated, and null or empty texts have no spans. Duplicate rows are
    preserved, ids may be null, and other columns are ignored.
    """
    labeled_docs = materialize(apply_labelers(docs))
    weights = lit(fit(labeled_docs).weights.tolist())

    def score_candidate(candidate: Column) -> Column:
        inputs = concat(candidate["votes"], candidate["features"], array(lit(1)))
        terms = zip_with(
            inputs, weights[candidate["kind"]], lambda value, weight: value * weight
        )
        log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return struct(
            lit([pii_type.name for pii_type in PII_TYPES])[candidate["kind"]].alias(
                "kind"
            ),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            (1 / (1 + exp(-log_odds))).alias("probability"),
            candidate["certain"].alias("certain"),
        )

    spans = F.filter(
        transform("candidates", score_candidate),
        lambda span: span["certain"] | (span["probability"] > min_probability),
    )
    return labeled_docs.select("doc_id", spans.alias("spans"))


def apply_labelers(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its `candidates`, annotated with the labelers' votes."""

    def label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts = block["text"].cast(pa.binary()).to_pylist()
            candidates = [
                find_candidates(text.decode(errors="replace")) for text in texts
            ]
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "candidates": candidates}, _VOTES_SCHEMA
            )

    return (
        to_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(label_batches, from_arrow_schema(_VOTES_SCHEMA))
    )


def fit(labeled_docs: DataFrame) -> SpanModel:
    """Fit the label model and then the classifier on all candidates from `apply_labelers`."""
    patterns = labeled_docs.select(inline("candidates")).groupBy(
        "kind", "certain", "votes", "features"
    )
    patterns = sorted(patterns.count().collect())
    reliabilities, weights = [], []
    for type_index in range(len(PII_TYPES)):
        type_patterns = [row for row in patterns if row.kind == type_index]
        votes = np.array([row.votes for row in type_patterns]).reshape(
            -1, len(LABELERS)
        )
        features = np.array([row.features for row in type_patterns]).reshape(
            -1, len(FEATURES)
        )
        counts = np.array([row["count"] for row in type_patterns], float)
        is_certain = np.array([row.certain for row in type_patterns], bool)
        reliability, positive_rate, labels = estimate_reliabilities(
            votes, counts, is_certain
        )
        prior_weights = np.concatenate(
            [_logit(reliability), np.zeros(len(FEATURES)), [_logit(positive_rate)]]
        )
        inputs = np.column_stack([votes, features, np.ones(len(type_patterns))])
        reliabilities.append(reliability)
        weights.append(_logistic_regression(inputs, labels, counts, prior_weights))
    return SpanModel(np.array(reliabilities), np.array(weights))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, is_certain: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Estimate labeler reliabilities, the positive rate and soft labels using EM.

    Reliability is a labeler's accuracy when it does not abstain. Candidates marked certain are
    treated as positives. A vote affects reliability only if there is other evidence to compare it
    with. Reliability is floored at chance level, and an uncertain candidate with no positive
    votes never gets a probability above 0.5.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    positive_rate = PRIOR_SHARE
    n_uncertain = counts * ~is_certain
    n_comparable = counts * (is_certain | ((votes != 0).sum(axis=1) > 1))
    for _ in range(_ITERATIONS):
        labels = np.where(
            is_certain,
            1.0,
            _sigmoid(_logit(positive_rate) + votes @ _logit(reliability)),
        )
        n_correct = (n_comparable * labels) @ (votes > 0) + (
            n_comparable * (1 - labels)
        ) @ (votes < 0)
        n_votes = n_comparable @ (votes != 0)
        reliability = (n_correct + PRIOR_STRENGTH * PRIOR_RELIABILITY) / (
            n_votes + PRIOR_STRENGTH
        )
        reliability = np.maximum(reliability, 0.5)
        n_positive = n_uncertain @ labels + PRIOR_STRENGTH * PRIOR_SHARE
        positive_rate = np.clip(
            n_positive / (n_uncertain.sum() + PRIOR_STRENGTH), MIN_SHARE, PRIOR_SHARE
        )
    return reliability, positive_rate, labels


def _logistic_regression(
    inputs: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit the soft labels using damped Newton steps, L2-regularized towards `prior_weights`."""
    weights = prior_weights
    for _ in range(_ITERATIONS):
        predicted = _sigmoid(inputs @ weights)
        gradient = (counts * (labels - predicted)) @ inputs - (weights - prior_weights)
        hessian = (inputs.T * (counts * predicted * (1 - predicted))) @ inputs
        step = np.linalg.solve(hessian + np.eye(len(prior_weights)), gradient)
        weights = weights + step / max(np.abs(step).max(), 1)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
