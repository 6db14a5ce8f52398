"""PII detection and redaction using weak supervision.

Regex, gazetteer and context labeling functions vote on every candidate span (see `pii_rules`), with no
ground-truth labels. Expectation-maximization (Raykar et al., 2010) alternates between estimating each
candidate's PII probability and updating the labeling function reliabilities and a logistic classifier
on span features. Candidates with identical votes and features are interchangeable, so the corpus is
aggregated into a table of counts whose size is bounded by the rules.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import counts_to_offsets, sigmoid
from tillworks.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from tillworks.llm.pii_rules import (
    PII_TYPES,
    LABELING_FUNCTIONS,
    FEATURE_CARDINALITIES,
    Candidate,
    find_candidates,
)

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, probability: double, certain: boolean>>"
_ANY_PREFILTER_PATTERN = "|".join(f"(?:{pii_type.hint})" for pii_type in PII_TYPES)
_BATCH_BYTES = 1 << 22
# Prior for each labeling function: a pseudo-count of votes and the fraction assumed correct.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 20, 0.85
_RELIABILITY_RANGE = (0.6, 0.99)
_L2_PENALTY = 0.1


class PiiSpan(NamedTuple):
    """A PII span from code point `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    probability: float
    certain: bool


class SpanClassifier(NamedTuple):
    """The estimated accuracy of each of the `LABELING_FUNCTIONS`, and log-odds feature weights per PII type."""

    reliabilities: np.ndarray
    trait_weights: np.ndarray

    def probabilities(self, features: np.ndarray, votes: np.ndarray) -> np.ndarray:
        vote_weights = np.log(self.reliabilities / (1 - self.reliabilities))
        return sigmoid(self.trait_weights[features].sum(axis=1) + votes @ vote_weights)


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit on all unlabelled candidates in `text`. If there are none, labeling functions are weighted equally."""

    def count_vote_patterns(batches: Batches) -> Iterator[Columns]:
        counts = Counter()
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            for candidates in _find_candidates_by_row(batch["text"]).values():
                counts.update(
                    (candidate.kind, candidate.traits, candidate.votes)
                    for candidate in candidates
                )
        if counts:
            yield [*zip(*counts), list(counts.values())]

    schema = "kind int, traits array<int>, votes array<int>, spans long"
    patterns_df = map_batches(documents.select("text"), count_vote_patterns, schema)
    totals = sorted(
        patterns_df.groupBy("kind", "traits", "votes").agg(F.sum("spans")).collect()
    )
    if not totals:
        return _default_classifier()
    type_indices, feature_values, votes, counts = map(np.array, zip(*totals))
    return expectation_maximization(
        _feature_indices(type_indices, feature_values), votes, counts
    )


def expectation_maximization(
    features: np.ndarray, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> SpanClassifier:
    """Run EM on feature and vote patterns weighted by `counts`, with one feature-weight gradient step per iteration."""
    model = _default_classifier()
    sample_weights = counts / counts.sum()
    for _ in range(iterations):
        posteriors = model.probabilities(features, votes)
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliabilities = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        weights = model.trait_weights
        errors = sample_weights * (sigmoid(weights[features].sum(axis=1)) - posteriors)
        gradient = (
            np.bincount(
                features.ravel(), np.repeat(errors, features.shape[1]), len(weights)
            )
            + _L2_PENALTY * weights
        )
        model = SpanClassifier(
            np.clip(reliabilities, *_RELIABILITY_RANGE), weights - gradient
        )
    return model


def with_pii_spans(
    documents: DataFrame, model: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the `personal_data` column with the `PiiSpan`s in the full `text`, sorted by start and type.

    Valid emails, IP addresses, card numbers and international phone numbers are `certain` and always
    reported, even when they overlap. Any other candidate is included if its probability exceeds
    `threshold` and it is not contained in a reported span. Null and empty texts have no spans, and
    duplicate rows get identical spans.
    """

    def detect_spans(batch: pa.RecordBatch) -> Columns:
        candidates = _find_candidates_by_row(batch["text"])
        return [
            [
                (
                    _select_spans(candidates[row], model, threshold)
                    if row in candidates
                    else []
                )
                for row in range(len(batch))
            ]
        ]

    return with_computed_columns(
        documents, "text", detect_spans, f"personal_data {_SPANS_TYPE}", _BATCH_BYTES
    )


def redact(
    documents: DataFrame, model: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Replace each span that `with_pii_spans` detects in `text` with a placeholder such as [EMAIL].

    Overlapping spans are merged under the first span's placeholder. Other text and nulls are unchanged.
    """

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        for row, candidates in _find_candidates_by_row(batch["text"]).items():
            parts, position = [], 0
            for span in _select_spans(candidates, model, threshold):
                if span.start >= position:
                    parts += [
                        texts[row][position : span.start],
                        f"[{span.kind.upper()}]",
                    ]
                position = max(position, span.end)
            texts[row] = "".join([*parts, texts[row][position:]])
        return [texts]

    return with_computed_columns(
        documents, "text", redact_batch, "text string", _BATCH_BYTES
    )


def _default_classifier() -> SpanClassifier:
    return SpanClassifier(
        np.full(len(LABELING_FUNCTIONS), _PRIOR_RELIABILITY),
        np.zeros(len(PII_TYPES) * sum(FEATURE_CARDINALITIES)),
    )


def _feature_indices(
    type_indices: np.ndarray, feature_values: np.ndarray
) -> np.ndarray:
    """Return indices into `trait_weights`. Weights are per PII type, so common types cannot bias rare ones."""
    return (
        type_indices[:, None] * sum(FEATURE_CARDINALITIES)
        + counts_to_offsets(FEATURE_CARDINALITIES)[:-1]
        + feature_values
    )


def _find_candidates_by_row(texts: pa.Array) -> dict[int, list[Candidate]]:
    """Map row indices to candidates, omitting rows with none. Only prefilter matches are processed in Python."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, _ANY_PREFILTER_PATTERN))
    prefiltered_texts = texts.take(rows)
    candidates_by_row = {}
    for type_index, pii_type in enumerate(PII_TYPES):
        matches = pc.match_substring_regex(prefiltered_texts, pii_type.hint)
        for row, text in zip(
            rows.filter(matches).to_pylist(),
            prefiltered_texts.filter(matches).to_pylist(),
        ):
            for candidate in find_candidates(text, type_index):
                candidates_by_row.setdefault(row, []).append(candidate)
    return candidates_by_row


def _select_spans(
    candidates: list[Candidate], model: SpanClassifier, threshold: float
) -> list[PiiSpan]:
    outermost_first = sorted(
        candidates,
        key=lambda candidate: (candidate.start, -candidate.end, not candidate.certain),
    )
    _, type_indices, _, _, votes, feature_values = map(np.array, zip(*outermost_first))
    accepted, max_end = [], 0
    for candidate, probability in zip(
        outermost_first,
        model.probabilities(_feature_indices(type_indices, feature_values), votes),
    ):
        if candidate.certain or (probability > threshold and candidate.end > max_end):
            accepted.append((candidate, probability))
            max_end = max(max_end, candidate.end)
    return [
        PiiSpan(PII_TYPES[c.kind].name, c.start, c.end, probability, c.certain)
        for c, probability in sorted(accepted)
    ]
