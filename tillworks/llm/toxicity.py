"""Toxicity scoring with sparse logistic regression, trained by FTRL-proximal (McMahan et al., 2013).

Each text is represented as a set of hashed words, bigrams and skip-grams. Every feature has its own
learning rate, and L1 regularization keeps uninformative weights at exactly zero, so the model is small
enough to broadcast. Scoring needs no shuffle.

L1 alone would also zero out the long tail of rare insults. Following Wang and Manning (2012), each
feature is therefore scaled according to its log-count ratio between toxic and clean texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, pmod, xxhash64

from tillworks.llm.arrays import (
    ALPHANUMERIC_TRANSLATION,
    run_start_mask,
    sigmoid,
    split_words,
)
from tillworks.llm.batches import (
    Columns,
    map_groups,
    slice_batches,
    with_computed_columns,
)
from tillworks.llm.frames import checkpoint_with_metric, unique_column_name

# Maps each n-gram shape (word offsets) to its feature value. Pairs are numerous and noisy, so they are down-weighted.
FEATURE_SHAPES = {(0,): 1.0, (0, 1): 0.3, (0, 2): 0.3, (0, 3): 0.3}
_VALUES = np.array([*FEATURE_SHAPES.values(), 1.0])
# A feature id is the shape index followed by this many hash bits.
_HASH_BITS = 29
_INTERCEPT = len(FEATURE_SHAPES) << _HASH_BITS
_FILTER_MASK = (1 << 20) - 1
# The pseudocount for smoothing feature counts, and the minimum scale factor (that of a neutral feature).
_PRIOR_TEXTS, _LEAST_EMPHASIS = 4, 0.5


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A feature's learning rate is alpha / (beta + norm of its past gradients)."""

    alpha: float = 0.15
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.01
    epochs: int = 6
    # Positive class weight: toxic texts are rare, and false negatives cost more than false positives.
    toxic_weight: float = 3.0

    def learn(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Train online and return the weights. Each example is an array of feature indices into `values`."""
        z = np.zeros(len(values))
        grad_sq_sum = np.zeros(len(values))
        rng = np.random.default_rng(0)
        for row in np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.epochs)]
        ):
            indices = examples[row].astype(np.intp)
            label = labels[row]
            x = values[indices]
            prev_z = z[indices]
            prev_sq_sum = grad_sq_sum[indices]
            weights = self._weights(prev_z, prev_sq_sum)
            gradient = (
                (sigmoid(weights @ x) - label)
                * (1 + label * (self.toxic_weight - 1))
                * x
            )
            new_sq_sum = prev_sq_sum + gradient**2
            z[indices] = (
                prev_z
                + gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / self.alpha * weights
            )
            grad_sq_sum[indices] = new_sq_sum
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute weights with the proximal step. The last coordinate is the intercept, which is exempt from L1."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        thresholded[-1] = -z[-1]
        return thresholded / ((self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2)


class ToxicityModel(NamedTuple):
    """A sparse linear model: sorted feature ids, their contributions to the log-odds, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    optimizer: FtrlConfig = FtrlConfig(),
    max_examples: int = 40_000,
    max_weights: int = 1 << 20,
    shard_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `label` of 0 or 1.

    Training uses at most `max_examples` labelled ids, sampled by hash. Their distinct texts are
    partitioned into shards of about `shard_bytes`, each shard is trained in one task, and the weights
    are averaged. If more than `max_weights` remain after L1, the smallest in magnitude are dropped.

    Null ids and labels are ignored, and conflicting labels for a text are averaged. A model trained
    on no examples scores every text 0.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples, total_bytes = checkpoint_with_metric(
        labelled.groupBy("text").agg(avg("label").alias("label")),
        F.sum(octet_length("text")),
    )
    num_shards = max(math.ceil(total_bytes / shard_bytes), 1)

    def fit_shard(shard: pa.RecordBatch) -> Columns:
        return _train_shard(shard.sort_by("text"), optimizer)

    sharded = examples.withColumn("shard", pmod(xxhash64("text"), lit(num_shards)))
    shard_weights = map_groups(
        sharded, ["shard"], fit_shard, "feature long, weight double"
    )
    averaged = shard_weights.groupBy("feature").agg(
        (F.sum("weight") / num_shards).alias("weight")
    )
    weights = dict(
        averaged.orderBy(
            col("feature") != _INTERCEPT, -F.abs("weight"), "feature"
        ).take(max_weights)
    )
    intercept = weights.pop(_INTERCEPT, -math.inf)
    features = sorted(weights)
    return ToxicityModel(
        np.array(features, np.int64),
        np.array([weights[key] for key in features]),
        intercept,
    )


def with_toxicity_score(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each full `text` as `output_col`, replacing any column of that name.

    Null and empty texts are scored on the intercept alone, and duplicate rows get identical scores.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(batch: pa.RecordBatch) -> Columns:
        vocab, weights, intercept = broadcast_model.value
        rows, features = _extract_features(batch["text"], vocab)
        return [
            sigmoid(
                np.bincount(rows, weights[np.searchsorted(vocab, features)], len(batch))
                + intercept
            )
        ]

    return with_computed_columns(
        documents, "text", score_batch, f"`{output_col}` double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below `threshold`, leaving their columns unchanged."""
    score_col = unique_column_name(documents, "toxicity")
    return (
        with_toxicity_score(documents, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _extract_features(
    texts: pa.Array, vocab: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, feature) pairs, optionally restricted to the features in `vocab`."""
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    if vocab is not None:
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[vocab & _FILTER_MASK] = True
    pairs = []
    for shape_index, shape in enumerate(FEATURE_SHAPES):
        hashes, rows = words.grams(shape)
        features = (hashes >> np.uint64(64 - _HASH_BITS)).view(
            np.int64
        ) | shape_index << _HASH_BITS
        if vocab is not None:
            candidates = np.flatnonzero(prefilter[features & _FILTER_MASK])
            matches = candidates[
                vocab[np.searchsorted(vocab, features[candidates]) % max(len(vocab), 1)]
                == features[candidates]
            ]
            rows, features = rows[matches], features[matches]
        pairs.append(rows << 32 | features)
    sorted_pairs = np.sort(np.concatenate(pairs))
    distinct = sorted_pairs[run_start_mask(sorted_pairs)]
    return distinct >> 32, distinct.astype(np.uint32)


def _train_shard(shard: pa.RecordBatch, optimizer: FtrlConfig) -> Columns:
    examples = []
    for batch in slice_batches([shard], "text"):
        rows, features = _extract_features(batch["text"])
        examples += np.split(features, np.searchsorted(rows, np.arange(1, len(batch))))

    # Drop features that occur in only one text: they are the majority and could only overfit.
    by_shape = [
        _find_recurring_features(examples, shape_index)
        for shape_index in range(len(FEATURE_SHAPES))
    ]
    vocab = np.append(np.concatenate(by_shape), np.uint32(_INTERCEPT))
    for row, features in enumerate(examples):
        indices = np.searchsorted(vocab, features)
        examples[row] = np.append(
            indices[vocab[indices] == features], len(vocab) - 1
        ).astype(np.int32)

    labels = shard["label"].to_numpy()
    values = _VALUES[vocab >> _HASH_BITS]
    values[:-1] *= _compute_feature_scales(examples, labels, len(vocab))[:-1]
    weights = optimizer.learn(examples, labels, values) * values
    keep_mask = (weights != 0) | (vocab == _INTERCEPT)
    return vocab[keep_mask], weights[keep_mask]


def _find_recurring_features(
    examples: list[np.ndarray], shape_index: int
) -> np.ndarray:
    """Return the sorted features of the given shape that occur in more than one text."""
    occurrences = np.concatenate(
        [features[features >> _HASH_BITS == shape_index] for features in examples]
    )
    occurrences.sort()
    duplicates = occurrences[~run_start_mask(occurrences)]
    return duplicates[run_start_mask(duplicates)]


def _compute_feature_scales(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each feature's scale factor from its smoothed log-count ratio between toxic and clean texts."""
    doc_freq = np.zeros(num_features)
    toxic_freq = np.zeros(num_features)
    for indices, label in zip(examples, labels):
        doc_freq[indices] += 1
        toxic_freq[indices] += label
    base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    log_ratio = np.log(
        (toxic_freq / base_rate + _PRIOR_TEXTS)
        / ((doc_freq - toxic_freq) / (1 - base_rate) + _PRIOR_TEXTS)
    )
    return _LEAST_EMPHASIS + np.maximum(log_ratio, 0) ** 2
