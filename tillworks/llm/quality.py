"""Text quality scoring using kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear
model. Each partition computes partial sums of the normal equations, so the weights are fitted on all
labelled rows in one pass. Isotonic regression on leave-one-out scores then calibrates the output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, stddev_pop

from tillworks.llm.arrays import (
    run_start_mask,
    hash_ranges,
    flatten_lists,
    split_words,
    flatten_bytes,
    find_true_runs,
)
from tillworks.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from tillworks.llm.frames import checkpoint_with_metric

# Byte classes used for the ratio features. All other ASCII bytes count as symbols.
_BYTE_CLASSES = {
    "lower_case": range(ord("a"), ord("z") + 1),
    "upper_case": range(ord("A"), ord("Z") + 1),
    "digits": b"0123456789",
    "spaces": b" \t\r",
    "line_breaks": b"\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "beyond_ascii": range(128, 256),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_index
            for class_index, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
RATIO_FEATURES = (
    *_BYTE_CLASSES,
    "symbols",
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "commonest_trigram",
    "repeated_lines",
    "unfinished_lines",
)
STATISTICS = (*RATIO_FEATURES, "words", "word_length", "line_length")

_BATCH_VALUES = 2048 * len(STATISTICS)
_ROWS_PER_TASK = 20_000
_SCORE_BINS = 500


class FourierFeatureMap(NamedTuple):
    """Random Fourier features whose dot products approximate a Gaussian kernel, followed by an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatureMap:
        """Sample a feature map for the kernel exp(-|(x - y) / length_scales|^2 / 2)."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(length_scales), num_features))
            / length_scales[:, None],
            rng.uniform(0, 2 * np.pi, num_features),
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        features = np.cos(points @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(points))])


class QualityModel(NamedTuple):
    """Ridge weights over Fourier features, and the knots of the score-to-probability calibration curve."""

    features: FourierFeatureMap
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add a `statistics` array column with the `STATISTICS` of the full `text`. Null and empty texts get all zeros.

    Ratios are square-root transformed and sizes are log transformed to spread out small values.
    """

    def compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
        return [
            pa.FixedSizeListArray.from_arrays(
                _compute_statistics(batch["text"]).ravel(), len(STATISTICS)
            )
        ]

    return with_computed_columns(
        documents, "text", compute_batch_statistics, "statistics array<float>"
    )


def fit_quality_model(
    examples: DataFrame,
    num_features: int = 384,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows with `statistics` and a `label` of 0 or 1. Rows are not deduplicated.

    At a `bandwidth` of 1, the kernel length scale is the RMS distance of the standardized examples from
    their mean. With no training examples, the model scores every text 1, so nothing is filtered out.
    """
    labelled_df = examples.select("statistics", col("label").cast("double")).dropna()
    labelled_df, row_count = checkpoint_with_metric(labelled_df, count("*"))
    stddevs = labelled_df.agg(
        *[stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))]
    ).first()
    scales = np.array([max(round(stddev or 0, 6), 0.01) for stddev in stddevs])
    feature_map = FourierFeatureMap.draw(
        scales * bandwidth * math.sqrt(len(scales)), num_features, seed
    )
    if not row_count:
        return QualityModel(
            feature_map, np.zeros(num_features + 1), np.zeros(1), np.ones(1)
        )

    labelled_df = labelled_df.coalesce(math.ceil(row_count / _ROWS_PER_TASK))
    equations = _normal_equations(labelled_df, feature_map)
    gram_inverse = np.linalg.inv(
        equations[:, :-1] + l2_penalty * np.eye(num_features + 1)
    )
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_curve(
            _bin_leave_one_out_scores(labelled_df, feature_map, weights, gram_inverse)
        ),
    )


def with_quality_score(df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `quality` column with the probability of label 1, predicted from `statistics`."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return [
            np.interp(
                model.features(_points(batch)) @ model.weights,
                model.scores,
                model.probabilities,
            )
        ]

    return with_computed_columns(
        df, "statistics", score_batch, "quality double", _BATCH_VALUES
    )


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ascending bins of (score sum, label sum, row count)."""
    pools = []
    for pool in bins:
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _normal_equations(
    labelled_df: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Compute the augmented matrix [X'X | X'y] by combining per-partition sums with `treeReduce`."""
    shape = (len(feature_map.phases) + 1, len(feature_map.phases) + 2)

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, "statistics", _BATCH_VALUES):
            x = feature_map(_points(batch))
            total += x.T @ np.column_stack([x, batch["label"].to_numpy()])
        yield [[total.tobytes()]]

    sums_rdd = map_batches(labelled_df, compute_partial_sums, "sums binary").rdd
    return (
        sums_rdd.map(lambda row: np.frombuffer(row.sums))
        .treeReduce(np.add, depth=3)
        .reshape(shape)
    )


def _bin_leave_one_out_scores(
    labelled_df: DataFrame,
    feature_map: FourierFeatureMap,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> np.ndarray:
    """Compute leave-one-out scores using the closed form for ridge regression, and aggregate them into bins."""

    def compute_leave_one_out_scores(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "statistics", _BATCH_VALUES):
            x = feature_map(_points(batch))
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", x @ gram_inverse, x)
            yield np.clip(
                (x @ weights - leverage * labels) / (1 - leverage), -1, 2
            ), labels

    scored_df = map_batches(
        labelled_df, compute_leave_one_out_scores, "score double, label double"
    )
    bins_df = scored_df.groupBy(floor(col("score") * _SCORE_BINS)).agg(
        F.sum("score"), F.sum("label"), count("*")
    )
    return np.array(sorted(bins_df.collect()))[:, 1:]


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_lists(batch["statistics"])[0].reshape(len(batch), len(STATISTICS))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    words = split_words(texts)
    line_starts, line_ends = find_true_runs(
        (data != ord("\n")) & (data != ord("\r")), offsets
    )
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1

    def average_by_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / np.maximum(
            np.bincount(rows, minlength=len(texts)), 1
        )

    ratios = np.column_stack(
        [
            _byte_class_ratios(data, offsets),
            average_by_row(words.rows, words.lengths <= 3),
            *_repetition_ratios(words.hashes, words.rows, len(texts)),
            *_repetition_ratios(*words.grams((0, 1, 2)), len(texts)),
            _repetition_ratios(
                hash_ranges(data, line_starts, line_ends - line_starts),
                line_rows,
                len(texts),
            )[0],
            average_by_row(line_rows, ~np.isin(data[line_ends - 1], list(b'.!?"'))),
        ]
    )
    sizes = [
        np.bincount(words.rows, minlength=len(texts)),
        average_by_row(words.rows, words.lengths),
        average_by_row(line_rows, line_ends - line_starts),
    ]
    return np.column_stack([np.sqrt(ratios), *np.log1p(sizes)]).astype(np.float32)


def _byte_class_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(sizes)) * num_classes, sizes)
    bin_indices += np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    return (
        np.bincount(bin_indices, minlength=len(sizes) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(sizes, 1)[:, None]
    )


def _repetition_ratios(
    hashes: np.ndarray, rows: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row fractions of items that duplicate any earlier item and that duplicate the most frequent one."""
    shift = np.uint64(40)
    keys = np.sort(rows.view(np.uint64) << shift | hashes >> np.uint64(24))
    run_starts = np.flatnonzero(run_start_mask(keys))
    duplicate_counts = np.diff(run_starts, append=len(keys)) - 1
    run_rows = (keys[run_starts] >> shift).view(np.int64)
    max_duplicates = np.zeros(num_rows, np.int64)
    np.maximum.at(max_duplicates, run_rows, duplicate_counts)
    item_counts = np.maximum(np.bincount(rows, minlength=num_rows), 1)
    return (
        np.bincount(run_rows, duplicate_counts, num_rows) / item_counts,
        max_duplicates / item_counts,
    )
