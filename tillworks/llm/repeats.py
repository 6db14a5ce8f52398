"""Exact substring deduplication (Lee et al., 2022): remove later occurrences of long byte strings in a corpus.

A *window* is a substring of the minimum length. Suffix arrays only find duplicate windows within a
shard, so the corpus is sharded by content to co-locate identical windows:

1. Each window has an *anchor* (minimizer): its shorter substring with the smallest hash. Consecutive
   windows usually share an anchor and together form a *passage*. Identical windows have the same anchor.
2. A passage whose anchor is unique in the corpus contains no duplicates. Its bytes are never shuffled.
3. The other passages are deduplicated, keeping the earliest. If an anchor is still skewed (has too many
   passages), those passages are split again with longer anchors, up to the window length.
4. Passages that share an anchor are sharded by it. Each shard is suffix-sorted in external memory
   (`induced_sorting`), and each run of suffixes starting with the same window yields its first occurrence.

All candidate windows left after step 2 are removed, except for the first occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.arrays import (
    to_binary_array,
    run_start_mask,
    sliding_uint64,
    hash_ranges,
    to_list_array,
    counts_to_offsets,
    segment_ids,
    expand_ranges,
    flatten_bytes,
    find_true_runs,
)
from tillworks.llm.batches import (
    Batches,
    Columns,
    iter_groups,
    map_batches,
    slice_batches,
)
from tillworks.llm.frames import checkpoint_and_cleanup, checkpoint_with_metric
from tillworks.llm.induced_sorting import iter_sorted_suffixes
from tillworks.llm.spill import SpillFile, blocks
from tillworks.operators.joins import lookup

# Document sort key. `variant` is a hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEY = ["rank", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
# Each row represents the windows of a document whose start offsets are in [start, end).
_WINDOW_SCHEMA = "rank long, variant int, start int, end int"
_PASSAGE_SCHEMA = "rank long, variant int, start int, text binary, anchor long"
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_BATCH_BYTES = 1 << 17


class _Passages(NamedTuple):
    """Runs of windows that share an anchor. `starts` and `ends` are byte offsets into the whole batch slice."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 2 << 20,
    memory_bytes: int = 32 << 20,
    crowd: int = 1000,
) -> DataFrame:
    """Remove from each `text` every byte covered by a substring of `min_bytes` that also occurs earlier.

    Earlier means in a document with a smaller integer `doc_id`, or at a lower offset in the same one.
    Matches are computed on the original input, may overlap, and never span documents. Each shard holds
    about `shard_bytes` of passages, which may far exceed the `memory_bytes` used to sort it. `crowd` is the
    skew threshold: an anchor with more distinct passages is split. These three settings do not affect
    the result.

    Returns one row per input row with `doc_id`, `n_bytes`, `removed` (maximal spans as UTF-8 byte offsets,
    end exclusive) and `kept`. `kept` is binary because a span boundary may fall inside a character. Null
    text is treated as empty, null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and get the same result.
    """
    keyed = documents.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("rank"),
        F.hash("text").alias("variant"),
        col("text").cast("binary"),
    )
    texts = keyed.drop("doc_id")
    anchor_lengths = sorted({math.ceil(min_bytes * thirds / 3) for thirds in (1, 2, 3)})
    candidates = checkpoint_and_cleanup(
        _collect_windows_by_document(
            _find_candidate_windows(texts, min_bytes, anchor_lengths[0]), "suspects"
        )
    )

    regions = texts.join(candidates, _DOCUMENT_KEY).withColumn("start", lit(0))
    singleton_dfs = []
    shared_anchor_dfs = []
    shared_anchor_bytes = 0
    for anchor_bytes in anchor_lengths:
        passages = _distinct_passages(regions, min_bytes, anchor_bytes)
        is_skewed = col("rivals") > crowd
        sizes = struct(
            *[
                F.sum(when(condition, length("text")))
                for condition in (~is_skewed, is_skewed)
            ]
        )
        passages, (unskewed_bytes, skewed_bytes) = checkpoint_with_metric(
            _with_anchor_counts(passages, min_bytes), sizes
        )
        singleton_dfs.append(
            passages.filter(col("rivals") == 1).select(*_POSITION_KEY, "end")
        )
        shared_anchor_dfs.append(passages.filter((col("rivals") > 1) & ~is_skewed))
        shared_anchor_bytes += unskewed_bytes or 0
        if not skewed_bytes:
            break
        full_range = array(
            struct(lit(0).alias("start"), (col("end") - col("start")).alias("end"))
        )
        regions = passages.filter(is_skewed).select(
            *_POSITION_KEY, "text", full_range.alias("suspects")
        )

    num_shards = max(
        math.ceil(shared_anchor_bytes / shard_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    first_occurrences = _find_first_occurrences(
        reduce(DataFrame.union, shared_anchor_dfs), num_shards, min_bytes, memory_bytes
    )
    originals = checkpoint_and_cleanup(
        _collect_windows_by_document(
            reduce(DataFrame.union, singleton_dfs, first_occurrences), "originals"
        )
    )
    return _remove_duplicate_ranges(
        keyed.join(candidates, _DOCUMENT_KEY, "left").join(
            originals, _DOCUMENT_KEY, "left"
        ),
        min_bytes,
    )


def _collect_windows_by_document(windows: DataFrame, output_col: str) -> DataFrame:
    return windows.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias(output_col)
    )


def _find_candidate_windows(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the windows whose anchor occurs more than once in the corpus."""

    def extract_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            rows, starts, ends, anchors = _group_into_passages(
                data, offsets, min_bytes, anchor_bytes
            )
            _, first_indices, counts = np.unique(
                anchors, return_index=True, return_counts=True
            )
            # Pre-aggregate per slice: an anchor's first passage carries its count. Its other passages are
            # already known to be candidates, so adjacent ones are merged.
            anchor_counts = np.zeros(len(rows), np.int32)
            anchor_counts[first_indices] = counts
            is_start = run_start_mask(rows, np.cumsum(anchor_counts), anchor_counts)
            rows, base = rows[is_start], offsets[rows[is_start]]
            doc_key = [batch[name].take(rows) for name in _DOCUMENT_KEY]
            yield *doc_key, starts[is_start] - base, ends[
                np.roll(is_start, -1)
            ] - base, anchors[is_start], anchor_counts[is_start]

    windows = map_batches(
        texts, extract_anchors, f"{_WINDOW_SCHEMA}, anchor long, reported int"
    )
    is_known_candidate = col("reported") == 0
    salted = windows.withColumn(
        "anchor",
        when(is_known_candidate, xxhash64(*_POSITION_KEY)).otherwise(col("anchor")),
    )
    counted = salted.withColumn(
        "seen", F.sum("reported").over(Window.partitionBy("anchor"))
    )
    return counted.filter(is_known_candidate | (col("seen") > 1))


def _distinct_passages(
    regions: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Split each text's candidate windows (`suspects`) into passages and deduplicate them, keeping the earliest."""

    def extract_passages(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            is_candidate = _listed_window_mask(batch["suspects"], offsets)
            rows, starts, ends, anchors = _group_into_passages(
                data, offsets, min_bytes, anchor_bytes, is_candidate
            )
            lengths = ends - starts + min_bytes - 1
            texts = to_binary_array(
                data[expand_ranges(starts, lengths)], counts_to_offsets(lengths)
            )
            ranks, variants, region_starts = (
                batch[name].to_numpy()[rows] for name in _POSITION_KEY
            )
            starts = region_starts + starts - offsets[rows]
            order = np.lexsort([starts, variants, ranks])
            earliest = order[
                np.unique(
                    texts.dictionary_encode().indices.to_numpy()[order],
                    return_index=True,
                )[1]
            ]
            yield ranks[earliest], variants[earliest], starts[earliest], texts.take(
                earliest
            ), anchors[earliest]

    grouped = map_batches(regions, extract_passages, _PASSAGE_SCHEMA).groupBy(
        "anchor", "text"
    )
    return checkpoint_and_cleanup(
        grouped.agg(F.min(struct(*_POSITION_KEY)).alias("place")).select(
            "anchor", "text", "place.*"
        )
    )


def _with_anchor_counts(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `end` and `rivals`, the number of passages with the same anchor.

    `text` is set to null for passages with a unique anchor, since it is no longer needed.
    """
    shared_anchors = (
        passages.groupBy("anchor")
        .agg(count("*").alias("rivals"))
        .filter(col("rivals") > 1)
    )
    return lookup(passages, shared_anchors, "anchor", "left").select(
        *_POSITION_KEY,
        (col("start") + length("text") - min_bytes + 1).alias("end"),
        "anchor",
        when(col("rivals") > 1, col("text")).alias("text"),
        coalesce("rivals", lit(1)).alias("rivals"),
    )


def _find_first_occurrences(
    passages: DataFrame, num_shards: int, min_bytes: int, memory_bytes: int
) -> DataFrame:
    def process_shards(batches: Batches) -> Iterator[Columns]:
        for shard in iter_groups(batches, ["shard"]):
            yield from _find_first_occurrences_in_shard(shard, min_bytes, memory_bytes)

    num_partitions = min(
        num_shards, int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = passages.select(
        *_POSITION_KEY,
        "text",
        pmod("anchor", lit(num_shards)).cast("int").alias("shard"),
    )
    sorted_passages = sharded.repartitionById(
        num_partitions, "shard"
    ).sortWithinPartitions("shard", *_POSITION_KEY)
    return map_batches(sorted_passages, process_shards, _WINDOW_SCHEMA)


def _find_first_occurrences_in_shard(
    shard: Batches, min_bytes: int, memory_bytes: int
) -> Iterator[Columns]:
    """Yield the ranges of windows that are first occurrences within a shard.

    Passages are concatenated in corpus order, so a window's first occurrence has the lowest offset.
    """
    text = SpillFile(np.uint8)
    is_window = SpillFile(np.uint8)
    index = SpillFile(np.int64)
    for batch in shard:
        data, offsets = flatten_bytes(batch["text"])
        index.append(
            np.column_stack(
                [
                    len(text) + offsets[:-1],
                    *(batch[name].to_numpy() for name in _POSITION_KEY),
                ]
            )
        )
        is_window.append(_window_start_mask(offsets, min_bytes))
        text.append(data)
    block_size = max(memory_bytes // 32, 1)
    window_flags = is_window.mapped()
    offsets, ranks, variants, passage_starts = index.mapped().reshape(-1, 4).T

    suffixes = iter_sorted_suffixes(
        (block for _, block in blocks(text.mapped(), block_size)),
        min_bytes,
        memory_bytes,
    )
    for first_positions in _min_position_per_run(suffixes, window_flags, min_bytes):
        window_flags[first_positions] = 2
    for base, block in blocks(window_flags, block_size):
        starts, ends = find_true_runs(block == 2, [])
        passage_ids = np.searchsorted(offsets, base + starts, "right") - 1
        shift = base - offsets[passage_ids] + passage_starts[passage_ids]
        yield ranks[passage_ids], variants[passage_ids], starts + shift, ends + shift


def _min_position_per_run(
    suffixes: Iterable[tuple], is_window: np.ndarray, min_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the minimum window start for each run of sorted suffixes with a common prefix of `min_bytes`."""
    sentinel = pending = len(is_window)
    for positions, lcp in suffixes:
        starts = np.where(
            (positions < sentinel) & (is_window.take(positions, mode="clip") > 0),
            positions,
            sentinel,
        )
        run_minima = np.minimum.reduceat(
            np.append(pending, starts),
            np.append(0, np.flatnonzero(lcp < min_bytes) + 1),
        )
        completed = run_minima[:-1]
        pending = run_minima[-1]
        yield completed[completed < sentinel]


def _remove_duplicate_ranges(documents: DataFrame, min_bytes: int) -> DataFrame:
    def remove_duplicates(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            data, offsets = flatten_bytes(batch["text"])
            starts, ends = find_true_runs(
                _listed_window_mask(batch["suspects"], offsets)
                & ~_listed_window_mask(batch["originals"], offsets),
                offsets,
            )
            is_duplicate = _coverage_mask(starts, ends + min_bytes - 1, len(data))
            starts, ends = find_true_runs(is_duplicate, offsets)
            counts = np.diff(np.searchsorted(starts, offsets))
            base = offsets[segment_ids(counts)]
            spans = pa.StructArray.from_arrays(
                [starts - base, ends - base], ["start", "end"]
            )
            deduplicated = to_binary_array(
                data[~is_duplicate],
                offsets - counts_to_offsets(ends - starts)[counts_to_offsets(counts)],
            )
            yield batch["doc_id"], np.diff(offsets), to_list_array(
                spans, counts
            ), deduplicated

    result_fields = (
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return map_batches(
        documents,
        remove_duplicates,
        f"doc_id {dict(documents.dtypes)['doc_id']}, {result_fields}",
    )


def _group_into_passages(
    data: np.ndarray,
    offsets: np.ndarray,
    min_bytes: int,
    anchor_bytes: int,
    window_mask: np.ndarray | None = None,
) -> _Passages:
    """Group the windows in `window_mask` (default: all) by their minimum-hash anchor, taking the leftmost on ties."""
    min_hashes = sliding_uint64(data) << np.uint64(8 * max(8 - anchor_bytes, 0))
    min_hashes *= _HASH_MULTIPLIER
    # Store the position in the low 32 bits of each hash to break ties and recover the argmin.
    min_hashes.view("<u4")[::2] = np.arange(len(data), dtype=np.uint32)
    width = 1
    anchors_per_window = min_bytes - anchor_bytes + 1
    while width < anchors_per_window:
        step = min(width, anchors_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    window_mask = (
        _window_start_mask(offsets, min_bytes) if window_mask is None else window_mask
    )
    starts, ends = find_true_runs(
        window_mask, np.flatnonzero(run_start_mask(min_hashes))
    )
    anchors = hash_ranges(
        data,
        min_hashes[starts].astype(np.uint32).astype(np.int64),
        np.full(len(starts), anchor_bytes),
    )
    return _Passages(
        np.searchsorted(offsets, starts, "right") - 1,
        starts,
        ends,
        anchors.view(np.int64),
    )


def _window_start_mask(offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window starts and fits within the same text."""
    return _coverage_mask(
        offsets[:-1], np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1]), offsets[-1]
    )


def _listed_window_mask(windows: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert per-text window ranges into a mask of window starts over the concatenated texts."""
    base = np.repeat(offsets[:-1], windows.value_lengths().fill_null(0).to_numpy())
    starts, ends = (base + field.to_numpy() for field in windows.flatten().flatten())
    order = np.argsort(starts)
    return _coverage_mask(starts[order], ends[order], offsets[-1])


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any range. Ranges must be sorted by start and may overlap."""
    edges = np.maximum.accumulate(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
