"""Sampled SentencePiece tokenization (subword regularization; Kudo, 2018) and lossless decoding.

The possible segmentations of a text form a lattice. Forward filtering sums the weights of the paths
into each position, and backward sampling then draws a complete path with probability proportional to
its weight. Each random number is a hash of the row's key and a position in its text, so results are
deterministic across repartitioning and task retries.
"""

from __future__ import annotations

import os
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tillworks.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_lists,
    counts_to_offsets,
    expand_ranges,
    splitmix64,
    flatten_bytes,
)
from tillworks.llm.batches import Columns, with_computed_columns
from tillworks.llm.frames import unique_column_name

DEFAULT_MODEL = "piece_bpe_32k.model"
# Large slices are more efficient because each distinct word's lattice is built once per slice.
_SLICE_BYTES = 1 << 21
# Oversized texts are split into chunks at word boundaries, which does not affect the sampled result.
_MAX_CHUNK_BYTES = _SLICE_BYTES + (1 << 18)


class Vocabulary(NamedTuple):
    """A SentencePiece vocabulary as UTF-8 bytes, with the whitespace marker replaced by a literal space."""

    spellings: pa.Array
    log_probabilities: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    # Trie transitions, keyed by `node << 8 | byte`. A key's position in the index is the child node id.
    steps: pd.Index
    piece_at_node: np.ndarray
    # Lookup table of the byte bigrams that occur in at least one piece.
    adjacent: np.ndarray
    prefix: bytes


class Lattice(NamedTuple):
    """Lattice edges grouped by last byte position, with cumulative probabilities within each group."""

    first_edge: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    cumulative: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, by default `DEFAULT_MODEL` in $TOKENIZER_DIR.

    Unigram model scores are already log-probabilities. BPE model scores are only ranks, so they are
    converted to probabilities using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_pieces)):
        raise ValueError(f"{path} has no byte fallback, so it cannot spell every text")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    texts = {
        id_: model.id_to_piece(id_).replace("▁", " ")
        for id_ in ids
        if not any(check(id_) for check in special_checks)
    }

    scores = np.array([model.get_score(id_) for id_ in texts])
    if np.array_equal(scores, np.round(scores)):
        frequencies = 1 / np.arange(1, len(texts) + 1)
        scores = np.log(frequencies / frequencies.sum())
    log_probabilities = np.full(len(ids), scores.min())
    log_probabilities[list(texts)] = scores

    bytes_by_id = {id_: text.encode() for id_, text in texts.items()}
    transitions, piece_at_node, bigram_mask = _build_trie(bytes_by_id)
    bytes_by_id |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_pieces)}
    return Vocabulary(
        pa.array([bytes_by_id.get(id_, b"") for id_ in ids], pa.large_binary()),
        log_probabilities,
        np.array([len(texts.get(id_, "")) == 1 for id_ in ids]),
        np.array(byte_pieces, np.int32),
        transitions,
        piece_at_node,
        bigram_mask,
        b" " if model.encode("a", out_type=str)[0].startswith("▁") else b"",
    )


def with_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add or replace the `piece_ids` column with one sampled segmentation of the full `text`.

    A segmentation's probability is proportional to the product of its piece probabilities, raised to
    `alpha`: 0 samples uniformly, and a large value gives the most likely segmentation. Rows with the same
    `key` (including null) and text get the same pieces; change `seed` to resample for each epoch. Text is
    not normalized, and out-of-vocabulary characters use byte fallback. Null text returns null, and empty
    text returns an empty array.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        tuple(vocabulary)
    )
    seed_col = unique_column_name(documents, "seed")

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return [
            _encode(
                Vocabulary(*broadcast_vocabulary.value),
                batch["text"],
                batch[seed_col].to_numpy(),
                alpha,
            )
        ]

    seeded_df = documents.withColumn(seed_col, xxhash64(lit(seed), key))
    return with_computed_columns(
        seeded_df, "text", encode_batch, "piece_ids array<int>", _SLICE_BYTES
    ).drop(seed_col)


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from `piece_ids`.

    This is the exact inverse of `with_pieces`. For other input, control pieces and null or unknown ids
    are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    bytes_by_id = vocabulary.spellings
    prefix = vocabulary.prefix

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids, counts = flatten_lists(batch["piece_ids"])
        is_known = (ids >= 0) & (ids < len(bytes_by_id))
        data, offsets = flatten_bytes(
            bytes_by_id.take(
                pa.array(np.where(is_known, ids, 0).astype(np.int32), mask=~is_known)
            )
        )
        texts = [
            data[start:end].tobytes().removeprefix(prefix)
            for start, end in pairwise(offsets[counts_to_offsets(counts)])
        ]
        return [
            pc.if_else(
                batch["piece_ids"].is_valid(),
                [text.decode(errors="replace") for text in texts],
                None,
            )
        ]

    return with_computed_columns(df, "piece_ids", decode_batch, "decoded string")


def _build_trie(
    bytes_by_id: dict[int, bytes],
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    transitions, terminal_pieces = {}, {}
    bigram_mask = np.zeros((256, 256), bool)
    for id_, piece_bytes in bytes_by_id.items():
        node = -1
        for byte in piece_bytes:
            node = transitions.setdefault(node << 8 | byte, len(transitions))
        terminal_pieces[node] = id_
    bigram_mask[
        tuple(
            zip(
                *{
                    pair
                    for piece_bytes in bytes_by_id.values()
                    for pair in pairwise(piece_bytes)
                }
            )
        )
    ] = True
    piece_at_node = np.array(
        [terminal_pieces.get(node, -1) for node in range(len(transitions))], np.int32
    )
    return pd.Index(list(transitions)), piece_at_node, bigram_mask.ravel()


def _encode(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.Array:
    prefixed_texts = [
        vocabulary.prefix + text if text else b""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data, offsets = flatten_bytes(pa.array(prefixed_texts, pa.large_binary()))

    # No edge can span a byte bigram that occurs in no piece, so the lattice splits there into independent words.
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.adjacent[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True

    pieces = [np.empty(0, np.int32)]
    piece_offsets = np.zeros(len(offsets), np.int32)
    start = 0
    while start < len(data):
        end = min(start + _MAX_CHUNK_BYTES, len(data))
        end += is_boundary[end:].argmax()
        word_offsets = np.flatnonzero(is_boundary[start : end + 1])
        text_starts = offsets - start
        word_seeds = np.repeat(
            seeds - text_starts[:-1],
            np.diff(np.searchsorted(word_offsets[:-1], text_starts)),
        )
        sampled_ids = _sample_words(
            vocabulary, data[start:end], word_offsets, word_seeds, alpha
        )
        ends = np.flatnonzero(sampled_ids >= 0)
        pieces.append(sampled_ids[ends])
        piece_offsets += np.searchsorted(ends, text_starts)
        start = end
    return pa.ListArray.from_arrays(
        piece_offsets, np.concatenate(pieces), mask=texts.is_null()
    )


def _sample_words(
    vocabulary: Vocabulary,
    data: np.ndarray,
    word_offsets: np.ndarray,
    word_seeds: np.ndarray,
    alpha: float,
) -> np.ndarray:
    """Run forward filtering once per distinct word, then sample each occurrence independently."""
    words = to_binary_array(data, word_offsets).dictionary_encode()
    distinct_data, distinct_offsets = flatten_bytes(words.dictionary)
    lattice = _filter_forward(vocabulary, distinct_data, distinct_offsets, alpha)
    return _sample_backward(
        lattice, word_offsets, distinct_offsets[words.indices.to_numpy()], word_seeds
    )


def _find_lattice_edges(
    vocabulary: Vocabulary, data: np.ndarray, depth: np.ndarray
) -> list[np.ndarray]:
    """Return the last byte position, length and id of every piece match within a word, longest first."""
    word_continues = np.append(depth[1:] > 0, False)
    is_covered = np.zeros(len(data), bool)
    edges_by_length = []
    last_pos = np.arange(len(data))
    nodes = np.full(len(data), -1)
    while len(last_pos):
        length = len(edges_by_length) + 1
        nodes = vocabulary.steps.get_indexer(nodes << 8 | data[last_pos])
        pieces = np.where(nodes >= 0, vocabulary.piece_at_node[nodes], -1)
        matches = np.flatnonzero(pieces >= 0)
        ends, pieces = last_pos[matches], pieces[matches]
        edges_by_length.append((ends, np.full(len(ends), length, np.int16), pieces))
        is_covered[ends[vocabulary.is_character[pieces], None] - np.arange(length)] = (
            True
        )
        active = np.flatnonzero((nodes >= 0) & word_continues[last_pos])
        last_pos = last_pos[active] + 1
        nodes = nodes[active]
    uncovered = np.flatnonzero(~is_covered)
    fallback_edges = (
        uncovered,
        np.ones(len(uncovered), np.int16),
        vocabulary.byte_pieces[data[uncovered]],
    )
    return [
        np.concatenate(column)
        for column in zip(*reversed(edges_by_length), fallback_edges)
    ]


def _filter_forward(
    vocabulary: Vocabulary, data: np.ndarray, word_offsets: np.ndarray, alpha: float
) -> Lattice:
    """Build the lattice with the forward algorithm, one byte position at a time, vectorized across words."""
    depth = expand_ranges(0, np.diff(word_offsets))
    last_pos, lengths, pieces = _find_lattice_edges(vocabulary, data, depth)
    order = np.argsort(depth[last_pos] << 32 | last_pos, kind="stable")
    last_pos = last_pos[order]
    lengths = lengths[order]
    pieces = pieces[order]
    group_offsets = np.append(np.flatnonzero(run_start_mask(last_pos)), len(last_pos))
    positions = last_pos[group_offsets[:-1]]

    # The extra final entry of `forward` is a sentinel for the empty path at the start of every word.
    forward = np.zeros(len(data) + 1)
    predecessors = np.where(lengths > depth[last_pos], -1, last_pos - lengths)
    log_weights = alpha * vocabulary.log_probabilities[pieces]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(depth[positions])), len(positions)]
    ):
        edges = slice(group_offsets[start], group_offsets[end])
        log_weights[edges] += forward[predecessors[edges]]
        forward[positions[start:end]] = np.logaddexp.reduceat(
            log_weights[edges], group_offsets[start:end] - group_offsets[start]
        )

    cumulative = np.exp(log_weights - forward[last_pos])
    has_next = ~np.roll(run_start_mask(last_pos), -1)
    edges = group_offsets[:-1]
    while len(edges := edges[has_next[edges]] + 1):
        cumulative[edges] += cumulative[edges - 1]
    cumulative[~has_next] = 1
    first_edge = np.zeros(len(data), np.int64)
    first_edge[positions] = group_offsets[:-1]
    return Lattice(first_edge, pieces, lengths, cumulative)


def _sample_backward(
    lattice: Lattice,
    word_offsets: np.ndarray,
    lattice_offsets: np.ndarray,
    word_seeds: np.ndarray,
) -> np.ndarray:
    """Run backward sampling across all words. Return each piece id at its last byte position, and -1 elsewhere."""
    sampled_ids = np.full(word_offsets[-1], -1, np.int32)
    starts = word_offsets[:-1]
    last_pos = word_offsets[1:] - 1
    shift = lattice_offsets - word_offsets[:-1]
    while len(last_pos):
        uniform = (
            splitmix64((word_seeds + last_pos).view(np.uint64)) >> np.uint64(11)
        ).view(np.int64) * 2.0**-53
        edges = lattice.first_edge[last_pos + shift]
        pending = np.flatnonzero(lattice.cumulative[edges] <= uniform)
        while len(pending):
            edges[pending] += 1
            pending = pending[lattice.cumulative[edges[pending]] <= uniform[pending]]
        sampled_ids[last_pos] = lattice.pieces[edges]
        last_pos = last_pos - lattice.lengths[edges]
        active = np.flatnonzero(last_pos >= starts)
        starts = starts[active]
        last_pos = last_pos[active]
        shift = shift[active]
        word_seeds = word_seeds[active]
    return sampled_ids
