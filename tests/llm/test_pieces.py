"""Test that sampled segmentations follow the lattice distribution, are reproducible and round-trip losslessly."""

import math
import os
import random
from collections import Counter

import pytest
import sentencepiece

from tests.llm.corpus import random_text, table
from tillworks.llm.pieces import (
    DEFAULT_MODEL,
    load_vocabulary,
    with_decoded,
    with_pieces,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def enumerate_segmentations(vocabulary, text):
    """Map each segmentation of `text` to its log-probability, excluding byte-fallback pieces."""
    byte_pieces = set(vocabulary.byte_pieces.tolist())
    piece_to_id = {
        piece: id_
        for id_, piece in enumerate(vocabulary.spellings.to_pylist())
        if id_ not in byte_pieces
    }

    def segment(suffix):
        if not suffix:
            return [()]
        return [
            (piece_to_id[suffix[:n]], *tail)
            for n in range(1, len(suffix) + 1)
            if suffix[:n] in piece_to_id
            for tail in segment(suffix[n:])
        ]

    return {
        path: vocabulary.log_probabilities[list(path)].sum()
        for path in segment(f" {text}".encode())
    }


def collect_pieces_by_id(df):
    return {row.doc_id: row.piece_ids for row in df.collect()}


def test_encode_decode_round_trip(spark, vocabulary):
    edge_cases = [
        None,
        "",
        " ",
        "  two  spaces ",
        "\t\r\n",
        "a▁b ▁",
        "<s> <0x41> </s>",
        "ﬁ Ａ é 梦 😀 \0",
    ]
    texts = [
        *edge_cases,
        "x" * 20_000,
        "龘" * 500,
        random_text(random.Random(1), 300_000),
        "same",
        "same",
    ]
    df = table(spark, [*enumerate(texts), (None, "no id")])
    decoded_rows = with_decoded(with_pieces(df, vocabulary), vocabulary).collect()
    assert len(decoded_rows) == len(texts) + 1
    assert all(row.decoded == row.text for row in decoded_rows)
    assert {row.text: row.piece_ids for row in decoded_rows if not row.text} == {
        None: None,
        "": [],
    }


def test_sentencepiece_library_decodes_piece_ids(spark, vocabulary):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    df = table(
        spark, [(n, random_text(random.Random(n), 50) + " 😀") for n in range(20)]
    )
    assert all(
        processor.decode(row.piece_ids) == row.text
        for row in with_pieces(df, vocabulary).collect()
    )


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_sampled_segmentations_match_expected_distribution(spark, vocabulary, alpha):
    text, num_samples = "then é", 30_000
    weights = {
        path: math.exp(alpha * score)
        for path, score in enumerate_segmentations(vocabulary, text).items()
    }
    sampled_df = with_pieces(
        table(spark, [(n, text) for n in range(num_samples)]), vocabulary, alpha=alpha
    )
    counts = Counter(map(tuple, sampled_df.toArrow()["piece_ids"].to_pylist()))
    assert set(counts) <= set(weights) and len(weights) > 20
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) <= 4.5 * math.sqrt(expected) + 2


def test_large_alpha_selects_most_likely_segmentation(spark, vocabulary):
    scores = enumerate_segmentations(vocabulary, "unthinkably")
    (row,) = with_pieces(
        table(spark, [(1, "unthinkably")]), vocabulary, alpha=1000
    ).collect()
    assert tuple(row.piece_ids) == max(scores, key=scores.get)


def test_sampling_depends_only_on_key_and_seed(spark, vocabulary):
    rows = [(n, random_text(random.Random(n // 2), 200)) for n in range(30)]
    baseline = collect_pieces_by_id(
        with_pieces(table(spark, rows, partitions=1), vocabulary)
    )
    reordered_subset = collect_pieces_by_id(
        with_pieces(table(spark, rows[:4:-1], partitions=5), vocabulary)
    )
    assert reordered_subset.items() <= baseline.items()
    assert baseline[0] != baseline[1]
    assert (
        baseline[0]
        != collect_pieces_by_id(with_pieces(table(spark, rows), vocabulary, seed=1))[0]
    )


def test_long_text_segmentation_is_consistent_with_its_prefix(spark, vocabulary):
    prefix = random_text(random.Random(2), 50_000) * 10
    df = table(
        spark, [(7, prefix + " " + prefix), (8, "short"), (9, None)], partitions=1
    )
    decoded_rows = with_decoded(with_pieces(df, vocabulary), vocabulary).collect()
    assert all(row.decoded == row.text for row in decoded_rows)
    prefix_ids = collect_pieces_by_id(
        with_pieces(table(spark, [(7, prefix)]), vocabulary)
    )[7]
    assert (
        next(row.piece_ids for row in decoded_rows if row.doc_id == 7)[
            : len(prefix_ids)
        ]
        == prefix_ids
    )


def test_decoding_tolerates_invalid_and_special_ids(spark, vocabulary):
    valid_byte_id, invalid_byte_id = (
        int(vocabulary.byte_pieces[byte]) for byte in b"a\xff"
    )
    df = table(
        spark,
        [([1, valid_byte_id, None, -5, 10**6, invalid_byte_id, 2],)],
        "piece_ids array<int>",
    )
    assert with_decoded(df, vocabulary).first().decoded == "a�"


def test_handles_column_name_collisions_and_empty_input(spark, vocabulary):
    schema = "doc_id long, text string, seed string, piece_ids string"
    row = with_pieces(
        table(spark, [(1, "a", "mine", "old")], schema), vocabulary
    ).first()
    assert row.seed == "mine" and isinstance(row.piece_ids, list) and len(row) == 4
    assert (
        with_decoded(with_pieces(table(spark, []), vocabulary), vocabulary).count() == 0
    )
    assert (
        with_decoded(with_pieces(table(spark, [(1, None)]), vocabulary), vocabulary)
        .first()
        .decoded
        is None
    )
