"""Tests comparing the disk priority queue, suffix sorting and substring deduplication with brute force."""

import heapq
import random
import re
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import apply_random_edits, sorted_tuples, random_text, table
from tillworks.llm.induced_sorting import iter_sorted_suffixes
from tillworks.llm.repeats import remove_duplicate_substrings
from tillworks.llm.spill import DiskPriorityQueue


def test_disk_queue_matches_heapq_when_spilling():
    rng = np.random.default_rng(1)
    queue = DiskPriorityQueue(2, capacity=60, head_size=8)
    heap = []
    for _ in range(400):
        keys = rng.integers(0, 500, rng.integers(0, 12))
        queue.push(np.column_stack([keys, -keys]))
        for key in keys:
            heapq.heappush(heap, [key, -key])
        batch = queue.head()[: rng.integers(0, 9)]
        queue.pop(len(batch))
        assert batch.tolist() == [heapq.heappop(heap) for _ in batch]
    assert np.concatenate(list(queue.drain())).tolist() == sorted(heap)


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(
    unit=st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"]), max_size=50
    ).map(b"".join),
    repeats=st.integers(1, 4),
    limit=st.sampled_from([1, 5, 300]),
    memory_bytes=st.sampled_from([300, 2000, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_brute_force(unit, repeats, limit, memory_bytes):
    text = unit * repeats
    batches = list(
        iter_sorted_suffixes([np.frombuffer(text, np.uint8)], limit, memory_bytes)
    )
    starts, lcp_lengths = (np.concatenate(column).tolist() for column in zip(*batches))
    assert starts == sorted(
        range(len(text) + 1), key=lambda start: text[start:], reverse=True
    )
    assert lcp_lengths == [
        0,
        *(
            min(len(commonprefix([text[a:], text[b:]])), limit)
            for a, b in pairwise(starts)
        ),
    ]


def test_peak_memory_stays_below_suffix_array_size():
    text = np.random.default_rng(2).integers(97, 101, 600_000, np.uint8)
    tracemalloc.start()
    suffix_count = sum(
        len(starts)
        for starts, _ in iter_sorted_suffixes(
            np.array_split(text, 50), 20, memory_bytes=1 << 19
        )
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert suffix_count == len(text) + 1
    assert peak < 4 * len(text)


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return sorted_tuples(results[doc_id] for doc_id, _ in rows)


def collect_results(df):
    return sorted_tuples(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in df.collect()
    )


def make_corpus():
    rng = random.Random(5)
    passage = random_text(rng, 60)
    frequent_text = random_text(rng, 150)
    long_text = random_text(rng, 30_000)
    min_length_text = "".join(rng.choices("0123456789", k=100))
    texts = [
        None,
        "",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 700,
        "梦é" * 200,
        "to be " * 300,
        f"{passage} {passage}",
    ]
    texts += [
        min_length_text,
        min_length_text[:99] + "x",
        "y" + min_length_text,
        min_length_text[:50],
        min_length_text[50:],
        long_text,
        long_text[5000:9000],
        *[frequent_text] * 15,
    ]
    texts += [apply_random_edits(rng, frequent_text, 3) for _ in range(25)]
    texts += [
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}" for _ in range(40)
    ]
    rng.shuffle(texts)
    duplicate_text = random_text(rng, 80)
    return [
        *enumerate(texts, -5),
        (None, frequent_text),
        (500, duplicate_text),
        (500, duplicate_text),
    ]


@pytest.mark.parametrize(
    "length, tuning",
    [
        (100, {}),
        (100, {"crowd": 3, "shard_bytes": 4000, "memory_bytes": 30_000}),
        (12, {"crowd": 20}),
    ],
)
def test_substring_deduplication_matches_brute_force(cluster, length, tuning):
    rows = make_corpus()
    assert collect_results(
        remove_duplicate_substrings(table(cluster, rows), length, **tuning)
    ) == brute_force(rows, length)


def test_keeps_one_occurrence_across_texts_with_same_id(spark):
    shared_text = random_text(random.Random(6), 50)
    conflicting_schema = "doc_id long, text string, rank int, kept int"
    df = table(
        spark,
        [(1, f"<{shared_text}", 0, 0), (1, f"{shared_text}>", 0, 0)],
        conflicting_schema,
    )
    assert sorted(
        len(row.kept) for row in remove_duplicate_substrings(df).collect()
    ) == [1, len(shared_text.encode()) + 1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert collect_results(
        remove_duplicate_substrings(table(spark, rows))
    ) == brute_force(rows, 100)
