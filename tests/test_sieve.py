"""Tests that Bloom filters limit which rows are shuffled without changing results."""

from collections import Counter

import pytest

from tests.support import rows
from tillworks.operators import sieve
from tillworks.operators.dedupe import deduplicate_with_bloom_filter, deduplicate_by_key
from tillworks.operators.joins import flag_parent, semi_join_parent
from tillworks.operators.sieve import (
    ParentReference,
    flag_valid_references,
    sieve_of,
    split_by_bloom_filters,
    split_duplicate_candidates,
    filter_valid_references,
)


@pytest.fixture
def children(cluster):
    """Return child rows where 1% duplicate the previous key and a few have a null key or parent."""
    return cluster.range(20_000, numPartitions=3).selectExpr(
        "if(id % 1000 = 7, NULL, string(id - int(id % 100 = 1))) AS key",
        "if(id % 500 = 3, NULL, string(id % 2000)) AS parent",
    )


def test_duplicate_candidates_include_few_false_positives(children):
    unique, candidates = split_duplicate_candidates(children, ["key"])
    candidate_count = candidates.count()
    assert 420 <= candidate_count < 450 and unique.count() == 20_000 - candidate_count


@pytest.mark.parametrize("word_bits", [2, 19])
def test_bloom_filter_preserves_results_even_when_saturated(
    cluster, children, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    parents = cluster.range(1900).selectExpr("string(id) AS parent")
    reference = ParentReference(children, parents, "parent")
    for actual, expected in (
        (
            deduplicate_with_bloom_filter(children, "key"),
            deduplicate_by_key(children, "key"),
        ),
        (
            filter_valid_references(children, reference),
            semi_join_parent(children, parents, "parent"),
        ),
        (
            flag_valid_references(children, {"known": reference}),
            flag_parent(children, parents, "parent", "known"),
        ),
    ):
        assert actual.dtypes == expected.dtypes and Counter(rows(actual)) == Counter(
            rows(expected)
        )


def test_bloom_filter_has_low_false_positive_rate_with_millions_of_keys(spark):
    bloom_filter = sieve_of(spark.range(6_000_000, numPartitions=2), ["id"])
    assert (
        split_by_bloom_filters(
            spark.range(0, 6_000_000, 60), bloom_filter
        ).clear.count()
        == 0
    )
    assert (
        split_by_bloom_filters(spark.range(-100_000, 0), bloom_filter).suspects.count()
        < 1000
    )
