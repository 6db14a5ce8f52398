"""Tests that broadcast size limits affect only the join strategy, never the result."""

from collections import Counter

import pytest

from tests.support import rows
from tillworks.operators import broadcasts
from tillworks.operators.broadcasts import lookup_label, lookup_with_hot_key_broadcast
from tillworks.operators.joins import lookup


@pytest.fixture
def children(cluster):
    """Skewed child table in which half of the rows share ten hot keys and a few have null keys."""
    return cluster.range(20_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 1000 = 7 THEN NULL WHEN id < 10000 THEN id % 10 ELSE id - 10100 END AS key",
        "id",
    )


@pytest.fixture
def parents(cluster):
    """Lookup table with every seventh key missing, some negative keys and some null labels."""
    ids = cluster.range(-50, 9000).filter("id % 7 != 3")
    return ids.selectExpr(
        "nullif(id, 20) AS key", "array('a', '', NULL, 'b')[int(pmod(id, 4))] AS label"
    )


def assert_same_rows(actual, expected):
    assert actual.dtypes == expected.dtypes and Counter(rows(actual)) == Counter(
        rows(expected)
    )


@pytest.mark.parametrize("limit", [0, 1000, 2**24])
def test_hot_key_broadcast_matches_plain_join(children, parents, monkeypatch, limit):
    monkeypatch.setattr(broadcasts, "_MAX_POPULAR_BYTES", limit)
    subset = children.filter("id % 3 > 0")
    assert_same_rows(
        lookup_with_hot_key_broadcast(subset, parents, "key", children),
        lookup(subset, parents, "key"),
    )


@pytest.mark.parametrize("limit", [0, 2**24])
def test_encoded_label_lookup_matches_plain_join(children, parents, monkeypatch, limit):
    monkeypatch.setattr(broadcasts, "_MAX_CODED_BYTES", limit)
    assert_same_rows(
        lookup_label(children, parents, "key", "label"),
        lookup(children, parents, "key"),
    )


def test_label_lookup_returns_no_rows_for_empty_parent_table(children, parents):
    assert (
        rows(lookup_label(children, parents.filter("key > 9000"), "key", "label")) == []
    )
