"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpus import apply_random_edits, sorted_tuples, random_text, table
from tests.llm.graphs import summarize_components
from tillworks.llm.jaccard import drop_near_duplicates, cluster_by_jaccard


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def brute_force(rows, size, threshold):
    shingle_sets = [shingles(text, size) for _, text in rows]
    exact_threshold = Fraction(str(threshold))
    summary = summarize_components(
        [doc_id for doc_id, _ in rows],
        lambda a, b: bool(shingle_sets[a])
        and len(shingle_sets[a] & shingle_sets[b])
        >= exact_threshold * len(shingle_sets[a] | shingle_sets[b]),
    )
    return sorted_tuples(
        (doc_id, len(shingle_set), min_id, degree)
        for (doc_id, degree, min_id), shingle_set in zip(summary, shingle_sets)
    )


def make_corpus():
    rng = random.Random(2)
    boilerplate = random_text(rng, 40)
    duplicated_text = random_text(rng, 120)
    long_text = random_text(rng, 6000)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "one two",
        "two one",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a b",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[duplicated_text] * 20,
        duplicated_text.replace(" ", "\t "),
    ]
    texts += [
        apply_random_edits(rng, duplicated_text, rng.randint(1, 4)) for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    for _ in range(6):
        revision = random_text(rng, rng.randint(30, 200))
        texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(8)]
    rng.shuffle(texts)
    id_edge_cases = [
        (None, duplicated_text),
        (None, "no id"),
        (3, "same id, other text"),
        (900, "twice"),
        (900, "twice"),
    ]
    return [*enumerate(texts), *id_edge_cases]


@pytest.mark.parametrize(
    "size, threshold, group_size", [(4, 0.85, 256), (5, 0.8, 4), (2, 0.3, 16)]
)
def test_clusters_match_brute_force(cluster, size, threshold, group_size):
    rows = make_corpus()
    result_df = cluster_by_jaccard(
        table(cluster, rows), size, threshold, group_size
    ).drop("text_hash", "leads")
    assert sorted_tuples(result_df.collect()) == brute_force(rows, size, threshold)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    # Sharing 17 of 20 shingles gives a similarity of exactly 0.85; 16 of 19 is below the threshold.
    rows = [
        (1, make_text("a", 23)),
        (2, make_text("a", 20)),
        (3, make_text("b", 22)),
        (4, make_text("b", 19)),
    ]
    result_df = cluster_by_jaccard(table(spark, rows), 4, 0.85, group_size=1).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(3), 300)
    rows = [(5, text), (5, text), (5, text + " too"), (7, text + " more"), (None, text)]
    rows += [(8, None), (9, None), (2, "alone")]
    schema = (
        "doc_id long, text string, document string, component_id string, size string"
    )
    deduplicated_df = drop_near_duplicates(
        table(spark, [(*row, "a", "b", "c") for row in rows], schema)
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "document",
        "component_id",
        "size",
    ]
    assert sorted_tuples(deduplicated_df.drop("text").collect()) == [
        (n, "a", "b", "c") for n in (2, 5, 8, 9)
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0
