"""Test source mixing against manually computed targets and verify block contents at the token level."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpus import sorted_tuples, has_python_operator, table
from tillworks.llm.mixing import (
    cyclic_weights,
    materialize_blocks,
    mix_sources,
    materialize_documents,
    named_weights,
    permute_index,
    count_sampled_tokens,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
SOURCE_TOKEN_COUNTS = {"B": 100, "a": 1000, "b": 5000, "é": 2900, None: 1000}
# The weights are 5, 2, 1, 5, 2. B is capped at 300 tokens; the others (total weight 10) split the remaining 9,700.
TARGET_TOKEN_COUNTS = {"B": 300, "a": 1940, "b": 970, "é": 4850, None: 1940}


def make_corpus():
    """Generate documents in which each token encodes its document ID and position."""
    rng, rows = random.Random(10), []
    for source, remaining in SOURCE_TOKEN_COUNTS.items():
        while remaining:
            size = min(remaining, rng.choice([1, 5, 20, 20, 70]))
            rows.append(
                (
                    len(rows),
                    source,
                    "".join(
                        f"{len(rows)}:{n}" + rng.choice(" \n\t") for n in range(size)
                    ),
                )
            )
            remaining -= size
    return rows


def plan_mix(documents, **options):
    return mix_sources(
        documents,
        cyclic_weights([5, 2, 1]),
        block_tokens=16,
        shard_blocks=100,
        **options,
    )


@pytest.fixture(scope="module")
def documents(spark):
    return table(spark, make_corpus(), SOURCE_DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def mix(documents):
    return plan_mix(documents)


def test_sources_meet_token_targets_within_epoch_limits(mix):
    result_df = count_sampled_tokens(mix)
    sampled_tokens = Counter()
    for row in result_df.collect():
        assert row.source_size == SOURCE_TOKEN_COUNTS[
            row.source
        ] and row.target == pytest.approx(TARGET_TOKEN_COUNTS[row.source])
        epochs = TARGET_TOKEN_COUNTS[row.source] // SOURCE_TOKEN_COUNTS[row.source]
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == TARGET_TOKEN_COUNTS and not has_python_operator(result_df)


def test_blocks_contain_planned_tokens_and_shards_mix_sources(mix, documents):
    blocks = materialize_blocks(mix, documents).collect()
    tokens = [
        [tuple(map(int, token.split(":"))) for token in block.tokens]
        for block in blocks
    ]
    planned_tokens = {
        row.doc_id: row.taken
        for row in count_sampled_tokens(mix).collect()
        if row.taken
    }
    assert Counter(doc_id for block in tokens for doc_id, _ in block) == planned_tokens
    assert all(
        b == (a[0], a[1] + 1) or b[1] == 0
        for block in tokens
        for a, b in zip(block, block[1:])
    )
    assert max(map(len, tokens)) == 16 and sum(
        len(block) < 16 for block in tokens
    ) <= 3 * len(SOURCE_TOKEN_COUNTS)
    for shard in range(7):
        shard_blocks = [block for block in blocks if block.shard == shard]
        assert sorted(block.slot for block in shard_blocks) == list(
            range(len(shard_blocks))
        )
        assert sum(block.source == "é" for block in shard_blocks) / len(
            shard_blocks
        ) == pytest.approx(0.485, abs=0.2)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    def collect_counts(plan):
        return sorted_tuples(
            count_sampled_tokens(plan).select("doc_id", "taken").collect()
        )

    reordered_df = table(
        spark, make_corpus()[::-1], SOURCE_DOCUMENTS_SCHEMA, partitions=5
    )
    assert (
        collect_counts(plan_mix(reordered_df))
        == collect_counts(mix)
        != collect_counts(plan_mix(reordered_df, seed=1))
    )


def test_whole_document_sampling_approximates_token_targets(mix, documents):
    sampled_tokens = Counter()
    for row in materialize_documents(mix, documents).collect():
        sampled_tokens[row.source] += len(row.text.split())
    assert sampled_tokens == pytest.approx(TARGET_TOKEN_COUNTS, abs=70)


def test_permute_index_is_bijective_and_randomizes_order(spark):
    df = table(
        spark,
        [(index, count) for count in (1, 2, 7, 500) for index in range(count)],
        "index long, n long",
    )
    permuted_df = df.withColumn("to", permute_index(col("index"), col("n"), lit(3)))
    assert sorted_tuples(permuted_df.select("to", "n").collect()) == sorted_tuples(
        df.collect()
    )
    assert abs(permuted_df.filter("n = 500").corr("index", "to")) < 0.15


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (1, "a", None),
        (2, "a", " "),
        (None, "a", "x y"),
        (4, "a", "x"),
        (4, "a", "x"),
        (5, None, "z " * 100_000),
    ]
    df = table(
        spark,
        [(*row, 7, 8, 9) for row in rows],
        f"{SOURCE_DOCUMENTS_SCHEMA}, size int, document int, repeats int",
    )
    mix = mix_sources(df, named_weights({"a": 1}))
    expected_counts = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 6),
        (4, 1, 3),
        (4, 1, 3),
        (5, 100_000, 0),
    ]
    assert sorted_tuples(
        count_sampled_tokens(mix).select("doc_id", "size", "taken").collect()
    ) == sorted_tuples(expected_counts)
    expected_rows = [(*row, 7, 8, 9) for row in rows[2:5]] * 3
    assert sorted_tuples(materialize_documents(mix, df).collect()) == sorted_tuples(
        expected_rows
    )


def test_heavily_duplicated_row_does_not_skew_partitions(cluster):
    df = table(
        cluster,
        [(1, "a", "x y")] * 12_000 + [(2, "b", "z " * 24_000)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    mix = mix_sources(df, named_weights({"a": 1}))
    partition_sizes = dict(
        materialize_documents(mix, df).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(partition_sizes.values()) == 24_000
        and max(partition_sizes.values()) < 16_000
    )
    token_counts = Counter(
        token
        for block in materialize_blocks(mix, df).collect()
        for token in block.tokens
    )
    assert token_counts == {"x": 24_000, "y": 24_000}


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_input_without_tokens_produces_no_blocks(spark, rows):
    mix = plan_mix(table(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
    assert mix.blocks.count() == 0
    assert [(row.target, row.taken) for row in count_sampled_tokens(mix).collect()] == [
        (0, 0)
    ] * len(rows)
