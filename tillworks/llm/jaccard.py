"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Prefilter sets that have too many unique shingles to match any other text. One pass over part of
   the hash space prunes most texts.
2. Partition the remaining sets into small groups of similar sets, and build a matrix that records
   which shingles are in each group's union.
3. Probe the matrix with each set's rarest shingles. The hits in a group, plus the unprobed shingles,
   give an upper bound on the set's overlap with any member of that group.
4. Compute exact overlaps only for candidate groups whose upper bound reaches the threshold.

No step introduces false negatives. Exact duplicates share one set throughout, and shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.arrays import (
    run_start_mask,
    to_list_array,
    flatten_lists,
    counts_to_offsets,
    segment_ids,
    expand_ranges,
    splitmix64,
    split_words,
)
from tillworks.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    slice_batches,
)
from tillworks.llm.components import (
    TILE_LINKS_SCHEMA,
    assign_connected_components,
    compute_tile_links,
)
from tillworks.llm.frames import checkpoint_and_cleanup, unique_column_name
from tillworks.operators.joins import lookup

_TEXT_KEY = ["text_hash", "text_bytes"]
_GROUP_TOKENS = 200_000
_COLUMN_BATCH_SIZE = 4096


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 256,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words`
    words forms a single shingle. A null text or one without words has no shingles and is never linked.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the minimum id in the
    connected component), `n_links` (the number of other rows linked directly), `text_hash` (`xxhash64`
    of the text, which distinguishes rows sharing an id) and `leads` (whether the row has its component's
    minimum id, with ties broken by minimum hash). Each row is compared by its own text, so duplicate rows
    link to each other. Null ids are included, but become the `component_id` only if there is no other id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    text = col("text")
    text_bytes = coalesce(octet_length(text), lit(0))
    keyed_docs = documents.select(
        "doc_id",
        text,
        xxhash64(text).alias("text_hash"),
        text_bytes.alias("text_bytes"),
    )

    doc_keys = checkpoint_and_cleanup(keyed_docs.drop("text"))
    text_counts = doc_keys.groupBy(*_TEXT_KEY).agg(
        F.min("doc_id").alias("least_id"), count("*").alias("copies")
    )
    sets = text_counts.join(
        _prefilter_texts(keyed_docs, shingle_words, min_similarity), _TEXT_KEY
    )
    sets = checkpoint_and_cleanup(
        sets.withColumn("node", monotonically_increasing_id())
    )

    members = _assign_groups(
        _collect_shared_tokens(
            keyed_docs, sets.filter("may_match"), shingle_words, min_similarity
        ),
        group_size,
    )
    tile_links = _verify_candidate_groups(
        members, _find_candidate_groups(members, min_similarity), min_similarity
    )

    has_words = col("size") > 0
    sort_key = struct(
        isnull("least_id").alias("nameless"),
        col("least_id").alias("doc_id"),
        "text_hash",
    )
    canonical = col("component_id")
    is_canonical = canonical["doc_id"].eqNullSafe(col("doc_id")) & (
        canonical["text_hash"] == col("text_hash")
    )
    return lookup(
        doc_keys,
        assign_connected_components(sets.withColumn("least_id", sort_key), tile_links),
        _TEXT_KEY,
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_words, canonical["doc_id"])
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, col("n_links")).otherwise(0).alias("n_links"),
        "text_hash",
        (is_canonical | ~has_words).alias("leads"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the canonical row of each `cluster_by_jaccard` component, preserving all columns.

    Rows with the same id and text are deduplicated. Otherwise, texts without words are always kept.
    """
    clusters = cluster_by_jaccard(documents, shingle_words, threshold)
    key_col = unique_column_name(documents, "document")
    canonical_keys = clusters.filter("leads").select(
        struct("doc_id", "text_hash").alias(key_col)
    )
    keyed_docs = documents.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, flattened in input order, and the count per text."""
    words = split_words(texts)
    hashes, rows = words.grams(range(shingle_words))

    word_counts = np.bincount(words.rows, minlength=len(texts))
    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    if len(short_rows):
        starts = counts_to_offsets(word_counts)[short_rows]
        lengths = word_counts[short_rows]
        positional_hashes = words.hashes[
            expand_ranges(starts, lengths)
        ] + expand_ranges(0, lengths).view(np.uint64)
        short_hashes = np.add.reduceat(
            splitmix64(positional_hashes), counts_to_offsets(lengths)[:-1]
        )
        insert_indices = np.searchsorted(rows, short_rows)
        hashes = np.insert(hashes, insert_indices, short_hashes)
        rows = np.insert(rows, insert_indices, short_rows)

    for row_hashes in np.split(hashes, np.flatnonzero(run_start_mask(rows))):
        row_hashes.sort()
    is_distinct = run_start_mask(rows, hashes)
    return hashes[is_distinct].view(np.int64), np.bincount(
        rows[is_distinct], minlength=len(texts)
    )


def _min_overlap(size: Column, min_similarity: Fraction) -> Column:
    """Return the minimum overlap a set of this size needs to match another: ceil(size * min_similarity)."""
    return call_function(
        "div",
        size * min_similarity.numerator + min_similarity.denominator - 1,
        lit(min_similarity.denominator),
    )


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, min_similarity: Fraction
) -> np.ndarray:
    return (
        numerator * min_similarity.denominator >= denominator * min_similarity.numerator
    )


def _prefilter_texts(
    keyed_docs: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return each distinct text's `size` and a `may_match` flag based on the shingles unique to it.

    Only shingles in a fixed fraction of the hash space are counted, slightly more than the fraction a
    matching set can leave unmatched. This undercounts unique shingles, so it can only cause false positives.
    """
    hash_cutoff = int(min((1 - min_similarity) * Fraction(8, 5), 1) * 0x10000)

    def emit_postings(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            tokens, sizes = build_shingle_sets(batch["text"], shingle_words)
            sampled = np.flatnonzero(tokens & 0xFFFF < hash_cutoff)
            # Also emit each text's own hash as a sentinel, so its size is retained even without unique shingles.
            rows = np.concatenate([segment_ids(sizes)[sampled], np.arange(len(batch))])
            hashes, lengths = (batch[key].to_numpy() for key in _TEXT_KEY)
            yield np.concatenate([tokens[sampled], hashes + lengths]), hashes[
                rows
            ], lengths[rows], sizes[rows]

    postings = map_batches(
        keyed_docs.drop("doc_id"),
        emit_postings,
        "token long, text_hash long, text_bytes int, size long",
    )
    token_stats = postings.groupBy("token").agg(
        *[F.min(name).alias(name) for name in [*_TEXT_KEY, "size"]],
        F.max("text_hash").alias("last_hash"),
    )
    unique_by_text = token_stats.filter(col("text_hash") == col("last_hash")).groupBy(
        *_TEXT_KEY, "size"
    )
    return unique_by_text.agg(
        (
            col("size") - (count("*") - 1) >= _min_overlap(col("size"), min_similarity)
        ).alias("may_match")
    )


def _collect_shared_tokens(
    keyed_docs: DataFrame, sets: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return the sets that share enough `tokens` to match, with those tokens sorted by ascending frequency."""

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield batch["node"], to_list_array(
                *build_shingle_sets(batch["text"], shingle_words)
            )

    # Including the id in the join key selects one copy of each text and spreads duplicates across tasks to avoid skew.
    canonical_keys = sets.select(col("least_id").alias("doc_id"), *_TEXT_KEY, "node")
    texts = lookup(
        keyed_docs, canonical_keys, ["doc_id", *_TEXT_KEY], nulls_match=True
    ).select("node", "text")
    shingles = checkpoint_and_cleanup(
        map_batches(
            texts.dropDuplicates(["node"]),
            shingle_batches,
            "node long, tokens array<long>",
        )
    )

    postings = shingles.select("node", explode("tokens").alias("token"))
    frequencies = (
        postings.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    tokens_by_frequency = sort_array(collect_list(struct("holders", "token")))["token"]
    shared_tokens = (
        lookup(postings, frequencies, "token")
        .groupBy("node")
        .agg(tokens_by_frequency.alias("tokens"))
    )
    token_sets = shared_tokens.join(sets.select("node", "size", "copies"), "node")
    return checkpoint_and_cleanup(
        token_sets.filter(F.size("tokens") >= _min_overlap(col("size"), min_similarity))
    )


def _assign_groups(sets: DataFrame, group_size: int) -> DataFrame:
    """Add `group` by bucketing on the minimum token, as sets sharing it are likely similar. Split large buckets evenly."""
    sets = sets.withColumn("least_token", array_min("tokens"))
    load_factor = greatest(count("*") / group_size, F.sum("size") / _GROUP_TOKENS)
    bucket_splits = sets.groupBy("least_token").agg(ceil(load_factor).alias("parts"))
    group = xxhash64("least_token", pmod(xxhash64("node"), col("parts")))
    return checkpoint_and_cleanup(
        lookup(sets, bucket_splits, "least_token")
        .withColumn("group", group)
        .drop("least_token", "parts")
    )


def _find_candidate_groups(members: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Pair each `node` with the groups (`opened`), other than its own, that may contain a match.

    Probes are batched by group, so a token shared by many sets is looked up once per group rather than
    once per set. Each pair of groups is probed only from the group with the smaller id.
    """
    matrix = (
        members.select(
            explode("tokens").alias("token"), col("group").alias("opened"), "size"
        )
        .groupBy("token", "opened")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )
    size = col("size")
    shared_count = F.size("tokens")
    # Prefix filter: probing one token more than a set may miss finds every match. Extra probes tighten the bound.
    probe_count = least(
        shared_count,
        shared_count - _min_overlap(size, min_similarity) + 1 + floor(size / 32),
    ).cast("int")
    query = struct("node", size, (shared_count - probe_count).alias("unprobed")).alias(
        "asker"
    )
    probes = (
        members.select(
            "group", query, explode(F.slice("tokens", 1, probe_count)).alias("token")
        )
        .groupBy("token", "group")
        .agg(collect_list("asker").alias("askers"))
    )

    def filter_by_overlap_bound(hits: pa.RecordBatch) -> Columns:
        nodes, sizes, unprobed = (
            field.to_numpy() for field in hits["askers"].flatten().flatten()
        )
        rows = segment_ids(hits["askers"].value_lengths().to_numpy())
        min_sizes = hits["smallest"].to_numpy()[rows]
        max_sizes = hits["largest"].to_numpy()[rows]
        size_matches = np.flatnonzero(
            _meets_threshold(max_sizes, sizes, min_similarity)
            & _meets_threshold(sizes, min_sizes, min_similarity)
        )
        _, first_indices, hit_counts = np.unique(
            nodes[size_matches], return_index=True, return_counts=True
        )
        query_indices = size_matches[first_indices]
        max_overlaps = hit_counts + unprobed[query_indices]
        min_unions = (
            sizes[query_indices]
            + np.maximum(min_sizes.min(), max_overlaps)
            - max_overlaps
        )
        candidates = query_indices[
            _meets_threshold(max_overlaps, min_unions, min_similarity)
        ]
        return nodes[candidates], hits["opened"].take(rows[candidates])

    hits = (
        lookup(probes, matrix, "token")
        .filter(col("group") < col("opened"))
        .drop("token")
    )
    return map_groups(
        hits, ["opened", "group"], filter_by_overlap_bound, "node long, opened long"
    )


def _verify_candidate_groups(
    members: DataFrame, candidates: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return verified links as `TILE_LINKS_SCHEMA` rows. A tile is one candidate group plus one group's queries to it."""
    queries = checkpoint_and_cleanup(lookup(candidates, members, "node"))
    group_pairs = queries.select("group", "opened").distinct()
    candidate_members = lookup(
        group_pairs, members.withColumnRenamed("group", "opened"), "opened"
    )
    tiles = (
        members.withColumns(
            {"opened": col("group"), "asks": lit(True), "answers": lit(True)}
        )
        .unionByName(queries.withColumns({"asks": lit(True), "answers": lit(False)}))
        .unionByName(
            candidate_members.withColumns({"asks": lit(False), "answers": lit(True)})
        )
    )

    def verify_tile(tile: pa.RecordBatch) -> Columns | None:
        if len(tile) == 1:
            return None
        is_query, is_candidate = (
            tile[role].to_numpy(zero_copy_only=False) for role in ("asks", "answers")
        )
        left = np.flatnonzero(is_query)
        right = np.flatnonzero(is_candidate)
        sizes = tile["size"].to_numpy()
        overlaps = _intersection_sizes(tile["tokens"], left, right)
        is_similar = _meets_threshold(
            overlaps, sizes[left, None] + sizes[right] - overlaps, min_similarity
        )
        left_matches, right_matches = np.nonzero(
            is_similar & ((left[:, None] < right) | ~is_candidate[left, None])
        )
        return compute_tile_links(
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
            left[left_matches],
            right[right_matches],
        )

    return map_groups(tiles, ["opened", "group"], verify_tile, TILE_LINKS_SCHEMA)


def _intersection_sizes(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying membership matrices built in column batches."""
    tokens, counts = flatten_lists(sets)
    order = np.argsort(tokens)
    rows = segment_ids(counts)[order]
    columns = np.cumsum(run_start_mask(tokens[order])) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns[-1] + 1, _COLUMN_BATCH_SIZE):
        entries = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        membership = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, columns[-1] + 1 - start)), np.float32
        )
        membership[rows[entries], columns[entries] - start] = 1
        overlaps += (membership[left] @ membership[right].T).astype(np.int64)
    return overlaps
