"""Mix data sources by target weight into shuffled shards of fixed-length token blocks.

Each source's documents are concatenated and packed into blocks. The number of blocks that each source
contributes to each output shard is drawn from a multinomial distribution. A source's slots are numbered
consecutively across shards, and a pseudorandom permutation per source and epoch maps slots to blocks,
so no block is repeated before all have been used. All steps are Spark expressions, and texts are read
only to count tokens and, at the very end, to materialize the output.

A token is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.frames import (
    checkpoint_and_cleanup,
    checkpoint_with_metric,
    repartition_for_compute,
    unique_column_name,
)
from tillworks.operators.joins import lookup
from tillworks.operators.running import with_preceding
from tillworks.operators.tables import COPIES_PER_BATCH, repeat_rows

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 1 << 14

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


class MixPlan(NamedTuple):
    """Sampling plan for a data mix.

    `documents` has one row per input row, with a unique id `row`, the key `document`, `doc_id`,
    `source`, and the token counts `size`, `source_size` and `target`. `blocks` has one row per `shard`
    and `slot`, with the `source`, `epoch`, `block`, `n_tokens` and `spans` of the assigned block. A span
    maps `length` tokens at offset `start` in document `row` to offset `position` in the block.
    """

    documents: DataFrame
    blocks: DataFrame


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources, including null, get `default`."""
    cases = [
        when(col("source") == name, float(weight)) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_preceding(
            sources, [], [asc_nulls_last("source")], sums={"rank": lit(1)}
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("rank") % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    token_ratio: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with `token_ratio` times the total token count of `documents` (`doc_id`, `source`, `text`).

    The token budget is split across sources by weight. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed by weight. Each source contributes its target, rounded
    to a whole token. Only a source's last block and the block that reaches its target may be partial. Shards
    average `shard_blocks` blocks. The mix is deterministic for a given input and seed, regardless of partitioning.

    Null sources and ids are treated as ordinary values. Null or empty texts have no tokens and are never
    sampled. Duplicate rows count as separate documents, and empty input produces no blocks.
    """
    size = coalesce(regexp_count("text", lit(TOKEN_PATTERN)), lit(0)).cast("long")
    doc_sizes = documents.select(
        _document_key().alias("document"), "doc_id", "source", size.alias("size")
    )
    doc_sizes = checkpoint_and_cleanup(
        doc_sizes.withColumn("row", monotonically_increasing_id())
    )

    sources = checkpoint_and_cleanup(
        weighting(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    sources = sources.withColumn(
        "target", _solve_token_targets(sources, token_ratio, max_epochs)
    )
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources, total_draws = checkpoint_with_metric(
        sources, F.sum(_draw_count(block_tokens))
    )

    allocations = _allocate_blocks_to_shards(
        sources, block_tokens, max(math.ceil(total_draws / shard_blocks), 1), seed
    )
    slots = _assign_slots(
        lookup(allocations, sources, "source", nulls_match=True), block_tokens, seed
    )
    blocks = lookup(
        slots,
        _pack_blocks(doc_sizes, block_tokens, seed),
        ["source", "block"],
        nulls_match=True,
    )

    token_limit = col("n_tokens")
    spans = transform(
        F.filter("spans", lambda span: span["position"] < token_limit),
        lambda span: span.withField(
            "length", least(span["length"], token_limit - span["position"])
        ),
    )
    targets = sources.select("source", "source_size", "target")
    return MixPlan(
        lookup(doc_sizes, targets, "source", nulls_match=True),
        checkpoint_and_cleanup(blocks.withColumn("spans", spans)),
    )


def count_sampled_tokens(mix: MixPlan) -> DataFrame:
    """Return the mix's documents with `taken`, the number of tokens sampled from each, including repeats."""
    token_counts = (
        mix.blocks.select(inline("spans"))
        .groupBy("row")
        .agg(F.sum("length").alias("taken"))
    )
    return mix.documents.join(token_counts, "row", "left").fillna(0, ["taken"])


def materialize_blocks(mix: MixPlan, documents: DataFrame) -> DataFrame:
    """Build the training data: one row per block with `shard`, `slot`, `source` and `tokens`."""
    doc_keys = mix.documents.select("row", "document")
    spans = lookup(mix.blocks.select("shard", "slot", inline("spans")), doc_keys, "row")
    # Group by row to bound the array size: spans per row scale with document length, but duplicate rows are unbounded.
    spans_by_row = spans.groupBy("row", "document").agg(
        collect_list(struct("shard", "slot", "position", "start", "length")).alias(
            "uses"
        )
    )
    texts = documents.select(
        _document_key().alias("document"), "source", "text"
    ).dropDuplicates(["document"])

    def slice_tokens(tokens: Column) -> Column:
        return transform(
            "uses",
            lambda span: span.withField(
                "tokens", F.slice(tokens, span["start"] + 1, span["length"])
            ),
        )

    # Bind the tokens to a lambda argument so each text is tokenized once rather than once per span.
    token_slices = transform(
        array(regexp_extract_all("text", lit(TOKEN_PATTERN), 0)), slice_tokens
    )[0]
    span_tokens = lookup(spans_by_row, texts, "document").select(
        "source", inline(token_slices)
    )
    sorted_slices = sort_array(collect_list(struct("position", "tokens")))["tokens"]
    return span_tokens.groupBy("shard", "slot", "source").agg(
        flatten(sorted_slices).alias("tokens")
    )


def materialize_documents(mix: MixPlan, documents: DataFrame) -> DataFrame:
    """Return the mix as whole documents with all their columns, repeated once per time they are sampled.

    Partially sampled documents are included in descending order of sampled fraction until they cover
    their source's partially sampled tokens. Each source thus misses its target by at most half a document.
    """
    sampled_docs = checkpoint_and_cleanup(
        count_sampled_tokens(mix)
        .filter("taken > 0")
        .withColumn("part", col("taken") % col("size"))
    )
    partial_docs = sampled_docs.filter("part > 0")
    sort_keys = [-col("part") / col("size"), "document", "row"]
    ranked = with_preceding(
        partial_docs, ["source"], sort_keys, sums={"before": col("size")}
    )
    partial_totals = partial_docs.groupBy("source").agg(F.sum("part").alias("owed"))
    rounded_up_docs = lookup(ranked, partial_totals, "source", nulls_match=True).filter(
        "2 * before + size <= 2 * owed"
    )
    copies = sampled_docs.selectExpr("document", "taken DIV size AS copies").union(
        rounded_up_docs.selectExpr("document", "1")
    )

    key_col = unique_column_name(documents, "document")
    repeats_col = unique_column_name(documents, "repeats")
    repeat_counts = (
        copies.filter("copies > 0")
        .groupBy(col("document").alias(key_col))
        .agg(F.sum("copies").alias(repeats_col))
    )
    repeat_counts, max_repeats = checkpoint_with_metric(
        repeat_counts, F.max(repeats_col)
    )
    docs_with_counts = (
        documents.withColumn(key_col, _document_key())
        .dropDuplicates([key_col])
        .join(repeat_counts, key_col)
        .drop(key_col)
    )
    # A second shuffle of the texts is only worthwhile when an input row is heavily duplicated.
    if max_repeats > COPIES_PER_BATCH:
        return repeat_rows(docs_with_counts, repeats_col)
    return docs_with_counts.withColumn(
        repeats_col, explode(sequence(lit(1), repeats_col))
    ).drop(repeats_col)


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of 0 .. count - 1 determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table or
    retries: each round pairs up all indices, and a pseudorandom bit decides whether to swap each pair.
    """

    def swap_or_not(current: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), count) - current, count)
        return when(
            xxhash64(key, round_index, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(lit(list(range(_SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not)


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _block_count(token_count: Column, block_tokens: int) -> Column:
    return _int_div(token_count + block_tokens - 1, block_tokens)


def _draw_count(block_tokens: int) -> Column:
    """Return the number of blocks needed to fill a source's quota. Each epoch starts a new block."""
    quota = col("quota")
    size = greatest("source_size", lit(1))
    return _int_div(quota, size) * _block_count(size, block_tokens) + _block_count(
        quota % size, block_tokens
    )


def _solve_token_targets(
    sources: DataFrame, token_ratio: float, max_epochs: int
) -> Column:
    """Allocate the token budget to capped per-source targets by water-filling. Each pass collects three sums."""
    weight = col("weight")
    cap = (col("source_size") * max_epochs).cast("double")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (total_tokens * token_ratio - capped_tokens)
                / uncapped_weight
            )
            <= tokens_per_weight
        ):
            return least(cap, weight * tokens_per_weight)
        tokens_per_weight = next_estimate


def _pack_blocks(doc_sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Pack each source's documents in pseudorandom order and return the `spans` per `source` and `block`."""
    shuffled = doc_sizes.filter(col("size") > 0).select(
        "source", "row", "size", xxhash64(lit(seed), "document").alias("lot")
    )
    doc_offsets = with_preceding(
        shuffled, ["source"], ["lot", "row"], sums={"first": col("size")}
    )
    doc_start = col("first")
    doc_end = col("first") + col("size")
    block_ids = sequence(
        _int_div(doc_start, block_tokens), _int_div(doc_end - 1, block_tokens)
    )
    block_start = col("block") * block_tokens
    span_start = greatest(doc_start, block_start)
    span = struct(
        (span_start - block_start).cast("int").alias("position"),
        "row",
        (span_start - doc_start).cast("int").alias("start"),
        (least(doc_end, block_start + block_tokens) - span_start)
        .cast("int")
        .alias("length"),
    )
    by_block = doc_offsets.withColumn("block", explode(block_ids)).groupBy(
        "source", "block"
    )
    return by_block.agg(sort_array(collect_list(span)).alias("spans"))


def _allocate_blocks_to_shards(
    sources: DataFrame, block_tokens: int, num_shards: int, seed: int
) -> DataFrame:
    """Return the block `count` per `source` and `shard`, and the running total over preceding shards (`earlier`).

    Each of a source's draws is assigned to a random shard. The counts are thus multinomial with fixed
    totals per source; unconstrained sampling would miss the targets and exceed the caps.
    """
    last_draw = _draw_count(block_tokens) - 1
    range_starts = explode(sequence(lit(0), last_draw, lit(_DRAWS_PER_ROW)))
    draw_ranges = sources.filter(col("quota") > 0).select(
        "source", last_draw.alias("last"), range_starts.alias("first")
    )
    draws = repartition_for_compute(draw_ranges, "source", "first").select(
        "source",
        explode(
            sequence("first", least("last", col("first") + _DRAWS_PER_ROW - 1))
        ).alias("draw"),
    )
    shard = pmod(xxhash64(lit(seed), "source", "draw"), lit(num_shards))
    counts = draws.groupBy("source", shard.alias("shard")).count()
    return with_preceding(counts, ["source"], ["shard"], sums={"earlier": col("count")})


def _assign_slots(allocations: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Return one row per shard and slot, with the assigned block and the number of tokens to take from it."""
    draws = allocations.withColumn(
        "index", explode(sequence("earlier", col("earlier") + col("count") - 1))
    )
    size = col("source_size")
    blocks_per_epoch = _block_count(size, block_tokens)
    full_blocks = _int_div(size, block_tokens)
    epoch = _int_div(col("index"), blocks_per_epoch)
    index_in_epoch = col("index") % blocks_per_epoch
    # Keep a source's trailing partial block last, so each slot's token offset is known without a running sum.
    shuffled_block = permute_index(
        index_in_epoch, full_blocks, xxhash64(lit(seed), "source", epoch)
    )
    remaining_tokens = (
        least(size, col("quota") - epoch * size) - index_in_epoch * block_tokens
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("index", "source", lit(seed)), "source", "index"
    )
    return repartition_for_compute(draws, "shard").select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "source",
        epoch.alias("epoch"),
        when(index_in_epoch < full_blocks, shuffled_block)
        .otherwise(index_in_epoch)
        .alias("block"),
        least(remaining_tokens, lit(block_tokens)).cast("int").alias("n_tokens"),
    )
