"""Exact item co-occurrence statistics. The input must contain distinct (`basket`, `item`) rows.

A basket of n items produces O(n^2) pairs, so a few very large baskets would dominate the cost.
Each statistic therefore avoids enumerating all pairs in large baskets, however many such baskets exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.operators.combinations import combinations
from tillworks.operators.dedupe import top_n_per_key
from tillworks.operators.joins import lookup
from tillworks.operators.sieve import split_join_candidates
from tillworks.operators.tables import union_all
from tillworks.sources.scratch import (
    frees_its_passes,
    materialize,
    materialize_with_count,
)

# These five tuning constants affect only the query plans, never the results.
LARGE_BASKET_SIZE = 64
_MAX_SKIPPED_BASKETS = 256
_ITERATIONS_PER_PLAN = 5
_MAX_DIRECT_LINKS = 8
_ROUTES_PER_ROW = 4096


@frees_its_passes
def frequent_sets(
    members: DataFrame,
    min_baskets: int,
    max_size: int | None = None,
    large_basket: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return itemsets of two or more items with support of at least `min_baskets`, as sorted `items` and `baskets`.

    As in Apriori, itemsets grow by one item per iteration, by combining two frequent itemsets that differ
    only in their last item. Each item skips up to `min_baskets` - 1 of its largest baskets. A frequent
    itemset occurs in more baskets than that, so its items still co-occur in the smallest one. Skipped
    baskets are then checked only for candidates that co-occurred and could still reach minimum support.
    Until then, an itemset's rows store only the number of skipped baskets, which keeps their width fixed.
    """
    large_members = _get_basket_members(
        members, _find_large_baskets(members, large_basket)
    )
    largest_first = [desc("size"), col("basket")]
    skipped_members = top_n_per_key(
        large_members,
        ["item"],
        largest_first,
        min(min_baskets - 1, _MAX_SKIPPED_BASKETS),
        "rank",
    )
    skipped = skipped_members.groupBy("item").agg(
        sort_array(collect_list("basket")).alias("skipped")
    )
    frequent_items = (
        members.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .join(skipped, "item", "left")
    )
    level = materialize(
        frequent_items.select(
            F.slice(array("item"), 1, 0).alias("prefix"),
            "item",
            _coalesce_to_empty_array("skipped"),
        )
    )
    skipped_count = size("skipped").alias("absences")
    occurrences = (
        lookup(members, level, "item")
        .filter(~array_contains("skipped", col("basket")))
        .select("basket", "prefix", "item", skipped_count)
    )
    levels = []
    while True:
        itemset_size = len(levels) + 2
        candidates = combinations(
            materialize(occurrences), ["basket", "prefix"], struct("item", "absences")
        )
        candidates = candidates if itemset_size == max_size else materialize(candidates)
        level, itemset_count = materialize_with_count(
            _filter_frequent_itemsets(candidates, level, large_members, min_baskets)
        )
        levels.append(level)
        # A larger frequent itemset would require itemset_size + 1 frequent subsets at this level.
        if itemset_count <= itemset_size or itemset_size == max_size:
            return union_all(levels).select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        extended = candidates.select(
            "basket",
            array_append("prefix", col("low.item")).alias("prefix"),
            "high.item",
        )
        occurrences = lookup(
            extended, level.select("prefix", "item", skipped_count), ["prefix", "item"]
        )


def count_neighbours(
    members: DataFrame, large_basket: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Count the other items that share a basket with each `item`, as `neighbours`.

    Items that occur in exactly the same large baskets form an equivalence class. In those baskets, only
    one representative (`leader`) per class is paired, weighted by the class size.
    """
    large_baskets = _find_large_baskets(members, large_basket)
    large_members = _get_basket_members(members, large_baskets)
    signature = struct(
        *[bit_xor(xxhash64(lit(seed), "basket")) for seed in (0, 1)]
    ).alias("signature")
    item_signatures = large_members.groupBy("item").agg(signature)
    classes = item_signatures.groupBy("signature").agg(
        F.min("item").alias("leader"), count("*").alias("class_size")
    )
    item_classes = materialize(
        lookup(item_signatures, classes, "signature").drop("signature")
    )

    leaders = lookup(large_members, item_classes.filter("item = leader"), "item")
    class_pairs = combinations(
        leaders, ["basket"], struct("leader", "class_size")
    ).select("low", "high")
    class_pairs = materialize(class_pairs.distinct())
    adjacent_sizes = class_pairs.selectExpr(
        "stack(2, low.leader, high.class_size, high.leader, low.class_size) AS (leader, items)"
    )
    class_totals = lookup(
        item_classes,
        adjacent_sizes.groupBy("leader").agg(F.sum("items").alias("items")),
        "leader",
        "left",
    )
    counts_from_large = class_totals.selectExpr(
        "item", "class_size - 1 + zeroifnull(items) AS found"
    )

    small_members = lookup(
        members, large_baskets.select("basket"), "basket", "left_anti"
    )
    pairs = (
        combinations(
            materialize(lookup(small_members, item_classes, "item", "left")),
            ["basket"],
            struct("item", "leader"),
        )
        .filter("(low.leader = high.leader) IS NOT TRUE")
        .selectExpr(
            "low.item AS a",
            "high.item AS b",
            "least(low.leader, high.leader) AS low",
            "greatest(low.leader, high.leader) AS high",
        )
        .distinct()
    )
    # A pair can only have been counted in a large basket if both items have a class representative.
    counted_pairs = class_pairs.selectExpr("low.leader AS low", "high.leader AS high")
    unmatched_pairs = lookup(
        pairs.filter("low < high"), counted_pairs, ["low", "high"], "left_anti"
    )
    uncounted_pairs = unmatched_pairs.union(pairs.filter("low <=> high"))
    counts_from_small = uncounted_pairs.selectExpr(
        "explode(array(a, b)) AS item", "1 AS found"
    )
    counts = union_all(
        [counts_from_large, counts_from_small, members.selectExpr("item", "0 AS found")]
    )
    return counts.groupBy("item").agg(F.sum("found").alias("neighbours"))


@frees_its_passes
def page_rank(members: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of each `item` that shares a basket, weighting edges by shared basket count."""
    sizes = (
        members.groupBy("basket")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    baskets = materialize(sizes.withColumn("hub", -1 - monotonically_increasing_id()))
    hub_members = materialize(lookup(members, baskets, "basket").drop("basket"))
    weights = hub_members.groupBy("item").agg(
        F.sum("others").alias("weight"), count("*").alias("baskets")
    )
    node_columns = {
        "node": monotonically_increasing_id(),
        "lists": ceil(col("weight") / _ROUTES_PER_ROW),
    }
    nodes, node_count = materialize_with_count(weights.withColumns(node_columns))
    indexed_members = materialize(
        lookup(hub_members, nodes, "item").select("node", "lists", "hub", "others")
    )
    node_to_hub, hub_to_node = _build_hub_routes(indexed_members, nodes)

    uniform_score = 1 / max(node_count, 1)
    flow = expr("sum(links * share) AS flow")
    new_score = ((1 - damping) * uniform_score + damping * F.sum("flow")).alias("score")
    scores = nodes.select("node", "weight", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = lookup(
            node_to_hub, scores.selectExpr("node", "score / weight AS share"), "node"
        )
        flows = (
            contributions.selectExpr("share", "inline(arrays_zip(hub, links))")
            .groupBy("hub")
            .agg(flow)
        )
        scores = (
            lookup(hub_to_node, flows, "hub").groupBy("node", "weight").agg(new_score)
        )
        # Iterations within one query plan reuse the shuffle output of the edge tables.
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node").select("item", "score")


def _build_hub_routes(
    members: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the node-to-hub and hub-to-node edges that propagate scores. Their size is linear in the input.

    Every node has its own hub, and the other members of a small basket link to it directly. A larger
    basket acts as a single hub for all its members, so it generates no pairs. In both cases, a node's
    contribution to itself is cancelled by a negative-weight edge to its own hub.

    Node-to-hub edges are stored as adjacency arrays `hub` and `links`, split across `lists` rows per node
    to bound their length. Each iteration then sorts and joins about one row per node instead of one per edge.
    """
    is_small = col("others") <= _MAX_DIRECT_LINKS
    direct_edges = (
        members.filter(is_small)
        .groupBy("hub")
        .agg(collect_list(struct("node", "lists")).alias("nodes"))
        .selectExpr("nodes.node AS hubs", "inline(nodes)")
        .selectExpr("node", "lists", "explode(hubs) AS hub")
    )
    basket_edges = members.filter(~is_small).select("node", "lists", "hub")
    self_edges = nodes.selectExpr(
        "node", "lists", "node AS hub", "weight", "-baskets AS links"
    )
    node_to_hub = union_all(
        [direct_edges.union(basket_edges).withColumn("links", lit(1)), self_edges]
    )
    hub_to_node = union_all(
        [lookup(basket_edges, nodes.select("node", "weight"), "node"), self_edges]
    )
    adjacency_lists = (
        node_to_hub.groupBy(
            "node", "hub", pmod(xxhash64("hub"), col("lists")).alias("list")
        )
        .agg(F.sum("links").alias("links"))
        .groupBy("node", "list")
        .agg(collect_list(struct("hub", "links")).alias("ways"))
        .select("node", "ways.hub", "ways.links")
    )
    return materialize(adjacency_lists), materialize(
        hub_to_node.select("hub", "node", "weight")
    )


def _find_large_baskets(members: DataFrame, large_basket: int) -> DataFrame:
    """Return baskets whose `size` exceeds `large_basket`, materialized so Spark knows how small the result is."""
    return materialize(
        members.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > large_basket)
    )


def _get_basket_members(members: DataFrame, baskets: DataFrame) -> DataFrame:
    return materialize(
        lookup(
            split_join_candidates(members, baskets, ["basket"]).suspects,
            baskets,
            "basket",
        )
    )


def _filter_frequent_itemsets(
    candidates: DataFrame,
    smaller: DataFrame,
    large_members: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return the frequent unions of `low` and `high` itemsets, with their support (`baskets`) and `skipped` baskets.

    A basket skipped by one of the two `smaller` itemsets contains the union if it contains the other's last item.
    """
    pairs = candidates.selectExpr(
        "prefix",
        "low.item AS low",
        "high.item AS high",
        "low.absences + high.absences AS unseen",
    )
    pair_counts = pairs.groupBy(*pairs.columns).agg(count("*").alias("met"))
    viable_pairs = materialize(pair_counts.filter(f"met + unseen >= {min_baskets}"))
    directed_pairs = viable_pairs.filter("unseen > 0").selectExpr(
        "prefix", "met", "stack(2, low, high, high, low) AS (item, other)"
    )
    skipped_baskets = smaller.filter("size(skipped) > 0").select(
        "prefix", "item", "skipped"
    )
    probes = lookup(directed_pairs, skipped_baskets, ["prefix", "item"]).selectExpr(
        "prefix",
        "least(item, other) AS low",
        "greatest(item, other) AS high",
        "met",
        "other AS item",
        "explode(skipped) AS basket",
    )
    join_keys = ["basket", "item"]
    confirmed = lookup(
        split_join_candidates(probes, large_members, join_keys).suspects,
        large_members,
        join_keys,
        "left_semi",
    )
    return (
        union_all([viable_pairs.filter(col("met") >= min_baskets), confirmed])
        .groupBy(
            array_append("prefix", col("low")).alias("prefix"),
            col("high").alias("item"),
            "met",
        )
        .agg(sort_array(collect_set("basket")).alias("skipped"))
        .select(
            "prefix", "item", "skipped", (col("met") + size("skipped")).alias("baskets")
        )
        .filter(col("baskets") >= min_baskets)
    )


def _coalesce_to_empty_array(column: str) -> Column:
    return coalesce(column, array()).alias(column)
