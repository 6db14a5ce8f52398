"""Convert threads with quoted replies into chat transcripts with the quotes removed.

Each message is split into passages by quote depth (the number of `>` markers). Passages, lines and
sentences are normalized and hashed, and each quoted hash is joined to the earliest message that
contains it unquoted. The resulting reply links form threads, which determine the message order. Only
Spark expressions are used, and no step collects a whole conversation into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from tillworks.llm.frames import checkpoint_and_cleanup, checkpoint_with_metric
from tillworks.operators.joins import lookup
from tillworks.operators.running import with_preceding

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
_QUOTE_PREFIX = r"^[ \t]*>[> \t]*"
# Matches the end of an email attribution line ("... wrote:") in English, French, Spanish and German.
_ATTRIBUTION = r"(wrote|writes|a écrit|escribió|schrieb[^:]{0,100}) ?:\s*$"
# Shorter lines and sentences, such as "Thanks.", are too generic to match on unless they are a whole passage.
_MIN_FRAGMENT_CHARS = 12
_MESSAGE_KEY = ["conv_id", "message"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from messages (`conv_id`, `turn`, `role`, `text`) and order them by reply thread.

    A message's parent is the earlier message in its conversation that it quotes at the lowest depth. Ties
    go to the most quoted message, then the latest. Matching ignores case, whitespace and line wrapping.
    A message with no matching quote starts a new thread. Threads are ordered by their first message and
    sorted internally by turn, so a conversation without quotes keeps its order.

    Returns `conv_id`, `position` (zero-based), `turn`, `role`, `content`, `quote_depth` (the maximum in the
    message), `reply_to` (the parent's turn, or null) and `reply_depth`. Quotes and their attribution lines
    are removed even if the source is not found; fenced code is preserved. Duplicate rows are dropped, null
    text is treated as empty, and rows with a null `conv_id` form one conversation. Null turns sort last,
    and messages with the same turn are ordered by hash.
    """
    parsed = checkpoint_and_cleanup(
        _parse_messages(messages.select("conv_id", "turn", "role", "text").distinct())
    )
    replies = _with_thread_roots(_find_parents(parsed))
    threaded = lookup(
        parsed.select(*_MESSAGE_KEY), replies, _MESSAGE_KEY, "left", nulls_match=True
    )
    threaded = checkpoint_and_cleanup(
        threaded.withColumn("root", coalesce("root", "message"))
    )
    positions = with_preceding(
        threaded, ["conv_id"], ["root", "message"], sums={"position": lit(1)}
    )
    return lookup(
        parsed.drop("fingerprints"), positions, _MESSAGE_KEY, nulls_match=True
    ).select(
        "conv_id",
        "position",
        col("message.turn"),
        "role",
        "content",
        "quote_depth",
        col("parent.turn").alias("reply_to"),
        coalesce("reply_depth", lit(0)).alias("reply_depth"),
    )


def build_chat_transcripts(
    linked: DataFrame, part_messages: int = 256, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Aggregate the output of `link_replies` into `messages` and render it as `text` with a printf template.

    Returns one row per `conv_id` and `part`: conversations longer than `part_messages` are split across
    rows. Messages with empty content are included in `messages` but not rendered, and a null role is
    rendered as `unknown`.
    """
    message = struct(
        "position", "turn", "role", "content", "quote_depth", "reply_to", "reply_depth"
    )
    parts = linked.groupBy(
        "conv_id", floor(col("position") / part_messages).alias("part")
    )
    transcripts = parts.agg(sort_array(collect_list(message)).alias("messages"))
    rendered = transform(
        F.filter("messages", lambda msg: msg["content"] != ""),
        lambda msg: format_string(
            template, coalesce(msg["role"], lit("unknown")), msg["content"]
        ),
    )
    return transcripts.withColumn("text", array_join(rendered, ""))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a sortable key, unquoted `content`, and `fingerprints` of quoted and unquoted text."""
    key = struct(
        col("turn").isNull().alias("unplaced"),
        "turn",
        xxhash64("role", lit(0), "text").alias("lot"),
    )
    parsed = messages.select(
        "conv_id",
        key.alias("message"),
        "role",
        _parse_lines(col("text")).alias("lines"),
    )
    lines = col("lines")

    def is_not_attribution(line: Column, index: Column) -> Column:
        next_level = coalesce(
            get(lines, index + 1)["level"], get(lines, index + 2)["level"]
        )
        return ~coalesce(
            (next_level > line["level"]) & line["body"].rlike(_ATTRIBUTION), lit(False)
        )

    def get_passage_start(line: Column, index: Column) -> Column:
        return when(
            (index == 0) | ~line["level"].eqNullSafe(get(lines, index - 1)["level"]),
            index,
        )

    def slice_passage(start: Column, index: Column) -> Column:
        end = coalesce(get("starts", index + 1), size(lines))
        return F.slice(lines, start + 1, end - start)

    without_attributions = parsed.withColumn(
        "lines", F.filter(lines, is_not_attribution)
    )
    with_starts = without_attributions.withColumn(
        "starts", array_compact(transform(lines, get_passage_start))
    )
    passages = F.filter(
        transform("starts", slice_passage),
        lambda passage: passage[0]["level"].isNotNull(),
    )

    # Drop quoted lines along with the blank separator line after a quote.
    def is_content_line(line: Column, index: Column) -> Column:
        after_quote = coalesce(get(lines, index - 1)["marks"], lit(0)) > 0
        return (line["marks"] == 0) & (line["level"].isNotNull() | ~after_quote)

    return with_starts.select(
        *_MESSAGE_KEY,
        "role",
        btrim(
            array_join(F.filter(lines, is_content_line)["body"], "\n"), lit("\n")
        ).alias("content"),
        array_max(lines["marks"]).alias("quote_depth"),
        flatten(transform(passages, _fingerprints)).alias("fingerprints"),
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into `marks` (quote depth), `level` (same, but null if blank) and `body` (prefix removed)."""

    def extract_prefix(line: Column, is_code: Column) -> Column:
        prefix = when(is_code, "").otherwise(regexp_extract(line, _QUOTE_PREFIX, 0))
        return struct(prefix.alias("prefix"), line.alias("line"))

    def parse_line(prefixed: Column) -> Column:
        depth = length(translate(prefixed["prefix"], " \t", ""))
        body = substr(prefixed["line"], length(prefixed["prefix"]) + 1)
        return struct(
            depth.alias("marks"),
            when(body.rlike(r"\S"), depth).alias("level"),
            body.alias("body"),
        )

    normalized = concat(
        lit("\n"), regexp_replace(coalesce(text, lit("")), r"\r\n?", "\n")
    )
    lines_by_block = transform(
        split(normalized, r"\n(?=```)"),
        lambda block, index: transform(
            split(block, "\n"), lambda line: extract_prefix(line, index % 2 == 1)
        ),
    )
    return transform(flatten(lines_by_block), parse_line)


def _fingerprints(passage: Column) -> Column:
    """Return the fingerprints (`level`, `hash`, length in `chars`) of a passage, its lines and its sentences."""

    def fingerprint_lines(lines: Column) -> Column:
        joined = array_join(lines, " ")
        fragments = concat(lines, split(joined, r" (?<=[.!?] )"))
        texts = array_union(
            array(joined),
            F.filter(fragments, lambda text: length(text) >= _MIN_FRAGMENT_CHARS),
        )
        level = passage[0]["level"].alias("level")
        return transform(
            texts,
            lambda text: struct(
                level, xxhash64(text).alias("hash"), length(text).alias("chars")
            ),
        )

    normalized = transform(
        passage["body"], lambda body: trim(regexp_replace(lower(body), r"[\s ]+", " "))
    )
    return transform(array(normalized), fingerprint_lines)[0]


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Find the `parent` of each message that quotes an earlier one.

    Each hash maps to one source message per conversation, so the join does not fan out.
    """
    fingerprints = parsed.select(*_MESSAGE_KEY, inline("fingerprints"))
    unquoted = fingerprints.filter(col("level") == 0)
    sources = unquoted.groupBy("conv_id", "hash").agg(F.min("message").alias("parent"))
    matches = lookup(
        fingerprints.filter(col("level") > 0),
        sources,
        ["conv_id", "hash"],
        nulls_match=True,
    )
    candidates = matches.filter(col("parent") < col("message")).groupBy(
        *_MESSAGE_KEY, "parent", "level"
    )
    best_parent = F.max(struct(-col("level"), "chars", "parent"))["parent"]
    return (
        candidates.agg(F.sum("chars").alias("chars"))
        .groupBy(*_MESSAGE_KEY)
        .agg(best_parent.alias("parent"))
    )


def _with_thread_roots(replies: DataFrame) -> DataFrame:
    """Add each reply's thread `root` and `reply_depth` by pointer jumping, doubling the distance each iteration."""
    paths = checkpoint_and_cleanup(
        replies.withColumns({"root": col("parent"), "reply_depth": lit(1).cast("long")})
    )
    while True:
        ancestors = paths.select(
            "conv_id",
            col("message").alias("root"),
            col("root").alias("next"),
            col("reply_depth").alias("more"),
        )
        next_paths = lookup(
            paths, ancestors, ["conv_id", "root"], "left", nulls_match=True
        ).select(
            *replies.columns,
            coalesce("next", "root").alias("root"),
            (col("reply_depth") + coalesce("more", lit(0))).alias("reply_depth"),
            col("more").isNotNull().alias("moved"),
        )
        next_paths, num_updated = checkpoint_with_metric(next_paths, count_if("moved"))
        paths = next_paths.drop("moved")
        if not num_updated:
            return paths
