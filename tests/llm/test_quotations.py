"""Tests for linking replies by quoted text. All messages are synthetic."""

import random

from tests.llm.corpus import random_text, has_python_operator, table
from tillworks.llm.quotations import build_chat_transcripts, link_replies

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
THREAD = [
    (1, 0, "user", "How do I bake bread without an oven?\nI only have a pan."),
    (1, 1, "user", "And which flour is best for pizza?"),
    (
        1,
        2,
        "assistant",
        "You wrote:\r\n> how do I bake   bread\r\n> without an oven?\r\n\r\nUse a lid and low heat.",
    ),
    (1, 3, "assistant", ">And which flour is best for pizza?\nThe finely ground kind."),
    (
        1,
        4,
        "user",
        "It worked!\n\n> > I only have a pan.\n>\n> Use a lid and low heat.\n\nThank you.",
    ),
]


def collect_quote_links(spark, rows, *columns):
    result = link_replies(table(spark, rows, MESSAGES_SCHEMA)).orderBy(
        "conv_id", "position"
    )
    return list(map(tuple, result.select(*columns).collect()))


def test_separates_interleaved_threads_and_strips_quotes(cluster):
    assert collect_quote_links(
        cluster, THREAD, "turn", "reply_to", "reply_depth", "quote_depth", "content"
    ) == [
        (0, None, 0, 0, "How do I bake bread without an oven?\nI only have a pan."),
        (2, 0, 1, 1, "Use a lid and low heat."),
        (4, 2, 2, 2, "It worked!\n\nThank you."),
        (1, None, 0, 0, "And which flour is best for pizza?"),
        (3, 1, 1, 1, "The finely ground kind."),
    ]


def test_unmatched_quotes_and_code_blocks_are_not_linked(spark):
    code = "Try this:\n```\n>>> print(1)\n```\nas 2 > 1."
    rows = [
        (
            1,
            0,
            "user",
            "> Something that is only said later.\nYes. I agree with all of it.",
        ),
        (1, 1, "user", "Something that is only said later."),
        (1, 2, "user", "> Yes. That is from a book.\nSee?"),
        (1, 3, "user", code),
        (2, 5, "user", "> Something that is only said later.\nWrong conversation."),
    ]
    result = collect_quote_links(spark, rows, "reply_to", "content")
    assert [reply_to for reply_to, _ in result] == [None] * 5
    assert [content for _, content in result][2:] == [
        "See?",
        code,
        "Wrong conversation.",
    ]


def test_links_to_most_quoted_message_and_breaks_ties_by_recency(spark):
    texts = [
        "The first question.",
        "The other question.",
        "A much, much longer question.",
    ]
    replies = [
        f"> {texts[0]}\nA.\n> {texts[1]}\nB.",
        f"> {texts[2]}\nC.\n> {texts[1]}\nD.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts + replies)]
    assert dict(collect_quote_links(spark, rows, "turn", "reply_to")) == {
        0: None,
        1: None,
        2: None,
        3: 1,
        4: 2,
    }


def test_reconstructs_long_branching_conversation_in_bounded_parts(spark):
    rng = random.Random(7)
    bodies = [random_text(rng, 20_000 if turn == 3 else 15) for turn in range(300)]
    parents = [
        None,
        None,
        *(turn - 2 * rng.randint(1, min(turn // 2, 2)) for turn in range(2, 300)),
    ]
    quotes = [
        "" if parent is None else "> " + bodies[parent].replace("\n", "\n> ") + "\n"
        for parent in parents
    ]
    rows = [(1, turn, "user", quotes[turn] + bodies[turn]) for turn in range(300)]

    parts = (
        build_chat_transcripts(
            link_replies(table(spark, rows, MESSAGES_SCHEMA)), part_messages=128
        )
        .orderBy("part")
        .collect()
    )

    assert [len(part.messages) for part in parts] == [128, 128, 44]
    actual = [
        (message.turn, message.reply_to, message.content)
        for part in parts
        for message in part.messages
    ]
    assert actual == [
        (turn, parents[turn], bodies[turn])
        for turn in [*range(0, 300, 2), *range(1, 300, 2)]
    ]


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, "first"),
        (1, 0, None, "first"),
        (1, 1, "user", None),
    ]
    rows += [
        (None, 0, "user", "Is anybody there?"),
        (None, 1, "assistant", "> Is anybody there?\nYes."),
    ]
    rows += [(2, 0, "user", "tie"), (2, 0, "assistant", "tie")]
    messages = table(
        spark,
        [(*row, 1, 2) for row in rows],
        f"{MESSAGES_SCHEMA}, position int, content int",
    )
    transcripts = build_chat_transcripts(link_replies(messages), template="%s: %s;")
    actual = {row.conv_id: row for row in transcripts.collect()}
    assert actual[1].text == "unknown: first;user: last;" and [
        message.turn for message in actual[1].messages
    ] == [0, 1, None]
    assert (
        actual[None].text == "user: Is anybody there?;assistant: Yes.;"
        and actual[None].messages[1].reply_to == 0
    )
    assert [message.position for message in actual[2].messages] == [0, 1]
    assert not has_python_operator(transcripts)


def test_empty_table(spark):
    assert (
        build_chat_transcripts(link_replies(table(spark, [], MESSAGES_SCHEMA))).count()
        == 0
    )
