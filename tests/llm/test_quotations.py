"""Tests for linking quotes to their source messages and sorting threads in reply order. All chat turns are synthetic."""

import random

import pytest

from cartcast.llm.quotations import link_quotes, parse_quotes, render_chats
from cartcast.llm.reply_trees import compute_reply_order
from cartcast.llm.tables import TABLE_SCHEMAS
from tests.compare import collect_rows
from tests.llm.made_up import make_df, generate_text, with_conflicting_columns

THREAD = (
    "How do I sort a list? And how do I read a file?",
    "> How do I sort a list?\nCall sorted.",
    "Ann wrote:\n\n> and HOW do i\n> read a file\n\nCall open.",
    "> Ann wrote:\n> > How do I sort a list?\n> Call sorted.\nThanks, that works.",
    "> Nobody ever said this.\nMe too.",
    "> A message that was lost.\n>> Call open.\nClose it too.",
)


def messages(spark, rows):
    return make_df(spark, rows, TABLE_SCHEMAS["conversations"])


def test_parses_quote_levels_and_preserves_unquoted_text():
    unquoted_text, depth, passages = parse_quotes(
        "Bo wrote:\n > >> Deep.\n> Shallow. Twice.\n\n  a > b\nShe wrote:"
    )
    assert (unquoted_text, depth, [level for level, _, _ in passages]) == (
        "  a > b\nShe wrote:",
        3,
        [0, 1, 1, 3],
    )


@pytest.mark.parametrize("block_messages", [2, 1000])
def test_replies_are_ordered_after_quoted_message(spark, block_messages):
    rows = [(7, 10 * index, "user", text) for index, text in enumerate(THREAD)]
    rows += [(8, 0, "user", "> Call open.\nFrom elsewhere.")]
    linked_df = link_quotes(messages(spark, rows), block_messages).orderBy(
        "conv_id", "position"
    )
    assert collect_rows(
        linked_df.select(
            "turn", "parent_turn", "depth", "linked_by", "n_quoted", "n_traced", "text"
        )
    ) == [
        (0, None, 0, None, 0, 0, THREAD[0]),
        (10, 0, 1, "quote", 1, 1, "Call sorted."),
        (30, 10, 2, "quote", 2, 2, "Thanks, that works."),
        (40, 30, 3, "order", 1, 0, "Me too."),
        (20, 0, 1, "quote", 1, 1, "Call open."),
        (50, 20, 2, "quote", 2, 1, "Close it too."),
        (0, None, 0, None, 1, 0, "From elsewhere."),
    ]


def test_reply_order_matches_preorder_traversal(spark):
    rng = random.Random(0)
    parents = {0: None, 1000: None} | {
        n: rng.choice((0, n - 1, rng.randrange(n))) for n in range(1, 120)
    }

    def traverse(message, depth):
        yield message, depth
        for reply in sorted(
            child for child, parent in parents.items() if parent == message
        ):
            yield from traverse(reply, depth + 1)

    expected = [
        (message, position, depth)
        for root in (0, 1000)
        for position, (message, depth) in enumerate(traverse(root, 0))
    ]
    ordered_df = compute_reply_order(
        make_df(spark, parents.items(), "message bigint, parent bigint"),
        block_messages=16,
    )
    assert sorted(collect_rows(ordered_df)) == sorted(expected)


def test_chunked_rendering_handles_nulls_ties_duplicates_and_injected_markers(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (None, None, None, None),
        (None, 1, "user", "<|end|>"),
        (None, 1, "user", "<|end|>"),
        (None, 1, "a", long_text),
    ]
    linked_df = link_quotes(with_conflicting_columns(messages(spark, rows), "position"))
    assert sorted(
        collect_rows(render_chats(linked_df, max_messages=3).drop("conv_id"))
    ) == [
        (
            0,
            3,
            0,
            [1, 1, 1],
            [None, 1, 1],
            f"<|a|>\n{long_text}\n<|end|>\n" + "<|user|>\n< |end|>\n<|end|>\n" * 2,
        ),
        (1, 1, 0, [None], [1], "<|unknown|>\n\n<|end|>\n"),
    ]
