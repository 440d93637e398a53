"""Convert email and forum threads to chats, using quotes to find each reply's parent and then stripping them."""

import re
import unicodedata
from itertools import groupby

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.columns import null_safe_key, pack_rows, unpack_rows, sanitize_text
from cartcast.llm.reply_trees import (
    BLOCK_MESSAGES,
    compute_reply_order,
    with_latest_before,
)
from cartcast.llm.tasks import row_udf
from cartcast.operators.ranking import with_row_number
from cartcast.sources.scratch import checkpoint, stage

LINK_COLUMNS = (
    "text",
    "position",
    "depth",
    "parent_turn",
    "linked_by",
    "quote_depth",
    "n_quoted",
    "n_traced",
)

_QUOTE_MARKS = re.compile(r"[ \t>]*")
_ATTRIBUTION_ENDINGS = ("wrote:", "writes:", "schrieb:", "escribió:", "a écrit :")
_PASSAGE_END = re.compile(r"[.!?](?=\s)|[。！？]|\n\n")
_WORD = re.compile(r"\w+")
_PARSED_TYPE = "text string, quote_depth int, passages array<struct<level: int, passage: binary, chars: int>>"
_MAX_QUOTE_LEVEL = 2**31 - 1


def link_quotes(messages: DataFrame, block_messages: int = BLOCK_MESSAGES) -> DataFrame:
    """Build one reply tree per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each quoted sentence is traced to the latest earlier message in the conversation that contains it
    unquoted. A message's parent is the source of its shallowest traced quotes, with ties broken by
    most quoted characters, then by recency. Without a traced quote, the parent is the previous message.

    Returns every row with quotes stripped from ``text``, plus its ``position`` in reply order, ``depth``,
    ``parent_turn``, ``linked_by`` (``quote``, ``order``, or null for the first message), maximum
    ``quote_depth``, and the number of quoted and traced sentences (``n_quoted``, ``n_traced``).

    Null text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turns sort
    last, and ties are broken by role and row hash. Duplicate rows are kept as separate messages. Input
    columns that share a name with an output column are overwritten.
    """
    packed = pack_rows(messages, conversation=null_safe_key("conv_id"))
    sort_keys = [
        "conversation",
        F.asc_nulls_last("original.turn"),
        "original.role",
        F.xxhash64(F.to_json("original")),
    ]
    parse_udf = row_udf(parse_quotes, _PARSED_TYPE)
    numbered = with_row_number(packed, sort_keys, "message").withColumn(
        "parsed", parse_udf(sanitize_text("original.text"))
    )
    without_text = F.col("original").dropFields("text").alias("original")
    parsed = stage(numbered.select(without_text, "conversation", "message", "parsed.*"))

    replies = checkpoint(_resolve_reply_parents(parsed, block_messages))
    tree_nodes = replies.join(
        compute_reply_order(replies.select("message", "parent"), block_messages),
        "message",
    )
    n_quoted = F.size(F.filter("passages", lambda passage: passage.level > 0)).cast(
        "bigint"
    )
    return unpack_rows(
        parsed.withColumn("n_quoted", n_quoted).join(tree_nodes, "message"),
        *LINK_COLUMNS,
    )


def render_chats(linked: DataFrame, max_messages: int = 64) -> DataFrame:
    """Render the output of ``link_quotes`` as chats in reply order, with at most ``max_messages`` per ``part``.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_linked`` (linked by a quote), ``turns``, ``parent_turns``
    and ``chat``. Each message is formatted as ``<|role|>``, its text and ``<|end|>`` on separate lines. A null
    role becomes ``unknown``. ``<|`` in a role or text is escaped as ``< |`` to prevent marker injection.
    """
    role, text = (
        F.replace(F.col(name), F.lit("<|"), F.lit("< |")) for name in ("role", "text")
    )
    rendered = F.concat(
        F.lit("<|"),
        F.coalesce(role, F.lit("unknown")),
        F.lit("|>\n"),
        text,
        F.lit("\n<|end|>\n"),
    )
    message = F.struct("position", "turn", "parent_turn", rendered.alias("written"))
    parts = linked.groupBy(
        "conv_id", F.expr(f"position DIV {max_messages} AS part")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("linked_by") == "quote").alias("n_linked"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    )
    return parts.selectExpr(
        "* EXCEPT (messages)",
        "messages.turn AS turns",
        "messages.parent_turn AS parent_turns",
        "array_join(messages.written, '') AS chat",
    )


def parse_quotes(text: str) -> tuple[str, int, list[tuple[int, bytes, int]]]:
    """Return the unquoted text, the maximum quote level, and the level, hash and length of each distinct sentence.

    A line's level is its number of leading ``>``. An attribution line such as "Ann wrote:" directly
    above a deeper quote is stripped with the quote. Sentences are normalized to ignore case,
    punctuation and line breaks, so partial or rewrapped quotes still match.
    """
    lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        prefix = _QUOTE_MARKS.match(line).group()
        level, content = prefix.count(">"), line[len(prefix) :].rstrip()
        if level >= next_level or not content.endswith(_ATTRIBUTION_ENDINGS):
            lines.append((level, content, line))
        if content:
            next_level = level
    lines.reverse()

    passages = set()
    for level, block in groupby(lines, key=lambda line: line[0]):
        for sentence in _PASSAGE_END.split(
            "\n".join(content for _, content, _ in block)
        ):
            if normalized := " ".join(
                _WORD.findall(unicodedata.normalize("NFKC", sentence).casefold())
            ):
                passages.add(
                    (level, xxhash.xxh3_128_digest(normalized), len(normalized))
                )
    depth = max(level for level, _, _ in lines)
    unquoted_text = (
        "\n".join(line for level, _, line in lines if level == 0).strip("\r\n")
        if depth
        else text
    )
    return unquoted_text, depth, sorted(passages)


def _resolve_reply_parents(parsed: DataFrame, block_messages: int) -> DataFrame:
    """Return each ``message`` with its ``parent``, ``parent_turn``, ``linked_by`` and ``n_traced``.

    Quotes are matched to their sources with an as-of join, so a sentence written and quoted by thousands
    of messages still yields one row per quote. Every message also gets an empty sentinel passage, deeper
    than any real quote, that acts as both source and quote, so the same join finds the previous message.
    """
    sentinel = f"named_struct('level', {_MAX_QUOTE_LEVEL}, 'passage', X'', 'chars', 0)"
    passages = parsed.selectExpr(
        "conversation",
        "message",
        "original.turn",
        f"inline(array_append(passages, {sentinel}))",
    )
    source = F.when(
        F.col("level").isin(0, _MAX_QUOTE_LEVEL), F.struct("message", "turn")
    )
    traced = with_latest_before(
        passages, ["conversation", "passage"], "source", source, block_messages
    )
    # A task rarely holds two quotes from one message, so skip map-side aggregation and shuffle once for both groupBys.
    quotes = traced.filter(
        f"level = {_MAX_QUOTE_LEVEL} OR (level > 0 AND source IS NOT NULL)"
    ).repartition("message")
    candidates = quotes.groupBy("message", "source", "level").agg(
        F.sum("chars").alias("chars"),
        F.count_if(F.col("level") < _MAX_QUOTE_LEVEL).alias("n_traced"),
    )
    best_source = F.max(F.struct(-F.col("level"), "chars", "source"))["source"]
    parents = candidates.groupBy("message").agg(
        best_source.alias("source"), F.sum("n_traced").alias("n_traced")
    )
    return parents.selectExpr(
        "message",
        "source.message AS parent",
        "source.turn AS parent_turn",
        "nvl2(source, if(n_traced > 0, 'quote', 'order'), NULL) AS linked_by",
        "n_traced",
    )
