r"""Convert conversations to training examples: one per reply, with all earlier turns as context.

Each turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent marker injection,
``<|`` in the text is escaped as ``<\|``. An existing run of backslashes between the two characters
gains one more, so escaping is reversible and changes nothing else. Roles are percent-encoded.

Turns are ordered by ``turn`` with nulls last, breaking ties by role and then text. Duplicate rows
become duplicate turns. A null role or text is treated as empty, and all rows with a null
``conv_id`` form one conversation. Other columns are ignored. Empty input produces no examples.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    isnull,
    length,
    lit,
    max_by,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from boroscope.operators.columns import named_struct

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
EXAMPLES_PER_TASK = 16


def escape(text: Column) -> Column:
    """Escape sequences that could be mistaken for control tokens."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def expand_replies(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one example per assistant turn from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns`` and a ``text`` ending with that reply. The loss mask
    covers only the reply text: zero-based code points from ``loss_start`` to ``loss_end``
    (exclusive). With ``keep_unanswered``, a conversation that does not end in a reply also
    produces one example containing all its turns, with an empty mask.

    The last example contains the whole conversation, which must therefore fit in one row. Total
    output is quadratic in conversation length, so long conversations are spread across tasks.
    """
    sortable_turn = named_struct(
        unnumbered=isnull("turn"),
        turn=col("turn"),
        role=coalesce("role", lit("")),
        text=coalesce("text", lit("")),
    )
    turns_col = col("turns")

    def is_example_end(position: Column) -> Column:
        is_reply = element_at(turns_col, position)["role"] == TRAINED_ROLE
        return is_reply | (lit(keep_unanswered) & (position == size(turns_col)))

    conversations = (
        turns.groupBy("conv_id")
        .agg(sort_array(collect_list(sortable_turn)).alias("turns"))
        .select(
            "conv_id",
            transform(turns_col, _written).alias("written"),
            F.filter(sequence(lit(1), size(turns_col)), is_example_end).alias("cuts"),
        )
    )
    is_short = size("written") <= 2 * EXAMPLES_PER_TASK
    return _build_examples(
        conversations.filter(is_short).union(
            _distribute_conversations(conversations.filter(~is_short))
        )
    )


def _written(turn: Column) -> Column:
    header = concat(lit(TURN_START), url_encode(turn["role"]), lit("\n"))
    return concat(header, escape(turn["text"]), lit(TURN_END))


def _distribute_conversations(conversations: DataFrame) -> DataFrame:
    """Repartition example end positions in small chunks, each with only the turns it needs."""
    chunk_starts = sequence(
        lit(1), greatest(size("cuts"), lit(1)), lit(EXAMPLES_PER_TASK)
    )
    return (
        conversations.withColumn("lot", explode(chunk_starts))
        .withColumn("cuts", F.slice("cuts", col("lot"), EXAMPLES_PER_TASK))
        .withColumn("written", F.slice("written", 1, array_max("cuts")))
        .repartition("conv_id", "lot")
        .drop("lot")
    )


def _build_examples(conversations: DataFrame) -> DataFrame:
    header = f"{TURN_START}{TRAINED_ROLE}\n"
    last_turn = element_at("written", col("n_turns"))
    reply_chars = when(
        last_turn.startswith(header), length(last_turn) - len(header) - len(TURN_END)
    )
    loss_end = length("text") - len(TURN_END)
    return (
        conversations.withColumn("n_turns", explode("cuts"))
        .select(
            "conv_id",
            "n_turns",
            array_join(F.slice("written", 1, col("n_turns")), "").alias("text"),
            coalesce(reply_chars, lit(0)).alias("reply_chars"),
        )
        .withColumns(
            {"loss_start": loss_end - col("reply_chars"), "loss_end": loss_end}
        )
        .drop("reply_chars")
    )


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start")
    end = col("loss_end")
    return unescape(substring("text", start + 1, end - start))


def parse_turns(text: Column) -> Column:
    """Parse an example's text into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = split(substr(formatted_turn, lit(len(TURN_START) + 1)), "\n", 2)
        return named_struct(role=url_decode(parts[0]), text=unescape(parts[1]))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    r"""Compute per-conversation counts and checksums to reconcile examples with their source.

    ``n_turns`` and ``turns_sha256`` (over role, ``\n``, text, ``\n`` for each turn) come from the
    longest example. ``loss_chars`` and ``loss_sha256`` cover all text in the loss masks, in order.
    ``formatted_chars`` is the total length of all examples.
    """
    replies = sort_array(
        collect_list(struct("n_turns", extract_trained_text().alias("reply")))
    )
    conversations = examples.groupBy("conv_id").agg(
        parse_turns(max_by("text", "n_turns")).alias("turns"),
        array_join(replies["reply"], "").alias("trained"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
