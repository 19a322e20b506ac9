"""Injection-safe chat template with a loss mask over the assistant's messages::

    <s>[SYS]...[/SYS][INST]...[/INST][ASST]...</s>[ROLE]tool[TEXT]...[/ROLE]

Message text is escaped by doubling each backslash and inserting a backslash after the first character
of each control string. Escaped text never contains a control string, and the escaping is lossless.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxarch.llm.reply_trees import (
    select_top_paths,
    build_chain_edges,
    build_reply_edges,
    join_message_texts,
)
from voxarch.llm.texts import split_batches

BOS_TOKEN = "<s>"

# Opening and closing markers for the standard roles. Custom roles use [ROLE]name[TEXT]text[/ROLE].
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    ROLE_OPEN,
    ROLE_TEXT,
    ROLE_CLOSE,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: Column) -> Column:
    """Escape backslashes and control strings so that the result contains no control string."""
    first_char_pattern = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return F.regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def format_conversations(messages: DataFrame, top_k: int = 1) -> DataFrame:
    """Format the ``top_k`` best paths of each reply tree, as ranked by :mod:`~voxarch.llm.reply_trees`."""
    return format_paths(
        join_message_texts(
            select_top_paths(build_reply_edges(messages), top_k), messages
        )
    )


def format_turns(turns: DataFrame) -> DataFrame:
    """Format linear conversations from ``(conv_id, turn, role, text)`` rows, where each turn replies to the previous one."""
    return format_paths(
        join_message_texts(select_top_paths(build_chain_edges(turns)), turns)
    )


def format_paths(paths: DataFrame) -> DataFrame:
    """Apply the chat template and return ``(conv_id, branch, branch_score, formatted, loss_spans)``.

    Each path must fit in a single row. Roles may appear in any order, and an empty message still counts as
    a turn. ``loss_spans`` holds the half-open ``[start, stop)`` code point ranges of the assistant's messages.
    """
    role, position = F.col("role"), F.col("position")
    opening = F.concat(F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_TEXT))
    closing = F.lit(ROLE_CLOSE)
    for name, (open_marker, close_marker) in ROLE_MARKERS.items():
        opening = F.when(role == name, open_marker).otherwise(opening)
        closing = F.when(role == name, close_marker).otherwise(closing)
    turn_cols = {"opening": opening, "body": escape(F.col("text")), "closing": closing}
    turns = paths.withColumns(turn_cols)

    formatted_turn = F.concat(*turn_cols)
    cumulative_length = F.sum(F.length(formatted_turn)).over(
        Window.partitionBy("conv_id", "branch").orderBy(position)
    )
    turns = turns.withColumn(
        "stop", len(BOS_TOKEN) + cumulative_length - F.length("closing")
    )
    span = F.struct((F.col("stop") - F.length("body")).alias("start"), "stop")
    ordered_turns = F.sort_array(
        F.collect_list(F.struct(position, formatted_turn.alias("piece")))
    )["piece"]
    return turns.groupBy("conv_id", "branch", "branch_score").agg(
        F.concat(F.lit(BOS_TOKEN), F.array_join(ordered_turns, "")).alias("formatted"),
        F.sort_array(F.collect_list(F.when(role == "assistant", span))).alias(
            "loss_spans"
        ),
    )


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` turns. Raise ``ValueError`` if it is malformed."""
    leading_text, *parts = _CONTROL_PATTERN.split(formatted)
    if leading_text or parts[:2] != [BOS_TOKEN, ""]:
        raise ValueError(f"a conversation starts with {BOS_TOKEN} and a turn")
    role_by_markers = {pair: role for role, pair in ROLE_MARKERS.items()}
    segments = iter(zip(parts[2::2], parts[3::2]))
    turns = []
    for open_marker, text in segments:
        role = None
        if open_marker == ROLE_OPEN:
            role, (open_marker, text) = unescape(text), next(segments, ("", ""))
        close_marker, trailing_text = next(segments, ("", ""))
        if trailing_text or (open_marker, close_marker) not in (
            role_by_markers if role is None else [(ROLE_TEXT, ROLE_CLOSE)]
        ):
            raise ValueError(f"turn {len(turns)} is not closed as it was opened")
        turns.append(
            (role_by_markers.get((open_marker, close_marker), role), unescape(text))
        )
    return turns


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Return ``(conv_id, branch, formatted_chars, turns, loss_text)`` using only the formatted text and its loss mask."""
    base_df = formatted.select(
        "conv_id", "branch", F.length("formatted").cast("long").alias("formatted_chars")
    )
    parsed_schema = StructType.fromDDL(
        "turns array<struct<role: string, text: string>>, loss_text string"
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in split_batches(batches, "formatted"):
            texts, masks = (
                batch["formatted"].to_pylist(),
                batch["loss_spans"].to_pylist(),
            )
            loss_texts = [
                "".join(unescape(text[s["start"] : s["stop"]]) for s in mask)
                for text, mask in zip(texts, masks)
            ]
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"],
                    "branch": batch["branch"],
                    "formatted_chars": [len(text) for text in texts],
                    "turns": pa.array([parse(text) for text in texts], turns_type),
                    "loss_text": loss_texts,
                }
            )

    input_df = formatted.select("conv_id", "branch", "formatted", "loss_spans")
    return input_df.mapInArrow(
        parse_batches, StructType([*base_df.schema, *parsed_schema])
    )
