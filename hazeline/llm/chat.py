"""Format conversations as training transcripts with a loss mask, using only native Spark expressions.

The message format is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are
merged into one message, separated by ``<|im_sep|>`` to preserve turn boundaries. To prevent special
token injection, an extra backslash is inserted wherever ``<`` and ``|`` are separated by zero or more
backslashes, and is removed when parsing. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.prefix_sums import with_prefix_sums
from hazeline.operators.joins import join_lookup
from hazeline.sources.scratch import materialize, materialize_with_row_id

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

TURNS_PER_PART = 1024


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build transcripts from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output columns are ``conv_id``, ``part``, ``n_parts``, ``n_messages``, ``transcript`` and
    ``loss_spans``, which holds the zero-based ``start`` and ``length``, in code points, of each text
    from ``trained_roles``. Conversations longer than ``turns_per_part`` are split into parts, each a
    valid transcript, so no task has to hold a whole one. Turns and texts are never truncated.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation.
    Turns are sorted by ``turn`` (nulls last), then role and text; duplicate rows are kept as repeated
    turns. Other columns are ignored, and empty input produces no transcripts.
    """
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts_df = _split_into_parts(
        turns_df.select(
            F.struct("conv_id").alias("conversation"), turn_struct.alias("said")
        ),
        turns_per_part,
    )
    grouped_df = parts_df.groupBy("conversation", "part", "n_parts").agg(
        F.sort_array(F.collect_list("said")).alias("said")
    )
    messages_df = grouped_df.withColumn(
        "messages", _merge_consecutive_turns(F.col("said"))
    )
    return messages_df.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        F.size("messages").alias("n_messages"),
        F.array_join(F.transform("messages", _render), "").alias("transcript"),
        _loss_spans(F.col("messages"), trained_roles).alias("loss_spans"),
    )


def parse_turns(transcript: Column | str) -> Column:
    """Parse a transcript back into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role = F.url_decode(F.substring_index(message, "\n", 1))
        body = F.substr(F.substring_index(message, END, 1), F.instr(message, "\n") + 1)
        texts = F.split(body, re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.filter(
        F.split(transcript, re.escape(START)), lambda _, index: index > 0
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(transcript: Column | str, loss_spans: Column | str) -> Column:
    """Concatenate the unescaped text of all loss spans in order, without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substr(transcript, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def escape(text: Column) -> Column:
    return F.when(
        text.contains("|"), F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")
    ).otherwise(text)


def unescape(text: Column) -> Column:
    return F.when(
        text.contains("|"), F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")
    ).otherwise(text)


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only oversized conversations need a range sort to number their turns."""
    counts_df = turns_df.groupBy("conversation").agg(F.count("*").alias("n_turns"))
    oversized_df = materialize(counts_df.filter(F.col("n_turns") > turns_per_part))
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if oversized_df.isEmpty():
        return turns_df.withColumns(single_part_cols)

    oversized_df = materialize(
        with_prefix_sums(oversized_df, ["conversation"], first=F.col("n_turns"))
    )
    turns_df = join_lookup(
        turns_df, oversized_df, "conversation", "left", spread_by="said"
    )
    oversized_turns_df = materialize_with_row_id(turns_df.filter(F.isnotnull("first")))
    numbered_df = with_prefix_sums(
        oversized_turns_df, ["conversation", "said", "serial"], position=F.lit(1)
    ).drop("serial")
    multi_part_cols = {
        "part": F.floor((F.col("position") - F.col("first")) / turns_per_part),
        "n_parts": F.ceil(F.col("n_turns") / turns_per_part),
    }
    return (
        turns_df.filter(F.isnull("first"))
        .withColumns(single_part_cols)
        .unionByName(numbered_df.withColumns(multi_part_cols).drop("position"))
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into a message struct of ``role`` and escaped ``texts``."""

    def append_run_start(starts: Column, index: Column) -> Column:
        role_changed = turns[index]["role"] != turns[index - 1]["role"]
        return F.when(role_changed, F.array_append(starts, index)).otherwise(starts)

    def build_messages(starts: Column) -> Column:
        def build_message(start: Column, index: Column) -> Column:
            run = F.slice(
                turns,
                start + 1,
                F.coalesce(F.get(starts, index + 1), F.size(turns)) - start,
            )
            texts = F.transform(run, lambda turn: escape(turn["text"]))
            return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

        return F.transform(starts, build_message)

    remaining_indices = F.slice(
        F.sequence(F.lit(1), F.size(turns)), 1, F.size(turns) - 1
    )
    return F.aggregate(
        remaining_indices, F.array(F.lit(0)), append_run_start, build_messages
    )


def _header(message: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))


def _render(message: Column) -> Column:
    return F.concat(
        _header(message), F.array_join(message["texts"], SEPARATOR), F.lit(END)
    )


def _loss_spans(messages: Column, trained_roles: Sequence[str]) -> Column:
    """Compute the transcript spans of texts from ``trained_roles`` by accumulating text and delimiter lengths."""

    def build_segments(message: Column) -> Column:
        def build_segment(text: Column, index: Column) -> Column:
            gap = F.when(index == 0, len(END) + F.length(_header(message))).otherwise(
                len(SEPARATOR)
            )
            is_trained = message["role"].isin(list(trained_roles))
            return F.struct(
                gap.alias("gap"),
                F.length(text).alias("length"),
                is_trained.alias("trained"),
            )

        return F.transform(message["texts"], build_segment)

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["end"] + segment["gap"]
        span = F.struct(start.alias("start"), segment["length"].alias("length"))
        spans = F.when(
            segment["trained"], F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct((start + segment["length"]).alias("end"), spans.alias("spans"))

    # Each message's gap includes the previous END marker. The first has no predecessor, so start at -len(END).
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_acc = F.struct(F.lit(-len(END)).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(
        F.flatten(F.transform(messages, build_segments)), initial_acc, accumulate_spans
    )["spans"]
