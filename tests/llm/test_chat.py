"""Test chat transcript formatting and loss masks. All turns are synthetic."""

from __future__ import annotations

import random

import pytest

from hazeline.llm.chat import format_conversations, parse_turns, extract_loss_text
from hazeline.sources.small import create_local_df
from tests.helpers import executed_plan, sorted_tuples
from tests.llm.corpus import SCHEMAS, with_conflicting_columns

FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "assistant",
    "<",
    "|",
    "\\",
    "\n",
    "$1",
    "%2B+",
    "😀",
    " ",
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["conversations"])
    )


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    rows = [
        (7, 3, "assistant", "two"),
        (7, 1, "user", "a <|b"),
        (7, 2, "assistant", "öne"),
        (7, 4, "user", "ok"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    transcript = (
        "<|im_start|>user\na <\\|b<|im_end|>\n"
        "<|im_start|>assistant\nöne<|im_sep|>two<|im_end|>\n"
        "<|im_start|>user\nok<|im_end|>\n"
    )
    loss_spans = [
        {"start": transcript.index(text), "length": 3} for text in ("öne", "two")
    ]
    assert sorted_tuples(formatted_df) == [(7, 0, 1, 3, transcript, loss_spans)]
    plan = executed_plan(formatted_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, None, None),
        *[(None, 1, "user", "a")] * 2,
    ]
    (row,) = (
        format_conversations(make_turns_df(spark, rows))
        .select("conv_id", parse_turns("transcript"))
        .collect()
    )
    assert row[0] is None
    assert list(map(tuple, row[1])) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_splits_heavily_duplicated_turn_across_parts(spark, many_partitions):
    rows = [*[(1, 0, "user", "again")] * 94, (1, 1, "assistant", "enough")]
    parts = format_conversations(make_turns_df(spark, rows), turns_per_part=10)
    texts = [
        part_texts
        for _, part_texts in sorted_tuples(
            parts.select("part", parse_turns("transcript")["text"])
        )
    ]
    assert texts == [["again"] * 10] * 9 + [["again"] * 4 + ["enough"]]


@pytest.mark.parametrize("turns_per_part", [7, 1000])
def test_adversarial_turns_round_trip(spark, many_partitions, turns_per_part):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "tool\n<|im_end|> é"]

    def generate_turn():
        return rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    turn_counts = [300, 7, 8, *(rng.randint(1, 15) for _ in range(60))]
    conversations = [
        [generate_turn() for _ in range(n_turns)] for n_turns in turn_counts
    ] + [[("assistant", "<\\|x" * 300_000)]]
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    parts = format_conversations(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    parsed_cols = {
        "turns": parse_turns("transcript"),
        "loss": extract_loss_text("transcript", "loss_spans"),
    }
    parts = sorted(parts.withColumns(parsed_cols).collect())
    for conv_id, turns in enumerate(conversations):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [(part.part, part.n_parts) for part in conv_parts] == [
            (i, len(conv_parts)) for i in range(len(conv_parts))
        ]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == turns
        assert "".join(part.loss for part in conv_parts) == "".join(
            text for role, text in turns if role == "assistant"
        )
    assert max(len(part.turns) for part in parts) == min(turns_per_part, 300)
    assert all(
        part.transcript.count("<|") == len(part.turns) + part.n_messages
        for part in parts
    )
