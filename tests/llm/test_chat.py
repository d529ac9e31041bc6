"""Test lossless chat formatting and turn order validation. All conversations are synthetic."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat
from tallyhouse.llm.chat import CHATML, ChatTemplate, Role
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows_of

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "?": "narrator",
    "-": None,
}

INTERVIEW_TEMPLATE = ChatTemplate(
    roles={"Q": Role(["A"]), "A": Role(["Q"], loss=True, final=True)},
    openers=["Q"],
    turn_start="[[",
    turn_end="]]",
    role_end=": ",
    separator="",
    escape="\\",
    loss_on_turn_end=True,
)


def test_segments_match_hand_computed_example(spark):
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, 9, "assistant", "Hi<|im_end|>"), (1, 2, "user", "Hello & bye")],
    )
    [row] = chat.format_conversations(turns_df).collect()
    assert row.segments == [
        ("<|im_start|>user\n", False),
        ("Hello & bye", False),
        ("<|im_end|>", False),
        ("\n", False),
        ("<|im_start|>assistant\n", False),
        ("Hi␛2;", True),
        ("<|im_end|>", False),
        ("\n", False),
    ]
    assert (row.text, row.error) == ("".join(text for text, _ in row.segments), None)


def test_custom_template_controls_roles_markers_and_loss_mask(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, 0, "Q", "[[x\\"), (1, 1, "A", "y"), (2, 0, "Q", "")]
    )
    first, second = (
        chat.format_conversations(turns_df, INTERVIEW_TEMPLATE)
        .orderBy("conv_id")
        .collect()
    )
    assert first.text == "[[Q: \\1;x\\0;]][[A: y]]"
    assert [text for text, loss in first.segments if loss] == ["y", "]]"]
    assert (first.error, second.error) == (None, "unfinished")


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = Random(0)
    parts = [
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
        "<|im_",
        "end|>",
        "␛",
        "␛1;",
        "0;",
        "\n",
        "😀",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices([*parts, "assistant"], k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice([generate_fuzz_text(), "assistant"]), generate_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    conversations.append([("user", LONG_TEXT), ("assistant", LONG_TEXT)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = chat.format_conversations(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows))
    )

    expected = []
    for conv_id, turns in enumerate(conversations):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert_same_rows(
        [row[:5] for row in rows_of(chat.audit_conversations(formatted_df))], expected
    )
    marker_count = F.regexp_count("text", F.lit(r"<\|(im_start|im_end|endoftext)\|>"))
    assert formatted_df.filter(2 * marker_count != F.size("segments")).isEmpty()


def test_turn_order_validation_reports_first_error(spark):
    expected_errors = {
        "suaua": (None, None),
        "uattau": (None, None),
        "au": ("unexpected role", 0),
        "uaas": ("unexpected role", 2),
        "u?a": ("unexpected role", 1),
        "u-": ("unexpected role", 1),
        "uat": ("unfinished", 2),
    }
    rows = [
        (conv_id, turn, ROLES[role_code], "")
        for conv_id, role_codes in enumerate(expected_errors)
        for turn, role_code in enumerate(role_codes)
    ]
    result = (
        chat.validate_turn_order(create_df(spark, TURNS_SCHEMA, rows))
        .orderBy("conv_id")
        .drop("conv_id")
    )
    assert rows_of(result) == list(expected_errors.values())


def test_validation_state_carries_across_slices_of_long_conversation(spark):
    turns_df = spark.range(100_000).selectExpr(
        "1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role"
    )
    assert rows_of(chat.validate_turn_order(turns_df)) == [(1, None, None)]
    missing_turn_df = turns_df.filter("turn != 65535")
    assert rows_of(chat.validate_turn_order(missing_turn_df)) == [
        (1, "unexpected role", 65536)
    ]


def test_nulls_ties_and_duplicates_are_formatted_and_flagged(spark):
    rows = [
        *[(1, 0, "Q", "again")] * 2,
        *[(2, 0, "Q", "b"), (2, 0, "A", "a")],
        *[(3, 0, "A", None), (3, None, "Q", "first")],
        (None, 0, None, None),
    ]
    result = chat.format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), INTERVIEW_TEMPLATE
    )
    assert rows_of(result.orderBy("conv_id").select("conv_id", "text", "error")) == [
        (None, "[[: ]]", "unexpected role"),
        (1, "[[Q: again]][[Q: again]]", "repeated turn"),
        (2, "[[A: a]][[Q: b]]", "repeated turn"),
        (3, "[[Q: first]][[A: ]]", "unnumbered turn"),
    ]


@pytest.mark.parametrize(
    "change",
    [{"openers": ["nobody"]}, {"escape": "<"}, {"escape": "1"}, {"turn_end": ";"}],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)
