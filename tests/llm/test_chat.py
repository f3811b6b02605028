"""Tests for chat template formatting and validation. All conversations are synthetic."""

import re
from random import Random

import pytest

from riskframe.llm.chat import START_STATE, ChatTemplate
from riskframe.session import create_small_table
from tests.comparing import physical_plan, rows_of

TEMPLATE = ChatTemplate()


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string, position string, key string"
    return create_small_table(
        spark, [(*row, "clashes", "clashes") for row in rows], schema
    )


def test_format_applies_template_and_limits_loss_to_assistant_turns(spark):
    turns_df = make_turns_df(
        spark, [(1, 5, "assistant", "Hello."), (1, -2, "user", "Hi")]
    )
    (row,) = TEMPLATE.format(turns_df).collect()
    assert (
        row.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["Hello."]

    custom_template = ChatTemplate(
        opening="[", separator="]", closing="</s>", between="", learn_closing=True
    )
    (row,) = custom_template.format(turns_df).collect()
    assert row.text == "[user]Hi</s>[assistant]Hello.</s>"
    assert (
        "".join(segment.text for segment in row.segments if segment.loss)
        == "Hello.</s>"
    )


def test_validates_role_order(spark):
    cases = {
        "system user assistant tool assistant": (True, True, None),
        "user assistant user": (True, False, None),
        "assistant": (False, False, 0),
        "user assistant assistant user user": (False, False, 2),
        "user narrator assistant": (False, False, 1),
    }
    rows = [
        (conv_id, *turn, "x")
        for conv_id, roles in enumerate(cases)
        for turn in enumerate(roles.split())
    ]
    formatted_df = TEMPLATE.format(make_turns_df(spark, rows)).select(
        "conv_id", "valid", "complete", "first_violation"
    )
    assert [row[1:] for row in rows_of(formatted_df)] == list(cases.values())


@pytest.mark.parametrize("stretch_turns", [1, 7, 1024])
def test_chunked_validation_matches_sequential_state_machine(spark, stretch_turns):
    rng = Random(0)
    rows = [
        (1, rng.choice([None, *range(-40, 90)]), rng.choice(["user", "assistant"]), "x")
        for _ in range(300)
    ]
    roles = [
        row[2]
        for row in sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2]))
    ]
    expected = [
        (role, role in TEMPLATE.transitions[state])
        for state, role in zip([START_STATE, *roles], roles)
    ]
    segments_df = TEMPLATE.segments(make_turns_df(spark, rows), stretch_turns).select(
        "position", "role", "allowed"
    )
    assert rows_of(segments_df) == [
        (position, *turn) for position, turn in enumerate(expected)
    ]


def test_format_matches_per_turn_segments_with_ties_and_duplicates(spark):
    rng = Random(2)
    roles = ["user", "assistant", "tool", "tool", "assistant"]
    rows = [
        (conv_id, None if rng.random() < 0.05 else 500 * turn, role, rng.choice("ab"))
        for conv_id in range(80)
        for turn, role in enumerate(roles)
        for _ in range(rng.choice([0, *[1] * 8, 3]))
    ]
    expected = {}
    for turn in (
        TEMPLATE.segments(make_turns_df(spark, rows)).orderBy("position").collect()
    ):
        segments, violation = expected.get(turn.conv_id, ([], None))
        first_violation = (
            turn.position if violation is None and not turn.allowed else violation
        )
        expected[turn.conv_id] = segments + turn.segments, first_violation
    examples = TEMPLATE.format(make_turns_df(spark, rows)).collect()
    assert {
        row.conv_id: (row.segments, row.first_violation) for row in examples
    } == expected
    assert {None, 0, 1, 2} <= {row.first_violation for row in examples}


def test_validate_does_not_read_text_column(spark):
    turns_df = spark.range(3).selectExpr(
        "1 conv_id", "0 turn", "'user' role", "string(raise_error('read')) text"
    )
    assert rows_of(TEMPLATE.validate(turns_df)) == [(1, 1, False, False)]


def test_escaping_round_trips_and_prevents_turn_injection(spark):
    rng = Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|im_",
        "end|>",
        TEMPLATE.escape,
        *"0123\n\\ é😀",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2))
        for _ in range(400)
    ]
    formatted_df = TEMPLATE.format(
        make_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    )
    text, turns = formatted_df.select("text", TEMPLATE.read_turns("text")).first()
    assert [tuple(turn) for turn in turns] == messages
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(messages)


def test_formats_edge_case_rows_without_python_udfs(spark):
    rows = [
        (None, None, None, None),
        (None, 0, "user", "b"),
        (None, 0, "user", "a" * 300_000),
        (None, 0, "user", "b"),
    ]
    formatted_df = TEMPLATE.format(make_turns_df(spark, rows))
    assert not re.search("Python|Arrow", physical_plan(formatted_df))
    conv_id, turns = formatted_df.select("conv_id", TEMPLATE.read_turns("text")).first()
    assert conv_id is None and list(map(tuple, turns)) == [
        rows[2][2:],
        ("user", "b"),
        ("user", "b"),
        ("", ""),
    ]
    assert TEMPLATE.format(make_turns_df(spark, [])).collect() == []


def test_rejects_template_with_ambiguous_escape_character():
    with pytest.raises(ValueError, match="escape"):
        ChatTemplate(escape="|")
