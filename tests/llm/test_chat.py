"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from random import Random

import pytest

from tests.llm.corpus import sort_rows
from tillsight.llm import chat
from tillsight.llm.chat import (
    INSTRUCTION_TEMPLATE,
    Role,
    Template,
    validate_conversations,
    format_conversations,
    parse_turns,
    transcript_digests,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
TOOL_TEMPLATE = Template(
    begin="",
    roles={
        "user": Role(
            "<|go|>user\n", "<|stop|>", followed_by=("assistant",), may_start=True
        ),
        "assistant": Role(
            "<|go|>bot\n",
            "<|stop|>",
            followed_by=("user", "tool"),
            may_end=True,
            learn_text=True,
            learn_closing=True,
        ),
        "tool": Role("<|go|>tool\n", "<|stop|>", followed_by=("assistant",)),
    },
    other_role=("<|go|>other:", "<|say|>", "<|stop|>"),
    controls=("<|go|>", "<|stop|>", "<|say|>"),
)


def make_conversations(*patterns):
    return [
        (i, turn, ROLES[role], "hi")
        for i, roles in enumerate(patterns)
        for turn, role in enumerate(roles)
    ]


def sha256(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_segments_include_control_tokens_and_apply_loss_only_to_assistant_text(table):
    turns_df = table(
        [(1, 7, "assistant", "No </s> here"), (1, 3, "user", "C:\\ [INST]")],
        TURNS_SCHEMA,
    )
    rows = format_conversations(turns_df).orderBy("position").collect()
    assert [tuple(segment) for row in rows for segment in row.segments] == [
        *[
            ("<s>", False),
            ("[INST] ", False),
            ("C:\\\\ [\\INST]", False),
            (" [/INST]", False),
        ],
        *[("[ANSWER] ", False), ("No <\\/s> here", True), ("</s>", False)],
    ]


@pytest.mark.parametrize("section_turns", [1024, 2, 1])
def test_validation_reports_first_error_across_sections(
    table, monkeypatch, section_turns
):
    monkeypatch.setattr(chat, "SECTION_TURNS", section_turns)
    cases = {
        "ua": None,
        "suaua": None,
        "a": "out_of_order",
        "uaaua": "out_of_order",
        "uasua": "out_of_order",
    }
    cases |= {"uau": "unfinished", "s": "unfinished", "uta": "unknown_role"}
    rows = make_conversations(*cases) + [(20, 0, "user", ""), (20, 0, "user", "")]
    rows += [(21, 0, "user", ""), (21, None, "assistant", "")]
    results = (
        validate_conversations(format_conversations(table(rows, TURNS_SCHEMA)))
        .orderBy("conv_id")
        .collect()
    )
    assert [row.first_problem for row in results] == [
        *cases.values(),
        "repeated_number",
        "unnumbered",
    ]
    assert [row.conv_id for row in results if row.valid] == [0, 1]


def test_custom_template_defines_role_order_and_loss_mask(table):
    formatted_df = format_conversations(
        table(make_conversations("uata", "ut"), TURNS_SCHEMA), TOOL_TEMPLATE
    )
    assert dict(
        validate_conversations(formatted_df).select("conv_id", "valid").collect()
    ) == {0: True, 1: False}
    assert {
        row.loss_text for row in parse_turns(formatted_df, TOOL_TEMPLATE).collect()
    } == {"", "hi<|stop|>"}


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, TOOL_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip_without_control_token_injection(
    table, template
):
    random = Random(1)
    fragments = [*template.controls, *"\\\\<>[]/|$ \n😀", "s>", "INST]", "$1"]

    def fuzz_text():
        return "".join(random.choices(fragments, k=random.randint(0, 8)))

    rows = [
        (i // 5, i % 5, random.choice([*template.roles, fuzz_text()]), fuzz_text())
        for i in range(500)
    ]
    turns_df = table(rows, TURNS_SCHEMA)
    parsed_df = parse_turns(format_conversations(turns_df, template), template)
    assert sort_rows(
        parsed_df.select("conv_id", "position", "role", "text").collect()
    ) == sort_rows(rows)
    escaped = turns_df.select(template.escape(turns_df.text)).collect()
    assert not any(token in text for (text,) in escaped for token in template.controls)


def test_digests_handle_edge_cases_and_multi_batch_conversations(table):
    rows = [
        (None, 0, "user", None),
        (None, 1, "assistant", "é" * 3_000_000),
        (None, None, None, "last"),
    ]
    rows += [
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "b"),
    ]
    rows += [
        (2, turn, ROLES["ua"[turn % 2]], f"turn {turn}") for turn in range(-2, 24_000)
    ]
    turns_df = table(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS position", "2 AS section", "3 AS segments", "4 AS before"
    )
    digests = transcript_digests(format_conversations(turns_df)).collect()
    assert {row.conv_id: row.n_problems for row in digests} == {None: 1, 1: 3, 2: 0}
    for row in digests:
        conv_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        answers = [text for role, text in conv_turns if role == "assistant"]
        transcript_hash = sha256(f"{role}\n{text}\n" for role, text in conv_turns)
        assert row[1:5] == (
            len(conv_turns),
            transcript_hash,
            sum(map(len, answers)),
            sha256(answers),
        )
    assert (
        transcript_digests(format_conversations(table([], TURNS_SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize(
    "change",
    [
        {"controls": ("<",)},
        {"controls": ("<s>",)},
        {"other_role": ("[INST]", "<s>", "")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)
