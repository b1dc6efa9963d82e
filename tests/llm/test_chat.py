"""Folding and formatting chats. All turns here are made up for the tests."""

import hashlib
import random

import pytest

from footfall.llm.chat import ChatTemplate, audit_chats, resolve_messages, format_chats
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import collect_sorted_rows

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq int, kind string, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 1, 1, "message", "user", "Helo"),
        (1, 0, 1, 9, "edit", None, "Hello"),
        (1, 1, 2, 2, "message", "assistant", ""),
        (1, 1, 2, 3, "delta", None, "Wrong"),
        (1, 1, 2, 10, "regenerate", None, None),
        (1, 1, 2, 11, "delta", None, "ha"),
        (1, 1, 2, 11, "delta", None, "ha"),
        (1, 1, 2, 12, "delta", None, "ha"),
        (1, 1, 2, 13, "delta", None, None),
        (1, 1, 2, 14, "typing", None, "..."),
        (1, 1, 2, 15, None, None, "?"),
        (1, 2, 3, 4, "message", "user", "Oops"),
        (1, 2, 3, 5, "delete", None, None),
        (1, 2, 3, 6, "delta", None, "too late"),
        (1, 3, 4, 7, "delete", "user", None),
        (1, 3, 4, 8, "edit", None, "Back"),
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, 1, "delta", None, "c"),
        (None, None, None, None, "delta", None, "a"),
    ]
    random.Random(0).shuffle(events)
    messages = resolve_messages(
        with_conflicting_columns(create_df(spark, events, EVENTS_SCHEMA))
    )
    assert collect_sorted_rows(messages.drop("part")) == [
        (None, None, "", "abc"),
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "haha"),
        (1, 3, "user", "Back"),
    ]


def test_renders_text_and_loss_mask_with_one_shuffle(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "😀 ### x"),
        (1, 1, 0, 0, "message", "assistant", "\\</turn>"),
    ]
    parts = format_chats(create_df(spark, events, EVENTS_SCHEMA))
    text = "### user:\n😀 \\1 x</turn>\n### assistant:\n\\0\\2</turn>\n"
    assert collect_sorted_rows(parts) == [(1, 0, text, [{"start": 39, "stop": 43}])]
    assert parts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|end|>")]
)
def test_long_conversation_with_adversarial_turns_round_trips(spark, template):
    rng = random.Random(0)
    delimiters = [template.opening, template.separator, template.closing]
    fragments = [
        *delimiters,
        *(delimiter[:-1] for delimiter in delimiters),
        *"\\0123#>:\n 😀",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (
            n // 2 - 9,
            rng.choice(["assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(1500)
    ]
    turns = [
        *sorted([*turns, turns[0]]),
        (800, "assistant", "é" * 300_000),
        (None, None, None),
    ]
    events = [
        (1, turn, n, 0, "message", *message) for n, (turn, *message) in enumerate(turns)
    ]
    parts = format_chats(create_df(spark, reversed(events), EVENTS_SCHEMA), template)

    expected = [(role or "", text or "") for _, role, text in turns]
    parsed = collect_sorted_rows(
        parts.select("part", template.parse("formatted").alias("turns"), "formatted")
    )
    assert len(parsed) == 6
    assert [
        (turn["role"], turn["text"]) for _, part, _ in parsed for turn in part
    ] == expected

    loss_text = "".join(text for role, text in expected if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in expected)
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    length = sum(len(formatted) for *_, formatted in parsed)
    audit = audit_chats(parts, template)
    assert collect_sorted_rows(audit) == [
        (1, len(turns), turns_hash, len(loss_text), loss_hash, length)
    ]


@pytest.mark.parametrize("marks", [("", ":", "."), ("\\", ":", "."), ("#", ":", "--")])
def test_rejects_template_with_unparseable_delimiters(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)
