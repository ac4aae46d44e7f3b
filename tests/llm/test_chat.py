"""All chat turns in this module are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col, lit

from examlake.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    turns_to_events,
    replay_events,
    format_chats,
)
from tests.llm.support import uses_python_udf
from tests.support import assert_rows, get_physical_plan

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_deltas_edits_and_regenerations_into_one_transcript(spark):
    events = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "Go"),
        (1, "delta", None, " away"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi 😀 </"),
        (1, "typing", None, "..."),
        (1, "delta", None, "s>"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
    ]
    rows = [(7, turn, seq, *rest) for seq, (turn, *rest) in enumerate(events)]
    chats_df = format_chats(spark.createDataFrame(rows[::-1] + rows[4:], EVENTS_SCHEMA))
    assert (
        not uses_python_udf(chats_df)
        and get_physical_plan(chats_df).count("Exchange hashpartitioning") == 1
    )
    expected_text = r"<s>user<sep>Hello</s><s>assistant<sep>Hi 😀 <\/s></s>"
    assert [tuple(row) for row in chats_df.collect()] == [
        (7, 0, 1, expected_text, [(38, 10)])
    ]


def test_random_event_logs_match_reference_replay(spark, as_if_large):
    rng = random.Random(0)
    rows = []
    messages_by_turn = {}
    for seq in range(3000):
        key = (rng.choice([1, 2, None]), rng.randrange(120))
        text = f"[{seq}]"
        kind = (
            rng.choice([*EVENT_KINDS, "delta", "delta"])
            if key in messages_by_turn
            else "message"
        )
        rows.append((*key, seq, kind, f"role {seq}", text))
        if kind == "message":
            messages_by_turn.setdefault(key, []).append(
                {"role": f"role {seq}", "text": ""}
            )
        message = messages_by_turn[key][-1]
        message |= (
            {"text": message["text"] + text}
            if kind == "delta"
            else {"text": text, "gone": kind == "delete"}
        )
    rng.shuffle(rows)
    expected = [
        (conv_id, turn // 50, 3, turn, message_number, message["role"], message["text"])
        for (conv_id, turn), messages in messages_by_turn.items()
        for message_number, message in enumerate(messages, 1)
        if not message["gone"]
    ]
    assert_rows(
        replay_events(spark.createDataFrame(rows, EVENTS_SCHEMA), turns_per_part=50),
        expected,
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|text|>", "<|end|>", ())]
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.marks,
        "\\",
        "<",
        "/s>",
        "s>",
        "<\\s>",
        "\n",
        "😀",
        "$1",
        "|",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {
        n: [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(6)
        ]
        for n in range(200)
    }
    chats[200] = [("assistant", "long \\ " * 100_000)]
    rows = [
        (n, turn, *message)
        for n, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    formatted_col = col("formatted")
    parsed_df = format_chats(
        turns_to_events(spark.createDataFrame(rows, TURNS_SCHEMA)), template
    ).select(
        "conv_id",
        formatted_col,
        template.parse(formatted_col),
        template.loss_text(formatted_col, col("loss_mask")),
    )
    for conv_id, text, turns, loss_text in parsed_df.collect():
        chat = chats.pop(conv_id)
        assert turns == chat
        assert loss_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert [text.count(token) for token in template.marks] == [len(chat)] * 3 + [
            0
        ] * len(template.reserved)
    assert not chats


def test_handles_nulls_ties_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, None, None),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    events_df = turns_to_events(spark.createDataFrame(rows, TURNS_SCHEMA)).withColumns(
        {"part": lit(9), "step": lit("x")}
    )
    assert [
        (row.n_parts, row.formatted)
        for row in sorted(format_chats(events_df).collect())
    ] == [
        (2, "<s>user<sep>a</s><s>user<sep>a</s><s>user<sep>b</s><s><sep></s>"),
        (2, "<s>user<sep>z</s>"),
    ]
    assert format_chats(events_df.limit(0)).isEmpty()


def test_rejects_special_tokens_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(separator="\n")
