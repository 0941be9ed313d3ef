"""Tests for chat reconstruction, formatting and parsing. All chat turns are synthetic."""

import hashlib
import random
import re

import pytest

from foldsmith.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    reconstruct_messages,
    format_chats,
    parse_chats,
)
from foldsmith.llm.queries import chat_transcripts
from foldsmith.sources.tables import create_literal_table
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_records

EVENTS_SCHEMA = "conv_id bigint, turn int, message_id int, seq int, kind string, role string, text string"


def create_events_df(spark, events):
    return with_conflicting_columns(
        create_literal_table(
            spark, random.Random(1).sample(events, len(events)), EVENTS_SCHEMA
        )
    )


def test_reconstructs_final_messages_from_event_histories(spark):
    def event(seq, kind, text=None, role=None):
        return seq, kind, role, text

    histories = [
        [
            event(1, "message", "Hel", "user"),
            event(2, "delta", "l"),
            event(2, "delta", "l"),
            event(3, "delta", "o"),
        ],
        [event(1, "message", "typo", "user"), event(2, "edit", "fixed")],
        [
            event(1, "delta", "old", "assistant"),
            event(2, "regenerate"),
            event(3, "delta", "a"),
            event(4, "delta", "a"),
        ],
        [
            event(1, "message", "gone", "user"),
            event(2, "delete"),
            event(3, "delta", "late"),
        ],
        [
            event(1, "message", "gone", "user"),
            event(2, "delete"),
            event(3, "edit", "back", "system"),
        ],
        [
            event(None, "delta", "first "),
            event(1, "delta", "b"),
            event(1, "delta", "a"),
            event(2, None, "no", "user"),
        ],
        [
            event(1, "delta", "!"),
            event(1, "edit", "x"),
            event(1, "edit", "y"),
            event(2, "typing", "ignored"),
        ],
    ]
    events = [
        (None, turn, 0, *fields)
        for turn, history in enumerate(histories)
        for fields in history
    ]
    messages = {
        row["turn"]: (row["role"], row["text"])
        for row in collect_records(
            reconstruct_messages(create_events_df(spark, events))
        )
    }
    assert messages == {
        0: ("user", "Hello"),
        1: ("user", "fixed"),
        2: ("assistant", "aa"),
        4: ("system", "back"),
        5: ("", "first ab"),
        6: ("", "y!"),
    }


def test_rendering_and_loss_mask(spark, tmp_path):
    events = [
        (1, 0, 0, 0, "message", "user", "</s>[INST] hi"),
        (1, 1, 0, 0, "message", "assistant", "a < b 😀"),
    ]
    create_events_df(spark, events).write.parquet(str(tmp_path / "chat_events.parquet"))
    chats_df = chat_transcripts(spark, str(tmp_path))
    plan = chats_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    (chat,) = collect_records(chats_df)
    assert (
        chat["formatted"]
        == r"<|turn|>user<|text|><\/s>[\INST] hi</s><|turn|>assistant<|text|>a < b 😀</s>"
    )
    assert [
        chat["formatted"][span["start"] : span["end"]] for span in chat["loss_spans"]
    ] == ["a < b 😀"]


def test_adversarial_texts_round_trip_in_multi_segment_conversation(spark):
    rng = random.Random(2)
    fragments = [
        *ChatTemplate().controls,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "|turn|>",
        "\n",
        "$1",
        "😀",
    ]
    fragments += ["\N{ZERO WIDTH NO-BREAK SPACE}"]
    texts = [
        None,
        "",
        "long " * 100_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(400)),
    ]
    turns = [
        (rng.choice(["user", "assistant", None, "</s>\n"]), text) for text in texts
    ]
    turn_numbers = [*range(-20, len(turns) - 21), None]
    events = [
        (5, turn_number, 0, 0, "message", *turn)
        for turn_number, turn in zip(turn_numbers, turns)
    ]
    chats_df = format_chats(create_events_df(spark, events), segment_turns=16)

    segments = collect_records(
        parse_chats(chats_df).orderBy(chats_df.segment.asc_nulls_last())
    )
    turns = [(role or "", text or "") for role, text in turns]
    assert (
        len(segments) > 20
        and [tuple(turn.values()) for row in segments for turn in row["turns"]] == turns
    )
    formatted = "".join(row["formatted"] for row in segments)
    assert [formatted.count(token) for token in ChatTemplate().controls] == [
        len(turns)
    ] * 3 + [0] * 5

    plain_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(t for r, t in turns if r == "assistant")
    expected = {
        "conv_id": 5,
        "n_turns": len(turns),
        "turns_sha256": hashlib.sha256(plain_text.encode()).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        "formatted_chars": len(formatted),
    }
    assert_same_rows(compute_chat_digests(chats_df), [expected])


def test_empty_log(spark):
    assert (
        collect_records(compute_chat_digests(format_chats(create_events_df(spark, []))))
        == []
    )


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>", "<b>"), ("<<a>", "<b>", "<c>"), ("<a>", "\n", "<c>")]
)
def test_unparseable_template_is_rejected(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
