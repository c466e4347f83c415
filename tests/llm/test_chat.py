"""Tests for chat log resolution and formatting. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from lanternway.llm import chat
from lanternway.llm.chat import (
    ChatTemplate,
    resolve_final_messages,
    format_chats,
    turns_to_events,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import get_query_plan, with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id BIGINT, turn BIGINT, seq BIGINT, kind STRING, role STRING, text STRING"
)
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_resolves_and_formats_streamed_conversation(spark, capsys):
    events = [
        (7, 0, 1, "message", "user", "Helo"),
        (7, 1, 2, "message", "assistant", None),
        (7, 1, 3, "delta", None, "Wrong"),
        (7, 0, 4, "edit", None, "Hi 😀</s>"),
        (7, 1, 5, "regenerate", None, None),
        (7, 1, 7, "delta", None, " there"),
        (7, 1, 6, "delta", None, "Hello"),
        (7, 1, 6, "delta", None, "Hello"),
        (7, 2, 8, "message", "user", "Oops"),
        (7, 2, 9, "delete", None, None),
        (7, 2, 10, "delta", None, "late"),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(make_df(spark, EVENTS_SCHEMA, events))
    )
    expected_text = (
        "<|im_start|>user<|im_sep|>Hi 😀<␛/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Hello there<|im_end|>"
    )
    start = expected_text.index("Hello there")
    assert collect_sorted(formatted_df) == [
        (7, 0, 2, expected_text, [(start, start + 11)])
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(formatted_df, capsys)
    )


@pytest.fixture(params=[chat.LONG_HISTORY, 3], ids=["gathered", "compacted"])
def histories(request, monkeypatch):
    monkeypatch.setattr(chat, "LONG_HISTORY", request.param)
    monkeypatch.setattr(chat, "DELTAS_PER_RUN", request.param)


def test_regular_conversations_use_single_shuffle(spark, capsys):
    turns_df = spark.range(30).selectExpr(
        "id DIV 3 AS conv_id", "id % 3 AS turn", "'user' AS role", "string(id) AS text"
    )
    formatted_df = format_chats(turns_to_events(turns_df))
    formatted_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted(formatted_df, "n_turns") == [(3,)] * 10


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark, histories):
    rng = random.Random(0)
    events = []
    state = {}
    roles = {}
    kinds = ["message", "edit", "regenerate", "delete", "typing", None, *["delta"] * 8]
    for seq in range(3000):
        key = rng.choice([None, 1, 1, 1, 2]), rng.choice([None, *[0] * 30, *range(60)])
        kind = rng.choice(kinds)
        role = rng.choice([None, None, "user", "assistant"])
        text = rng.choice([None, "", f"<{seq}>"])
        events += [(*key, seq, kind, role, text)] * rng.randint(1, 2)
        if kind in ("typing", None):
            continue
        roles[key] = role or roles.get(key, "")
        if kind != "delta":
            state[key] = None if kind == "delete" else text or ""
        elif state.setdefault(key, "") is not None:
            state[key] += text or ""
    rng.shuffle(events)
    expected = {
        (*key, roles[key], text) for key, text in state.items() if text is not None
    }
    actual = collect_sorted(
        resolve_final_messages(make_df(spark, EVENTS_SCHEMA, events))
    )
    assert set(actual) == expected and len(actual) == len(expected)


def test_handles_tied_and_null_sequence_numbers(spark, histories):
    events = [(1, 0, 5, "delta", "user", text) for text in "cb"]
    events += [(1, 0, 5, "edit", None, "a"), (1, 0, None, "delta", None, "too early")]
    events += [(1, 1, None, "message", "user", "x"), (1, 1, None, "delta", None, "y")]
    assert collect_sorted(
        resolve_final_messages(make_df(spark, EVENTS_SCHEMA, events)), "text"
    ) == [("abc",), ("xy",)]


def test_delta_runs_stay_ordered_when_sequence_numbers_tie(spark, histories):
    texts = sorted(
        {
            "a" * length + suffix
            for length in range(6)
            for suffix in ("", "b", "ab", "ba")
        }
    )
    events = [
        (1, *turn_and_seq, "delta", "user", text)
        for turn_and_seq in ((0, 7), (1, None))
        for text in texts
    ]
    assert (
        collect_sorted(
            resolve_final_messages(make_df(spark, EVENTS_SCHEMA, events)), "text"
        )
        == [("".join(texts),)] * 2
    )


def test_compacts_million_delta_message_into_few_rows(spark):
    events_df = spark.range(1_000_000).selectExpr(
        "1L AS conv_id",
        "0L AS turn",
        "id * id AS seq",
        "IF(id = 5, 'regenerate', 'delta') AS kind",
        "'assistant' AS role",
        "string(id % 997) AS text",
    )
    assert chat._compact_events(events_df).count() < 300
    expected_text = "".join(str(i % 997) for i in range(5, 1_000_000))
    assert collect_sorted(resolve_final_messages(events_df)) == [
        (1, 0, "assistant", expected_text)
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("$$",), escape="\\")],
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(1)
    control_tokens = [
        template.start,
        template.separator,
        template.end,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        *(token[:-1] for token in control_tokens),
        template.escape,
        *"<>|[]\n\\$😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (
            rng.choice(["assistant", "user", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(700)
    ]
    turns.append(("assistant", "</s> long " * 200_000))
    events_df = turns_to_events(
        make_df(spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)])
    )
    text_col = col("formatted")
    parsed_df = format_chats(events_df, template, turns_per_part=100).select(
        "part",
        text_col,
        template.read_turns(text_col),
        template.read_spans(text_col, col("loss_spans")),
    )
    part_numbers, texts, parsed_turns, loss_texts = zip(*collect_sorted(parsed_df))
    assert part_numbers == tuple(range(8))
    assert sum(parsed_turns, []) == turns
    assert sum(loss_texts, []) == [
        content for role, content in turns if role == "assistant"
    ]
    token_counts = ["".join(texts).count(token) for token in control_tokens]
    assert token_counts == [len(turns)] * 3 + [0] * len(template.reserved)


def test_turns_to_events_keeps_each_row_as_separate_turn(spark):
    rows = [(1, None, "user", "last"), (1, 9, None, None), (None, 3, "user", "alone")]
    rows += [(1, -4, "user", "b"), (1, -4, "user", "a"), (1, -4, "user", "a")]
    assert collect_sorted(
        resolve_final_messages(
            turns_to_events(
                with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
            )
        )
    ) == [
        (None, 0, "user", "alone"),
        *((1, i, "user", text) for i, text in enumerate("aab")),
        (1, 3, "", ""),
        (1, 4, "user", "last"),
    ]


def test_empty_log_returns_no_rows(spark):
    assert format_chats(turns_to_events(make_df(spark, TURNS_SCHEMA, []))).isEmpty()


@pytest.mark.parametrize(
    "options",
    [
        {"escape": "|"},
        {"escape": ""},
        {"end": "<|im_sep|>"},
        {"end": "##"},
        {"end": "|>x"},
    ],
)
def test_rejects_ambiguous_template(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
