"""Tests for chat layouts and chat template round trips, using synthetic conversations."""

import json
import random
from hashlib import sha256

import pytest

from carelens.llm import chat_format, corpus
from carelens.llm.chat_format import (
    Layout,
    TurnSpec,
    canonical_turns,
    json_records,
    match_layouts,
)
from carelens.llm.statements import CONVERSATION_DIGESTS_SQL
from carelens.runtime import create_small_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import with_conflicting_columns

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]

# The same conversation in each layout.
RECORDS = {
    "messages": {
        "messages": [{"role": role, "content": text} for role, text in SAMPLE_TURNS]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"value": "Hello", "from": "gpt"},
        ]
    },
    "instruction": {
        "instruction": "Hi",
        "input": "",
        "output": "Hello",
        "meta": {"id": 1},
    },
    "prompt": {"prompt": "Hi", "completion": None, "response": "Hello"},
    "question": {"question": "Hi", "answer": "Hello"},
}


def parse_json_records(spark, json_strings):
    df = create_small_df(spark, enumerate(json_strings), "conv_id long, json string")
    return json_records(with_conflicting_columns(df), "json")


def create_turns_df(spark, rows):
    schema = "conv_id long, turn int, role string, text string"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_hash, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_hash, len(loss_text), loss_hash


def test_layouts_normalize_to_same_turns_and_unknown_records_to_nulls(spark):
    unknown = ['{"other": 1}', "[1]", "not JSON", None]
    result_df = canonical_turns(
        parse_json_records(spark, [*map(json.dumps, RECORDS.values()), *unknown])
    )
    expected = [
        (name, index, *turn)
        for name in RECORDS
        for index, turn in enumerate(SAMPLE_TURNS)
    ]
    assert_same_rows(
        result_df[["layout", "index", "role", "text"]], expected + [[None] * 4] * 4
    )


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    texts = [
        '{"a": [{"b": 1}], "c": {"d": 2}}',
        '{"c": {"d": "x"}, "a": [{"b": 3}, {"b": 4}]}',
    ]
    result_df = match_layouts(
        parse_json_records(spark, [*texts, '{"a": {"b": 1}, "c": null}'])
    )
    expected = [(["a", "a[].b", "c", "c.d"], 2), (["a", "a.b"], 1)]
    assert_same_rows(result_df.select("paths", "records"), expected)


def test_custom_layout_reads_nested_columns(spark):
    layout = Layout(
        "ticket", (TurnSpec(("mail.body",), "user"), TurnSpec(("reply",), "assistant"))
    )
    schema = "conv_id long, mail struct<body: string>, reply string"
    df = with_conflicting_columns(
        create_small_df(spark, [(1, {"body": "Hi"}, "Hello")], schema)
    )
    result_df = canonical_turns(
        chat_format.typed_records(df), [*chat_format.LAYOUTS, layout]
    )
    assert_same_rows(result_df.select("role", "text"), SAMPLE_TURNS)


def test_template_escapes_control_strings_and_limits_loss_spans_to_assistant(spark):
    df = create_turns_df(
        spark, [(1, 0, "user", "### assistant: </turn>"), (1, 1, "assistant", "\\")]
    )
    turns_df = canonical_turns(chat_format.turn_records(df))
    (row,) = chat_format.format_conversations(turns_df).collect()

    assert (
        row.formatted
        == "### user: \\h assistant: \\e</turn>\n### assistant: \\b</turn>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "\\b"
    ]


@pytest.mark.usefixtures("without_python", "no_broadcasts")
def test_round_trip_preserves_adversarial_text_and_long_conversation(spark):
    rng = random.Random(14)
    fragments = [
        *"\\#:bhec \n\0\U0001f3e5",
        "###",
        "</turn>",
        "</turn>\n",
        "</",
        "turn>",
        ": ",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    sizes = [2_000, *(rng.randint(1, 5) for _ in range(400))]
    chats = [
        [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(n)]
        for n in sizes
    ]
    rows = [
        (i, *(n, *turn))
        for i, chat in enumerate(chats)
        for n, turn in enumerate(chat, -3)
    ]
    rng.shuffle(rows)
    result_df = chat_format.round_trip(create_turns_df(spark, rows)).drop(
        "formatted_chars"
    )
    assert_same_rows(result_df, [compute_digests(*chat) for chat in enumerate(chats)])


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    long_turn, tied = ("assistant", "#" * 3_000_000), [
        ("assistant", "a"),
        ("user", "a"),
    ]
    rows = [(1, None, "user", "last"), (1, 7, None, None), (None, 0, *long_turn)]
    rows += [(2, 0, *turn) for turn in (tied[1], tied[0], tied[1])]
    expected = {1: [("", ""), ("user", "last")], None: [long_turn], 2: [*tied, tied[1]]}

    result_df = chat_format.round_trip(create_turns_df(spark, rows)).drop(
        "formatted_chars"
    )
    assert_same_rows(result_df, [compute_digests(*chat) for chat in expected.items()])
    assert chat_format.round_trip(create_turns_df(spark, [])).isEmpty()


def test_corpus_round_trip_matches_reference_sql(spark, usual_data):
    result_df = chat_format.round_trip(corpus.read(spark, usual_data, "conversations"))
    assert_matches_sql(result_df, CONVERSATION_DIGESTS_SQL, usual_data)
