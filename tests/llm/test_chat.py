"""Test chat layout normalization and chat template round trips. All conversations are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taktline.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    TurnSpec,
    collect_turns,
    with_canonical_turns,
)
from taktline.llm.chat_template import (
    ChatTemplate,
    compute_conversation_digests,
    with_formatted_chat,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows

RECORDS = {
    "messages": {
        "prompt": "a summary",
        "completion": "of the messages",
        "messages": [
            {"role": "user", "content": "Hi"},
            {"role": "assistant", "content": [{"text": "Ho"}]},
        ],
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Ho"},
        ]
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi"}]},
            {"role": "model", "parts": [{"text": "Ho"}]},
        ]
    },
    "exchanges": {"dialog": [{"user": "Hi", "assistant": "Ho"}]},
    "instruction": {
        "instruction": "Hi",
        "input": "",
        "output": "Ho",
        "meta": {"origin": ["a"]},
    },
    "task": {"instruction": "Hi", "context": None, "response": "Ho"},
    "completion": {"prompt": "Hi", "completion": "Ho", "system": ""},
    "preference": {"prompt": "Hi", "chosen": "Ho", "rejected": "No"},
    "reply": {"prompt": "Hi", "response": "Ho"},
    "question": {"question": "Hi", "answer": "Ho"},
}
SPECIAL_TOKEN_TEXTS = st.lists(
    st.sampled_from(
        [*"[]<>/\\s\n😀", "[INST]", "[/INST]", "</s>", "<s>", "INST", "<\\/s>"]
    )
).map("".join)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def convert_and_collect(spark, records, **options):
    texts = [
        (json.dumps(record) if isinstance(record, dict) else record,)
        for record in records
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(texts, "record string"), "turns", "text"
    )
    rows = collect_rows(
        with_canonical_turns(df, **options), "fingerprint", "layout", "turns"
    )
    return [
        (fingerprint, layout, turns and [tuple(turn.values()) for turn in turns])
        for fingerprint, layout, turns in rows
    ]


def test_all_layouts_normalize_to_same_turns(spark):
    actual = convert_and_collect(spark, RECORDS.values())
    assert (
        [layout for _, layout, _ in actual]
        == list(RECORDS)
        == [layout.name for layout in LAYOUTS]
    )
    assert all(turns == [("user", "Hi"), ("assistant", "Ho")] for _, _, turns in actual)


def test_fingerprint_depends_only_on_nested_paths(spark):
    records = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {}]},
        {"a": {"b": 1}, "c": 2},
    ]
    baseline, same_paths, different_paths = (
        fingerprint for fingerprint, _, _ in convert_and_collect(spark, records)
    )
    assert baseline == same_paths != different_paths


def test_handles_malformed_and_edge_case_records(spark):
    long_text = "x" * 3_000_000
    records = [None, "", "{broken", "[" * 100_000, "7", {"unknown": 1}]
    records += [
        {
            "system": "Be brief",
            "instruction": long_text,
            "input": "\ud800",
            "output": 42,
        }
    ]
    records += [
        {"messages": [{"role": None, "content": "Hi"}, None, {"role": "tool"}]}
    ] * 2
    assert [
        (bool(fingerprint), turns)
        for fingerprint, _, turns in convert_and_collect(spark, records)
    ] == [
        *[(False, None)] * 4,
        *[(True, None)] * 2,
        (
            True,
            [
                ("system", "Be brief"),
                ("user", f"{long_text}\n\n?"),
                ("assistant", "42"),
            ],
        ),
        *[(True, [("", "Hi"), ("tool", "")])] * 2,
    ]
    assert convert_and_collect(spark, []) == []


def test_supports_struct_column_with_custom_layout(spark):
    layout = ChatLayout(
        "ticket", ("ticket.body",), (TurnSpec(("ticket.body",), "user"),)
    )
    records = spark.sql(
        "SELECT struct(struct(body) AS ticket) AS entry FROM VALUES ('Help'), (NULL) AS t(body)"
    )
    actual = collect_rows(
        with_formatted_chat(with_canonical_turns(records, "entry", [layout])),
        "formatted",
    )
    assert actual == [("[INST]user[/INST]Help</s>",), ("[INST]user[/INST]</s>",)]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(st.just("assistant") | SPECIAL_TOKEN_TEXTS, SPECIAL_TOKEN_TEXTS),
        max_size=4,
    )
)
def test_template_escapes_special_tokens_and_round_trips(turns):
    template = ChatTemplate()
    formatted, spans = template.render(turns)
    assert [
        formatted.count(marker) for marker in ("[INST]", "[/INST]", "</s>", "<s>")
    ] == [len(turns)] * 3 + [0]
    assert template.parse(formatted) == turns
    loss_texts = [template.unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(closing="##")


def test_null_turns_format_as_empty_strings(spark):
    rows = [(None,), ([],), ([None, (None, None)],)]
    chats = spark.createDataFrame(
        rows, "turns array<struct<role: string, text: string>>"
    )
    actual = collect_rows(
        with_formatted_chat(with_conflicting_columns(chats, "formatted")),
        "formatted",
        "loss_spans",
    )
    assert actual == [("", []), ("", []), ("[INST][/INST]</s>", [])]


@pytest.mark.parametrize(
    ("part_turns", "part_bytes", "most_turns"), [(9, 200, 5), (1024, 1 << 20, 1024)]
)
def test_digests_are_independent_of_conversation_chunking(
    scattered, part_turns, part_bytes, most_turns
):
    conversations = {
        1: [
            (-1, "user", "</s>"),
            *[(0, "assistant", "b😀\\")] * 500,
            (0, "user", None),
            (None, None, "z"),
        ],
        2: [(turn, "assistant", str(turn)) for turn in range(3000)],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    chunks = collect_turns(
        with_conflicting_columns(scattered.createDataFrame(rows, TURN_SCHEMA), "part"),
        part_turns,
        part_bytes,
    )
    assert collect_rows(chunks.selectExpr("max(size(turns))")) == [(most_turns,)]
    actual = collect_rows(compute_conversation_digests(with_formatted_chat(chunks)))

    def compute_expected(indexed_turns):
        turns = [(role or "", text or "") for _, role, text in indexed_turns]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return [
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            len(ChatTemplate().render(turns)[0]),
        ]

    assert {conv_id: rest for conv_id, *rest in actual} == {
        key: compute_expected(turns) for key, turns in conversations.items()
    }


def test_empty_input_returns_no_digests(spark):
    assert (
        compute_conversation_digests(
            with_formatted_chat(collect_turns(spark.createDataFrame([], TURN_SCHEMA)))
        ).collect()
        == []
    )
