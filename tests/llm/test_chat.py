"""Tests for chat formatting. All conversations are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starledger.llm.chat import (
    MessageLayout,
    ChatTemplate,
    format_chats,
    collect_turns,
    profile_schemas,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


RECORDS = [
    (messages(EXCHANGE), "messages", EXCHANGE),
    (
        {"prompt": "P", "completion": "C", "meta": {"id": 1}} | messages(EXCHANGE),
        "messages",
        EXCHANGE,
    ),
    (messages([(None, None), ("tool", 5)]), "messages", [("", ""), ("tool", "5")]),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}, {"text": "B"}]}]},
        "parts",
        [("assistant", "AB")],
    ),
    (
        messages([("user", [{"text": "Q"}, {"text": "R"}]), EXCHANGE[1]]),
        "messages",
        [("user", "QR"), EXCHANGE[1]],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        "instruction_response",
        [("user", "Q\n\nC"), EXCHANGE[1]],
    ),
    (
        {"system": "S", "prompt": "Q", "completion": "A"},
        "completion",
        [("system", "S"), *EXCHANGE],
    ),
    ({"question": "Q", "answer": None}, "question", [("user", "Q"), ("assistant", "")]),
    ({"messages": []}, None, None),
    ({"title": "no chat"}, None, None),
    ([1, 2], None, None),
    ('{"messages": [', None, None),
    ("", None, None),
    (None, None, None),
]


def records(spark, payloads, ids=None):
    texts = [
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    ]
    columns = {
        "conv_id": pa.array(ids or range(len(texts)), pa.int64()),
        "record": pa.array(texts, pa.string()),
    }
    return with_conflicting_columns(spark, pa.table(columns))


def to_role_text_pairs(turns: list[dict] | None) -> list[tuple] | None:
    return None if turns is None else [(turn["role"], turn["text"]) for turn in turns]


def test_normalizes_each_layout_to_canonical_turns(spark):
    rows = collect_dicts(
        format_chats(records(spark, [record for record, _, _ in RECORDS])).orderBy(
            "conv_id"
        )
    )
    assert [(row["layout"], to_role_text_pairs(row["turns"])) for row in rows] == [
        case[1:] for case in RECORDS
    ]
    assert rows[0]["formatted"] == "### user:\nQ</turn>\n### assistant:\nA</turn>\n"
    assert rows[0]["loss_spans"] == [{"start": 34, "end": 35}]
    assert rows[-1]["formatted"] is None


def test_schema_fingerprint_depends_only_on_json_paths(spark):
    same_schema_records = [
        {"a": 1, "b": [{"c": "x"}]},
        {"b": [{"c": None}, {"c": 2}], "a": "other"},
    ]
    profiles = collect_dicts(
        profile_schemas(
            records(spark, [*same_schema_records, {"a": 1, "b": {"c": "x"}}])
        )
    )
    assert {tuple(row["paths"]): row["n_records"] for row in profiles} == {
        ("a", "b", "b[]", "b[].c"): 2,
        ("a", "b", "b.c"): 1,
    }
    assert len({row["fingerprint"] for row in profiles}) == 2


def test_layout_supports_deeply_nested_paths(spark):
    layout = MessageLayout(
        "wrapped", "log.request.body.messages", "author.role", "text"
    )
    record = {
        "log": {
            "request": {
                "body": {"messages": [{"author": {"role": "user"}, "text": "Q"}]}
            }
        }
    }
    [row] = collect_dicts(format_chats(records(spark, [record]), layouts=[layout]))
    assert (row["layout"], to_role_text_pairs(row["turns"])) == (
        "wrapped",
        [("user", "Q")],
    )


def test_custom_layout_preserves_duplicate_rows_and_null_ids(spark):
    layout = MessageLayout(
        "thread", "thread.posts", "by.kind", "body", roles=[("bot", "assistant")]
    )
    record = {"thread": {"posts": [{"by": {"kind": "bot"}, "body": "A"}]}}
    rows = collect_dicts(
        format_chats(records(spark, [record] * 3, ids=[1, 1, None]), layouts=[layout])
    )
    assert [to_role_text_pairs(row["turns"]) for row in rows] == [
        [("assistant", "A")]
    ] * 3


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "\n", "<|end|>\n")]
)
def test_template_round_trip_resists_delimiter_injection(spark, template):
    rng = random.Random(1)
    fragments = [
        *"\\#:\n 012<\ufeff\N{KEY}",
        "###",
        "</turn>",
        "</turn>\n### user:\n",
        "<|end|>\n",
        "<|start|>",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(n)]
        for n in [*range(1, 60), 5_000]
    ]
    chats.append([("assistant", "long " * 200_000)])
    formatted = col("formatted")
    parsed_df = format_chats(records(spark, map(messages, chats)), template).select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        template.trained_texts(formatted, col("loss_spans")).alias("trained"),
    )
    assert {
        row["conv_id"]: (to_role_text_pairs(row["turns"]), row["trained"])
        for row in collect_dicts(parsed_df)
    } == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in enumerate(chats)
    }


def test_collect_turns_orders_turns_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "b", "x"),
        (1, 2, "a", "y"),
        (1, 2, "a", "y"),
        (1, 0, None, None),
    ]
    df = spark.createDataFrame(
        [*rows, (None, 0, "user", "z")],
        "conv_id long, turn long, role string, text string",
    )
    assert {
        row["conv_id"]: to_role_text_pairs(row["turns"])
        for row in collect_dicts(collect_turns(df))
    } == {
        1: [("", ""), ("a", "y"), ("a", "y"), ("b", "x"), ("user", "last")],
        None: [("user", "z")],
    }


def test_empty_input_returns_no_rows(spark):
    assert format_chats(records(spark, [])).isEmpty()
