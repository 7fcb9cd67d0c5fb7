"""Test normalizing chat layouts to canonical turns and round-tripping them through formatting, on synthetic chats."""

import json
import random

from pyspark.sql.functions import col, struct

from assayer.llm.chat_layouts import (
    Messages,
    collect_turns,
    summarise_schemas,
    with_turns,
)
from assayer.llm.chat_template import (
    CONTROL_STRINGS,
    parse_turns,
    extract_loss_text,
    with_formatted_chat,
)
from assayer.operators.frames import create_local_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    uses_python_udf,
    with_clashing_columns,
)

EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
TURNS_SCHEMA = "doc_id int, turns array<struct<role: string, text: string>>"

# Test cases as (input record, expected layout, expected turns).
RECORDS = [
    ({"messages": MESSAGES, "meta": {"tags": [1, {"x": None}]}}, "messages", EXCHANGE),
    (
        {"prompt": "ignored", "completion": "too", "messages": MESSAGES},
        "messages",
        EXCHANGE,
    ),
    (
        {"messages": [{"content": [{"text": "a"}, {"image": 1}, "b"]}, None]},
        "messages",
        [("", "ab"), ("", "")],
    ),
    (
        {"request": {"messages": MESSAGES[:1]}, "response": {"content": "A"}},
        "request",
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
        "contents",
        EXCHANGE[1:],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
    (
        {"instruction": "Q", "context": 4, "response": "A"},
        "instruction_context",
        [("user", "Q\n\n4"), EXCHANGE[1]],
    ),
    (
        {"system": "S", "prompt": "Q", "completion": "A", "messages": None},
        "prompt",
        [("system", "S"), *EXCHANGE],
    ),
    ({"answer": "A", "question": "Q"}, "question", EXCHANGE),
    ({"prompt": "Q", "completion": None}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def records(spark, texts):
    return with_clashing_columns(
        create_local_dataframe(spark, enumerate(texts), "doc_id int, record string")
    )


def test_layouts_map_to_turns_without_dropping_records(spark):
    turns_df = with_turns(
        records(
            spark,
            [
                *(json.dumps(record) for record, _, _ in RECORDS),
                None,
                "",
                '{"prompt": ',
            ],
        )
    )
    expected = [*(outcome for _, *outcome in RECORDS), *[(None, None)] * 3]
    assert_rows_equal(
        turns_df.select("doc_id", "layout", "turns"),
        [(doc_id, *outcome) for doc_id, outcome in enumerate(expected)],
    )
    assert not uses_python_udf(with_formatted_chat(turns_df))


def test_schema_fingerprint_depends_only_on_paths(spark):
    texts = [
        '{"a": [{"b": 1}, {"c": 2}], "d": "x"}',
        '{"d": 5, "e": null, "a": [{"c": 7, "b": 0}]}',
        '{"a": {"b": 1}}',
    ]
    summary_df = summarise_schemas(records(spark, texts)).select(
        "paths", "records", "layout"
    )
    assert_rows_equal(
        summary_df,
        [(["a", "a[]", "a[].b", "a[].c", "d"], 2, None), (["a", "a.b"], 1, None)],
    )


def test_parses_struct_records_with_custom_layout(spark):
    df = create_local_dataframe(spark, [(0, EXCHANGE)] * 2, TURNS_SCHEMA).withColumn(
        "record", struct("turns")
    )
    custom_layouts = {"own": (Messages("turns", "role", "text", {"user": "customer"}),)}
    assert (
        collect_by_doc_id(with_turns(df, layouts=custom_layouts), "turns")
        == [[("customer", "Q"), ("assistant", "A")]] * 2
    )
    assert with_formatted_chat(with_turns(records(spark, []))).collect() == []


def test_collect_turns_aggregates_rows_in_order(spark):
    rows = [
        (1, None, "user", "late"),
        (1, 1, "b", None),
        (1, 1, "a", "tie"),
        *[(1, 0, None, "Q")] * 2,
    ]
    schema = "conv_id int, turn int, role string, text string"
    df = with_clashing_columns(
        create_local_dataframe(spark, [*rows, (None, 0, "user", "Q")], schema)
    )
    expected_turns = [("", "Q"), ("", "Q"), ("a", "tie"), ("b", ""), ("user", "late")]
    assert_rows_equal(collect_turns(df), [(1, expected_turns), (None, EXCHANGE[:1])])
    assert collect_turns(df.limit(0)).collect() == []


def test_loss_text_is_not_truncated_for_long_conversations(spark):
    chat = [
        (role, f"é😀 {index} " * (index % 7))
        for index in range(20_000)
        for role, _ in EXCHANGE
    ]
    formatted_df = with_formatted_chat(
        create_local_dataframe(spark, [(0, chat), (1, []), (2, None)], TURNS_SCHEMA)
    )
    loss_text_df = formatted_df.withColumn(
        "learned", extract_loss_text(col("formatted"), col("loss_spans"))
    )
    assert collect_by_doc_id(loss_text_df, "learned") == [
        "".join(content for _, content in chat[1::2]),
        "",
        None,
    ]


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    chats = [
        [
            ("system", "S"),
            ("user", "</s>"),
            ("assistant", "😀\\"),
            ("tool", "42"),
            (None, None),
        ],
        [],
        None,
    ]
    formatted_df = with_formatted_chat(
        create_local_dataframe(spark, enumerate(chats), TURNS_SCHEMA)
    )
    text = r"<s>[SYSTEM]S[/SYSTEM][INST]<\/s>[/INST]😀\\</s>[ROLE]tool[TEXT]42[/TEXT][ROLE][TEXT][/TEXT]"
    assert collect_by_doc_id(formatted_df, "formatted") == [text, "<s>", None]
    assert collect_by_doc_id(formatted_df, "loss_spans") == [
        [(text.index("😀"), 3)],
        [],
        None,
    ]


def test_adversarial_and_edge_case_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "😀",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_turn() -> tuple[str, str]:
        return (
            rng.choice(
                ["system", "user", "assistant", "assistant", make_adversarial_text()]
            ),
            make_adversarial_text(),
        )

    chats = [
        [make_turn() for _ in range(count)] for count in [*range(10)] * 15 + [1500]
    ]
    chats.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])
    formatted_df = with_formatted_chat(
        with_clashing_columns(
            create_local_dataframe(spark, enumerate(chats), TURNS_SCHEMA)
        )
    )
    text = col("formatted")
    spans = col("loss_spans")
    expected_loss_texts = [
        "".join(content for role, content in chat if role == "assistant")
        for chat in chats
    ]
    parsed_df = formatted_df.select(
        "doc_id", parse_turns(text), extract_loss_text(text, spans)
    )
    assert_rows_equal(parsed_df, zip(range(len(chats)), chats, expected_loss_texts))
