"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tillmark.llm import chat
from tillmark.llm.chat import (
    INSTRUCT_TEMPLATE,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tillmark.runtime import create_local_df


def formatted(spark, rows, **options):
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    examples = format_conversations(
        turns_df.withColumns({"segment": lit("x"), "turns": lit(1)}), **options
    )
    text = col("text")
    parsed_df = examples.withColumns(
        {"turns": parse_turns(text), "loss": extract_loss_text(text, col("loss_spans"))}
    )
    return parsed_df.orderBy("conv_id", "segment").collect()


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    turns = [
        ("system", "Be kind"),
        ("user", "Hi"),
        ("user", "a[0] </s>"),
        ("assistant", "🙂"),
        ("assistant", "Yes"),
    ]
    (example,) = formatted(
        spark, [(1, 10 * i, *turn) for i, turn in enumerate([*turns, ("tool", "7")])]
    )
    assert example.text == (
        "<s>[SYS]Be kind[/SYS][INST]Hi[SEP]a[0] &#60;/s>[/INST][ANS]🙂[SEP]Yes</s>[ROLE]tool[TEXT]7[/TEXT]"
    )
    assert [example.text[start:end] for start, end in example.loss_spans] == [
        "🙂",
        "Yes",
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        *"[]<>&#;\n\\🙂",
        "&#",
        "&#91;",
        "&#38;",
        "38;",
        "INST]",
        "/s>",
        "ok",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system"]
    convs = [
        [
            (rng.choice([*roles, fuzz_text()]), fuzz_text())
            for _ in range(rng.randint(1, 7))
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(convs)
        for i, turn in enumerate(turns)
    ]
    for turns, example in zip(convs, formatted(spark, rows), strict=True):
        assert example.turns == turns
        assert example.loss == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    without_id, with_id = formatted(spark, [*rows, (None, 0, "assistant", "x" * 10**6)])
    assert with_id.turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert without_id.loss == "x" * 10**6
    assert formatted(spark, []) == []


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns = [(("user", "assistant")[i % 2], str(i)) for i in range(2500)]
    examples = formatted(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    assert [(len(row.turns), row.n_segments) for row in examples] == [
        (1024, 3),
        (1024, 3),
        (452, 3),
    ]
    assert [turn for row in examples for turn in row.turns] == turns


def test_short_conversation_with_timestamp_turn_numbers_is_not_split(spark):
    (example,) = formatted(
        spark,
        [
            (1, 1_700_000_000_000, "user", "Hi"),
            (1, 1_700_000_004_000, "assistant", "Hello"),
        ],
    )
    assert (example.segment, example.n_segments, example.turns) == (
        0,
        1,
        [("user", "Hi"), ("assistant", "Hello")],
    )


@pytest.mark.parametrize("max_broadcast", [0, chat.MAX_BROADCAST_CONVERSATIONS])
def test_segment_size_is_bounded_for_any_turn_numbering(
    spark, many_partitions, monkeypatch, max_broadcast
):
    monkeypatch.setattr(chat, "MAX_BROADCAST_CONVERSATIONS", max_broadcast)
    convs = {
        None: [(i % 3, "user", str(i)) for i in range(100)],
        1: [(None, ("user", "assistant")[i % 2], str(i)) for i in range(50)]
        + [(-(2**63), "system", "first")],
        2: [(0, "user", "a"), *[(1, "assistant", "same")] * 70, (2, "user", "z")],
        3: [(i * 1000, "user", str(i)) for i in range(32)],
        4: [(i - 5, "user", str(i)) for i in range(33)],
        5: [(i, "user", "tie and gap") for i in (0, 0, *range(2, 20))],
        6: [(7, "user", str(i)) for i in range(16)],
    }
    expected = []
    for conv_id, conv in convs.items():
        turns = [
            turn[1:]
            for turn in sorted(
                conv, key=lambda turn: (turn[0] is None, turn[0] or 0, *turn[1:])
            )
        ]
        chunks = [turns[i : i + 16] for i in range(0, len(turns), 16)]
        expected += [
            (conv_id, segment, len(chunks), chunk)
            for segment, chunk in enumerate(chunks)
        ]
    examples = formatted(
        spark,
        [(key, *turn) for key, conv in convs.items() for turn in conv],
        turns_per_segment=16,
    )
    assert [
        (row.conv_id, row.segment, row.n_segments, row.turns) for row in examples
    ] == expected


def test_plan_has_no_python_udfs(spark, small_data, capsys):
    format_conversations(
        spark.read.parquet(f"{small_data}/conversations.parquet")
    ).explain("formatted")
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("change", [{"separator": "\n"}, {"begin": "</s>"}])
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError, match="markers"):
        replace(INSTRUCT_TEMPLATE, **change)
