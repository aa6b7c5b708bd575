"""Synthetic texts for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillmark.runtime import create_local_df

# Synthetic edge cases: unusual whitespace, special-token strings, contractions, non-Latin scripts, unknown characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "Hello, world.  Two spaces,\ttab\r\nand a trailing space ",
    "it's  they'll 'tis O'Neil'S don't.\nNew line.\n\nParagraph.\n Indented",
    "a  <|endoftext|> b<|endoftext|>\n<|startoftext|>x <|ENDOFTEXT|>",
    "naïve café ÉTÉ é ß×y ÷. no break thin  space\u0085 next İstanbul ΟΔΟΣ Привет, мир",
    "数据处理 🙂🙂 \U0001f9ec \x00 12345.678 $$$ ----",
]


def words(seed: int, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough that different seeds share no phrases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_prose(seed: int, count: int = 60) -> str:
    """Generate random text with enough English stop words to be treated as prose."""
    stop_words = ["the", "of", "and", "to", "in", "that", "with"]
    return " ".join(
        f"{stop_words[i % 7]} {word}" if i % 3 == 0 else word
        for i, word in enumerate(words(seed, count))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def to_string_array(values: Iterable[str | None]) -> pa.Array:
    return pa.array(list(values), pa.string())
