from __future__ import annotations

import random
import re

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, words
from tests.support import assert_same_table
from tillmark.llm import queries
from tillmark.llm.quality import QualityRule, assess_quality, filter_by_quality
from tillmark.llm.quality_sql import DOCUMENT_TEXT_COUNTS


def assert_counts_match_sql(spark, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            queries.read_corpus_table(spark, data_dir, "documents").toArrow(),
        )
        expected = connection.sql(DOCUMENT_TEXT_COUNTS).to_arrow_table()
    actual = queries.document_quality(spark, data_dir).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    assert not any(row["base_failed"] and row["kept"] for row in actual.to_pylist())


def test_counts_match_sql_on_sample_documents(spark, medium_data):
    assert_counts_match_sql(spark, medium_data)


def test_counts_match_sql_on_edge_case_repetitive_and_long_texts(spark, tmp_path):
    rng, phrase = random.Random(0), words(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(["go"] * length) for length in (7, 8, 9, 19, 20)),
        *(" ".join(phrase + words(2, gap) + phrase) for gap in (69, 70)),
        *("".join(rng.choices(["a ", "b ", "a\n", " \t"], k=150)) for _ in range(30)),
        "line\nline\nline \n \n \nline\r\nline",
        generate_prose(3, 100_000) + " the end" * 5000,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_counts_match_sql(spark, str(tmp_path))


def test_each_rule_flags_only_its_own_violation(spark):
    # Each text is built to violate exactly one rule.
    violations = {
        "words": generate_prose(1, 10),
        "repeated_word_share": " ".join([generate_prose(1, 20)] * 2),
        "mean_word_length": f"{generate_prose(1, 30)} {'x' * 600}",
        "symbols_per_word": generate_prose(1).replace("the", "the #$%"),
        "stop_word_share": " ".join(words(1, 50)),
        "duplicate_line_share": generate_prose(1) + "\nBuy now" * 4,
        "bullet_line_share": "\n".join(
            f"- {generate_prose(seed, 6)}" for seed in range(9)
        ),
        "ellipsis_line_share": "\n".join(
            f"{generate_prose(seed, 6)}..." for seed in range(9)
        ),
    }
    results = (
        assess_quality(
            documents(spark, enumerate([*violations.values(), generate_prose(1)]))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        *(([name], False) for name in violations),
        ([], True),
    ]


def test_rules_agree_with_sample_labels(spark, medium_data):
    labels = queries.read_corpus_table(spark, medium_data, "labels")
    rows = (
        queries.document_quality(spark, medium_data)
        .where("n_words >= 20")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (
        rows.kept[rows.quality == 1].mean() > 0.99
        and rows.kept[rows.quality == 0].mean() < 0.05
    )


def test_preserves_extra_columns_and_duplicate_rows(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b c"), (2, None)])
    docs = docs.withColumns({"Kept": lit("mine"), "a.`b": lit(1)})
    rules = [QualityRule("words", 1, 2)]
    assessed_df = assess_quality(docs, rules)
    assert assessed_df.columns[:4] == ["doc_id", "text", "a.`b", "n_words"]
    assert sorted(row.kept for row in assessed_df.collect()) == [
        False,
        False,
        True,
        True,
    ]
    assert filter_by_quality(docs, rules).collect() == [(1, "a b", "mine", 1)] * 2
    assert filter_by_quality(docs, []).count() == 4
    assert assess_quality(documents(spark, [])).collect() == []


def test_plan_prunes_columns_and_has_no_shuffle_or_python_udfs(
    spark, small_data, capsys
):
    queries.document_quality(spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and "struct<doc_id:bigint,text:string>" in plan
    )


def test_rejects_unknown_measure():
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("charm", minimum=1)
