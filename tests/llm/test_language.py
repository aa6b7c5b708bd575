from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents
from tillmark.llm import queries
from tillmark.llm.language import (
    NgramHasher,
    identify_language,
    filter_by_language,
    train_language_model,
)
from tillmark.runtime import create_local_df

LABELLED_TEXTS = [
    ("en", "The cat sat on the mat."),
    ("en", "What is the weather like?"),
    ("en", "What is the weather like?"),
    ("de", "Die Katze saß auf der Matte."),
    ("ru", "Кошка сидела на коврике."),
]


def trained(spark, rows, hasher=NgramHasher()):
    return train_language_model(
        create_local_df(spark, rows, "lang string, text string").repartition(3), hasher
    )


def extract_ngrams(text: str) -> list[str]:
    padded = (
        "  " + "".join(char if char.isalpha() else " " for char in text.lower()) + "  "
    )
    return [
        gram
        for order in (1, 2)
        for i in range(len(padded) - 1)
        if (gram := padded[i : i + order]).strip()
    ]


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    hasher = NgramHasher(max_order=2, bits=20)
    model = trained(
        spark,
        [*LABELLED_TEXTS, (None, "unlabelled"), ("fr", None), ("es", "123")],
        hasher,
    )
    texts = ["at", "ATTE", "ка", "s. a", "zq"]
    predictions = (
        identify_language(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("de", "en", "ru")
    for text, row in zip(texts, predictions):
        joint = {}
        for language, n_texts in Counter(
            language for language, _ in LABELLED_TEXTS
        ).items():
            counts = Counter(
                gram
                for label, doc in LABELLED_TEXTS
                if label == language
                for gram in extract_ngrams(doc)
            )
            total = counts.total() + 0.1 * hasher.buckets
            joint[language] = n_texts * math.prod(
                (counts[gram] + 0.1) / total for gram in extract_ngrams(text)
            )
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(max(joint.values()) / sum(joint.values()))


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(spark):
    long_text = "the weather " * 30_000 + "кошка сидела " * 60_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 🙂"),
        (None, long_text),
        (5, "the cat"),
        (5, "the cat"),
    ]
    docs = documents(spark, rows).withColumns({"score": lit("mine"), "row": lit(0)})
    model = trained(spark, LABELLED_TEXTS)
    predictions_df = identify_language(docs, model)
    assert predictions_df.columns == ["doc_id", "text", "row", "lang_pred", "score"]
    actual = sorted(
        (row.doc_id or 0, row.lang_pred, round(row.score))
        for row in predictions_df.collect()
    )
    assert actual == [
        (0, "ru", 1),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (5, "en", 1),
        (5, "en", 1),
    ]
    assert filter_by_language(docs, model).count() == 3
    assert (
        filter_by_language(docs, model, ["en"]).collect()
        == [(5, "the cat", "mine", 0)] * 2
    )


def test_tie_predicts_first_language_and_is_dropped_as_low_confidence(spark):
    model = trained(spark, [("nn", "same"), ("nb", "same")])
    docs = documents(spark, [(1, "same")])
    assert identify_language(docs, model).first()[2:] == ("nb", 0.5)
    assert filter_by_language(docs, model).collect() == []


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark):
    model = trained(spark, [])
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert {row[2:] for row in identify_language(docs, model).collect()} == {
        ("und", 0.0)
    }
    assert filter_by_language(docs, model).collect() == [(1, "words")]
    assert identify_language(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs = queries.read_corpus_table(spark, medium_data, "documents").toPandas()
    rows = docs.merge(
        queries.document_languages(spark, medium_data).toPandas(), validate="one_to_one"
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.doc_id
    ]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98

    docs.assign(lang=np.where(rows.held_out, "xx", docs.lang)).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert docs.merge(
        queries.document_languages(spark, str(tmp_path)).toPandas()
    ).equals(rows)
