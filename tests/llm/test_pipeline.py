from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import generate_prose
from tillmark.runtime import create_local_df, materialise

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_prose(100, 60)

# Synthetic documents, with a case targeting each stage.
TEXTS = {
    1: f"{generate_prose(1)}\n{PASSAGE}",
    2: None,
    3: "12345 67890 " * 20,
    4: generate_prose(4, 5),
    5: "buy the pills " * 40,
    6: f"{generate_prose(6)}\n{PASSAGE}\n{generate_prose(7)}",
    7: f"{generate_prose(1)}\n{PASSAGE}",
    8: generate_prose(8, 300),
    9: generate_prose(8, 300) + " with one more clause",
    10: generate_prose(10, 3000),
    11: "",
    None: generate_prose(12),
}


def table(spark, texts):
    rows = [
        (doc_id, text, None if doc_id == 8 else "en", None, len(text or ""))
        for doc_id, text in texts
    ]
    return create_local_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def stage_results(spark):
    docs = table(spark, [*TEXTS.items(), (10, TEXTS[10])])
    docs = docs.withColumns(
        dict.fromkeys(
            ["score", "kept", "removed_lines", "class_id", "row"], lit("mine")
        )
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialise(stage(spark, docs, "unused"))
    return results


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [0, 1, 4, 5, 6, 7, 8, 9, 10, 10]),
        ("quality_rules", [0, 1, 6, 7, 8, 9, 10, 10]),
        ("line_dedup", [0, 1, 6, 8, 9, 10, 10]),
        ("near_duplicates", [0, 1, 6, 8, 10, 10]),
    ],
)
def test_each_stage_drops_expected_rows_and_preserves_schema(
    stage_results, stage, kept
):
    rows = stage_results[stage].collect()
    assert sorted(row.doc_id or 0 for row in rows) == kept
    assert stage_results[stage].dtypes == stage_results["input"].dtypes
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in rows
    )


def test_only_duplicate_passage_is_removed_and_remaining_documents_are_packed(
    stage_results,
):
    texts = dict(stage_results["near_duplicates"].select("doc_id", "text").collect())
    assert texts == {
        **{doc_id: TEXTS[doc_id] for doc_id in texts},
        6: f"{generate_prose(6)}\n{generate_prose(7)}",
    }
    first_pieces = stage_results["best_fit_packing"].where("piece = 0").collect()
    assert sorted(row.doc_id or 0 for row in first_pieces) == [0, 1, 6, 8, 10, 10]


@pytest.mark.parametrize(
    "stage, n_rows", [*zip(dict(corpus_pipeline.STAGES).values(), [0, 0, 3, 3, 3])]
)
def test_each_stage_handles_null_and_empty_texts_in_isolation(spark, stage, n_rows):
    assert (
        stage(spark, table(spark, [(1, None), (2, ""), (None, None)]), "unused").count()
        == n_rows
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
