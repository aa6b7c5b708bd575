from __future__ import annotations

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tillmark.llm import queries
from tillmark.llm.token_counts import count_tokens
from tillmark.llm.tokenising import resolve_tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def expected_counts(rows, tokenizer_file: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    counts = [
        (key, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for key, text in texts
    ]
    return sorted(counts, key=str)


def actual_counts(rows) -> list[tuple]:
    return sorted(((row.doc_id, row.n_bytes, row.n_tokens) for row in rows), key=str)


def test_counts_match_reference_tokenizer_on_edge_cases_and_skewed_data(
    spark, many_partitions, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 40_000), *[generate_prose(2)] * 300]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (4, "another text"),
        (None, "no id"),
        (None, None),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["digest", "origin", "n_tokens"], lit("x"))
    )
    counts_df = count_tokens(docs, resolve_tokenizer_path(WORDS), str(tmp_path))
    assert actual_counts(counts_df.collect()) == expected_counts(rows, WORDS)


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, tmp_path):
    def count_with_cache(
        texts: list[str], tokenizer_file: str
    ) -> tuple[list[bool], int]:
        rows = list(enumerate(texts))
        results = sorted(
            count_tokens(
                documents(spark, rows),
                resolve_tokenizer_path(tokenizer_file),
                str(tmp_path),
            ).collect()
        )
        assert actual_counts(results) == expected_counts(rows, tokenizer_file)
        return [row.cached for row in results], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert count_with_cache(["one two", "one two", "one \n two", "three"], WORDS) == (
        [False] * 4,
        2,
    )
    assert count_with_cache(["three", "one\ttwo", "four five six"], WORDS) == (
        [True, True, False],
        3,
    )
    assert count_with_cache(["four five six", "three"], WORDS) == ([True, True], 3)
    assert count_with_cache(["one two", "one \n two"], BYTES) == ([False, False], 5)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(WORDS), str(tmp_path)
        ).collect()
        == []
    )


def test_query_matches_reference_tokenizer_on_sample_documents(spark, small_data):
    rows = (
        queries.read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    results = queries.document_token_counts(spark, small_data).collect()
    assert actual_counts(results) == expected_counts(rows, WORDS)
    assert all(row.over_limit == (row.n_tokens > 2048) for row in results)
