from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.corpus import documents
from tillmark.llm.frames import BLOOM_FILTER_WORDS, fetch_texts, split_by_bloom_filter


def ids(frame) -> list[int]:
    return sorted(row.id for row in frame.collect())


@pytest.mark.parametrize(
    "words, most_suspects", [(BLOOM_FILTER_WORDS, 1005), (64, 4000), (1, 10_000)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, words, most_suspects
):
    keys_df = spark.range(-5000, 5000, 10).select(col("id").cast("int"))
    candidates, non_matches = map(
        ids, split_by_bloom_filter(spark.range(-5000, 5000), keys_df, "id", words)
    )
    assert sorted(candidates + non_matches) == list(range(-5000, 5000))
    assert (
        set(range(-5000, 5000, 10)) <= set(candidates)
        and len(candidates) <= most_suspects
    )


def test_null_keys_never_match_and_empty_bloom_filter_matches_nothing(spark):
    nulls = spark.range(3).select(lit(None).cast("long").alias("id"))
    assert [
        df.count()
        for df in split_by_bloom_filter(
            nulls, spark.range(1000).union(nulls), "id", words=1
        )
    ] == [0, 3]
    assert list(
        map(ids, split_by_bloom_filter(spark.range(3), spark.range(0), "id"))
    ) == [[], [0, 1, 2]]


@pytest.mark.parametrize("copies", [2, 50])
def test_fetch_texts_returns_one_row_per_requested_row(spark, copies):
    rows = [(1, "repeated"), (1, "same id"), (None, "no id"), (2, None), (3, "")]
    docs = documents(spark, [*rows * copies, (4, "unwanted")])
    keys_df = documents(spark, [*rows, rows[0]]).select(
        "doc_id", xxhash64("text").alias("text_hash")
    )
    fetched = fetch_texts(docs, keys_df).select("doc_id", "text").collect()
    assert sorted(map(tuple, fetched), key=str) == sorted([*rows, rows[0]], key=str)
