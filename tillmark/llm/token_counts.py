"""Token counting, cached by content digest to avoid re-encoding a text within or across runs."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillmark.llm.batches import make_text_udf
from tillmark.llm.frames import fetch_texts, find_hot_keys, salted_join, text_or_empty
from tillmark.llm.tokenising import TEXT_BYTES_PER_STEP, SharedTokenizer, TextEncoder
from tillmark.runtime import create_local_df, materialise
from tillmark.sources.files import Folder

CACHE_SCHEMA = "digest binary, n_tokens long"


class CountCache:
    """Append-only Parquet cache of token counts for one tokenizer version, keyed by content digest."""

    def __init__(self, spark: SparkSession, cache_dir: str, version: str):
        self._spark = spark
        self._folder = Folder(spark, cache_dir)
        self._name = f"tokenizer={version}"

    def read(self) -> DataFrame:
        """Read the cached counts. Concurrent runs may write duplicate digests, always with the same count."""
        if not self._folder.exists(self._name):
            return create_local_df(self._spark, [], CACHE_SCHEMA)
        return self._spark.read.schema(CACHE_SCHEMA).parquet(
            self._folder.path(self._name)
        )

    def append(self, counts: DataFrame) -> None:
        counts.write.mode("append").parquet(self._folder.path(self._name))


def _content_digest(tokenizer: SharedTokenizer) -> Column:
    """Return the SHA-256 of the text, normalised only in ways that cannot change this tokenizer's count."""
    text = text_or_empty()
    if tokenizer.words and tokenizer.words.drops_space:
        text = regexp_replace(text, r" [ \t-\r]+|[\t-\r][ \t-\r]*", " ")
    return unhex(sha2(text, 256))


def _token_count(tokenizer: SharedTokenizer) -> Column:
    def make_token_counter():
        encode = TextEncoder(tokenizer)
        return lambda texts: pc.list_value_length(encode(texts)).cast(pa.int64())

    return make_text_udf("long", make_token_counter, TEXT_BYTES_PER_STEP)("text")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` (a cache hit from an earlier run) for every row.

    Counts match ``tokenizers`` on the full text, without added special tokens, truncation or padding. Texts are
    hashed and their digests looked up in the cache under ``cache_dir`` for this tokenizer version. One text per
    missing digest is then fetched and encoded, and its count is appended to the cache. A run with few misses thus
    shuffles few texts, and one with none reads each text only once. An interrupted run leaves the cache valid.

    Null text is treated as empty, with 0 bytes and 0 tokens. Each input row produces one output row, even with a
    null or duplicate id, and empty input gives empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    cache = CountCache(spark, cache_dir, tokenizer.version)
    # Identifying a text needs a composite key: ids may be null or duplicated, and a 64-bit hash may collide.
    document_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("origin")
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    digests = materialise(
        docs.select(document_key, n_bytes, _content_digest(tokenizer).alias("digest"))
    )

    cached_counts = (
        cache.read().groupBy("digest").agg(F.min("n_tokens").alias("stored"))
    )
    distinct_digests = digests.groupBy("digest").agg(
        F.min("origin").alias("origin"), count("*").alias("count")
    )
    cache_lookup = materialise(distinct_digests.join(cached_counts, "digest", "left"))
    counts = cache_lookup.select(
        "digest",
        col("stored").alias("n_tokens"),
        col("stored").isNotNull().alias("cached"),
    )

    misses = cache_lookup.where(col("stored").isNull()).select("origin.*", "digest")
    if not misses.isEmpty():
        new_counts = materialise(
            fetch_texts(docs, misses).select(
                "digest", _token_count(tokenizer).alias("n_tokens")
            )
        )
        cache.append(new_counts)
        counts = counts.where("cached").unionByName(
            new_counts.withColumn("cached", lit(False))
        )

    doc_digests = digests.select("origin.doc_id", "n_bytes", "digest")
    doc_counts = salted_join(
        doc_digests, counts, find_hot_keys(cache_lookup, "digest"), spread_by="doc_id"
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached")
