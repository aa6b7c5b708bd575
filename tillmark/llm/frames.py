"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

MIN_ROWS_PER_SALT = 64
BLOOM_FILTER_WORDS = 1 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def indices(array: Column) -> Column:
    """Return the zero-based indices of an array, or an empty array if it has no elements."""
    return transform(array, lambda _, index: index)


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing any of the same name. The struct is evaluated once per row."""
    fields = inline(F.array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def collect_in_order(order_col: str, value_col: str) -> Column:
    """Aggregate each group's ``value_col`` into an array sorted by ``order_col``."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def summarise_texts(docs: DataFrame, summary: Column) -> DataFrame:
    """Return one row of ``doc_id``, ``text_hash`` and ``summary`` per id, so later steps need not carry the text.

    Rows with a null id are dropped. Duplicate ids are resolved by keeping the row with the lowest text hash.
    """
    summaries = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", xxhash64("text").alias("text_hash"), summary.alias("summary")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
    return summaries.withColumn("place", row_number).where("place = 1").drop("place")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and definite non-matches.

    Null keys never match. Each key in ``keys_df`` sets one bit in a Bloom filter of at most ``words`` 64-bit words,
    which bounds the broadcast size. Only the possible matches then need an exact join. The false positive rate
    grows with the key count: by default 1.5% for a million keys, and nearly 100% from a few hundred million.
    """
    key_hash = xxhash64(col(key).cast(df.schema.toNullable()[key].dataType))
    word_index = pmod(shiftright(key_hash, 6), lit(words))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        )
    )
    is_set = (
        col(key).isNotNull()
        & (word_index == col("sieve_word"))
        & (mask.bitwiseAND(col("sieve_bits")) != 0)
    )
    return df.join(bloom_filter, is_set, "left_semi"), df.join(
        bloom_filter, is_set, "left_anti"
    )


def fetch_texts(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join ``text`` from ``docs`` onto ``selected_df`` by ``doc_id`` (null-safe) and ``text_hash``.

    If fewer than half the rows are selected, a Bloom filter prunes texts at the scan. Texts are deduplicated before
    the shuffle to avoid skew and join fan-out. ``selected_df`` is read several times, so materialise it if costly.
    """
    selected_df = selected_df.withColumn("origin", struct("doc_id", "text_hash"))
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("origin")
    texts = docs.select(join_key, "text")
    # Bloom filtering costs a broadcast and deduplication sorts the texts. Use id counts to decide if each is worth it.
    n_rows, n_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    if 2 * selected_df.count() < n_rows:
        texts, _ = split_by_bloom_filter(texts, selected_df, "origin")
    if n_ids < n_rows:
        texts = texts.dropDuplicates(["origin"])
    return texts.join(selected_df.hint("shuffle_hash"), "origin").drop("origin")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Find keys whose ``count`` exceeds the target shuffle partition size, with the number of ``salts`` each needs.

    Each hot key has more rows than the average partition, so there are fewer hot keys than shuffle partitions.
    This makes the result safe to broadcast.
    """
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    limit = max(
        MIN_ROWS_PER_SALT,
        math.ceil(total_rows / get_shuffle_partitions(counts.sparkSession)),
    )
    return broadcast(
        counts.where(col("count") > limit).select(
            key, ceil(col("count") / limit).alias("salts")
        )
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on the first column of ``hot_keys``, salting hot keys in ``df`` and replicating their ``lookup`` rows."""
    key = hot_keys.columns[0]
    n_salts = coalesce("salts", lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "salt", pmod(xxhash64(spread_by), n_salts)
    )
    replicated_df = lookup.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )
