"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    size,
    xxhash64,
)

from tillmark.llm.jaccard_join import jaccard_join
from tillmark.llm.language import identify_language, train_language_model
from tillmark.llm.line_dedup import remove_repeated_lines
from tillmark.llm.neighbours import nearest_neighbours
from tillmark.llm.packing import pack, tokenise_into_pieces
from tillmark.llm.quality import BASE_RULES, assess_quality
from tillmark.llm.sentence_pieces import SentencePieceCodec
from tillmark.llm.token_counts import count_tokens
from tillmark.llm.tokenising import resolve_tokenizer_path
from tillmark.runtime import new_run_folder

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into context-length sequences and return each piece's position and token id checksum."""
    pieces = tokenise_into_pieces(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        CONTEXT_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens and flag documents over the context length. Without ``cache_dir`` the cache starts empty."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    counts = count_tokens(docs, tokenizer_path, cache_dir or new_run_folder(spark))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the prose rules. ``base_failed`` flags very short or highly repetitive text."""
    base_measures = lit([rule.measure for rule in BASE_RULES])
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_measures).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 80% of them; the rest are flagged ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth id, searching all embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 100 == 0), k=10
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and check whether its ``ids`` decode back to the original text."""
    codec = SentencePieceCodec(
        spark, resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return codec.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_chunks",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (xxhash64(codec.decode("ids")) == col("text_hash")).alias("round_trip"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each document's text by removing blocks of lines that appear in an earlier document."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))
