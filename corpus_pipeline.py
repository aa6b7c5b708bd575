"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. Each result is
checkpointed as Parquet in the cluster's shared directory and read back, so losing an executor only reruns tasks
of the current stage. All stages except the last preserve their input columns, including any extra ones, and every
stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillmark.llm.jaccard_join import deduplicate_by_similarity
from tillmark.llm.language import filter_by_language, train_language_model
from tillmark.llm.line_dedup import deduplicate_lines
from tillmark.llm.quality import filter_by_quality
from tillmark.llm.queries import read_corpus_table, build_packing_manifest
from tillmark.runtime import new_run_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep all documents it classifies confidently.

    Documents whose text is null or contains no letters are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped."""
    return filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and recompute ``n_chars``.

    A document is dropped only if this leaves it blank. Rows with a null text or id pass through unchanged.
    """
    return deduplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows that share an id are kept or dropped together.

    Rows with no words or a null id are not clustered and are kept.
    """
    return deduplicate_by_similarity(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk, with its position in a training sequence. Null text is treated as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_prose),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    run_dir = new_run_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
