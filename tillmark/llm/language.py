"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from tillmark.llm.batches import slice_text_batches, lengths_to_offsets, make_text_udf
from tillmark.llm.frames import with_struct_fields
from tillmark.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 512
TEXT_BYTES_PER_BATCH = 1 << 18

# 2^32 divided by the golden ratio, the usual multiplier of multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``max_order`` characters into ``2 ** bits`` buckets.

    Texts are lower-cased and non-letters are replaced with a separator. Separator-only n-grams carry no language
    signal, so they map to one extra bucket that is never counted or weighted.
    """

    max_order: int = 4
    bits: int = 16

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def sparse_rows(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return one CSR count matrix per n-gram order, as shared row offsets and per-order column indices."""
        padding = " " * self.max_order
        padded = [f"{padding}{text.lower()}{padding}" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(
            np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
        )[code_points]
        symbols = np.where(is_letter, code_points, np.uint32(_SEPARATOR))

        hashes = np.ones_like(symbols)
        has_letter = np.zeros_like(is_letter)
        columns = []
        for shift in range(self.max_order):
            length = len(symbols) - shift
            hashes = (hashes[:length] + symbols[shift:]) * _HASH_MULTIPLIER
            has_letter = has_letter[:length] | is_letter[shift:]
            columns.append(
                np.where(has_letter, hashes >> (32 - self.bits), self.buckets).astype(
                    np.intp
                )
            )
        return lengths_to_offsets([len(text) for text in padded])[:-1], columns


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes language classifier.

    ``log_likelihood`` has one row per language and one column per bucket, plus a zero column for separator-only
    n-grams.
    """

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for ``text``. Broadcast size is independent of corpus size."""
        hasher = self.hasher
        log_prior = self.log_prior
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        weights_bc = spark.sparkContext.broadcast(self.log_likelihood)

        def predict(texts: pa.Array) -> pa.Array:
            label_ids = np.full(len(texts), len(log_prior))
            posterior = np.zeros(len(texts))
            if len(log_prior):
                offsets, ngrams = hasher.sparse_rows(texts)
                scores = [
                    sum(
                        np.add.reduceat(row.take(columns), offsets)
                        for columns in ngrams
                    )
                    for row in weights_bc.value
                ]
                has_letter = np.logical_or.reduceat(
                    ngrams[0] != hasher.buckets, offsets
                )
                log_joint = (np.column_stack(scores) + log_prior)[has_letter]
                label_ids[has_letter] = log_joint.argmax(axis=1)
                posterior[has_letter] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels.take(label_ids), pa.array(posterior)], ["lang_pred", "score"]
            )

        return make_text_udf(
            "lang_pred string, score double", lambda: predict, TEXT_BYTES_PER_BATCH
        )("text")


def _count_ngrams(
    labelled: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    """Count n-grams per language and bucket. Pre-aggregating per partition avoids skew from a dominant language."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                total = totals.setdefault(
                    language, np.zeros(hasher.buckets + 1, np.int64)
                )
                language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for texts in slice_text_batches([language_texts], TEXT_BYTES_PER_BATCH):
                    for columns in hasher.sparse_rows(texts)[1]:
                        total += np.bincount(columns, minlength=len(total))
        for language, total in totals.items():
            nonzero = np.flatnonzero(total[:-1])
            yield pa.record_batch(
                {
                    "cell": languages.index(language) * hasher.buckets + nonzero,
                    "n": total[nonzero],
                }
            )

    cells = (
        labelled.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(len(languages) * hasher.buckets)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts.reshape(len(languages), hasher.buckets)


def train_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` of every row that has a non-null ``lang`` and at least one letter.

    Only aggregated counts are collected to the driver: at most ``MAX_LANGUAGES`` times the number of buckets.
    ``smoothing`` is added to every count. Rows are not deduplicated. If no row qualifies, the model has no languages.
    """
    labelled = docs.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    languages = sorted(doc_counts)
    ngram_counts = _count_ngrams(labelled, languages, hasher) + smoothing
    log_likelihood = np.pad(
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)), ((0, 0), (0, 1))
    )
    log_prior = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(hasher, tuple(languages), log_prior, log_likelihood)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability, ``score``, using the full ``text`` as the only input.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Rows are scored independently, so ids, duplicates and empty input need no
    special handling. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    return with_struct_fields(docs, model.prediction(docs.sparkSession))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model with no languages cannot classify anything, so
    in that case only texts without a letter are dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    scored = docs.select(
        struct("*").alias("row"), inline(array(model.prediction(docs.sparkSession)))
    )
    return scored.where(
        col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    ).select("row.*")
