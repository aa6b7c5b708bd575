"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams.

Features and scores are Spark expressions and training uses MLlib, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillmark.errors import DataError
from tillmark.llm.frames import let, text_or_empty, with_struct_fields
from tillmark.runtime import materialise

ALLOW, BLOCK = "allow", "block"
NGRAM_ORDERS = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_url_parts(url: Column) -> Column:
    """Parse a URL into a struct of ``host`` (after the first ``://``, ASCII-lowercased) and ``path``."""
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return struct(
        host.alias("host"), regexp_extract(url, _HOST_AND_PATH, 2).alias("path")
    )


def _ngram_hashes(parts: Column) -> Column:
    """Return the distinct n-gram hashes of the host and path. The same n-gram hashes differently in each field."""

    def hash_ngrams(field: str, order: int) -> Column:
        padded = concat(lit("^"), parts[field], lit("$"))
        # A lookahead finds overlapping n-grams in one pass, whereas each substring call would rescan from the start.
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."), 1)
        return transform(ngrams, lambda ngram: xxhash64(lit(field), ngram))

    return array_distinct(
        concat(
            *(
                hash_ngrams(field, order)
                for field in ("host", "path")
                for order in NGRAM_ORDERS
            )
        )
    )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket, so its size does not depend on the data."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, parts: Column) -> Column:
        # Spark constant-folds this into one array literal, which avoids a JVM call per weight.
        weights = split(lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )

        def add_weight(acc: Column, ngram_hash: Column) -> Column:
            return acc + get(weights, pmod(F.hash(ngram_hash), lit(len(self.weights))))

        return 1 / (
            1 + exp(-aggregate(_ngram_hashes(parts), lit(self.intercept), add_weight))
        )


def train_url_model(
    labelled: DataFrame,
    buckets: int = 1 << 15,
    penalty: float = 1e-3,
    max_rows: int = 100_000,
) -> UrlModel:
    """Fit a logistic regression on rows of ``url`` and boolean ``blocked``, with an L2 ``penalty``.

    Rows with nulls and duplicate rows are dropped, then at most ``max_rows`` rows are sampled by hash.
    Raises ``DataError`` unless both classes are present.
    """
    sample = (
        labelled.select("url", "blocked")
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "blocked")
        .limit(max_rows)
    )
    examples = materialise(
        sample.select(
            let(parse_url_parts(col("url")), _ngram_hashes).alias("grams"),
            col("blocked").cast("double").alias("label"),
        )
    )
    if tuple(examples.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise DataError("the labelled URLs must include blocked and allowed ones")
    # Scoring relies on HashingTF mapping a long to bucket pmod(hash(x), buckets).
    vectors = HashingTF(
        numFeatures=buckets, inputCol="grams", outputCol="features"
    ).transform(examples)
    model = LogisticRegression(regParam=penalty, standardization=False, tol=1e-4).fit(
        vectors
    )
    return UrlModel(tuple(model.coefficients.toArray().tolist()), model.intercept)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``, with no shuffle.

    The longest matching rule takes precedence; ties go to the longer host, then to ``block``. If no rule matches,
    the verdict is ``block`` when the probability is at least ``threshold``.

    A URL that is null or has no ``://`` has an empty host and path, matches no rule and is scored by the model's
    intercept. Rows are classified independently, so ids, duplicates and empty input need no special handling.
    Existing columns with the output names are overwritten.
    """
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )

    def classify(parts: Column) -> Column:
        host, path = parts["host"], parts["path"]
        matches = (
            when(rule.fits(host, path), lit([rule.name, rule.verdict]))
            for rule in ranked_rules
        )
        best_match = coalesce(*matches, lit(None).cast("array<string>"))
        return let(
            model.block_probability(parts),
            lambda probability: struct(
                host.alias("host"),
                path.alias("path"),
                best_match[0].alias("rule"),
                coalesce(
                    best_match[1],
                    when(probability >= threshold, BLOCK).otherwise(ALLOW),
                ).alias("verdict"),
                probability.alias("block_probability"),
            ),
        )

    return with_struct_fields(
        pages, let(parse_url_parts(text_or_empty("url")), classify)
    )
