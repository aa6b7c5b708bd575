"""Rule-based quality filtering: a table of thresholds compiled into a single Spark expression."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    get,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillmark.llm.frames import indices, let, text_or_empty, with_struct_fields

REPEAT_WINDOW = 8

_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
_PUNCTUATION = ".,;:!?\"'()"
_BULLET_LINE = r"^\s*[-*•‣◦▪]"
_ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"

# The most common function words in English, French, German and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with on as be by at this are from or an have not we you he she they i
    de la le et les des en un du une que pour est par qui dans au sur pas avec il elle ce ne nous vous
    der die und in den von zu das sich mit auf des für im ist dem nicht ein eine als auch es an er sie wir ich
    de la que el en y los se las del un por con no una para es su al lo como
    """.split())


def _ratio_measure(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: coalesce(
        try_divide(counts[numerator], counts[denominator]), lit(0.0)
    )


# Measures available to rules, computed from a text's counts. A ratio with a zero denominator is 0.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts["n_words"],
    "mean_word_length": _ratio_measure("word_chars", "n_words"),
    "symbols_per_word": _ratio_measure("n_symbols", "n_words"),
    "stop_word_share": _ratio_measure("n_stop_words", "n_words"),
    "repeated_word_share": _ratio_measure("n_repeat_words", "n_words"),
    "duplicate_line_share": _ratio_measure("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio_measure("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio_measure("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive lower and upper bounds for a measure. None leaves that side unbounded."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None

    def __post_init__(self):
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(MEASURES)}"
            )

    def is_broken(self, counts: Column) -> Column:
        value = MEASURES[self.measure](counts)
        too_low = lit(False) if self.minimum is None else value < self.minimum
        return too_low if self.maximum is None else too_low | (value > self.maximum)


# Reject very short or highly repetitive text, which is unusable in any language or genre.
BASE_RULES = (
    QualityRule("words", minimum=20),
    QualityRule("repeated_word_share", maximum=0.3),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", minimum=2.5, maximum=12),
    QualityRule("symbols_per_word", maximum=0.1),
    QualityRule("stop_word_share", minimum=0.03),
    QualityRule("duplicate_line_share", maximum=0.5),
    QualityRule("bullet_line_share", maximum=0.9),
    QualityRule("ellipsis_line_share", maximum=0.5),
)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order. ``windows`` must be sorted."""

    def is_duplicate(window: Column, idx: Column) -> Column:
        previous = get(windows, idx - 1)
        following = get(windows, idx + 1)
        return window["words"].eqNullSafe(previous["words"]) | window[
            "words"
        ].eqNullSafe(following["words"])

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the ascending ``starts``, counting overlaps only once."""
    lengths = transform(
        starts,
        lambda start, idx: least(get(starts, idx + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once.

    Most texts have no duplicate window hashes and short-circuit to 0. For the rest, the windows are sorted and
    compared word by word, so the count is exact and costs O(n log n).
    """

    def get_window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda digest, start: struct(
                digest, get_window(start).alias("words"), start.alias("start")
            ),
        )
        exact_count = let(
            let(sort_array(windows), _repeated_window_starts), _count_covered_words
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            exact_count
        )

    starts = indices(F.slice(words, REPEAT_WINDOW, size(words)))
    return let(
        transform(starts, lambda start: xxhash64(get_window(start))), count_from_hashes
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of counts. Words are split on ASCII whitespace and lines on ``\\n``; blank lines are ignored."""

    def is_stop_word(word: Column) -> Column:
        return lower(btrim(word, lit(_PUNCTUATION))).isin(sorted(stop_words))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(F.filter(words, is_stop_word)),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    all_words = regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def evaluate_quality_rules(
    rules: Sequence[QualityRule] = PROSE_RULES, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct with the counts for ``text``, ``failed_rules`` (as measure names) and the ``kept`` flag."""

    def apply_rules(counts: Column) -> Column:
        results = array(
            *(when(rule.is_broken(counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        failed = F.filter(results, lambda measure: measure.isNotNull())
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return let(text_counts(text_or_empty(), stop_words), apply_rules)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts over each full ``text``, plus ``failed_rules`` and ``kept``, without a shuffle or UDF.

    Null text is treated as empty, so all its counts are 0. Rows are evaluated independently, so ids, duplicates and
    empty input need no special handling. Existing columns with the same names as the outputs are overwritten. The
    default rules expect prose in a language covered by ``stop_words``.
    """
    return with_struct_fields(docs, evaluate_quality_rules(rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    return docs.where(evaluate_quality_rules(rules, stop_words)["kept"])
