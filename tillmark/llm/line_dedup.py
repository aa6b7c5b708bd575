"""Line deduplication by pairwise alignment: remove blocks of lines that already appear in an earlier document.

Documents are compared by the 64-bit hashes of their lines. Long documents are aligned in overlapping sections,
which bounds the cost per pair even when many documents quote the same very large document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillmark.llm.batches import make_text_udf
from tillmark.llm.frames import (
    find_hot_keys,
    indices,
    let,
    salted_join,
    summarise_texts,
)
from tillmark.llm.patience import common_blocks
from tillmark.runtime import materialise

MAX_CHANCE_FREQUENCY = 32
MAX_RARE_FREQUENCY = 32
LINES_PER_SECTION = 128
TEXT_BYTES_PER_BATCH = 4 << 20

# A line at least this long is not a single word even without spaces, e.g. a URL or a script written without spaces.
MIN_PHRASE_BYTES = 20

_LINE_DTYPE = np.dtype([("hash", "<u8"), ("is_word", "?"), ("number", "<i4")])
_SECTIONS_DDL = "array<struct<lines: binary, anchors: array<long>, starts: array<int>, is_new: array<boolean>>>"
_ANCHOR_FIELDS = {
    "anchors": pa.list_(pa.int64()),
    "starts": pa.list_(pa.int32()),
    "is_new": pa.list_(pa.bool_()),
}
_SECTIONS_ARROW_TYPE = pa.list_(pa.struct({"lines": pa.binary(), **_ANCHOR_FIELDS}))


def _is_word(line: str) -> bool:
    return (
        len(line) < MIN_PHRASE_BYTES
        and len(line.encode()) < MIN_PHRASE_BYTES
        and len(line.split()) == 1
    )


def _split_into_sections(text: str, lines_per_section: int) -> list[tuple]:
    """Split a text's non-blank lines into sections that overlap by one line, each with the anchors starting in it.

    Every line hash is an anchor. Two adjacent lines are also hashed together when both are needed to decide whether
    a single-word line, or the blank lines between them, belong to a block. Each anchor has its offset in the section
    and a flag marking its first occurrence in the text, which is used to compute document frequency.
    """
    stripped = enumerate(line.strip() for line in text.split("\n"))
    lines = np.array(
        [
            (xxh3_64_intdigest(line.encode()), _is_word(line), i)
            for i, line in stripped
            if line
        ],
        _LINE_DTYPE,
    )
    if len(lines) == 1:
        # A match on the entire text is never treated as coincidental, however short it is.
        lines["is_word"] = False
    sections, seen = [], set()
    for start in range(0, len(lines), lines_per_section):
        section, anchors = lines[start : start + lines_per_section + 1], []
        hashes, is_word, line_numbers = zip(*section.tolist())
        hash_bytes = section["hash"].tobytes()
        bigram_anchors = (
            (i, xxh3_64_intdigest(hash_bytes[8 * i : 8 * i + 16]))
            for i in range(len(section) - 1)
            if is_word[i] or is_word[i + 1] or line_numbers[i + 1] > line_numbers[i] + 1
        )
        for offset, anchor in (*enumerate(hashes[:lines_per_section]), *bigram_anchors):
            anchors.append((anchor - (1 << 63), offset, anchor not in seen))
            seen.add(anchor)
        sections.append((section.tobytes(), *zip(*anchors)))
    return sections


def _find_overlapping_pairs(
    sections: DataFrame, rare_up_to: int, chance_up_to: int
) -> DataFrame:
    """Pair each ``section`` with ``partner`` sections of earlier documents, with their shared anchors as ``seeds``.

    Each anchor occurrence selects one partner, so the number of pairs grows linearly. Occurrences of a rare anchor
    are sorted and paired with the preceding document, which is the most similar one in a chain of revisions. To
    avoid skew, occurrences of a frequent anchor are never grouped into one task: they are all paired with the first
    occurrence, found by partial aggregation. ``boilerplate`` lists the offsets of anchors that appear in more than
    ``chance_up_to`` documents.
    """
    anchors = inline(arrays_zip(*_ANCHOR_FIELDS)).alias("anchor", "at", "is_new")
    occurrences = sections.select("section", anchors).select(
        "anchor",
        "is_new",
        col("section.doc_id").alias("doc_id"),
        struct("section", "at").alias("place"),
    )
    shared_anchors = materialise(
        occurrences.groupBy("anchor")
        .agg(
            count("*").alias("count"),
            (count_if("is_new") > chance_up_to).alias("is_boilerplate"),
            F.min("place").alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .where("last_id > first.section.doc_id")
        .drop("last_id")
    )
    shared_occurrences = salted_join(
        occurrences,
        shared_anchors,
        find_hot_keys(shared_anchors, "anchor"),
        spread_by="place",
    )

    is_rare = col("count") <= rare_up_to
    earlier_docs_window = (
        Window.partitionBy("anchor", when(~is_rare, col("place")))
        .orderBy(col("doc_id").cast("decimal(20)"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    source = when(is_rare, F.max("place").over(earlier_docs_window)).otherwise(
        col("first")
    )
    return (
        shared_occurrences.withColumn("source", source)
        .where("source.section.doc_id < doc_id")
        .groupBy(
            col("place.section").alias("section"),
            col("source.section").alias("partner"),
        )
        .agg(
            collect_list(array("place.at", "source.at")).alias("seeds"),
            collect_list(when(col("is_boilerplate"), col("place.at"))).alias(
                "boilerplate"
            ),
        )
    )


def _aligned_line_numbers() -> Column:
    def align_pair(
        lines: bytes,
        partner_lines: bytes,
        seeds: list[list[int]],
        boilerplate: list[int],
    ) -> list[int]:
        hashes, is_word, line_numbers = zip(*np.frombuffer(lines, _LINE_DTYPE).tolist())
        blocks = common_blocks(
            hashes, np.frombuffer(partner_lines, _LINE_DTYPE)["hash"].tolist(), seeds
        )
        duplicates = (
            block
            for block in blocks
            if len(block) > 1 or not is_word[block[0]] or block[0] in boilerplate
        )
        return sorted(
            {
                line
                for block in duplicates
                for line in range(line_numbers[block[0]], line_numbers[block[-1]] + 1)
            }
        )

    @arrow_udf("array<int>")
    def align(
        lines: pa.Array, partner_lines: pa.Array, seeds: pa.Array, boilerplate: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (lines, partner_lines, seeds, boilerplate)
        )
        return pa.array(map(align_pair, *columns), pa.list_(pa.int32()))

    return align("lines", "partner_lines", "seeds", "boilerplate")


def find_repeated_lines(
    docs: DataFrame,
    chance_up_to: int = MAX_CHANCE_FREQUENCY,
    rare_up_to: int = MAX_RARE_FREQUENCY,
    lines_per_section: int = LINES_PER_SECTION,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and sorted ``removed_lines`` numbers for documents with duplicate lines.

    A block is a run of non-blank lines, compared ignoring leading and trailing whitespace. Every block that appears
    in an earlier document is found, regardless of length or frequency, along with the blank lines inside it:
    ``rare_up_to`` only controls which earlier document it is aligned with. A single-word block is treated as a
    coincidental match and kept, unless it is the entire text or appears as a line in more than ``chance_up_to``
    documents; set that to 0 to remove these blocks too. A line is never removed from the first document containing it.
    """
    if lines_per_section < 1:
        raise ValueError("sections cannot be empty")

    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _split_into_sections(text, lines_per_section)
                for text in texts.to_pylist()
            ],
            _SECTIONS_ARROW_TYPE,
        )

    sections_udf = make_text_udf(
        _SECTIONS_DDL, lambda: split_texts, TEXT_BYTES_PER_BATCH
    )
    sections = materialise(
        summarise_texts(docs, sections_udf("text"))
        .select("doc_id", "text_hash", posexplode("summary").alias("number", "content"))
        .select(struct("doc_id", "number").alias("section"), "text_hash", "content.*")
    )
    pairs = materialise(_find_overlapping_pairs(sections, rare_up_to, chance_up_to))
    partners = sections.select(
        col("section").alias("partner"), col("lines").alias("partner_lines")
    )
    hot_partners = find_hot_keys(pairs.groupBy("partner").count(), "partner")
    return (
        salted_join(pairs, partners, hot_partners, spread_by="section")
        .join(sections.drop(*_ANCHOR_FIELDS), "section")
        .select(
            "section.doc_id",
            "text_hash",
            explode(_aligned_line_numbers()).alias("line"),
        )
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_set("line")).alias("removed_lines"))
    )


def _apply_line_removals(docs: DataFrame, **settings: int) -> DataFrame:
    """Return each ``row`` struct with duplicate lines removed, plus ``removed_lines``. Text is only shuffled here."""
    rows = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    with_removals = rows.join(
        find_repeated_lines(docs, **settings).hint("shuffle_hash"),
        ["doc_id", "text_hash"],
        "left",
    )

    def drop_removed_lines(lines: Column) -> Column:
        kept_indices = array_except(indices(lines), col("removed_lines"))
        return array_join(transform(kept_indices, lambda i: get(lines, i)), "\n")

    cleaned_text = when(
        col("removed_lines").isNotNull(),
        let(split("row.text", "\n"), drop_removed_lines),
    )
    return with_removals.select(
        col("row").withField("text", coalesce(cleaned_text, "row.text")).alias("row"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )


def remove_repeated_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from each ``text``, and add zero-based ``removed_lines``.

    Documents are ordered by ascending ``doc_id``. Every row is returned, even if all its lines are removed. Null and
    empty texts are unchanged, as are lines that only repeat within one document. Rows with a null id are excluded
    from matching. Duplicate rows count as one document and get the same result; if an id has several different
    texts, one is processed and the others are unchanged. Empty input returns no rows, and an existing
    ``removed_lines`` column is overwritten.
    """
    return _apply_line_removals(docs.drop("removed_lines"), **settings).select(
        "row.*", "removed_lines"
    )


def deduplicate_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no column and drop documents that become blank."""
    # The generator blocks predicate pushdown, so the text expression is not evaluated again for the filter.
    cleaned = _apply_line_removals(docs, **settings).select(inline(array(struct("*"))))
    return cleaned.where(
        (size("removed_lines") == 0) | col("row.text").rlike(r"\S")
    ).select("row.*")
