"""Jaccard similarity self-join of documents on word shingles, using MinHash LSH with Bayesian pruning.

1. Documents with identical shingle sets are deduplicated into one *variant*, identified by their minimum id.
2. Variants that share a MinHash band land in the same LSH bucket. Large buckets are split into slices, and each
   pair of slices forms a *tile* of bounded size.
3. A tile only processes pairs whose first shared band is the tile's band, so each pair belongs to exactly one tile.
   It compares their signatures incrementally and prunes pairs that are unlikely to reach the threshold.
4. Text is fetched only for variants in a remaining candidate pair, and each tile verifies those pairs exactly.

Pairs are never shuffled: a tile emits one row per variant, with its link count and the minimum id in its connected
component within the tile. Counting links among g distinct but mutually similar texts still takes g^2 / 2 bitmap
comparisons, which the tiles distribute across the cluster. Deduplication needs no counts and avoids that cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from tillmark.llm.batches import (
    cuts,
    concat_ranges,
    run_bounds,
    make_text_udf,
    rebatch_by_group,
)
from tillmark.llm.components import connected_components, label_components
from tillmark.llm.frames import fetch_texts, find_hot_keys, salted_join, summarise_texts
from tillmark.llm.minhash import (
    MAX_BAND_VALUES,
    SimilarityConfig,
    intersection_sizes,
    prune_candidate_pairs,
    shingle_sets,
)
from tillmark.runtime import materialise

SLICE_VARIANTS = 1024
SHINGLES_PER_VARIANT = 512
PAIRS_PER_STEP = 1 << 17
TEXT_BYTES_PER_STEP = 1 << 19

_TILE = ("bucket", "low", "high")
_VERIFIED = "doc_id long, n_links long, relative long"


def _fingerprint(similarity: SimilarityConfig) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts.to_pylist(), similarity.shingle_words)
        fields = {
            "digest": pa.array([xxh3_128_digest(shingles) for shingles in sets]),
            "size": pa.array([len(shingles) for shingles in sets], pa.int32()),
            "signature": pa.array(
                [row.tobytes() for row in similarity.signatures(sets)]
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return make_text_udf(
        "digest binary, size int, signature binary",
        lambda: compute_fingerprints,
        TEXT_BYTES_PER_STEP,
    )("text")


def _lsh_buckets(similarity: SimilarityConfig) -> Column:
    """Compute ``SimilarityConfig.buckets`` as a column expression, so only the signature has to be stored."""
    width = similarity.band_values

    def bucket_for_band(band: Column) -> Column:
        values = conv(
            F.hex(substring("signature", band * width + 1, lit(width))), 16, 10
        ).cast("long")
        return values + shiftleft(band.cast("long"), 8 * MAX_BAND_VALUES)

    return transform(sequence(lit(0), lit(similarity.bands - 1)), bucket_for_band)


class _TileVerifier:
    """Prunes and verifies candidate pairs. Input must be complete tiles, sorted by tile, slice and id."""

    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        self._schedule = similarity.pruning_schedule()

    def plausible_members(self, members: pa.Table) -> pa.Table:
        """Return the rows that still have a candidate pair in their tile after pruning."""
        has_candidate = np.zeros(len(members), bool)
        for left, right in self._surviving_pairs(members):
            has_candidate[left] = has_candidate[right] = True
        return members.filter(has_candidate)

    def verified_links(self, members: pa.Table) -> pa.Table:
        """Return each linked row's count of linked documents and the minimum id of its component in the tile."""
        ids, copy_counts, sizes = (
            members[name].to_numpy() for name in ("doc_id", "count", "size")
        )
        n_links = np.zeros(len(ids), np.int64)
        roots = ids.copy()
        tile_bounds = run_bounds(*(members[key].to_numpy() for key in _TILE)).tolist()
        for start, stop in zip(tile_bounds, tile_bounds[1:]):
            tile = members[start:stop]
            tile_rows = slice(start, stop)
            left, right = map(np.concatenate, zip(*self._surviving_pairs(tile)))
            overlap = intersection_sizes(
                shingle_sets(tile["text"].to_pylist(), self._similarity.shingle_words),
                left,
                right,
            )
            is_linked = (
                overlap / (sizes[tile_rows][left] + sizes[tile_rows][right] - overlap)
                >= self._similarity.threshold
            )
            left, right = left[is_linked], right[is_linked]
            np.add.at(n_links[tile_rows], left, copy_counts[tile_rows][right])
            np.add.at(n_links[tile_rows], right, copy_counts[tile_rows][left])
            roots[tile_rows] = ids[tile_rows][
                label_components(stop - start, left, right)
            ]
        return pa.table({"doc_id": ids, "n_links": n_links, "relative": roots}).filter(
            n_links > 0
        )

    def _surviving_pairs(
        self, members: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs as row indices in bounded batches. Two-slice tiles only yield cross-slice pairs."""
        bucket, low, high, slice_id, size = (
            members[name].to_numpy() for name in (*_TILE, "slice", "size")
        )
        signatures = np.frombuffer(
            b"".join(members["signature"].to_pylist()), np.uint8
        ).reshape(len(members), -1)
        buckets_by_band = self._similarity.buckets(signatures).T.copy()
        tile_band = self._similarity.band_of(bucket)

        def run_ends(*keys: np.ndarray) -> np.ndarray:
            bounds = run_bounds(*keys)
            return np.repeat(bounds[1:], np.diff(bounds))

        first_partner = np.where(
            low == high,
            np.arange(1, len(members) + 1),
            run_ends(bucket, low, high, slice_id),
        )
        n_partners = run_ends(bucket, low, high) - first_partner
        for start, stop in cuts(n_partners, PAIRS_PER_STEP):
            left = np.repeat(np.arange(start, stop), n_partners[start:stop])
            right = concat_ranges(first_partner[start:stop], n_partners[start:stop])
            for band, buckets in enumerate(
                buckets_by_band[: tile_band[start:stop].max()]
            ):
                belongs_to_tile = (buckets[left] != buckets[right]) | (
                    tile_band[left] <= band
                )
                left = left[belongs_to_tile]
                right = right[belongs_to_tile]
            max_similarity = np.minimum(size[left], size[right]) / np.maximum(
                size[left], size[right]
            )
            can_match = max_similarity >= self._similarity.threshold
            yield prune_candidate_pairs(
                signatures, left[can_match], right[can_match], self._schedule
            )


def _per_tile(
    members: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, _TILE):
            yield from work(tiles).to_batches()

    return (
        members.repartition(*_TILE)
        .sortWithinPartitions(*_TILE, "slice", "doc_id")
        .mapInArrow(process_partition, schema)
    )


def _assign_slice(slices: str) -> Column:
    """Hash each variant to a slice. The hash includes the bucket, so the assignment differs per bucket."""
    return pmod(F.hash("doc_id", "bucket"), col(slices))


def _resolve_classes(verified: DataFrame) -> DataFrame:
    """Map each linked variant to its ``root``, the minimum id in its class. The roots themselves are omitted."""
    edge_cols = greatest("doc_id", "relative").alias("node"), least(
        "doc_id", "relative"
    ).alias("root")
    return connected_components(
        verified.where("doc_id != relative").select(*edge_cols)
    ).withColumnRenamed("node", "doc_id")


class _LshIndex:
    """LSH index of a corpus's variants, exposing the ``members`` of multi-variant buckets and the ``hot`` buckets."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, slice_variants: int
    ):
        self._docs = docs
        self._judge = _TileVerifier(similarity)
        self._slice_variants = slice_variants
        summaries = summarise_texts(docs, _fingerprint(similarity))
        self._fingerprints = materialise(
            summaries.select("doc_id", "text_hash", "summary.*")
        )
        canonical_doc_aggs = F.min("doc_id").alias("doc_id"), min_by(
            "text_hash", "doc_id"
        ).alias("text_hash")
        self._variants = materialise(
            self._fingerprints.where("size > 0")
            .groupBy("digest", "size", "signature")
            .agg(*canonical_doc_aggs, count("*").alias("count"))
        )
        # Weight by shingle count, so a long text counts as several variants towards the slice size.
        weight = least(
            ceil(col("size") / SHINGLES_PER_VARIANT), lit(slice_variants)
        ).alias("room")
        entries = self._variants.select(
            "doc_id", weight, explode(_lsh_buckets(similarity)).alias("bucket")
        )
        n_slices = self.slices_for(F.sum("room")).alias("slices")
        buckets = materialise(
            entries.groupBy("bucket")
            .agg(count("*").alias("count"), n_slices)
            .where("count > 1")
        )
        self.hot = find_hot_keys(buckets, "bucket")
        self.members = salted_join(
            entries, buckets.drop("count"), self.hot, spread_by="doc_id"
        )

    def slices_for(self, total_weight: Column) -> Column:
        return ceil(total_weight / self._slice_variants)

    def verify(
        self, members: DataFrame, member_slice: Column, other_slices: Column
    ) -> DataFrame:
        """Return the verified links from pairing each member's slice with an array of slices in the same bucket."""
        tiles = (
            members.join(self._variants, "doc_id")
            .withColumn("slice", member_slice)
            .withColumn("other", explode(other_slices))
            .withColumns(
                {"low": least("slice", "other"), "high": greatest("slice", "other")}
            )
            .select(
                *_TILE, "slice", "doc_id", "text_hash", "count", "size", "signature"
            )
        )
        candidates = materialise(
            _per_tile(tiles, self._judge.plausible_members, tiles.schema.toNullable())
        )
        with_texts = fetch_texts(self._docs, candidates).withColumn(
            "doc_id", col("doc_id").cast("long")
        )
        return materialise(_per_tile(with_texts, self._judge.verified_links, _VERIFIED))

    def per_document(self, verified: DataFrame, classes: DataFrame) -> DataFrame:
        """Join each variant's class and link count back to all documents with that shingle set."""
        variant_results = (
            self._variants.select(
                "doc_id", "digest", (col("count") - 1).alias("n_links")
            )
            .unionByName(verified.drop("relative"), allowMissingColumns=True)
            .unionByName(classes, allowMissingColumns=True)
            .groupBy(col("doc_id").alias("copy_of"))
            .agg(
                F.max("digest").alias("digest"),
                F.sum("n_links").alias("n_links"),
                F.min("root").alias("root"),
            )
        )
        doc_digests = self._fingerprints.select("doc_id", "digest")
        hot_digests = find_hot_keys(doc_digests.groupBy("digest").count(), "digest")
        return salted_join(
            doc_digests, variant_results, hot_digests, spread_by="doc_id", how="left"
        ).select(
            "doc_id",
            coalesce("root", "copy_of", "doc_id").alias("class_id"),
            coalesce("copy_of", "doc_id").alias("copy_of"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_variants: int = SLICE_VARIANTS,
) -> DataFrame:
    """Find near-duplicates and return ``doc_id``, ``class_id``, ``copy_of`` and ``n_links`` for each document.

    ``n_links`` is the number of other documents it is linked to, including exact duplicates. ``class_id`` is the
    minimum id in its connected component, and ``copy_of`` the minimum id with an identical shingle set. There are no
    false positives, and false negatives occur only with the small probability that ``similarity`` tolerates. Buckets
    and candidate lists are never truncated: ``slice_variants`` bounds task memory and does not affect the result.

    Texts that are null or contain no words have no links. Rows with a null id are excluded. Rows with the same id
    are treated as one document, using one of their texts. Empty input returns no rows, and other columns are
    ignored.
    """
    index = _LshIndex(docs, similarity, slice_variants)
    verified = index.verify(
        index.members, _assign_slice("slices"), sequence(lit(0), col("slices") - 1)
    )
    return index.per_document(verified, _resolve_classes(verified))


def _find_links_outside_largest_class(
    index: _LshIndex, members: DataFrame, classes: DataFrame
) -> DataFrame | None:
    """Compare members outside each bucket's largest class with the whole bucket. Return None if there are none."""
    with_roots = members.join(classes, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    outer_slices_agg = index.slices_for(F.sum("room") - F.max("room")).alias(
        "outer_slices"
    )
    multi_class_buckets = materialise(
        with_roots.groupBy("bucket", "root")
        .agg(F.sum("room").alias("room"))
        .groupBy("bucket")
        .agg(max_by("root", "room").alias("largest"), outer_slices_agg)
        .where("outer_slices > 0")
    )
    if multi_class_buckets.count() == 0:
        return None
    is_outside_largest = col("root") != col("largest")
    outer_slices = col("outer_slices")
    return index.verify(
        salted_join(with_roots, multi_class_buckets, index.hot, spread_by="doc_id"),
        when(is_outside_largest, _assign_slice("outer_slices")).otherwise(
            outer_slices + _assign_slice("slices")
        ),
        sequence(
            lit(0),
            when(is_outside_largest, outer_slices + col("slices")).otherwise(
                outer_slices
            )
            - 1,
        ),
    )


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_variants: int = SLICE_VARIANTS,
) -> DataFrame:
    """Return the same ``doc_id`` and ``class_id`` as ``jaccard_join``, at a cost linear in class size.

    The first pass only compares variants within a slice. Each band is sliced differently, so this is enough to
    connect a large group of near-duplicates. Additional links within a class would not change the result, so the
    second pass only compares variants outside a bucket's largest class against all slices.
    """
    index = _LshIndex(docs, similarity, slice_variants)
    members = materialise(index.members)
    verified = index.verify(members, _assign_slice("slices"), array("slice"))
    classes = _resolve_classes(verified)
    if (
        extra_links := _find_links_outside_largest_class(
            index, members.where("slices > 1"), classes
        )
    ) is not None:
        classes = _resolve_classes(extra_links.drop("n_links").union(classes))
    return index.per_document(verified, classes).select("doc_id", "class_id")


def deduplicate_by_similarity(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the minimum id in each class, and rows with a null id. Columns are unchanged."""
    duplicate_ids = (
        similarity_classes(docs, similarity)
        .where("class_id != doc_id")
        .select("doc_id")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    return rows.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti").select(
        "row.*"
    )
