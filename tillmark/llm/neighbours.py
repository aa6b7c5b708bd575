"""Approximate nearest neighbour search using multiprobe cross-polytope LSH, with reranking by exact distance."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillmark.llm.batches import concat_ranges, matrix_to_list_array
from tillmark.llm.cross_polytope import CrossPolytopeHash
from tillmark.runtime import create_local_df, materialise

log = logging.getLogger(__name__)

VALUES_PER_BATCH = 1 << 19
MIN_BLOCK_ROWS, MAX_BLOCK_NUMBERS = 64, 1 << 21

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _batch_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    batch_size = max(1, VALUES_PER_BATCH // values_per_row)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _nearest_in_block(
    queries: pa.Table, rows: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and exact distances for each query's ``k`` nearest rows, excluding itself.

    A matrix product selects every row within rounding error of the k-th nearest. Distances to these candidates are
    then recomputed from the vector differences, which keeps small distances and ties exact.
    """
    row_vectors = _to_matrix(rows["embedding"])
    row_ids = rows["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    squared_norms = np.square(row_vectors).sum(axis=1)
    results = []
    for batch in _batch_slices(len(query_vectors), len(row_vectors)):
        not_self = query_ids[batch, None] != row_ids
        approx = np.where(
            not_self, squared_norms - 2 * query_vectors[batch] @ row_vectors.T, np.inf
        )
        tolerance = 1e-12 * (
            squared_norms + np.square(query_vectors[batch]).sum(axis=1, keepdims=True)
        )
        kth = np.partition(approx + tolerance, min(k, len(row_ids)) - 1, axis=1)[
            :, min(k, len(row_ids)) - 1, None
        ]
        query_idx, row_idx = np.nonzero(not_self & (approx - tolerance <= kth))
        distances = np.empty(len(row_idx))
        for pairs in _batch_slices(len(row_idx), row_vectors.shape[1]):
            distances[pairs] = np.sqrt(
                np.square(
                    query_vectors[batch][query_idx[pairs]] - row_vectors[row_idx[pairs]]
                ).sum(axis=1)
            )
        counts = np.bincount(query_idx)
        top_k = np.lexsort((row_ids[row_idx], distances, query_idx))[
            concat_ranges(np.zeros_like(counts), counts) < k
        ]
        results.append(
            (query_idx[top_k] + batch.start, row_idx[top_k], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates per query. Spark applies the rank limit per task before the shuffle."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.withColumn("rank", rank).where(col("rank") <= k).distinct()


def _bucket_lists(
    assign_buckets: Callable[[np.ndarray], np.ndarray], values_per_row: int
) -> Column:
    @arrow_udf("array<long>")
    def buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _batch_slices(len(batch), values_per_row):
                bucket_ids = assign_buckets(_to_matrix(batch[batch_slice]))
                yield matrix_to_list_array(bucket_ids.reshape(len(bucket_ids), -1))

    return buckets("embedding")


def _estimate_probe_count(
    rows: DataFrame, sample: pa.Table, hasher: CrossPolytopeHash, k: int, recall: float
) -> int:
    """Return the minimum probes per table needed to reach ``recall`` on the sample's true neighbours in ``rows``."""

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, row_idx, distances = _nearest_in_block(sample, batch, k)
            if len(row_idx):
                buckets = matrix_to_list_array(
                    hasher.buckets(_to_matrix(batch["embedding"].take(row_idx)))
                )
                columns = {
                    "query_id": query_idx,
                    "vec_id": batch["vec_id"].take(row_idx),
                    "score": distances,
                    "homes": buckets,
                }
                yield pa.record_batch(columns)

    ground_truth = _top_k_per_query(
        rows.mapInArrow(exact_search, f"{_CANDIDATES_SCHEMA}, homes array<long>"), k
    )
    vectors = _to_matrix(sample["embedding"])
    probes_needed = [1]
    for query_idx, buckets in (
        ground_truth.groupBy("query_id").agg(collect_list("homes")).collect()
    ):
        order = hasher.probes(vectors[query_idx, None], hasher.buckets_per_table)
        probes_needed.extend(
            (np.argsort(order.ravel()) % hasher.buckets_per_table)[
                np.array(buckets)
            ].min(axis=1)
            + 1
        )
    n_probes = int(np.quantile(probes_needed, recall, method="higher"))
    log.info(
        "probing %d of %d buckets per table for a recall of %s",
        n_probes,
        hasher.buckets_per_table,
        recall,
    )
    return n_probes


@dataclass(frozen=True)
class _LshIndex:
    """An LSH index with one entry per row and hash table, keyed by bucket."""

    entries: DataFrame
    block_rows: int

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Rank the rows in the probed buckets. Skewed buckets are split into a grid of row and query blocks.

        The block counts are safe to broadcast: they have at most one row per bucket, and the number of buckets per
        hash table is roughly the square root of the row count.
        """

        def count_blocks(side: str) -> Column:
            return ceil(count_if(col("side") == side) / self.block_rows).alias(
                f"{side}_blocks"
            )

        sides = self.entries.select("bucket", lit("row").alias("side")).union(
            probes.select("bucket", lit("query"))
        )
        grid = (
            sides.groupBy("bucket")
            .agg(count_blocks("row"), count_blocks("query"))
            .where("row_blocks > 0 and query_blocks > 0")
        )
        grid = broadcast(materialise(grid))

        def group_by_block(df: DataFrame, side: str, other_side: str) -> GroupedData:
            # Queries often come from the indexed table, so re-alias each side's columns to avoid self-join ambiguity.
            return (
                df.toDF(*df.columns)
                .join(grid, "bucket")
                .withColumn(
                    f"{side}_block", pmod(xxhash64("vec_id"), col(f"{side}_blocks"))
                )
                .withColumn(
                    f"{other_side}_block",
                    explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
                )
                .drop("row_blocks", "query_blocks")
                .groupBy("bucket", "row_block", "query_block")
            )

        def rerank(queries: pa.Table, rows: pa.Table) -> pa.Table:
            empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            query_idx, row_idx, distances = (
                _nearest_in_block(queries, rows, k)
                if len(queries) and len(rows)
                else empty
            )
            columns = [
                queries["vec_id"].take(query_idx),
                rows["vec_id"].take(row_idx),
                distances,
            ]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        blocks = group_by_block(probes, "query", "row").cogroup(
            group_by_block(self.entries, "row", "query")
        )
        return _top_k_per_query(
            blocks.applyInArrow(rerank, _CANDIDATES_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").where(is_valid)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _profile_vectors(vectors: DataFrame) -> Row | None:
    """Return the most common vector dimension, its distinct id count, and whether any of those ids is duplicated."""
    per_id = vectors.groupBy("vec_id", size("embedding").alias("size")).count()
    per_size = per_id.groupBy("size").agg(count("*").alias("n_ids"), F.max("count") > 1)
    return per_size.orderBy(desc("n_ids"), "size").first()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    n_tables: int = 3,
    sample_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding the query itself.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``,
    the Euclidean distance in double precision. Ties are broken by the smaller id.

    Every row is indexed in each of ``n_tables`` hash tables. A hash-based sample of ``sample_rows`` rows determines
    the centroid and the probe count: its true neighbours are found in one scan, and just enough buckets are probed
    to reach ``recall`` on them. Clustered embeddings therefore need few probes, and unclustered ones many. A query
    with fewer than ``k`` candidates falls back to probing all buckets of one table, so it gets ``k`` neighbours
    whenever that many exist.

    A row is dropped if its id is null, or its vector is null, all zeros, contains a null or non-finite value, or
    does not have the most common dimension. Rows are deduplicated by id, keeping the smallest vector. Empty input
    returns no rows, and other columns are ignored.
    """
    profile = _profile_vectors(_filter_valid_vectors(vectors))
    if profile is None:
        return create_local_df(vectors.sparkSession, [], _RESULT_SCHEMA)
    dimension, n_rows, has_duplicates = profile
    rows, queries = (
        _filter_valid_vectors(df).where(size("embedding") == dimension)
        for df in (vectors, queries)
    )
    queries = materialise(_deduplicate_by_id(queries))
    if has_duplicates:
        rows = materialise(_deduplicate_by_id(rows))

    sample = rows.orderBy(xxhash64("vec_id", lit(seed))).limit(sample_rows).toArrow()
    hasher = CrossPolytopeHash.draw(
        _to_matrix(sample["embedding"]).mean(axis=0), n_tables, math.isqrt(n_rows), seed
    )
    n_probes = _estimate_probe_count(rows, sample, hasher, k, recall)
    index_buckets = _bucket_lists(hasher.buckets, n_tables * dimension)
    probe_buckets = _bucket_lists(
        lambda matrix: hasher.probes(matrix, n_probes), n_probes * dimension
    )
    block_rows = max(
        MIN_BLOCK_ROWS,
        min(2 * n_rows // hasher.buckets_per_table, MAX_BLOCK_NUMBERS // dimension),
    )
    index = _LshIndex(rows.withColumn("bucket", explode(index_buckets)), block_rows)
    neighbours = materialise(
        index.search(queries.withColumn("bucket", explode(probe_buckets)), k)
    )

    complete_query_ids = neighbours.where(col("rank") == min(k, n_rows - 1)).select(
        "query_id"
    )
    incomplete_queries = queries.join(
        complete_query_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    if incomplete_queries.isEmpty():
        return neighbours
    first_table_buckets = sequence(
        lit(0).cast("long"), lit(hasher.buckets_per_table - 1)
    )
    fallback_neighbours = index.search(
        incomplete_queries.withColumn("bucket", explode(first_table_buckets)), k
    )
    return neighbours.join(complete_query_ids, "query_id", "left_semi").unionByName(
        fallback_neighbours
    )
