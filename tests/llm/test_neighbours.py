from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tillmark.llm import queries
from tillmark.llm.cross_polytope import CrossPolytopeHash, hadamard
from tillmark.llm.neighbours import nearest_neighbours
from tillmark.runtime import create_local_df

SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(
    vectors: dict[int, list[float]], query_ids, result_df, k: int = 10
) -> float:
    """Return recall@k, asserting that each query has the expected row count, exact scores and correct ordering."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows_by_query = dict(
        iter(result_df.toPandas().sort_values("rank").groupby("query_id"))
    )
    hits = []
    assert set(rows_by_query) == set(query_ids)
    for query_id, rows in rows_by_query.items():
        distances = dict(
            zip(ids, np.linalg.norm(matrix - matrix[ids == query_id], axis=1))
        )
        ground_truth = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (distances[vec_id], vec_id)
        )
        assert rows["rank"].tolist() == list(range(1, len(ground_truth[:k]) + 1))
        assert rows.vec_id.tolist() == [
            vec_id for vec_id in ground_truth if vec_id in set(rows.vec_id)
        ]
        assert rows.score.tolist() == pytest.approx(
            [distances[vec_id] for vec_id in rows.vec_id], rel=1e-14, abs=0
        )
        hits += [vec_id in set(rows.vec_id) for vec_id in ground_truth[:k]]
    return float(np.mean(hits))


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard(np.eye(8)) == pytest.approx(
        np.kron(np.kron(h2, h2), h2) / np.sqrt(8)
    )


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash.draw(np.zeros(3), tables=2, max_buckets=300, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 3))
    all_probes = hasher.probes(vectors, hasher.buckets_per_table)
    assert (hasher.axes, hasher.buckets_per_table) == ((4, 4, 2), 256)
    assert (all_probes[:, :, 0] == hasher.buckets(vectors)).all()
    assert (all_probes[:, :, :5] == hasher.probes(vectors, 5)).all()
    assert sorted(all_probes[0].ravel()) == list(range(512))


@pytest.mark.parametrize(
    "shape", ["structureless", "clustered", "uneven lengths", "a third are copies"]
)
def test_meets_recall_target_across_data_distributions(spark, many_partitions, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 24))
    if shape == "clustered":
        points = (
            5 + 0.2 * points + rng.normal(size=(40, 24))[rng.integers(40, size=3000)]
        )
    elif shape == "uneven lengths":
        points *= rng.lognormal(size=(3000, 1))
    elif shape == "a third are copies":
        points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_local_df(spark, vectors.items(), SCHEMA)
    result_df = nearest_neighbours(df, df.where("vec_id % 50 = 0"))
    assert validate_and_compute_recall(vectors, range(0, 3000, 50), result_df) >= 0.9


def test_query_meets_recall_target_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        validate_and_compute_recall(
            vectors, query_ids, queries.embedding_neighbours(spark, data_dir)
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid = {0: [1.0, 0.0], 4: [1.0, 0.0], 2: [1.0, 0.0], 3: [-1.0, 0.0], 1: [0.0, 7.0]}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid.items(),
        (3, [-1.0, 0.0]),
        (1, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 10),
    ]
    df = create_local_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["bucket", "score", "rank"], lit("x"))
    )
    assert (
        validate_and_compute_recall(
            valid, valid, nearest_neighbours(df, df, recall=0.01)
        )
        == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])]])
def test_returns_no_rows_for_fewer_than_two_vectors(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    result_df = nearest_neighbours(df, df)
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
