"""K-means with multiple initialisations and Euclidean silhouette scores, neither of which MLlib provides.

Input rows have a ``customer_id`` and an array column ``point``. All initialisations, values of k and populations
are fitted in shared passes over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_min, lit, struct, transform, zip_with

from tillmark.errors import ConvergenceError
from tillmark.functions.draws import customer_hash
from tillmark.models.blocks import Block, Blocks, Sums, arrays_to_matrix
from tillmark.models.inputs import repartition_deterministically
from tillmark.settings import SEED

N_STARTS = 10
MAX_PASSES = 300

# Convergence tolerances on the total squared centre shift: rough to compare initialisations, final to refine the best.
ROUGH_TOLERANCE = 1e-3
FINAL_TOLERANCE = 1e-5

# The silhouette approximation splits each cluster in two per dimension, so the cell count grows exponentially.
MAX_SILHOUETTE_AXES = 10
SILHOUETTE_ROWS_PER_STEP = 4096


@dataclass
class Clustering:
    """State of one k-means run. ``inertia`` is the sum of squared distances to the nearest centre."""

    population: int
    k: int
    salt: int
    centres: np.ndarray | None = None
    inertia: float = np.inf


def _pack_block(batch: pa.RecordBatch) -> Block:
    """Group points, squared norms and hashes by population. Points are transposed to vectorise over customers."""
    points = arrays_to_matrix(batch["point"])
    populations = batch["population"].to_numpy()
    columns = (
        points.T,
        np.einsum("ij,ij->i", points, points),
        batch["lot"].to_numpy().view(np.uint64),
    )
    return {
        population: [
            column.compress(populations == population, axis=-1) for column in columns
        ]
        for population in np.unique(populations).tolist()
    }


def _blocks(
    points_df: DataFrame, population: Column, n_fits: int, seed: int = SEED
) -> Blocks:
    sampling_hash = customer_hash("start", seed)
    input_df = points_df.select(
        "customer_id",
        "point",
        population.alias("population"),
        sampling_hash.alias("lot"),
    )
    return Blocks(input_df, points_df.count(), n_fits, _pack_block, keeps_state=False)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", points, points)
    return np.maximum(
        points @ (-2 * centres.T)
        + (centres * centres).sum(axis=1)
        + squared_norms[:, None],
        0.0,
    )


def _moments(
    points: np.ndarray, group_ids: np.ndarray, n_groups: int, values: np.ndarray
) -> Sums:
    """Return the point count, coordinate sums and sum of ``values`` for each group."""
    coordinate_sums = np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in points.T]
    )
    return [
        np.bincount(group_ids, minlength=n_groups),
        coordinate_sums,
        np.bincount(group_ids, values, n_groups),
    ]


def _sample_centre(block: Block, _: int, run: Clustering) -> Sums:
    """Sample a point weighted by its squared distance to the nearest existing centre (k-means++).

    Each point gets a priority derived from its hash and the highest is selected, so shards can sample independently.
    """
    if run.population not in block:
        return [0.0, None]
    coords, _, hashes = block[run.population]
    weights = 1.0
    if run.centres is not None:
        weights = np.min(
            [((coords - centre[:, None]) ** 2).sum(axis=0) for centre in run.centres],
            axis=0,
        )
    priorities = weights / -np.log(
        (((hashes * np.uint64(run.salt)) >> np.uint64(12)) + 0.5) / 2**52
    )
    # Copy the selected point, because a view would keep the whole block in memory.
    return [priorities.max(), coords[:, priorities.argmax()].copy()]


def _assign_clusters(block: Block, _: int, run: Clustering) -> Sums:
    """Return each cluster's point count, coordinate sums and total squared distance. Ties go to the first centre."""
    centres = run.centres
    if run.population not in block:
        return [np.zeros(len(centres)), np.zeros(centres.shape), np.zeros(len(centres))]
    coords, squared_norms, _ = block[run.population]
    distances = (-2 * centres) @ coords
    distances += (centres * centres).sum(axis=1)[:, None]
    distances += squared_norms
    min_distances = np.maximum(distances.min(axis=0), 0.0)
    membership = distances <= min_distances
    is_assigned = np.zeros(len(min_distances), bool)
    for cluster_mask in membership:
        cluster_mask &= ~is_assigned
        is_assigned |= cluster_mask
    membership = membership.astype(float)
    return [membership.sum(axis=1), membership @ coords.T, membership @ min_distances]


def _init_centres(blocks: Blocks, runs: dict[int, Clustering]) -> None:
    """Initialise centres with k-means++. A population with fewer than k distinct points gets one centre per point."""
    while runs:
        samples = blocks.aggregate(
            runs,
            _sample_centre,
            merge=lambda *candidates: max(candidates, key=lambda x: x[0]),
        )
        runs = {
            run_id: runs[run_id]
            for run_id, (priority, _) in samples.items()
            if priority > 0
        }
        for run_id, run in runs.items():
            run.centres = np.vstack(
                [*([] if run.centres is None else run.centres), samples[run_id][1]]
            )
        runs = {run_id: run for run_id, run in runs.items() if len(run.centres) < run.k}


def _run_lloyd_iterations(
    blocks: Blocks, runs: dict[int, Clustering], tolerance: float
) -> None:
    """Run Lloyd's algorithm until every run converges. Converged runs are excluded from later passes."""
    runs = dict(runs)
    for _ in range(MAX_PASSES):
        for run_id, (sizes, sums, squared_errors) in blocks.aggregate(
            runs, _assign_clusters
        ).items():
            run = runs[run_id]
            means = np.divide(
                sums, sizes[:, None], out=run.centres.copy(), where=sizes[:, None] > 0
            )
            squared_shifts = ((means - run.centres) ** 2).sum(axis=1)
            run.centres, run.inertia = means, max(
                float(squared_errors.sum() - sizes @ squared_shifts), 0.0
            )
            if squared_shifts.sum() <= tolerance:
                del runs[run_id]
        if not runs:
            return
    raise ConvergenceError(
        f"the centres of {len(runs)} clusterings were still moving after {MAX_PASSES} passes"
    )


def fit_kmeans(
    points_df: DataFrame,
    configs: Sequence[tuple[int, int]],
    population: Column | None = None,
    seed: int = SEED,
) -> list[Clustering]:
    """Return the best of ``N_STARTS`` k-means runs for each (population ID, k) pair, skipping empty populations.

    If no ``population`` column is given, all points belong to population 0.
    """
    salts = (
        np.random.default_rng(seed)
        .integers(2**63, size=len(configs) * N_STARTS)
        .tolist()
    )
    runs = {
        run_id: Clustering(*configs[run_id // N_STARTS], 2 * salt + 1)
        for run_id, salt in enumerate(salts)
    }
    with _blocks(
        points_df, lit(0) if population is None else population, len(runs), seed
    ) as blocks:
        _init_centres(blocks, runs)
        runs = {run_id: run for run_id, run in runs.items() if run.centres is not None}
        _run_lloyd_iterations(blocks, runs, ROUGH_TOLERANCE)
        # Compare inertia as float32 so identical clusterings tie despite rounding error. Ties go to the lowest run ID.
        best_ids = {
            i // N_STARTS: i
            for i in sorted(
                runs, key=lambda i: (np.float32(runs[i].inertia), i), reverse=True
            )
        }
        best_runs = {run_id: runs[run_id] for run_id in sorted(best_ids.values())}
        _run_lloyd_iterations(blocks, best_runs, FINAL_TOLERANCE)
    return list(best_runs.values())


def nearest_centre(centres: Column) -> Column:
    """Return a struct of ``squared_distance`` and ``cluster_id`` for the centre nearest to ``point``.

    Higher-order functions keep the expression small. Unrolling it per centre and dimension is many times slower.
    """

    def build_candidate(centre: Column, cluster_id: Column) -> Column:
        squared_diffs = zip_with("point", centre, lambda x, y: (x - y) * (x - y))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(
            distance.alias("squared_distance"), cluster_id.alias("cluster_id")
        )

    return array_min(transform(centres, build_candidate))


def _assign_cells(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each point's cluster ID and cell ID (its orthant around the centre), and the cell count per cluster."""
    cluster_ids = _squared_distances(points, centres).argmin(axis=1)
    is_above_centre = points > centres[cluster_ids]
    return (
        cluster_ids,
        is_above_centre @ 2 ** np.arange(is_above_centre.shape[1]),
        2 ** is_above_centre.shape[1],
    )


def _stack_points(block: Block) -> np.ndarray:
    return np.vstack([coords.T for coords, _, _ in block.values()])


def _summarise_cells(block: Block, _: int, centres: np.ndarray) -> Sums:
    points = _stack_points(block)
    cluster_ids, cell_ids, n_cells = _assign_cells(points, centres)
    return _moments(
        points,
        cluster_ids * n_cells + cell_ids,
        len(centres) * n_cells,
        (points * points).sum(axis=1),
    )


def _silhouette_total(points: np.ndarray, centres: np.ndarray, moments: Sums) -> float:
    cluster_ids, cell_ids, _ = _assign_cells(points, centres)
    mean_distances = np.empty((len(points), len(centres)))
    for cluster_id, (sizes, sums, sum_squares) in enumerate(
        zip(*(np.split(stat, len(centres)) for stat in moments))
    ):
        means = sums / np.maximum(sizes, 1)[:, None]
        variances = np.maximum(
            sum_squares / np.maximum(sizes, 1) - (means * means).sum(axis=1), 0.0
        )
        mean_squares = _squared_distances(points, means) + variances + 1e-300
        # The RMS distance overestimates the mean distance, so apply a variance correction.
        variance_ratio = variances / mean_squares
        distances = np.sqrt(mean_squares) * (
            1 - variance_ratio * (2 - variance_ratio) / (4 * points.shape[1])
        )
        members = np.flatnonzero(cluster_ids == cluster_id)
        distances[members, cell_ids[members]] *= np.sqrt(
            1 - 1 / sizes[cell_ids[members]]
        )
        n_others = sizes.sum() - (cluster_ids == cluster_id)
        mean_distances[:, cluster_id] = np.where(
            n_others > 0, distances @ sizes / np.maximum(n_others, 1), np.nan
        )

    is_member = cluster_ids[:, None] == np.arange(len(centres))
    within = mean_distances[is_member]
    between = np.fmin.reduce(np.where(is_member, np.nan, mean_distances), axis=1)
    return np.nansum((between - within) / np.maximum(between, within))


def _sum_silhouettes(block: Block, _: int, summary: tuple[np.ndarray, Sums]) -> Sums:
    points = _stack_points(block)
    chunks = np.split(
        points, range(SILHOUETTE_ROWS_PER_STEP, len(points), SILHOUETTE_ROWS_PER_STEP)
    )
    return [sum(_silhouette_total(chunk, *summary) for chunk in chunks), len(points)]


def approx_silhouette_scores(
    points_df: DataFrame, clusterings: Sequence[Clustering]
) -> list[float]:
    """Approximate each clustering's mean silhouette score to about 0.01, in two passes without pairwise distances.

    Each cluster is split into small cells summarised by count, mean and variance. These statistics give an
    estimate of each point's mean distance to a cell, so all customers contribute and no sampling is needed.
    """
    centres = {i: clustering.centres for i, clustering in enumerate(clusterings)}
    if any(
        run_centres.shape[1] > MAX_SILHOUETTE_AXES for run_centres in centres.values()
    ):
        raise ValueError(
            f"the silhouette takes points of at most {MAX_SILHOUETTE_AXES} axes"
        )
    with _blocks(points_df, lit(0), len(centres)) as blocks:
        cell_stats = blocks.aggregate(centres, _summarise_cells)
        sums = blocks.aggregate(
            {i: (centres[i], cell_stats[i]) for i in centres}, _sum_silhouettes
        )
    return [float(sums[i][0] / sums[i][1]) for i in centres]


def with_divisive_cluster(
    points_df: DataFrame, k: int, output_col: str, seed: int = SEED
) -> DataFrame:
    """Add each point's cluster ID as ``output_col``, using bisecting k-means with k leaf clusters."""
    n_points = points_df.count()
    if n_points <= 1:
        return points_df.withColumn(output_col, lit(0))
    # MLlib splits a cluster by perturbing its centre in proportion to its norm, which fails for zero-centred data.
    shifted_point = transform("point", lambda coordinate: coordinate + 10.0)
    df = repartition_deterministically(
        points_df.withColumn("features", array_to_vector(shifted_point)), n_points
    )
    return (
        BisectingKMeans(k=k, seed=seed, predictionCol=output_col)
        .fit(df)
        .transform(df)
        .drop("features")
    )
