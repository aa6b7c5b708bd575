"""Newton's method for fitting a few parameters to a large dataset, with one Spark aggregation per iteration.

The objective is an aggregate expression. Each pass evaluates it on a finite-difference stencil for
every active run, which yields the value, gradient and Hessian of all runs at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, posexplode, try_element_at

from tillmark.errors import ConvergenceError

STENCIL_WIDTH = 3e-4
TOLERANCE = 1e-12
MAX_PASSES = 200


@dataclass
class OptimisationRun:
    """State of one optimisation run. ``point`` and ``value`` hold the best result so far."""

    point: np.ndarray
    value: float = np.inf
    radius: float = 1.0
    is_done: bool = False
    step: np.ndarray = field(init=False)
    gradient: np.ndarray = field(init=False)
    hessian: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        n_params = len(self.point)
        self.step, self.gradient, self.hessian = (
            np.zeros(n_params),
            np.zeros(n_params),
            np.eye(n_params),
        )

    def stencil(self) -> np.ndarray:
        """Return the trial point and its central-difference neighbours along each axis and two-axis diagonal."""
        axes = np.eye(len(self.point))
        i, j = np.triu_indices(len(axes), 1)
        offsets = STENCIL_WIDTH * np.vstack([axes, axes[i] + axes[j]])
        return (
            self.point + self.step + np.vstack([np.zeros(len(axes)), offsets, -offsets])
        )

    def advance(self, values: np.ndarray) -> None:
        """Accept the trial step if the objective is no worse, or shrink the trust radius, then compute the next step."""
        step_size = np.abs(self.step).max()
        if np.isfinite(values).all() and values[0] <= self.value:
            self.point, self.value, self.radius = (
                self.point + self.step,
                values[0],
                max(self.radius, 1.5 * step_size),
            )
            self._differentiate(values)
        else:
            self.radius = step_size / 4
        # Absolute eigenvalues ensure descent at saddle points, and the trust radius bounds the step in flat regions.
        eigenvalues, eigenvectors = np.linalg.eigh(self.hessian)
        rotated_grad = eigenvectors.T @ self.gradient
        rotated_step = np.clip(
            rotated_grad / np.maximum(np.abs(eigenvalues), TOLERANCE),
            -self.radius,
            self.radius,
        )
        self.step = -eigenvectors @ rotated_step
        self.is_done = rotated_grad @ rotated_step < TOLERANCE
        if self.is_done and np.abs(self.step).max() < STENCIL_WIDTH:
            self.point = self.point + self.step

    def _differentiate(self, values: np.ndarray) -> None:
        n_params, (forward, backward) = len(self.point), np.split(values[1:], 2)
        second_derivs = (forward + backward - 2 * values[0]) / STENCIL_WIDTH**2
        i, j = np.triu_indices(n_params, 1)
        self.gradient = (forward - backward)[:n_params] / (2 * STENCIL_WIDTH)
        self.hessian = np.diag(second_derivs[:n_params])
        self.hessian[i, j] = self.hessian[j, i] = (
            second_derivs[n_params:] - second_derivs[i] - second_derivs[j]
        ) / 2


def minimise_per_group(
    df: DataFrame,
    group_key: Column,
    objective: Callable[..., Column],
    starts: Mapping[str, Sequence[Sequence[float]]],
) -> dict[str, OptimisationRun]:
    """Minimise the objective from one or more starting points per group, and return each group's best run.

    ``objective`` takes one column per parameter and aggregates a group's rows. ``df`` is scanned on every
    pass, so it should be pre-aggregated and materialised. Raises ``ConvergenceError`` if any run fails to converge.
    """
    runs_by_group = {
        key: [OptimisationRun(np.array(start, float)) for start in points]
        for key, points in starts.items()
    }
    if not runs_by_group:
        return {}
    n_params = len(next(iter(runs_by_group.values()))[0].point)
    objective_expr = objective(
        *(col(f"_theta{index}") for index in range(n_params))
    ).alias("_value")
    param_exprs = [f"_point[{index}] as _theta{index}" for index in range(n_params)]
    keyed_df = df.withColumn("_group", group_key.cast("string"))

    for _ in range(MAX_PASSES):
        active_runs = {
            key: [run for run in runs if not run.is_done]
            for key, runs in runs_by_group.items()
        }
        stencils = {
            key: np.vstack([run.stencil() for run in runs]).tolist()
            for key, runs in active_runs.items()
            if runs
        }
        if not stencils:
            break
        # Pass the points as a single literal so that the generated code stays the same across passes.
        points = from_json(
            lit(json.dumps(stencils)), "map<string, array<array<double>>>"
        )
        rows = (
            keyed_df.select(
                "*",
                posexplode(try_element_at(points, "_group")).alias("_probe", "_point"),
            )
            .selectExpr("*", *param_exprs)
            .groupBy("_group", "_probe")
            .agg(objective_expr)
            .collect()
        )
        values = {(key, point_index): value for key, point_index, value in rows}
        for key, trial_points in stencils.items():
            group_values = np.array(
                [
                    values.get((key, point_index))
                    for point_index in range(len(trial_points))
                ],
                float,
            )
            for run, run_values in zip(
                active_runs[key], np.split(group_values, len(active_runs[key]))
            ):
                run.advance(run_values)
    else:
        raise ConvergenceError(
            f"no optimum after {MAX_PASSES} passes for: {', '.join(stencils)}"
        )
    return {
        key: min(runs, key=lambda run: run.value) for key, runs in runs_by_group.items()
    }


def minimise(
    df: DataFrame, objective: Callable[..., Column], starts: Sequence[Sequence[float]]
) -> OptimisationRun:
    """Minimise the objective over all rows and return the best run."""
    return minimise_per_group(df, lit("all"), objective, {"all": starts})["all"]
