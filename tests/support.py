"""Test helpers for writing input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.sources.schemas import SCHEMAS

# Reproduce large-data query plans by disabling shuffle partition coalescing and automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_tables(
    data_dir: Path, **tables: Iterable[Mapping | Sequence] | pa.Table
) -> str:
    """Write input tables to Parquet from dicts, tuples or Arrow tables.

    Columns missing from a dict are null. Requires an active SparkSession.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        if not isinstance(rows, pa.Table):
            records = [
                row if isinstance(row, Mapping) else dict(zip(schema.names, row))
                for row in rows
            ]
            rows = pa.Table.from_pylist(records, schema)
        pq.write_table(rows.cast(schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order can vary.
    """

    def get_column_types(table: pa.Table) -> list[tuple[str, object]]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_list(field.type)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by ``key_cols``, asserting that the keys are unique."""
    rows = df.collect()
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def roc_auc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC AUC by brute force, as the fraction of (churned, retained) pairs ranked correctly."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)


def adjusted_rand(labels_a: Sequence, labels_b: Sequence) -> float:
    """Compute the adjusted Rand index by brute force over all row pairs."""
    pairs = np.triu_indices(len(labels_a), 1)
    same_in_a, same_in_b = (
        np.equal.outer(np.asarray(x), np.asarray(x))[pairs]
        for x in (labels_a, labels_b)
    )
    expected = same_in_a.mean() * same_in_b.mean()
    return ((same_in_a & same_in_b).mean() - expected) / (
        (same_in_a.mean() + same_in_b.mean()) / 2 - expected
    )


def fit_reference_logistic(
    inputs: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression by Newton's method. Return the coefficients followed by the unpenalised intercept."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    ridge = np.diag([penalty] * (design.shape[1] - 1) + [0.0])
    theta = np.zeros(design.shape[1])
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-design @ theta))
        hessian = (design.T * (weights * fitted * (1 - fitted))) @ design + ridge
        theta -= np.linalg.solve(
            hessian, design.T @ (weights * (fitted - targets)) + ridge @ theta
        )
    return theta
