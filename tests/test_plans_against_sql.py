"""Tests that every job with a reference SQL query exactly matches DuckDB's result on the same tables."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import samples
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    run_sql,
    session_settings,
    write_tables,
)
from tillmark.cli import discover_jobs

JOBS = discover_jobs()


def _get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if _get_reference_sql(name)]


@pytest.fixture(scope="module", params=["medium_data", "odd_data"])
def results(request, spark):
    """Return the data directory and a future for each selected job.

    Jobs run concurrently because most are bound by query planning.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    conf = LARGE_DATA_CONF if request.param == "odd_data" else {}
    with session_settings(spark, conf), ThreadPoolExecutor(5) as pool:
        return data_dir, {
            name: pool.submit(run_job, name)
            for name in JOBS_WITH_SQL
            if name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_same_table(
        futures[name].result(), run_sql(data_dir, _get_reference_sql(name))
    )


@pytest.fixture(scope="module")
def one_sided_data(spark, tmp_path_factory):
    """Write tables with one snapshot, one class, no holdout, an all-null measure and no production model."""
    tables = samples.build_all_tables()
    features = tables["partner_features"][:40]
    tables["partner_features"] = [
        {**row, "is_holdout": False, "std_interpurchase_days": None} for row in features
    ]
    tables["partner_labels"] = [(*row[:4], True) for row in tables["partner_labels"]]
    tables["churn_scores"] = [row for row in tables["churn_scores"] if row[2] == "flat"]
    return write_tables(tmp_path_factory.mktemp("one-sided"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "categorical_drift_report",
        "chi_square_by_churn",
        "cost_sweep",
        "drift_monitoring_job",
        "mann_whitney_by_churn",
        "numeric_drift_report",
        "targeting_comparison",
        "threshold_leakage_check",
    ],
)
def test_comparison_with_empty_group_matches_reference_sql(spark, one_sided_data, name):
    assert_same_table(
        JOBS[name](spark, one_sided_data).toArrow(),
        run_sql(one_sided_data, _get_reference_sql(name)),
    )
