"""Tests for the reports that jobs publish in addition to their returned DataFrame."""

from __future__ import annotations

import pytest

from tests import samples
from tests.support import assert_same_table, collect_by_key
from tillmark.errors import DataError
from tillmark.operators.guards import require_same_customers
from tillmark.plans import drift, engineering, quality, value
from tillmark.plans.inputs import load_labelled_partner_features
from tillmark.sources.warehouse import Warehouse


@pytest.fixture
def published_by(spark, odd_data, warehouse_dir):
    def run_job(job) -> Warehouse:
        job(spark, odd_data, warehouse_dir)
        return Warehouse(spark, warehouse_dir)

    return run_job


def test_quality_job_profiles_both_tables_and_preserves_columns(
    spark, odd_data, published_by
):
    release = published_by(quality.data_quality_job).latest()
    assert len(release.tables) == 14 and not any(
        release.read(name).isEmpty() for name in release.tables
    )
    assert release.read("raw_dates").first().n_rows == len(samples.raw_lines())
    assert set(load_labelled_partner_features(spark, odd_data).columns) < set(
        release.read("validated_features").columns
    )


def test_saved_thresholds_reproduce_test_table(spark, odd_data, published_by):
    warehouse = published_by(engineering.feature_engineering_job)
    transformed_df = warehouse.load_model("feature_engineer").transform(
        load_labelled_partner_features(spark, odd_data).where("is_holdout")
    )
    assert_same_table(transformed_df.toArrow(), warehouse.read("test").toArrow())
    assert (
        collect_by_key(warehouse.read("derived_feature_summary"), "feature")[
            "rfm_score"
        ].n_values
        == 747
    )


def test_drift_status_lists_features_with_major_drift(published_by):
    warehouse = published_by(drift.drift_monitoring_job)
    report = warehouse.read("numeric_drift").toPandas()
    status = warehouse.read("drift_status").first()
    assert report.psi.is_monotonic_decreasing
    assert "recency_days" in status.major_features
    assert status.major_features == sorted(report.feature[: status.n_major])
    shares = warehouse.read("risk_band_shares").toPandas()
    assert [shares.reference_pct.sum(), shares.current_pct.sum()] == pytest.approx(
        [100, 100]
    )


def test_forecast_audit_fails_on_label_mismatch(published_by, monkeypatch):
    original_churn_labels = value.churn_labels
    monkeypatch.setattr(
        value,
        "churn_labels",
        lambda *args: original_churn_labels(*args).where("customer_id > 75"),
    )
    with pytest.raises(DataError, match="are labelled churned"):
        published_by(value.forecast_audit_job)


def test_require_same_customers_rejects_duplicated_customer(spark):
    input_df = spark.range(3).toDF("customer_id")
    with pytest.raises(DataError, match=r"customer 0 by \+1"):
        require_same_customers(input_df, input_df.union(spark.range(1)), "cleaning")
