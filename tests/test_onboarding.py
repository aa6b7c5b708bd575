"""End-to-end tests for onboarding a new shop from its raw export, including through the CLI."""

from __future__ import annotations

import pytest

from tests import samples
from tests.support import assert_same_table, collect_by_key, run_sql, write_tables
from tillmark.cli import main
from tillmark.errors import DataError
from tillmark.plans import evaluation, lookups, onboarding, serving, value
from tillmark.plans.inputs import load_labelled_partner_features
from tillmark.plans.onboarding_sql import RAW_TO_FEATURE_EXPORT


@pytest.fixture(scope="module")
def shop(spark, odd_data, tmp_path_factory):
    """Build a warehouse from only the raw export and return its directory."""
    warehouse_dir = str(tmp_path_factory.mktemp("shop"))
    onboarding.raw_to_served_customers(spark, odd_data, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module")
def expected_export(odd_data):
    return run_sql(odd_data, RAW_TO_FEATURE_EXPORT)


def test_modelling_tables_match_export_with_stratified_holdout(
    spark, shop, expected_export
):
    features_df = load_labelled_partner_features(spark, shop)
    assert_same_table(
        features_df.select(expected_export.column_names).toArrow(), expected_export
    )
    for _, group in features_df.toPandas().groupby("is_churned"):
        assert abs(group.is_holdout.sum() - len(group) / 5) <= 0.5


def test_serves_all_eligible_customers_with_shop_specific_models(
    spark, shop, expected_export
):
    served = collect_by_key(
        lookups.read_published_table(spark, shop, "served_customers"), "customer_id"
    )
    refitted = collect_by_key(value.clv_priority_job(spark, shop), "customer_id")
    assert set(served) == set(expected_export["customer_id"].to_pylist())
    for customer_id, row in served.items():
        assert None not in tuple(row)
        assert row.clv == pytest.approx(refitted[customer_id].clv, abs=0.006)
        assert row.churn_probability == refitted[customer_id].churn_probability
    assert lookups.customer_summary(spark, shop, [1, 999_999]).collect() == [served[1]]
    assert evaluation.classification_metrics(spark, shop).first().roc_auc > 0.7


def test_population_overview_reads_served_table(spark, shop, tmp_path):
    served = lookups.read_published_table(spark, shop, "served_customers").toPandas()
    totals = (
        serving.population_overview(spark, str(tmp_path), shop)
        .where("dimension = 'all'")
        .first()
    )
    assert (totals.n_customers, totals.total_clv) == (
        len(served),
        pytest.approx(served.clv.sum()),
    )


def test_clv_is_consistent_across_warehouse_views(spark, shop):
    def collect_clv(df) -> dict:
        return {
            customer: row.clv
            for customer, row in collect_by_key(df, "customer_id").items()
            if customer in served
        }

    served = dict(
        lookups.read_published_table(spark, shop, "served_customers")
        .select("customer_id", "clv")
        .collect()
    )
    for view in (
        serving.served_customer_table,
        value.clv_estimate,
        value.retention_priority_list,
    ):
        assert collect_clv(view(spark, shop)) == served


def test_segment_profiles_require_only_served_table(spark, shop, tmp_path):
    segments = (
        lookups.read_published_table(spark, shop, "served_customers")
        .toPandas()
        .groupby("segment_name")
    )
    profiles = (
        serving.segment_profiles(spark, str(tmp_path), shop)
        .toPandas()
        .set_index(["feature", "segment_name"])
    )
    for feature in ("clv", "distinct_products"):
        assert profiles.median_value[feature].to_dict() == pytest.approx(
            segments[feature].median().to_dict()
        )
    name, group = next(iter(segments))
    (result,) = serving.segment_lookup(
        spark, str(tmp_path), shop, segment_names=[name]
    ).collect()
    assert result[2:6] == (
        "found",
        len(group),
        group.is_churned.mean(),
        pytest.approx(group.clv.median()),
    )


def test_serving_rejects_customer_in_multiple_segments(spark, tmp_path):
    tables = {**samples.build_all_tables(), "crm_segments": [(5, "Loyal"), (5, "New")]}
    with pytest.raises(DataError, match="crm_segments repeats"):
        serving.served_customer_table(spark, write_tables(tmp_path, **tables))


@pytest.mark.parametrize("option", ["--skip-build", "--skip-load"])
def test_cli_resumes_without_raw_export(spark, shop, expected_export, tmp_path, option):
    empty_dir = str(tmp_path)
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "raw_to_feature_export",
                "--data",
                empty_dir,
                "--warehouse",
                shop,
                "--output",
                output,
                option,
            ]
        )
        == 0
    )
    assert_same_table(spark.read.parquet(output).toArrow(), expected_export)


def test_cli_passes_churn_definition_to_job(spark, small_data, tmp_path):
    output = str(tmp_path / "result")
    definition_args = "--cutoff 2011-03-09 --horizon 91 --lookback 30".split()
    assert (
        main(
            [
                "churn_label_build",
                "--data",
                small_data,
                "--output",
                output,
                *definition_args,
            ]
        )
        == 0
    )
    assert {row[1:4] for row in spark.read.parquet(output).collect()} == {
        (samples.EARLIER_CUTOFF, 91, 30)
    }


def test_cli_fails_on_missing_input_and_invalid_options(spark, tmp_path):
    assert main(["raw_to_feature_export", "--data", str(tmp_path)]) == 1
    for args in (
        ["build_countries", "--horizon", "5"],
        ["churn_label_build", "--horizon", "0"],
    ):
        with pytest.raises(SystemExit, match="2"):
            main([*args, "--data", str(tmp_path)])
