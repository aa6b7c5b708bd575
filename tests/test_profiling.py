"""Tests for data quality and drift reports, covering hand-computed cases and approximation error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import samples
from tests.support import collect_by_key, run_sql, write_tables
from tillmark.operators import drift, profiling
from tillmark.operators.correlation import pairwise_correlations
from tillmark.plans import quality
from tillmark.plans.drift import approx_feature_drift
from tillmark.plans.inputs import load_labelled_partner_features
from tillmark.plans.inputs_sql import MERCHANDISE
from tillmark.runtime import create_local_df
from tillmark.sources.schemas import MEASURES


def make_doubles_df(spark, **columns):
    return create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )


def test_rule_errors_do_not_affect_other_rules(spark):
    rules = {
        "zero": "x = 0",
        "unknown": "y < 0",
        "garbled": "x <",
        "not_a_test": "x + 1",
        "divides": "1 / x > 0",
    }
    result = collect_by_key(
        profiling.count_rule_violations(
            make_doubles_df(spark, x=[1, 0, -1, None, 0]), rules
        ),
        "rule_name",
    )
    assert result.pop("zero")[1:] == (2, False, None)
    assert [
        (row.violations, row.has_error, bool(row.error_text)) for row in result.values()
    ] == [(None, True, True)] * 4


def test_raw_rule_violation_counts_match_pandas(spark, odd_data):
    raw = pd.DataFrame(samples.raw_lines())
    violation_masks = [
        raw.quantity == 0,
        raw.quantity < 0,
        raw.price <= 0,
        raw.price < 0,
        raw.invoice_date.isna(),
    ]
    result = quality.rule_violation_report(spark, odd_data).collect()
    assert [row.violations for row in result] == [
        *(mask.sum() for mask in violation_masks),
        None,
    ]


@pytest.mark.parametrize(
    ("copies", "full_rows", "line_keys"), [(0, 0, 0), (1, 2, 5), (3, 24, 27)]
)
def test_duplicate_report_handles_null_nan_and_signed_zero(
    spark, tmp_path, many_partitions, copies, full_rows, line_keys
):
    # These malformed lines are synthetic test data.
    overrides = [
        {},
        {"description": None},
        {"description": ""},
        {"country": None},
        {"customer_id": None},
    ]
    overrides += [{"price": price} for price in (0.0, -0.0, np.nan, -np.nan, None)]
    lines = [
        {},
        *(samples.make_raw_line(**override) for override in overrides),
    ] * copies
    data_dir = write_tables(tmp_path, raw_lines=lines, partner_features=[])
    assert quality.duplicate_report(spark, data_dir).collect() == [
        ("raw_full_row", len(lines), full_rows),
        ("raw_line_key", len(lines), line_keys),
        ("feature_key", 0, 0),
        ("feature_customer", 0, 0),
    ]


def test_value_on_tukey_fence_is_not_an_outlier(spark):
    df = make_doubles_df(
        spark,
        on=[0.1, 0.2, 0.3, 0.4, 0.7, None],
        beyond=[0.1, 0.2, 0.3, 0.4, 0.71, None],
    )
    result = collect_by_key(profiling.tukey_outliers(df, df.columns), "feature")
    assert (
        result["on"].upper_fence,
        result["on"].n_outliers,
        result["beyond"].n_outliers,
    ) == (0.7, 0, 1)
    assert result["beyond"].pct_outliers == pytest.approx(100 / 6)


def test_numeric_profile_handles_small_samples_and_constant_columns(spark):
    df = make_doubles_df(
        spark,
        skewed=[1, 2, 3, 10],
        flat=[0.1] * 4,
        single=[5, None, None, None],
        empty=[None] * 4,
    )
    result = collect_by_key(profiling.numeric_profile(df, df.columns), "feature")
    assert result["skewed"].skew == pytest.approx(pd.Series([1, 2, 3, 10]).skew())
    assert (result["flat"].std_value, result["flat"].skew) == (0, 0)
    assert (
        result["single"].q25,
        result["single"].std_value,
        result["single"].skew,
    ) == (5, None, None)
    assert result["empty"][1:] == (0, *[None] * 8, 0, 0)


def test_correlations_use_pairwise_complete_rows(spark):
    df = make_doubles_df(
        spark,
        a=[1e9 + 1, 1e9 + 2, 1e9 + 4, None],
        b=[3, 5, 9, -70],
        c=[0.1, 0.1, 0.1, 8],
    )
    result = collect_by_key(
        pairwise_correlations(df.repartition(3), df.columns), "feature_a", "feature_b"
    )
    assert result["a", "b"][2:] == (3, pytest.approx(1), True)
    assert result["a", "c"][2:] == (3, None, False)


def test_cleaning_log_counts_affected_rows(spark, odd_data):
    features = load_labelled_partner_features(spark, odd_data).toPandas()
    assert dict(
        quality.cleaning_log(spark, odd_data)
        .select("column_name", "n_affected")
        .collect()
    ) == {
        "avg_interpurchase_days": features.avg_interpurchase_days.isna().sum(),
        "std_interpurchase_days": features.std_interpurchase_days.isna().sum(),
        "return_rate": (features.return_rate > 1).sum(),
    }


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_quantiles_are_within_rank_error_bound(request, spark, data):
    data_dir = request.getfixturevalue(data)
    raw = run_sql(
        data_dir, "select quantity, price, quantity * price as amount from raw_lines"
    ).to_pandas()
    result = quality.approx_line_quantiles(spark, data_dir).collect()
    assert len(result) == 15
    for row in result:
        values = raw[row.measure_name].dropna()
        rank = row.pct / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values) and (values == row.quantile_value).any()
        assert (
            (values < row.quantile_value).sum() - tolerance
            <= rank
            <= (values <= row.quantile_value).sum() + tolerance
        )


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_distinct_counts_are_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = f"""
        with {MERCHANDISE}, months as (select *, strftime(day, '%Y-%m') as period from merchandise)
        select coalesce(period, 'all'), count(*), sum(revenue),
               count(distinct customer_id), count(distinct invoice_no), count(distinct stock_code)
        from months group by rollup (period)"""
    expected = [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    result = collect_by_key(
        quality.approx_distinct_profile(spark, data_dir), "period_name"
    )
    assert len(result) == len(expected)
    for row in expected:
        assert result[row[0]][:3] == row[:3]
        assert result[row[0]][3:] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_numeric_drift_distinguishes_shift_from_noise(spark):
    first, second = np.random.default_rng(0).normal(size=(2, 2000))
    reference_df = make_doubles_df(
        spark, same=first, shifted=first, constant=[1] * 2000, lost=first
    )
    current_df = make_doubles_df(
        spark,
        same=[None, *second[1:]],
        shifted=second + 3,
        constant=second,
        lost=[None] * 2000,
    )
    result = collect_by_key(
        drift.numeric_feature_drift(reference_df, current_df, reference_df.columns),
        "feature",
    )
    assert (result["same"].severity, result["same"].ks_drifted) == ("none", False)
    assert (result["shifted"].severity, result["shifted"].ks_drifted) == ("major", True)
    assert result["constant"].psi == 0
    assert set(result["lost"][1:]) == {None}


def test_missing_category_is_major_drift(spark):
    reference_df = make_doubles_df(spark, same=[1, 2], gone=[1, 2])
    current_df = make_doubles_df(spark, same=[2, 1], gone=[1, 1])
    result = collect_by_key(
        drift.categorical_feature_drift(reference_df, current_df, reference_df.columns),
        "feature",
    )
    assert (result["same"].psi, *result["gone"][2:]) == (0, "major", 2, 1)


def test_approx_feature_drift_is_within_error_bounds(spark, odd_data):
    features = pd.DataFrame(samples.generate_partner_tables()["partner_features"])
    is_current = features.cutoff_date == samples.EARLIER_CUTOFF
    is_reference = ~is_current & ~features.is_holdout
    result = collect_by_key(approx_feature_drift(spark, odd_data), "feature")
    for name in MEASURES:
        groups = [
            np.sort(features[name][mask].dropna().astype(float))
            for mask in (is_reference, is_current)
        ]
        edges = result[name].decile_edges
        n_reference = len(groups[0])
        ranks = np.arange(1, 10) / 10 * n_reference
        tolerance = 0.005 * n_reference + 1
        assert (np.searchsorted(groups[0], edges) + 1 <= ranks + tolerance).all()
        assert (np.searchsorted(groups[0], edges, "right") >= ranks - tolerance).all()

        bounds = [-np.inf, *np.unique(edges), np.inf]
        reference, current = (
            np.maximum(
                np.diff(np.searchsorted(group, bounds, "right")) / len(group), 1e-4
            )
            for group in groups
        )
        assert result[name].psi == pytest.approx(
            ((current - reference) * np.log(current / reference)).sum()
        )
        reference, current = (
            np.searchsorted(group, np.concatenate(groups), "right") / len(group)
            for group in groups
        )
        assert result[name].ks_estimate == pytest.approx(
            np.abs(reference - current).max(), abs=0.01
        )
