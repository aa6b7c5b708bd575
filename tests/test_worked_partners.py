"""Test the partner feature jobs against hand-calculated results for small synthetic datasets."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from tests.samples import CUTOFF, EARLIER_CUTOFF, build_partner_tables
from tests.support import collect_by_key, write_tables
from tillmark.plans import engineering, exploration, quality

FIELDS = (
    "recency_days frequency monetary_total tenure_days orders_last_90d distinct_products "
    "avg_interpurchase_days std_interpurchase_days return_rate country_name is_holdout is_churned"
).split()

# With six training rows, the quintile edges are the second to fifth smallest values.
EIGHT_CUSTOMERS = [
    (10, 8, 800, 400, 4, 20, 20, 5, 0, "France", False, False),
    (20, 4, 600, 300, 1, 10, 40, 10, 1, "France", False, False),
    (30, 2, 400, 0, 1, 3, 16, 1, 3, "France", False, False),
    (100, 1, 300, 100, 0, 1, None, None, 0, "Denmark", False, True),
    (200, 1, 200, 200, 0, 2, None, None, 0, "Denmark", False, False),
    (300, 1, 100, 300, 0, 5, None, None, 0, "Denmark", False, True),
    (20, 3, 550, 30, 3, 7, 0, 0, 0, "Peru", True, True),
    (999, 9, 9000, 1000, 0, 9, 100, 50, 0, "France", True, False),
]


@pytest.fixture(scope="module")
def eight(spark, tmp_path_factory):
    tables = build_partner_tables(dict(zip(FIELDS, row)) for row in EIGHT_CUSTOMERS)
    return write_tables(tmp_path_factory.mktemp("eight"), raw_lines=[], **tables)


@pytest.fixture(scope="module")
def fifty(spark, tmp_path_factory):
    """Write 50 customers with churn rates of 15/20 in the UK, 5/20 in France and 5/10 across two rare countries."""
    countries = ["United Kingdom"] * 20 + ["France"] * 20 + ["Peru"] * 5 + ["Chad"] * 5
    customers = (
        {
            "country_name": country,
            "is_uk": i < 20,
            "tenure_days": i,
            "return_invoices": int(i < 10),
            "is_churned": i < 15 or i % 20 < 5,
        }
        for i, country in enumerate(countries)
    )
    return write_tables(
        tmp_path_factory.mktemp("fifty"), **build_partner_tables(customers)
    )


def parse_decimals(text: str) -> list[Decimal | None]:
    return [None if token == "-" else Decimal(token) for token in text.split()]


def test_computes_ratios_and_rfm_scores_using_training_bin_edges(spark, eight):
    actual = (
        engineering.feature_engineering_job(spark, eight)
        .orderBy("customer_id")
        .toArrow()
        .to_pydict()
    )
    assert actual["spend_per_tenure_month"] == parse_decimals(
        "60.88 60.88 12176 91.32 30.44 10.15 558.07 273.96"
    )
    assert actual["orders_ratio_90d"] == parse_decimals("0.5 0.25 0.5 0 0 0 1 0")
    assert actual["products_per_order"] == parse_decimals("2.5 2.5 1.5 1 2 5 2.333 1")
    assert actual["purchase_regularity_cv"] == parse_decimals(
        "0.25 0.25 0.062 - - - - 0.5"
    )
    assert actual["recency_score"] == [5, 5, 4, 3, 2, 1, 5, 1]
    assert actual["frequency_score"] == [3, 2, 1, 1, 1, 1, 2, 3]
    assert actual["monetary_score"] == [5, 4, 3, 2, 1, 1, 4, 5]
    assert actual["rfm_score"] == [13, 11, 8, 6, 4, 3, 11, 9]
    assert actual["is_high_value"] == [
        True,
        True,
        False,
        False,
        False,
        False,
        True,
        True,
    ]


def test_churn_gradient_and_threshold_use_only_training_rows(spark, eight):
    gradient = sorted(engineering.rfm_churn_gradient(spark, eight).collect())
    assert gradient == [
        (3, 1, 1),
        (4, 1, 0),
        (6, 1, 1),
        (8, 1, 0),
        (11, 1, 0),
        (13, 1, 0),
    ]
    thresholds = sorted(engineering.threshold_leakage_check(spark, eight).collect())
    assert thresholds == [("holdout", 2, 6887.5, 1, 0.5), ("train", 6, 550, 2, 1)]


def test_imputes_training_median_and_encodes_unseen_country_as_null(spark, eight):
    actual = (
        engineering.model_input_matrix(spark, eight)
        .orderBy("customer_id")
        .toArrow()
        .to_pydict()
    )
    assert actual["avg_interpurchase_days"] == [20, 40, 16, 20, 20, 20, 0, 100]
    assert actual["country_slot"] == [1, 1, 1, 0, 0, 0, None, 1]
    assert set(actual["n_country_slots"]) == {2}


def test_caps_return_rate_and_preserves_raw_value(spark, eight):
    actual = (
        quality.data_quality_job(spark, eight)
        .orderBy("customer_id")
        .toArrow()
        .to_pydict()
    )
    assert (actual["return_rate"][:3], actual["return_rate_raw"][:3]) == (
        [0, 1, 1],
        [0, 1, 3],
    )
    assert (
        actual["avg_interpurchase_days_is_missing"]
        == [False] * 3 + [True] * 3 + [False] * 2
    )


def test_target_distribution_reports_class_counts_and_imbalance_ratio(spark, eight):
    actual = sorted(quality.target_distribution(spark, eight).collect())
    assert actual == [(False, 5, 62.5, 5 / 3), (True, 3, 37.5, 5 / 3)]


def test_flags_near_constant_columns_at_99_percent_counting_null_as_value(
    spark, tmp_path
):
    customers = [
        {"frequency": int(i < 1), "tenure_days": int(i < 2), "account_value": None}
        for i in range(100)
    ]
    data_dir = write_tables(
        tmp_path, **build_partner_tables([*customers, {"cutoff_date": EARLIER_CUTOFF}])
    )
    actual = collect_by_key(
        quality.near_constant_columns(spark, data_dir), "cutoff_date", "column_name"
    )
    expected = {
        "frequency": (99, 0.99, True),
        "tenure_days": (98, 0.98, False),
        "account_value": (100, 1, True),
    }
    assert {name: actual[CUTOFF, name][2:] for name in expected} == expected


def test_mann_whitney_with_one_tie(spark, eight):
    # Against churned values 20, 100 and 300, retained values 10, 20, 30, 200 and 999 add 0, 0.5 (tie), 1, 2 and 3 to U.
    z = (abs(6.5 - 7.5) - 0.5) / math.sqrt(15 / 12 * (9 - 6 / 56))
    actual = collect_by_key(exploration.mann_whitney_by_churn(spark, eight), "feature")[
        "recency_days"
    ]
    assert actual[1:] == pytest.approx(
        (5, 3, 30, 100, 6.5, z, 0.880791, False), abs=1e-6
    )


def test_chi_square_pools_rare_countries_and_applies_yates_correction(spark, fifty):
    actual = collect_by_key(exploration.chi_square_by_churn(spark, fifty), "feature")
    assert actual["country_name"][1:] == pytest.approx(
        (3, 2, 4 * 5**2 / 10, math.exp(-5), True), abs=1e-6
    )
    assert actual["is_uk"][1:] == pytest.approx(
        (2, 1, 4.5**2 * (2 / 10 + 2 / 15), 0.009375, True), abs=1e-6
    )


def test_churn_by_quintile_country_and_flag(spark, fifty):
    rows = exploration.churn_exploration_job(spark, fifty).collect()

    def get_buckets(feature: str) -> list[tuple]:
        return sorted(row[1:] for row in rows if row.feature == feature)

    assert get_buckets("tenure_days") == [
        ("1", 10, 1),
        ("2", 10, 0.5),
        ("3", 10, 0.5),
        ("4", 10, 0),
        ("5", 10, 0.5),
    ]
    assert get_buckets("monetary_total") == [("1", 50, 0.5)]
    assert get_buckets("country_name") == [
        ("France", 20, 0.25),
        ("United Kingdom", 20, 0.75),
    ]
    assert get_buckets("has_return") == [("false", 40, 0.375), ("true", 10, 1)]
