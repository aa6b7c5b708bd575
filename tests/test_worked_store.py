"""Test the jobs against hand-calculated results for a store with seven synthetic customers.

Customer n spent 100 * n on 2011-01-01. Only customers 2 and 4 purchased again, and customer 7 has no churn score.
"""

from __future__ import annotations

import math
from dataclasses import astuple

import pytest

from tests import samples
from tests.samples import CUTOFF, EARLIER_CUTOFF, Invoice
from tests.support import collect_by_key, write_tables
from tests.test_value import reference_expected_purchases
from tillmark.operators.lifetime import DEPLOYED_PURCHASES
from tillmark.plans import drift, evaluation, serving, snapshots, value

# All customers have the same frequency, recency and age, so their expected purchase counts are equal.
EXPECTED_PURCHASES = reference_expected_purchases(
    *astuple(DEPLOYED_PURCHASES), 0, 0, 159
)


def make_purchase_invoice(customer_id: int, invoice_date: str, amount: int) -> Invoice:
    return Invoice(customer_id, invoice_date, [("10001", amount, "1.00")])


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    invoices = [
        make_purchase_invoice(customer_id, "2011-01-01", 100 * customer_id)
        for customer_id in range(1, 8)
    ]
    invoices += [
        make_purchase_invoice(2, "2011-07-01", 30),
        make_purchase_invoice(2, "2011-07-02", 50),
        make_purchase_invoice(4, "2011-11-01", 100),
    ]
    return write_tables(
        tmp_path_factory.mktemp("seven"),
        churn_scores=[
            (customer_id, CUTOFF, "final", score)
            for customer_id, score in enumerate([0.9, 0.6, 0.4, 0.1, 0.8, 0.3], 1)
        ],
        crm_segments=[
            (1, "Loyal"),
            (2, "Loyal"),
            (3, "loyal"),
            (4, None),
            (5, "Loyal"),
            (7, "Loyal"),
            (99, "Gone"),
        ],
        **samples.build_partner_tables([{"monetary_total": 350}]),
        **samples.build_store_tables(invoices),
    )


def test_label_distribution_for_four_churn_definitions(spark, shop):
    assert sorted(snapshots.label_sensitivity(spark, shop).collect()) == [
        (EARLIER_CUTOFF, 91, 7, 7, 100, None),
        (EARLIER_CUTOFF, 183, 7, 6, 600 / 7, 6),
        (CUTOFF, 91, 7, 6, 600 / 7, 6),
        (CUTOFF, 183, 7, 5, 500 / 7, 2.5),
    ]


def test_confusion_matrix_and_roc_pr_curves(spark, shop):
    cells = sorted(
        row[1:] for row in evaluation.confusion_matrix(spark, shop).collect()
    )
    assert cells == [
        (False, False, 1, 50),
        (False, True, 1, 50),
        (True, False, 2, 50),
        (True, True, 2, 50),
    ]
    assert sorted(
        (row[1:] for row in evaluation.roc_pr_curves(spark, shop).collect()),
        reverse=True,
    ) == [
        (0.9, 1, 0, 0.25, 0, 1),
        (0.8, 2, 0, 0.5, 0, 1),
        (0.6, 2, 1, 0.5, 0.5, 2 / 3),
        (0.4, 3, 1, 0.75, 0.5, 0.75),
        (0.3, 4, 1, 1, 0.5, 0.8),
        (0.1, 4, 2, 1, 1, 2 / 3),
    ]


def test_score_on_quantile_edge_falls_in_lower_reliability_bin(spark, shop):
    actual = sorted(
        row[1:] for row in evaluation.reliability_curve(spark, shop).collect()
    )
    assert actual == [
        (0, 1, 0.1, 0),
        (1, 1, 0.3, 1),
        (3, 1, 0.4, 1),
        (5, 1, 0.6, 0),
        (7, 1, 0.8, 1),
        (9, 1, 0.9, 1),
    ]


def test_thresholds_and_lower_histogram_edges_are_inclusive(spark, shop):
    metrics_by_threshold = collect_by_key(
        evaluation.threshold_table(spark, shop), "threshold_pct"
    )
    assert metrics_by_threshold[30][2:] == pytest.approx(
        (5, 5 / 6, 0.8, 1, 8 / 9)
    ) and metrics_by_threshold[95][2:] == (0, 0, 0, 0, 0)
    densities = {
        row.bin_no: row.density for row in drift.score_histogram(spark, shop).collect()
    }
    assert densities == pytest.approx(
        {bin_no: 25 / 6 * (bin_no in (2, 7, 10, 15, 20, 22)) for bin_no in range(25)}
    )


def test_optimal_threshold_and_savings_over_default_threshold(spark, shop):
    # A retained customer is worth 87.5 under the primary offer (cost 15) and 70 under the expensive offer (cost 120).
    actual = collect_by_key(evaluation.optimal_thresholds(spark, shop), "scenario")
    assert actual["primary"][1:] == pytest.approx((11, -275, 625, 320, 5 / 6))
    assert actual["expensive"][1:] == pytest.approx((61, 240, 40, 120, 2 / 6))


def test_borderline_customer_tie_breaks_on_lowest_id(spark, shop):
    actual = sorted(
        row[2:] for row in evaluation.representative_customers(spark, shop).collect()
    )
    assert actual == [("borderline", 2, 0.6), ("highest", 1, 0.9), ("lowest", 4, 0.1)]


def test_clv_summary_counts_distinct_purchase_days_excluding_first(spark, tmp_path):
    repeat_buyer_purchases = [
        ("2011-01-01", 100),
        ("2011-03-01 09:00", 20),
        ("2011-03-01 17:00", 30),
        ("2011-03-11", 10),
    ]
    invoices = [
        make_purchase_invoice(1, "2011-02-15", 250),
        make_purchase_invoice(1, "2011-06-10", 5),
        *(make_purchase_invoice(2, *purchase) for purchase in repeat_buyer_purchases),
    ]
    summary_df = value.clv_summary(
        spark, write_tables(tmp_path, **samples.build_store_tables(invoices))
    )
    assert sorted(summary_df.collect()) == [
        (1, 0, 0, 114, 0, 250),
        (2, 2, 69, 159, 30, 160),
    ]


def test_quadrant_summary_and_log_scale_clv_histogram(spark, shop):
    actual = {
        name: row[1:]
        for name, row in collect_by_key(
            value.quadrant_summary(spark, shop), "quadrant"
        ).items()
    }
    assert actual == {
        "High risk / High value": pytest.approx(
            (1, 0.8, 500 * EXPECTED_PURCHASES, 400 * EXPECTED_PURCHASES)
        ),
        "High risk / Low value": pytest.approx(
            (2, 0.75, 150 * EXPECTED_PURCHASES, 210 * EXPECTED_PURCHASES)
        ),
        "Low risk / High value": pytest.approx(
            (2, 0.2, 500 * EXPECTED_PURCHASES, 220 * EXPECTED_PURCHASES)
        ),
        "Low risk / Low value": pytest.approx(
            (1, 0.4, 300 * EXPECTED_PURCHASES, 120 * EXPECTED_PURCHASES)
        ),
    }
    # Customer n has a CLV of about 54 * n, and the upper bin edges are 56, 100, 178, 316 and 562.
    assert sorted(row[:2] for row in value.clv_histogram(spark, shop).collect()) == [
        (6, 1),
        (8, 2),
        (9, 2),
        (10, 2),
    ]


def test_purchase_and_spend_forecast_audits(spark, shop):
    expected_mae = (
        5 * EXPECTED_PURCHASES + (2 - EXPECTED_PURCHASES) + (1 - EXPECTED_PURCHASES)
    ) / 7
    (purchase_audit,) = value.forecast_audit_job(spark, shop).collect()
    assert tuple(purchase_audit) == pytest.approx(
        (0, 7, EXPECTED_PURCHASES, 3 / 7, 5, None, expected_mae)
    )
    (spend_audit,) = value.spend_forecast_audit(spark, shop).collect()
    assert tuple(spend_audit) == pytest.approx(
        ("own_observed_transaction", 2, 300, 70, 1)
    )


def test_risk_band_overview_and_segment_member_ranking(spark, shop):
    overview = (
        serving.population_overview(spark, shop)
        .where("dimension in ('all', 'risk_band')")
        .collect()
    )
    band_stats = sorted(row[1:4] for row in overview)
    assert band_stats == [
        ("High", 3, 2 / 3),
        ("Low", 1, 0),
        ("Medium", 2, 1),
        ("all", 7, 5 / 7),
    ]
    members = (
        serving.segment_member_lists(spark, shop)
        .orderBy("segment_name", "member_rank")
        .collect()
    )
    assert [(row.customer_id, row.member_rank) for row in members] == [
        (5, 1),
        (2, 2),
        (1, 3),
        (7, 4),
        (3, 1),
    ]


def test_served_risk_bands_use_custom_cutoffs(spark, shop):
    served_df = serving.served_customer_table(
        spark, shop, band_cutoffs=(0.4, 0.9)
    ).orderBy("customer_id")
    assert [row.risk_band for row in served_df.collect()] == [
        "High",
        "Medium",
        "Medium",
        "Low",
        "Medium",
        "Low",
        None,
    ]


def test_two_segments_have_opposite_z_scores(spark, shop):
    profiles = collect_by_key(
        serving.segment_profiles(spark, shop), "segment_name", "feature"
    )
    assert profiles["Loyal", "monetary_total"][2:] == pytest.approx(
        (4, 0.75, 2.3 / 3, 350, 375, math.sqrt(0.5))
    )
    assert profiles["loyal", "monetary_total"].z_score == pytest.approx(-math.sqrt(0.5))
    assert profiles["loyal", "frequency"].z_score is None


def test_segment_lookup_returns_match_or_lists_known_names(spark, shop):
    matched_row, *unmatched_rows = serving.segment_lookup(
        spark, shop, segment_names=["Loyal", "LOYAL", "Gone", "", None]
    ).collect()
    assert tuple(matched_row) == pytest.approx(
        (1, "Loyal", "found", 4, 0.75, 200 * EXPECTED_PURCHASES, 159, 1, 159, None)
    )
    assert [row.status for row in unmatched_rows] == [
        "unknown",
        "unknown",
        "no_name",
        "no_name",
    ]
    assert all(row[3:] == (*[None] * 6, ["Loyal", "loyal"]) for row in unmatched_rows)
