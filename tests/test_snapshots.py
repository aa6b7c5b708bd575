"""Tests for point-in-time correctness of features, label horizon boundaries and isolation between snapshots."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import samples
from tests.samples import CUTOFF, EARLIER_CUTOFF, Invoice
from tests.support import assert_same_table, collect_by_key, write_tables
from tillmark.errors import DataError
from tillmark.operators.trade import activity_ledger
from tillmark.plans import snapshots
from tillmark.plans.inputs import load_transactions
from tillmark.settings import ChurnDefinition
from tillmark.sources.warehouse import Warehouse


def test_windows_begin_and_end_at_midnight(spark, tmp_path):
    eligible = [Invoice(customer_id, "2011-01-01") for customer_id in range(4, 10)]
    invoices = [
        Invoice(1, "2011-06-09 23:59"),
        Invoice(2, "2010-06-10 00:00"),
        Invoice(3, "2010-06-09 23:59"),
        Invoice(4, "2011-06-10 00:00"),
        Invoice(5, "2011-12-09 23:59"),
        Invoice(6, "2011-12-10 00:00"),
        Invoice(7, "2011-07-01", [("POST", 1, "4.00")]),
        Invoice(8, "2011-07-01", []),
        Invoice(9, "2011-07-01", kind="CREDIT"),
        Invoice(10, "2011-01-01", [("POST", 1, "4.00")]),
    ]
    labels_df = snapshots.churn_label_build(
        spark, write_tables(tmp_path, **samples.build_store_tables(invoices + eligible))
    )
    churn_by_customer = dict(labels_df.select("customer_id", "is_churned").collect())
    assert churn_by_customer == {
        1: True,
        2: True,
        4: False,
        5: False,
        6: True,
        7: False,
        8: False,
        9: True,
    }


def test_features_match_hand_computed_values(spark, tmp_path):
    invoices = [
        Invoice(3, "2010-01-01", [("10001", 2, "5.00"), ("POST", 1, "9.00")]),
        Invoice(3, "2011-03-12 08:00", [("10001", 1, "5.00"), ("10001", 1, "5.00")]),
        Invoice(3, "2011-03-12 17:00", [("10002", 3, "1.00")]),
        Invoice(3, "2011-05-11", [("10003", 1, "7.00"), ("10004", 5, "0.00")]),
        Invoice(3, "2011-05-12", [("LOST", -2, "30.00")], "CREDIT"),
        Invoice(3, "2011-06-10", [("10005", 99, "99.00")]),
        Invoice(1, "2011-06-09"),
        *(Invoice(2, day) for day in ("2011-06-01", "2011-06-05")),
    ]
    data_dir = write_tables(tmp_path, **samples.build_store_tables(invoices))
    result = collect_by_key(
        snapshots.feature_snapshot_build(spark, data_dir), "customer_id"
    )
    expected_measures = (
        "29 4 30 7.5 524 3 247.5 265.17 0.2324 8 2 3 3.75 1 60 2 1 3 20 0.6667".split()
    )
    assert result[3] == (
        3,
        CUTOFF,
        *map(Decimal, expected_measures),
        "United Kingdom",
        True,
        False,
    )
    assert (result[1].avg_interpurchase_days, result[1].purchase_rate_per_month) == (
        None,
        Decimal("30.44"),
    )
    assert (result[2].avg_interpurchase_days, result[2].std_interpurchase_days) == (
        4,
        None,
    )


def test_activity_ledger_handles_nulls_and_duplicate_keys(spark, tmp_path):
    # The data quality issues in these tables are synthetic.
    headers = [
        ("A", 1, 1, "SALE"),
        ("A", 1, 2, "SALE"),
        ("2", 1, 3, "SALE"),
        ("3", 1, 4, "CREDIT"),
    ]
    headers += [
        ("4", 2, 5, "CREDIT"),
        ("5", None, 6, "SALE"),
        (None, 3, 7, "SALE"),
        ("6", 3, 8, None),
    ]
    lines = [
        ("A", "A", 1),
        ("2", "A", 1),
        ("2", "B", 3),
        ("2", None, 9),
        ("2", "C", None),
        ("3", None, -1),
    ]
    lines += [
        ("3", "C", 2),
        ("4", "A", None),
        ("5", "A", 1),
        (None, "A", 1),
        ("6", "A", 1),
    ]
    data_dir = write_tables(
        tmp_path,
        invoices=[
            (invoice_no, customer_id, 1, datetime(2011, 1, day), kind)
            for invoice_no, customer_id, day, kind in headers
        ],
        invoice_lines=[(1, *line, Decimal(2)) for line in lines],
        products=[(code, "Mug", "PRODUCT") for code in ("A", "B", "B", "C", None)],
    )
    assert sorted(activity_ledger(load_transactions(spark, data_dir)).collect()) == [
        (1, date(2011, 1, 1), 1, 4, 2, 0, 0, 1),
        (1, date(2011, 1, 3), 1, 14, 7, 0, 0, 1),
        (1, date(2011, 1, 4), 0, 0, 0, 1, 6, 0),
        (2, date(2011, 1, 5), 0, 0, 0, 1, 0, 0),
    ]


def test_duplicate_and_unknown_customers_have_one_label_each(
    spark, tmp_path, warehouse_dir
):
    tables = samples.build_store_tables(
        [Invoice(1, "2011-01-01"), Invoice(901, "2011-01-01")]
    )
    tables["customers"] *= 2
    snapshots.monthly_snapshot_backfill(
        spark, write_tables(tmp_path, **tables), warehouse_dir, cutoffs=[CUTOFF]
    )
    release = Warehouse(spark, warehouse_dir).latest()
    assert [row.customer_id for row in release.read("customer_features").collect()] == [
        1,
        1,
    ]
    assert sorted(
        row.customer_id for row in release.read("churn_labels").collect()
    ) == [1, 901]


def test_restatement_is_empty_without_transactions(spark, tmp_path):
    data_dir = write_tables(tmp_path, late_records=[], **samples.build_store_tables([]))
    assert snapshots.snapshot_restatement(spark, data_dir).collect() == []


def test_backfill_builds_only_missing_snapshots(spark, odd_data, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    cutoffs = [EARLIER_CUTOFF, CUTOFF]
    snapshot_df = snapshots.feature_snapshot_build(
        spark, odd_data, warehouse_dir, ChurnDefinition(EARLIER_CUTOFF)
    )
    existing_files = set(warehouse.read("customer_features").inputFiles())
    incremental_df = snapshots.monthly_snapshot_backfill(
        spark, odd_data, warehouse_dir, cutoffs=cutoffs
    )
    assert existing_files < set(warehouse.read("customer_features").inputFiles())
    full_df = snapshots.monthly_snapshot_backfill(spark, odd_data, cutoffs=cutoffs)
    assert_same_table(incremental_df.toArrow(), full_df.toArrow())
    assert_same_table(
        snapshot_df.toArrow(),
        full_df.where(full_df.cutoff_date == EARLIER_CUTOFF).toArrow(),
    )


@pytest.mark.parametrize("horizon_days", [183, 91])
def test_backfill_rebuilds_snapshots_with_different_lookback(
    spark, tmp_path, warehouse_dir, horizon_days
):
    data_dir = write_tables(
        tmp_path,
        **samples.build_store_tables(
            [Invoice(1, "2011-01-01"), Invoice(2, "2011-06-01")]
        ),
    )
    original = snapshots.monthly_snapshot_backfill(
        spark, data_dir, warehouse_dir, cutoffs=[CUTOFF]
    ).toArrow()
    snapshots.feature_snapshot_build(
        spark, data_dir, warehouse_dir, ChurnDefinition(CUTOFF, horizon_days, 30)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.read("feature_rows").collect() == [(CUTOFF, 1)]
    rebuilt = snapshots.monthly_snapshot_backfill(
        spark, data_dir, warehouse_dir, cutoffs=[CUTOFF]
    ).toArrow()
    assert original.num_rows == 2
    assert_same_table(rebuilt, original)


def test_restatement_reports_change_types_and_incremental_matches_batch(
    spark, tmp_path
):
    def make_late_record(day, invoice_no, invoice_date, customer_id):
        return (
            day,
            date(2011, 12, day),
            f"{invoice_no},10001,Mug,1,{invoice_date} 10:00:00,10.00,{customer_id}.0,France",
        )

    def run_restatement(name, *records):
        data_dir = write_tables(
            tmp_path / f"{name} {records[-1][0]}", late_records=records, **tables
        )
        return snapshots.snapshot_restatement(
            spark, data_dir, str(tmp_path / name), cutoffs=[CUTOFF]
        ).collect()

    def read_snapshot(name):
        return snapshots.monthly_snapshot_backfill(
            spark, "unused", str(tmp_path / name), cutoffs=[CUTOFF]
        ).toArrow()

    tables = samples.build_store_tables(
        [
            *(Invoice(customer_id, "2011-01-01") for customer_id in (1, 2, 3, 4)),
            Invoice(5, "2009-12-01"),
        ]
    )
    reassigned = make_late_record(1, 500001, "2011-01-01", 5)
    repeat_purchase = make_late_record(2, 600001, "2011-08-01", 2)
    redated = make_late_record(3, 500003, "2011-06-08", 3)
    unknown_customer = make_late_record(4, 600002, "2011-01-01", 777)
    result = run_restatement(
        "together", reassigned, repeat_purchase, redated, unknown_customer
    )
    assert sorted((row.customer_id, row.recency_days, *row[-3:]) for row in result) == [
        (1, 159, True, True, "removed"),
        (2, 159, False, True, "changed"),
        (3, 1, True, True, "changed"),
        (4, 159, True, True, "unchanged"),
        (5, 159, True, None, "added"),
    ]
    run_restatement("daily", reassigned, repeat_purchase)
    run_restatement("daily", repeat_purchase, redated, unknown_customer)
    assert_same_table(read_snapshot("daily"), read_snapshot("together"))


def test_definition_without_eligible_customers_still_overwrites_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **samples.build_store_tables([Invoice(1, "2011-01-01")])
    )
    definitions = [
        ChurnDefinition(horizon_days=91),
        ChurnDefinition(),
        ChurnDefinition(lookback_days=1),
    ]
    assert snapshots.label_slice_replace(
        spark, data_dir, definitions=definitions
    ).collect() == [(1, CUTOFF, 91, 365, True)]


@pytest.mark.parametrize("days", [{"horizon_days": 0}, {"lookback_days": -1}])
def test_horizon_and_lookback_must_be_positive(days):
    with pytest.raises(ValueError, match="positive"):
        ChurnDefinition(**days)


def test_export_rejects_empty_result_and_duplicate_keys(
    spark, odd_data, tmp_path, warehouse_dir
):
    with pytest.raises(DataError, match="no customer"):
        snapshots.feature_table_export(
            spark, odd_data, warehouse_dir, ChurnDefinition(date(2010, 1, 1))
        )
    tables = samples.generate_partner_tables()
    tables["partner_labels"].append(tables["partner_labels"][0])
    with pytest.raises(DataError, match="repeats"):
        snapshots.feature_table_export(
            spark, write_tables(tmp_path, **tables), warehouse_dir
        )
    assert not Warehouse(spark, warehouse_dir).has("training_table")


def test_validation_reconciles_counts_and_lists_failures_first(spark, odd_data):
    tables = samples.build_store_tables(samples.generate_invoices())
    expected_rows = {
        "invoice_lines": len(tables["invoice_lines"]),
        "invoices": len(tables["invoices"]) + 2,
    }
    report = snapshots.store_validation(
        spark, odd_data, expected_rows=expected_rows
    ).collect()
    assert report == sorted(
        report,
        key=lambda row: (["FAIL", "KNOWN", "PASS"].index(row.status), row.check_id),
    )
    checks = {row.check_id: (row.violations, row.status) for row in report}
    assert (checks[4], checks[5], checks.get(6), checks[9]) == (
        (0, "PASS"),
        (2, "FAIL"),
        None,
        (1, "KNOWN"),
    )
