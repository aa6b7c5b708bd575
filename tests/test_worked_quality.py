"""Test validation and raw-line reports against hand-calculated results for synthetic rows with injected errors."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests import samples
from tests.samples import Invoice, build_partner_tables, make_raw_line
from tests.support import collect_by_key, write_tables
from tillmark.plans import ingest, quality, snapshots


def violations(spark, data_dir, tables) -> dict[int, int]:
    report = snapshots.store_validation(
        spark, write_tables(data_dir, **tables)
    ).collect()
    assert len(report) == 17 and all(
        (row.status == "PASS") == (row.violations == 0) for row in report
    )
    return {row.check_id: row.violations for row in report if row.violations}


@pytest.fixture
def sound():
    return {
        **samples.build_store_tables([Invoice(1, "2011-01-01")]),
        **build_partner_tables([{"is_churned": True}, {}, {}]),
    }


@pytest.fixture
def faulty_store():
    non_positive_price_lines = [("10001", 1, "0.00"), ("10001", 1, "-1.00")]
    tables = samples.build_store_tables(
        [
            Invoice(1, "2011-01-01", [("LOST", 1, "1.00")] * 2),
            *[Invoice(901, "2011-01-01", [])] * 3,
            Invoice(1, "2011-01-01", [("10001", 1, "1.00")] * 4, "CREDIT"),
            Invoice(1, "2011-01-01", [("10001", -1, "1.00")] * 5),
            Invoice(None, "2011-01-01", [("POST", -1, "1.00")] * 6),
            Invoice(
                None,
                "2011-01-01",
                [*non_positive_price_lines, ("POST", 1, "1.00")],
                "ADJUSTMENT",
            ),
        ]
    )
    tables["invoice_lines"].append((99, "999999", "10001", 1, Decimal(1)))
    return tables


def test_each_check_counts_its_injected_violations(spark, tmp_path, faulty_store):
    faulty_store["invoices"].append(("500002", 1, 1, datetime(2011, 1, 1), "SALE"))
    overrides_by_check = {
        11: {"recency_days": -1},
        12: {"recency_days": 101, "tenure_days": 100},
        13: {"recency_days": 366, "tenure_days": 400},
        15: {"monetary_total": 0},
        16: {
            "frequency": 0,
            "active_days": 0,
            "orders_last_30d": 0,
            "orders_last_90d": 0,
        },
        17: {"orders_last_30d": 2},
        18: {"orders_last_90d": 2},
        19: {"active_days": 2},
    }
    # Inject each violation check_id times so that the counts distinguish the checks.
    partner_tables = build_partner_tables(
        [
            {},
            *(
                overrides
                for check_id, overrides in overrides_by_check.items()
                for _ in range(check_id)
            ),
        ]
    )
    partner_tables["partner_features"].append(partner_tables["partner_features"][0])
    expected = {
        1: 1,
        2: 2,
        3: 3,
        7: 1,
        8: 1,
        9: 4,
        10: 5,
        20: 1,
        **{check_id: check_id for check_id in overrides_by_check},
    }
    assert violations(spark, tmp_path, {**faulty_store, **partner_tables}) == expected


def test_valid_tables_pass_all_checks(spark, tmp_path, sound):
    assert violations(spark, tmp_path, sound) == {}


@pytest.mark.parametrize("table", ["partner_features", "partner_labels"])
def test_detects_customer_missing_from_features_or_labels(
    spark, tmp_path, sound, table
):
    sound[table].pop()
    assert violations(spark, tmp_path, sound) == {14: 1}


def test_line_is_counted_under_every_matching_exclusion_reason(
    spark, tmp_path, faulty_store
):
    assert dict(
        snapshots.exclusion_reconciliation(
            spark, write_tables(tmp_path, **faulty_store)
        ).collect()
    ) == {
        "all_lines": 21,
        "anonymous": 9,
        "credit": 4,
        "adjustment": 3,
        "non_merchandise": 7,
        "non_positive_quantity": 11,
        "non_positive_price": 2,
    }


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    lines = [
        *[make_raw_line()] * 3,
        make_raw_line(description=None, country="Spain"),
        make_raw_line(
            description="",
            country="Chad",
            customer_id=None,
            invoice_date=datetime(2009, 11, 30, 23, 59),
        ),
        make_raw_line(
            invoice="c700002",
            country="Spain",
            customer_id=None,
            invoice_date=datetime(2011, 12, 9),
        ),
        make_raw_line(
            invoice="C700002",
            country="spain",
            customer_id=9.0,
            invoice_date=datetime(2011, 12, 9, 0, 1),
        ),
        make_raw_line(country=None, invoice_date=None),
    ]
    partner_tables = build_partner_tables(
        [{}, {"customer_id": 1, "cutoff_date": samples.EARLIER_CUTOFF}]
    )
    return write_tables(
        tmp_path_factory.mktemp("export"), raw_lines=lines, **partner_tables
    )


def test_missing_value_report_counts_only_nulls(spark, export):
    assert quality.missing_value_report(spark, export).orderBy(
        "missing_rank"
    ).collect() == [
        ("raw_lines", "customer_id", 2, 25, 1),
        ("raw_lines", "country", 1, 12.5, 2),
        ("raw_lines", "description", 1, 12.5, 3),
        ("raw_lines", "invoice_date", 1, 12.5, 4),
    ]


def test_duplicate_count_excludes_first_occurrence(spark, export):
    actual = sorted(quality.duplicate_report(spark, export).collect())
    assert actual == [
        ("feature_customer", 2, 1),
        ("feature_key", 2, 0),
        ("raw_full_row", 8, 2),
        ("raw_line_key", 8, 3),
    ]


def test_column_type_report_distinguishes_inferred_and_declared_types(spark, export):
    actual = collect_by_key(quality.column_type_report(spark, export), "column_name")
    assert [
        actual[name][1:]
        for name in ("invoice", "stock_code", "price", "customer_id", "invoice_date")
    ] == [
        ("text", 8, 6, "mixed"),
        ("text", 8, 8, "integer"),
        ("floating", 8, 0, "floating"),
        ("floating", 6, 6, "integer"),
        ("datetime", 7, 0, "datetime"),
    ]


def test_category_counts_use_raw_values_and_rank_null_last_in_ties(spark, export):
    actual = quality.category_counts(spark, export).orderBy("count_rank").collect()
    expected_counts = [
        ("France", 3),
        ("Spain", 2),
        ("Chad", 1),
        ("spain", 1),
        (None, 1),
    ]
    assert actual == [
        (country, count, count / 8, rank)
        for rank, (country, count) in enumerate(expected_counts, 1)
    ]


def test_date_range_uses_inclusive_midnight_bounds(spark, export):
    min_max_timestamps = datetime(2009, 11, 30, 23, 59), datetime(2011, 12, 9, 0, 1)
    assert quality.date_range_report(spark, export).collect() == [
        (8, 2, *min_max_timestamps, 1, 1, 1)
    ]


def test_invoice_header_aggregates_timestamp_customer_and_country_independently(
    spark, export
):
    assert sorted(ingest.build_invoices(spark, export).collect()) == [
        ("700001", 7, 1, datetime(2009, 11, 30, 23, 59), "SALE"),
        ("C700002", 9, 3, datetime(2011, 12, 9), "CREDIT"),
    ]


def test_rule_violation_report_raises_on_corrupt_table(spark, tmp_path):
    (tmp_path / "raw_lines.parquet").write_text("corrupted on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        quality.rule_violation_report(spark, str(tmp_path))
