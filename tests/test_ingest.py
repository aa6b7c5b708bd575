"""Tests for cleaning and loading the raw export and merging late-arriving records."""

from __future__ import annotations

import csv
import io
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import samples
from tests.samples import Invoice, make_raw_line
from tests.support import collect_by_key, session_settings, write_tables
from tillmark.errors import DataError, MissingInputError
from tillmark.operators import relational
from tillmark.plans import ingest, snapshots
from tillmark.sources.schemas import RAW_COLUMNS
from tillmark.sources.tables import read_table, read_tables
from tillmark.sources.warehouse import Warehouse


def test_invalid_lines_are_rejected_by_first_failed_rule(spark, odd_data):
    counts = dict(ingest.rejected_line_report(spark, odd_data).collect())
    assert counts == Counter(reason for reason, _ in samples.INVALID_LINES)


def test_normalisation_trims_text_casts_types_and_rounds_prices_as_decimals(
    spark, tmp_path
):
    line = make_raw_line(
        invoice="\tc500001 ",
        stock_code=" post",
        description=" ",
        quantity=-3,
        price=1.005,
    )
    actual = ingest.normalise_raw_lines(
        spark, write_tables(tmp_path, raw_lines=[line, line])
    ).collect()
    amounts = Decimal("1.01"), Decimal("-3.03")
    assert (
        actual
        == [
            (
                "C500001",
                "CREDIT",
                "POST",
                "",
                -3,
                datetime(2011, 5, 1, 10),
                *amounts,
                7,
                "France",
            )
        ]
        * 2
    )


def test_modal_values_break_ties_by_code_point(spark, tmp_path):
    texts = [None, None, None, "b", "b", "B", "B", "A"]
    lines = [
        make_raw_line(
            description=text, country=text or "Z", customer_id=7 if text else None
        )
        for text in texts
    ]
    data_dir = write_tables(tmp_path, raw_lines=lines)
    assert ingest.build_products(spark, data_dir).collect() == [
        ("10001", "B", "PRODUCT")
    ]
    assert ingest.build_customers(spark, data_dir).collect() == [(7, 2, "B")]


def test_reads_raw_export_from_csv(spark, tmp_path):
    header = samples.DELIVERED_RECORDS[0][1]
    (tmp_path / "raw_lines.csv").write_text(
        f'{header}\n500001,10001,"a,\n""b""",2,2011-05-01 10:00:00,1.5,,France\n'
    )
    (line,) = ingest.normalise_raw_lines(spark, str(tmp_path)).collect()
    assert (line.description, line.invoice_ts, line.customer_id) == (
        'a,\n"b"',
        datetime(2011, 5, 1, 10),
        None,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_parsed_in_parallel(spark, tmp_path, line_end):
    # Synthetic descriptions: one spans several input splits, and one embeds what looks like a complete record.
    texts = [
        *samples.EDGE_CASE_DESCRIPTIONS,
        "x\n\n" * 3000,
        f"see\n{samples.DELIVERED_RECORDS[1][1]}\nabove",
        '"\n"',
    ]
    lines = [
        make_raw_line(
            quantity=i, description=texts[i % 50] or None if i % 50 < 10 else "Mug"
        )
        for i in range(600)
    ]
    rows = [tuple(line[name] for name in RAW_COLUMNS) for line in lines]
    (tmp_path / "raw_lines.csv").mkdir()
    for name, file_rows in {"large.csv": rows[:590], "small.csv": rows[590:]}.items():
        with open(tmp_path / "raw_lines.csv" / name, "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [RAW_COLUMNS, *file_rows, ()]
            )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, split_conf):
        result_df = read_table(spark, str(tmp_path), "raw_lines")
    assert len(result_df.inputFiles()) > 30
    assert result_df.orderBy("quantity").collect() == rows


@pytest.mark.parametrize(
    "fields, problem", [('7" plate,2', "stray quote"), ("Mug,two", "MALFORMED_RECORD")]
)
def test_malformed_export_raises_instead_of_dropping_lines(
    spark, tmp_path, fields, problem
):
    record = f"500001,10001,{fields},2011-05-01 10:00:00,1.5,,France"
    (tmp_path / "raw_lines.csv").write_text(
        "\n".join(["header", record, samples.DELIVERED_RECORDS[1][1], record])
    )
    with pytest.raises(Exception, match=problem):
        read_table(spark, str(tmp_path), "raw_lines")


def test_load_raises_on_missing_export(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_lines"):
        ingest.relational_load(spark, str(tmp_path))


def test_load_preserves_text_and_failed_load_leaves_tables_unchanged(
    spark, odd_data, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    row_counts = dict(
        ingest.relational_load(spark, odd_data, warehouse.folder.location).collect()
    )
    assert row_counts["invoice_lines"] + row_counts["rejected_lines"] == len(
        samples.raw_lines()
    )
    products = collect_by_key(warehouse.read("products"), "stock_code")
    for i, text in enumerate(samples.EDGE_CASE_DESCRIPTIONS):
        assert products[f"N{i}"].description == (text and text.strip())

    def fail_integrity_check(_):
        raise DataError("stopped")

    monkeypatch.setattr(relational, "require_integrity", fail_integrity_check)
    with pytest.raises(DataError):
        ingest.relational_load(
            spark,
            write_tables(tmp_path, raw_lines=[make_raw_line()]),
            warehouse.folder.location,
        )
    assert all(
        warehouse.read(name).count() == row_counts[name]
        for name in ingest.RELATIONAL_TABLES
    )


def test_integrity_error_reports_duplicate_keys_and_orphan_foreign_keys(
    spark, tmp_path
):
    tables = samples.build_store_tables(
        [
            Invoice(1, "2011-01-01", [("10001", 1, "1.00")] * 130),
            Invoice(901, "2011-01-01"),
        ]
    )
    tables["invoice_lines"].append(tables["invoice_lines"][127])
    dfs = read_tables(spark, write_tables(tmp_path, **tables), *tables)
    with pytest.raises(
        DataError,
        match="^invoice_lines.line_id repeats; invoices.customer_id is not in customers$",
    ):
        relational.require_integrity(dict(zip(tables, dfs)))


def test_null_foreign_keys_pass_and_repeated_null_primary_keys_fail(spark, tmp_path):
    def check_integrity(subdir):
        dfs = read_tables(spark, write_tables(tmp_path / subdir, **tables), *tables)
        return relational.require_integrity(dict(zip(tables, dfs)))

    # The data quality issues in these tables are synthetic.
    tables = samples.build_store_tables(
        [Invoice(1, "2011-01-01"), Invoice(None, "2011-01-01")]
    )
    tables["invoice_lines"] += [{}, {}, {"line_id": -64}]
    tables["products"].append({})
    assert check_integrity("sound") == {
        name: len(rows) for name, rows in tables.items()
    }

    tables["products"].append({})
    tables["customers"].append((9, 9))
    tables["invoices"].append({"invoice_no": "500001", "country_id": 9})
    tables["invoice_lines"].append(
        {"line_id": 64, "invoice_no": "10001", "stock_code": "500001"}
    )
    with pytest.raises(DataError) as error:
        check_integrity("broken")
    assert str(error.value).split("; ") == [
        "customers.primary_country_id is not in countries",
        "invoice_lines.invoice_no is not in invoices",
        "invoice_lines.stock_code is not in products",
        "invoices.country_id is not in countries",
        "invoices.invoice_no repeats",
        "products.stock_code repeats",
    ]


def test_export_with_no_valid_lines_loads_empty_tables(spark, tmp_path):
    row_counts = ingest.relational_load(
        spark, write_tables(tmp_path, raw_lines=[{}, {}])
    ).collect()
    assert dict(row_counts) == {
        **dict.fromkeys(ingest.RELATIONAL_TABLES, 0),
        "rejected_lines": 2,
    }


def test_loaded_lines_are_validated_and_counted_in_one_scan(
    spark, tmp_path, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    original_collect = df_class.collect

    def explain_and_collect(df):
        df.explain("formatted")
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", explain_and_collect)
    row_counts = ingest.relational_load(
        spark, write_tables(tmp_path, raw_lines=[make_raw_line()] * 3)
    ).collect()
    assert dict(row_counts)["invoice_lines"] == 3
    assert capsys.readouterr().out.count("/invoice_lines/") == 1


def test_late_record_parsing_matches_python_csv_reader(spark, odd_data, warehouse_dir):
    actual = collect_by_key(
        ingest.csv_typed_ingest(spark, odd_data, warehouse_dir), "record_id"
    )
    parsers = (str, str, str, int, datetime.fromisoformat, float, float, str)
    for record_id, (status, text) in enumerate(samples.DELIVERED_RECORDS):
        fields = next(csv.reader(io.StringIO(text))) if status == "ok" else [""] * 8
        values = [
            parse(field) if field else None for parse, field in zip(parsers, fields)
        ]
        assert actual[record_id][2:] == (status, *values)
    quarantined = (
        Warehouse(spark, warehouse_dir)
        .read("malformed_records")
        .orderBy("record_id")
        .collect()
    )
    malformed = [
        text for status, text in samples.DELIVERED_RECORDS if status == "malformed"
    ]
    assert [row.csv_text for row in quarantined] == malformed


def test_merge_upserts_whole_invoices_and_ignores_stale_deliveries(
    spark, tmp_path, warehouse_dir
):
    def make_record(record_id, day, invoice, quantity):
        return (
            record_id,
            date(2011, 12, day),
            f"{invoice},10001,Mug,{quantity},2011-05-01 10:00:00,2.00,7.0,France",
        )

    def merge(*records):
        tables = samples.build_store_tables(
            [Invoice(1, "2011-01-01"), Invoice(2, "2011-01-01")]
        )
        data_dir = write_tables(
            tmp_path / f"of {len(records)}", late_records=records, **tables
        )
        merged = ingest.late_invoice_merge(spark, data_dir, warehouse_dir).collect()
        return sorted(
            (row.invoice_no, row.merge_action, row.n_lines, row.revenue)
            for row in merged
        )

    stale = make_record(1, 1, 500001, 9)
    inserted = make_record(2, 1, 600001, 1)
    redelivered = (
        make_record(3, 2, 500001, 1),
        make_record(4, 2, 500001, 1),
        make_record(5, 3, 500001, 0),
    )
    expected = [
        ("500001", "replaced", 2, 4),
        ("500002", "kept", 1, 10),
        ("600001", "inserted", 1, 2),
    ]
    assert merge(stale, inserted, *redelivered) == expected
    assert merge(stale, inserted) == expected
    quarantined_df = Warehouse(spark, warehouse_dir).read("quarantined_records")
    assert quarantined_df.select("record_id", "reject_reason").collect() == [
        (5, "quantity")
    ]


def test_merge_adds_new_countries_and_features_include_late_invoices(
    spark, tmp_path, warehouse_dir
):
    texts = [
        "600001,10001,Mug,3,2011-06-08 10:00:00,2.00,1.0,France",
        "600002,10001,,1,2011-06-01 10:00:00,1,,Peru",
    ]
    records = [(i, date(2011, 12, 1), text) for i, text in enumerate(texts)]
    tables = samples.build_store_tables([Invoice(1, "2011-01-01")])
    tables["customers"].append((2, 4))
    ingest.late_invoice_merge(
        spark, write_tables(tmp_path, late_records=records, **tables), warehouse_dir
    )
    invoices_df, countries_df = read_tables(
        spark, warehouse_dir, "invoices", "countries"
    )
    joined_df = invoices_df.join(countries_df, "country_id", "left").select(
        "invoice_no", "country_id", "country_name"
    )
    assert sorted(joined_df.collect()) == [
        ("500001", 1, "United Kingdom"),
        ("600001", 2, "France"),
        ("600002", 5, "Peru"),
    ]
    (features,) = snapshots.rfm_features(spark, warehouse_dir).collect()
    assert (features.recency_days, features.frequency, features.monetary_total) == (
        1,
        2,
        16,
    )


def test_late_records_merge_into_tables_loaded_from_export(
    spark, tmp_path, warehouse_dir
):
    records = [
        (0, date(2011, 12, 1), "700001,10001,Mug,4,2011-06-08 10:00:00,2.00,7.0,France")
    ]
    data_dir = write_tables(
        tmp_path,
        late_records=records,
        raw_lines=[make_raw_line(), make_raw_line(invoice="700002")],
    )
    ingest.relational_load(spark, data_dir, warehouse_dir)
    merged_df = ingest.late_invoice_merge(spark, data_dir, warehouse_dir).select(
        "invoice_no", "merge_action", "revenue"
    )
    assert sorted(merged_df.collect()) == [
        ("700001", "replaced", 8),
        ("700002", "kept", 3),
    ]
