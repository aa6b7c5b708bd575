"""Scalability tests for physical plans: column pruning, predicate pushdown and bounded group sizes per task."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tillmark.operators import profiling
from tillmark.operators.ordering import with_rank
from tillmark.operators.trade import activity_ledger
from tillmark.plans import ingest, quality, snapshots
from tillmark.plans.inputs import load_transactions
from tillmark.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys, many_partitions):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_shuffle_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle in a formatted plan."""
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_raw_line_scan_prunes_unused_description_column(spark, odd_data, plan_of):
    lines_df = ingest.normalise_raw_lines(spark, odd_data)
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(lines_df.select("country_name"))
    )
    assert "description" not in read_schema


def test_cutoff_and_merchandise_filters_are_pushed_down(spark, odd_data, plan_of):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: (.*)", plan_of(snapshots.rfm_features(spark, odd_data))
        )
    )
    for predicate in (
        "LessThan(invoice_ts,2011-06-10T00:00)",
        "EqualTo(invoice_type,SALE)",
        "GreaterThan(quantity,0)",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    "job", [snapshots.basket_return_features, snapshots.label_sensitivity]
)
def test_invoice_lines_are_scanned_once_without_python_udfs(
    spark, odd_data, plan_of, job
):
    plan = plan_of(job(spark, odd_data))
    assert plan.count("invoice_lines.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_activity_ledger_identifies_merchandise_before_shuffling_lines(
    spark, odd_data, plan_of
):
    shuffles = get_shuffle_columns(
        plan_of(activity_ledger(load_transactions(spark, odd_data)))
    )
    (line_columns,) = (columns for columns in shuffles if "unit_price" in columns)
    assert line_columns == {"invoice_no", "product", "quantity", "unit_price"}


def test_backfill_joins_country_without_shuffling_measures_and_unpersists_them(
    spark, odd_data, plan_of, monkeypatch
):
    plans, original_publish = {}, Warehouse.publish

    def explain_and_publish(warehouse, *writes, **options):
        plans.update({write.table: plan_of(write.rows) for write in writes})
        return original_publish(warehouse, *writes, **options)

    monkeypatch.setattr(Warehouse, "publish", explain_and_publish)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    snapshots.monthly_snapshot_backfill(spark, odd_data)
    shuffles = get_shuffle_columns(plans["customer_features"])
    assert {"customer_id", "country_id"} in shuffles
    assert not any("monetary_total" in columns for columns in shuffles)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.parametrize("n_rows", [300, 3000])
def test_count_duplicates_scales_partitions_with_row_count(
    spark, plan_of, monkeypatch, n_rows
):
    monkeypatch.setattr(profiling, "DUPLICATE_PARTITION_ROWS", 100)
    report_df = profiling.count_duplicates(
        spark.range(n_rows).selectExpr("if(id < 5, null, id) as code"), ["code"], "code"
    )
    plan = plan_of(report_df)
    assert re.search(rf"hashpartitioning\(code#\w+, {n_rows // 100}\)", plan)
    assert (
        re.findall(r"^\(\d+\) (Exchange|HashAggregate)", plan, re.MULTILINE)[0]
        == "Exchange"
    )
    assert report_df.collect() == [("code", n_rows, 4)]


@pytest.mark.parametrize(
    ("n_splits", "n_partitions"), [(2, 200), (200, 200), (201, 300)]
)
def test_count_duplicates_caps_shuffle_partitions_for_large_input_splits(
    spark, plan_of, monkeypatch, n_splits, n_partitions
):
    monkeypatch.setattr(profiling, "DUPLICATE_PARTITION_ROWS", 2)
    codes_df = spark.range(0, 600, 1, n_splits).selectExpr(
        "if(id < 5, null, id) as code"
    )
    report_df = profiling.count_duplicates(codes_df, ["code"], "code")
    assert re.search(
        rf"hashpartitioning\(code#\w+, {n_partitions}\)", plan_of(report_df)
    )
    assert report_df.collect() == [("code", 600, 4)]


def test_raw_duplicate_checks_share_one_scan_and_one_shuffle(spark, odd_data, plan_of):
    plan = plan_of(quality.duplicate_report(spark, odd_data))
    assert len(re.findall("ReadSchema: .*stock_code", plan)) == 1
    assert sum("stock_code" in columns for columns in get_shuffle_columns(plan)) == 1


def test_quality_job_computes_quartiles_once(spark, odd_data, monkeypatch):
    monkeypatch.setattr(
        profiling, "exact_quantiles", Mock(wraps=profiling.exact_quantiles)
    )
    quality.data_quality_job(spark, odd_data)
    profiling.exact_quantiles.assert_called_once()


def test_ranking_spreads_skewed_group_with_ties_across_partitions(
    spark, many_partitions
):
    skewed_df = spark.range(8000).selectExpr(
        "id", "if(id < 10, id, 0) as part", "int(id = 5) as score"
    )
    ranked_df = with_rank(skewed_df, ["part"], ["score", "id"], "place")
    assert (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )
