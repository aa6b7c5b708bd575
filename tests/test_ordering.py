"""Tests for ranks, running totals, quantiles and splits on single-partition and multi-partition data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import LARGE_DATA_CONF, collect_by_key, session_settings
from tillmark.errors import DataError
from tillmark.operators.ordering import with_running_totals, with_rank
from tillmark.operators.quantiles import column_medians, exact_quantiles
from tillmark.operators.reshape import broadcast_if_small
from tillmark.operators.splits import with_fold, with_split
from tillmark.plans.engineering import stratified_split
from tillmark.runtime import collect_bounded, create_local_df


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["one slice", "many slices"])
def rows(request, spark):
    """Yield a skewed DataFrame with a hot key, a null key, a single-row group and a third of its values tied."""
    rng = np.random.default_rng(0)
    groups = [*rng.choice(["hot", "small", None], 599, p=[0.8, 0.1, 0.1]), "single"]
    values = np.where(
        rng.random(600) < 1 / 3, 0.0, rng.normal(0, 50, 600).round(1)
    ).tolist()
    with session_settings(spark, request.param):
        yield create_local_df(
            spark,
            zip(range(600), groups, values),
            "customer_id bigint, part string, value double",
        )


def to_sorted_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return df.toPandas().fillna({"part": "null"}).sort_values(list(sort_cols))


def test_running_totals_match_pandas_cumsum(rows):
    counts_df = rows.withColumn("n", col("customer_id") % 7)
    result = to_sorted_pandas(
        with_running_totals(counts_df, ["part"], ["value", "customer_id"], ["n"]),
        "value",
        "customer_id",
    )
    assert len(result) == 600
    assert result.cum_n.tolist() == result.groupby("part").n.cumsum().tolist()
    assert result.total_n.tolist() == result.groupby("part").n.transform("sum").tolist()


def test_ranks_have_no_gaps(rows):
    order_by = ["value", "customer_id"]
    assert to_sorted_pandas(
        with_rank(rows, [], order_by, "place"), *order_by
    ).place.tolist() == list(range(1, 601))
    result = to_sorted_pandas(
        with_rank(rows, ["part"], order_by, "place", size="members"), *order_by
    )
    assert result.place.tolist() == (result.groupby("part").cumcount() + 1).tolist()
    assert (
        result.members.tolist()
        == result.groupby("part").place.transform("size").tolist()
    )


@pytest.mark.parametrize("parts", [4, 64])
def test_quantiles_match_numpy(rows, parts):
    values = to_sorted_pandas(rows, "value").groupby("part").value
    result = collect_by_key(exact_quantiles(rows, "value", parts, ["part"]), "part")
    assert len(result) == 4
    for group_key, row in result.items():
        group_values = values.get_group(group_key or "null")
        assert row.n_values == len(group_values)
        assert row.quantiles == pytest.approx(
            np.quantile(group_values, np.linspace(0, 1, parts + 1)), abs=1e-9
        )


def test_column_medians_omits_all_null_columns(spark):
    df = create_local_df(spark, [(1.0, None), (4.0, None)], "some double, none double")
    assert column_medians(df, ["some", "none"]) == {"some": 2.5}


def test_folds_are_balanced_overall_and_within_strata(rows):
    result = to_sorted_pandas(with_fold(rows, 5, ["part"]), "customer_id")
    fold_sizes = pd.crosstab(result.part, result.fold)
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert fold_sizes.sum().tolist() == [120] * 5


def test_split_depends_on_seed_not_partitioning(rows):
    def collect_test_ids(df, seed):
        return {
            row.customer_id
            for row in with_split(df, seed=seed).where("split_name = 'test'").collect()
        }

    labelled_df = rows.withColumn("is_churned", col("value") > 0)
    assert (
        collect_test_ids(labelled_df.repartition(5, "value"), 1)
        == collect_test_ids(labelled_df, 1)
        != collect_test_ids(labelled_df, 2)
    )


def test_stratified_split_holds_out_20_percent_of_each_class(spark, odd_data):
    result = stratified_split(spark, odd_data).toPandas()
    assert len(result) == result.customer_id.nunique() == 997
    for _, group in result.groupby("is_churned"):
        assert abs((group.split_name == "test").sum() - len(group) / 5) <= 0.5
    assert abs(np.corrcoef(result.customer_id, result.split_name == "test")[0, 1]) < 0.1


def test_results_over_row_limit_are_not_truncated(spark):
    df = spark.range(11)
    assert broadcast_if_small(df, max_rows=10) is df
    with pytest.raises(DataError, match="at most 10 ids"):
        collect_bounded(df, 10, "ids")
