"""Tests that the walk-forward backtest does not leak post-cutoff data and reports correct metrics."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from tests import samples
from tests.samples import CUTOFF
from tests.support import roc_auc, write_tables
from tillmark.plans.backtest import walk_forward_backtest
from tillmark.plans.snapshots import monthly_snapshot_backfill
from tillmark.sources.warehouse import Warehouse

TOO_EARLY = date(2010, 6, 5)
TRAIN_CUTOFF = date(2010, 12, 8)


@pytest.fixture(scope="module")
def backtest(spark, odd_data, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("backtest"))
    predictions_df = walk_forward_backtest(
        spark, odd_data, warehouse_dir, cutoffs=[TOO_EARLY, CUTOFF]
    )
    return warehouse_dir, predictions_df.orderBy("customer_id").toPandas()


def test_metrics_match_predictions_and_cutoff_without_history_is_skipped(
    spark, odd_data, backtest
):
    warehouse_dir, pdf = backtest
    snapshots = monthly_snapshot_backfill(
        spark, odd_data, warehouse_dir, cutoffs=[TRAIN_CUTOFF, CUTOFF]
    ).toPandas()
    (_, train_pdf), (_, test_pdf) = snapshots.sort_values("customer_id").groupby(
        "cutoff_date"
    )
    assert set(zip(pdf.cutoff_date, pdf.train_cutoff, pdf.n_train)) == {
        (CUTOFF, TRAIN_CUTOFF, len(train_pdf))
    }
    passthrough_cols = ["customer_id", "recency_days", "is_churned"]
    assert (
        pdf[passthrough_cols].values.tolist()
        == test_pdf[passthrough_cols].values.tolist()
    )

    scores = pdf.churn_probability
    churned = pdf.is_churned
    assert np.allclose(pdf.roc_auc, roc_auc(churned, scores))
    assert np.allclose(
        pdf.average_precision,
        np.mean([churned[scores >= score].mean() for score in scores[churned]]),
    )
    assert np.allclose(pdf.brier_score, ((scores - churned) ** 2).mean())
    (report,) = Warehouse(spark, warehouse_dir).read("backtest_metrics").collect()
    assert (report.mean_probability, report.observed_churn_rate) == pytest.approx(
        (scores.mean(), churned.mean())
    )


def test_invoices_after_cutoff_do_not_affect_predictions(spark, backtest, tmp_path):
    history = samples.build_store_tables(
        [inv for inv in samples.generate_invoices() if inv.time < "2011-06-10"]
    )
    result_df = walk_forward_backtest(
        spark, write_tables(tmp_path, **history), cutoffs=[CUTOFF]
    ).orderBy("customer_id")
    assert result_df.where("not is_churned").isEmpty()
    assert np.allclose(
        result_df.toPandas().churn_probability,
        backtest[1].churn_probability,
        rtol=0,
        atol=1e-12,
    )
