"""Exact-size splits and folds. Ranking by a seeded customer hash makes them independent of partitioning and retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from tillmark.functions.draws import customer_hash
from tillmark.operators.ordering import with_rank
from tillmark.settings import SEED


def with_split(
    labelled_df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` (train or test), stratified by churn label with test sizes rounded to the nearest row."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, got {test_fraction}"
        )
    ranked_df = with_rank(
        labelled_df,
        ["is_churned"],
        [customer_hash("split", seed), "customer_id"],
        "_draw",
        size="_class",
    )
    split_name = when(
        col("_draw") <= F.round(col("_class") * test_fraction), "test"
    ).otherwise("train")
    return ranked_df.select(*labelled_df.columns, split_name.alias("split_name"))


def with_fold(
    df: DataFrame, n_folds: int, strata: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one, overall and within each stratum."""
    ranked_df = with_rank(
        df, [], [*strata, customer_hash("fold", seed), "customer_id"], "_draw"
    )
    return ranked_df.selectExpr(*df.columns, f"int((_draw - 1) % {n_folds}) as fold")


def repeated_half_splits(df: DataFrame, n_repeats: int, seed: int = SEED) -> DataFrame:
    """Replicate each row per one-based ``repeat_no`` and assign it to ``half`` a or b, independently per repeat.

    If the row count is odd, half b gets the extra row.
    """
    replicated_df = df.withColumn(
        "repeat_no", explode(sequence(lit(1), lit(n_repeats)))
    )
    sort_hash = xxhash64(customer_hash("half", seed), "repeat_no")
    ranked_df = with_rank(
        replicated_df, ["repeat_no"], [sort_hash, "customer_id"], "_draw", size="_all"
    )
    return ranked_df.selectExpr(
        *replicated_df.columns, "if(_draw <= _all div 2, 'a', 'b') as half"
    )
