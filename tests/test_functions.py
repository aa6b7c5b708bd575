"""Test column functions against pure-Python reference results."""

from __future__ import annotations

import math
import statistics
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tillmark.functions import bands, codes, exact, special
from tillmark.runtime import create_local_df


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def test_strip_whitespace_removes_only_leading_and_trailing_whitespace(spark):
    values = ["a", "a b", "~", "~x", "é", "Café", "​x", "x\x00", ""]
    texts = [
        left + value + right
        for value in values
        for left in ("", " ", "　\t")
        for right in ("", " ", "\n ")
    ]
    actual = evaluate(spark, codes.strip_whitespace("x"), "x string", [*texts, None])
    assert actual == [*(text.strip(codes.WHITE_SPACE) for text in texts), None]


def test_item_type_matches_on_full_stock_code(spark):
    cases = {
        "POST": "POSTAGE",
        "POSTER": "PRODUCT",
        "BANK CHARGES": "FEE",
        "GIFT_0001": "VOUCHER",
        "B": "ADJUSTMENT",
    }
    assert evaluate(spark, codes.item_type(col("x")), "x string", cases) == list(
        cases.values()
    )


def test_boundary_values_fall_in_higher_band(spark):
    risks = {
        0.0: "Low",
        0.29: "Low",
        0.3: "Medium",
        0.59: "Medium",
        0.6: "High",
        1.0: "High",
        None: None,
    }
    assert evaluate(spark, bands.risk_band(col("x")), "x double", risks) == list(
        risks.values()
    )
    severities = {
        0.0: "none",
        0.099: "none",
        0.1: "moderate",
        0.249: "moderate",
        0.25: "major",
        None: None,
    }
    assert evaluate(
        spark, bands.drift_severity(col("x")), "x double", severities
    ) == list(severities.values())


def test_bins_are_closed_on_the_right(spark):
    bin_index = bands.bucketise(
        col("x"), bands.inner_bin_edges(lit([0.0, 1.0, 1.0, 2.0, 9.0])), 3
    )
    assert evaluate(
        spark, bin_index, "x double", [-5.0, 1.0, 1.5, 2.0, 99.0, None]
    ) == [0, 0, 1, 1, 2, None]


@pytest.mark.parametrize("rule", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_ratio_rounds_exact_quotient(spark, rule):
    pairs = [(1, 8), (3, 8), (-1, 8), (2, 3), (1_249_999_999, 10**10), (10**12, 7)]
    ratio = exact.rounded_ratio(
        col("x"), col("y"), 2, half_even=rule == ROUND_HALF_EVEN
    )
    expected = [
        (Decimal(numerator) / denominator).quantize(Decimal("0.01"), rule)
        for numerator, denominator in pairs
    ]
    assert evaluate(spark, ratio, "x bigint, y bigint", [*pairs, (1, 0)]) == [
        *expected,
        None,
    ]


def test_sample_std_of_integers_rounds_exactly(spark):
    rng = np.random.default_rng(0)
    samples = [rng.integers(1, 90, size).tolist() for size in rng.integers(2, 9, 300)]
    sums = [
        (len(gaps), sum(gaps), sum(gap * gap for gap in gaps))
        for gaps in [*samples, [5]]
    ]
    sample_std = exact.rounded_sample_std(col("n"), col("x"), col("y"))
    expected = [
        statistics.stdev(map(Decimal, gaps)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for gaps in samples
    ]
    assert evaluate(spark, sample_std, "n bigint, x bigint, y bigint", sums) == [
        *expected,
        None,
    ]


def test_grid_index_is_exact_at_boundaries(spark):
    boundaries = [step / 100 for step in range(1, 101)]
    just_below = [math.nextafter(boundary, 0) for boundary in boundaries]
    indices = evaluate(
        spark, exact.grid_index(col("x"), 100), "x double", boundaries + just_below
    )
    assert indices == [*range(1, 101), *range(100)]


def test_special_functions_match_the_standard_library(spark):
    points = [1e-6, 0.08, 0.5, 1.0, 1.99, 2.0, 7.3, 20.0]
    log_gammas = evaluate(
        spark, special.log_gamma(col("x")), "x double", [*points, 1e6]
    )
    assert log_gammas == pytest.approx(
        [math.lgamma(x) for x in [*points, 1e6]], rel=1e-12, abs=1e-10
    )
    assert evaluate(spark, special.erfc(col("x")), "x double", points) == pytest.approx(
        list(map(math.erfc, points))
    )


def test_tail_probabilities_match_published_critical_values(spark):
    critical_values = [(3.841459, 1), (5.991465, 2), (11.070498, 5), (124.342113, 100)]
    p_values = evaluate(
        spark,
        special.chi_square_tail(col("x"), col("y")),
        "x double, y int",
        critical_values,
    )
    assert p_values == pytest.approx([0.05] * 4, abs=1e-7)
    p_values = evaluate(
        spark,
        special.kolmogorov_tail(col("x")),
        "x double",
        [0.0, 0.827574, 1.358099, 1.627624],
    )
    assert p_values == pytest.approx([1.0, 0.5, 0.05, 0.01], abs=1e-6)
