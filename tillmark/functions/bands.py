"""Binning expressions that map numeric values to labelled bands and bin indices for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    get,
    lit,
    when,
)

RISK_BANDS = ("Low", "Medium", "High")
RISK_BAND_CUTOFFS = (0.30, 0.60)

# Conventional thresholds for the population stability index (PSI).
MODERATE_DRIFT_THRESHOLD = 0.10
MAJOR_DRIFT_THRESHOLD = 0.25


def risk_band(
    probability: Column, cutoffs: Sequence[float] = RISK_BAND_CUTOFFS
) -> Column:
    """Classify a probability as Low, Medium or High, preserving nulls. Cutoffs are inclusive lower bounds."""
    medium_cutoff, high_cutoff = cutoffs
    if not 0 <= medium_cutoff <= high_cutoff <= 1:
        raise ValueError(f"risk band cutoffs must ascend within [0, 1], got {cutoffs}")
    return (
        when(probability >= high_cutoff, "High")
        .when(probability >= medium_cutoff, "Medium")
        .when(probability.isNotNull(), "Low")
    )


def drift_severity(psi: Column) -> Column:
    """Classify a population stability index as ``none``, ``moderate`` or ``major``, preserving nulls."""
    return (
        when(psi >= MAJOR_DRIFT_THRESHOLD, "major")
        .when(psi >= MODERATE_DRIFT_THRESHOLD, "moderate")
        .when(psi.isNotNull(), "none")
    )


def inner_bin_edges(quantiles: Column) -> Column:
    """Derive bin edges from ascending quantiles by deduplicating them and dropping the minimum and maximum.

    Ties may produce fewer bins than requested. The outer bins are unbounded, so any future value maps to a bin.
    """
    return array_except(quantiles, array(array_min(quantiles), array_max(quantiles)))


def bucketise(value: Column, edges: Column, max_edges: int) -> Column:
    """Return the zero-based index of a value's right-closed bin, i.e. the number of edges strictly below it.

    The comparisons are unrolled because higher-order array functions do not support whole-stage codegen.
    """
    bin_no = when(value.isNull(), lit(None).cast("int"))
    for edge_count in range(max_edges, 0, -1):
        bin_no = bin_no.when(get(edges, edge_count - 1) < value, edge_count)
    return bin_no.otherwise(0)
