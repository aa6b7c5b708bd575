"""Deterministic pseudo-random values keyed by customer and seed, unaffected by partitioning or task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64


def customer_hash(namespace: str, seed: int | Column) -> Column:
    """Return a seeded 64-bit hash of ``customer_id``. Different namespaces give independent values."""
    return xxhash64(lit(namespace), lit(seed).cast("bigint"), "customer_id")
