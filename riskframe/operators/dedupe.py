"""Removal of repeated deliveries.

A repeated delivery is an exact copy that shares its key. Deduplicating is one hash aggregate
on the key with map-side combining, so copies collapse before the shuffle; no window or sort is
needed and a key never concentrates more rows than its own copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key. Copies are identical, so any representative is the row."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def distinct_with_copies(df: DataFrame, key: str | list[str], copies_col: str = "copies") -> DataFrame:
    """One row per key plus the number of input rows that carried it."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias(copies_col))
