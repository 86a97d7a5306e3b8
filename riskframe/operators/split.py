"""Reproducible stratified train / validation / test split.

Each row gets a 64-bit hash of the seed and its full content, so the assignment depends only
on seed and row content, never on partitioning. Per class, rows are ranked by that hash with
distributed running counts (no per-class single-task window) and the first ranks fill the
class's test quota, the next its validation quota. Quotas share each split's size among the
classes by largest remainder.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.ordered import running_totals

TEST = "test"
VALIDATION = "validation"
TRAIN = "train"


def share_by_largest_remainder(total: int, sizes: dict[int, int]) -> dict[int, int]:
    """Split ``total`` among classes in proportion to ``sizes``; leftover units go to the largest
    fractional remainders, ties to the larger class label."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    exact = {k: Fraction(total * v, n) for k, v in sizes.items()}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(quota.values())
    order = sorted(sizes, key=lambda k: (exact[k] - quota[k], k), reverse=True)
    for k in order[:left]:
        quota[k] += 1
    return quota


def split_quotas(class_sizes: dict[int, int], test_fraction: float = 0.2, val_fraction: float = 0.2) -> dict[int, tuple[int, int]]:
    """Per class: (test rows, validation rows). Test is ceil(0.2 n); validation ceil(0.2 m) of the
    remaining m rows."""
    n = sum(class_sizes.values())
    test_total = math.ceil(Fraction(str(test_fraction)) * n)
    test = share_by_largest_remainder(test_total, class_sizes)
    rest = {k: class_sizes[k] - test[k] for k in class_sizes}
    val_total = math.ceil(Fraction(str(val_fraction)) * sum(rest.values()))
    val = share_by_largest_remainder(val_total, rest)
    return {k: (test[k], val[k]) for k in class_sizes}


def row_hash(df: DataFrame, seed: int, columns: list[str] | None = None):
    cols = columns or df.columns
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def stratified_split(
    df: DataFrame, label: str, seed: int = 42, test_fraction: float = 0.2, val_fraction: float = 0.2
) -> DataFrame:
    """Add a ``split`` column: test, validation or train, class proportions kept."""
    sizes = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(sizes, test_fraction, val_fraction)
    keyed = df.withColumn("__h", row_hash(df, seed)).withColumn("__one", F.lit(1))
    ranked = running_totals(keyed, [label], "__h", ["__one"], tie_cols=["__h"])
    test_q = F.lit(0)
    val_q = F.lit(0)
    for k, (t, v) in quotas.items():
        test_q = F.when(F.col(label) == k, F.lit(t)).otherwise(test_q)
        val_q = F.when(F.col(label) == k, F.lit(v)).otherwise(val_q)
    rank = F.col("cum___one")
    split = F.when(rank <= test_q, F.lit(TEST)).when(rank <= test_q + val_q, F.lit(VALIDATION)).otherwise(F.lit(TRAIN))
    return ranked.withColumn("split", split).drop("__h", "__one", "cum___one")
