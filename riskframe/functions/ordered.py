"""Distributed running sums in a sort order, the building block of ranking metrics and CDFs.

A plain ``Window.partitionBy(group).orderBy(x)`` puts every row of a group into one task. Here
large inputs are range-partitioned by group and order value, with bounds that Spark samples from
the rows themselves, so outliers and uneven values do not fill single tasks. A window runs inside
each (group, range), and the totals of all earlier ranges come from a small table.

Callers pre-aggregate to one row per distinct value where they can, so a hot value is a single
row and bucket sizes follow the density of distinct values, not of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import shared_root

_G = "__grp"
_KEY = "__sort_key"
_B = "__bucket"
_BMIN = "__bucket_min"
_NEXT_B = "__next_bucket_min"

# A group with at most this many rows is ordered in a single task; larger groups are split
# into ranges of about TARGET_BUCKET_ROWS rows each.
SINGLE_TASK_ROWS = 1_000_000
TARGET_BUCKET_ROWS = 250_000


def bucket_count(largest_group_rows: int) -> int:
    """Buckets for the largest group: 1 (a plain window) while it fits one task comfortably."""
    if largest_group_rows <= SINGLE_TASK_ROWS:
        return 1
    return -(-largest_group_rows // TARGET_BUCKET_ROWS)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    *,
    tie_cols: Sequence[str] = (),
    descending: bool = False,
    buckets: int | None = None,
    with_next: bool = False,
    next_cols: Sequence[str] = (),
    prefix: str = "cum_",
    materialize: bool = True,
) -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over all rows of the group up to and including this one.

    Rows are ordered by ``order_col`` (numeric, never null; descending if asked), then by
    ``tie_cols``. With ``with_next`` a column ``next_<order_col>`` holds the order value of the
    following row in the group, and each column of ``next_cols`` gets a ``next_<c>`` with the
    following row's value (null after the last row).

    With ``materialize`` the input is first written as a reliable checkpoint in the shared
    checkpoint folder: that cuts the lineage (later plans stay small) and lets the size of the
    largest group be read cheaply. Unless ``buckets`` is given, it decides between one plain
    window per group and value-range buckets.
    """
    if materialize:
        shared_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    if buckets is None:
        if group_cols:
            largest = df.groupBy(*group_cols).count().agg(F.max("count").alias("m")).first()["m"]
        else:
            largest = df.count()
        buckets = 1 if bucket_count(int(largest or 0)) == 1 else bucket_count(df.count())
    if buckets <= 1:
        return _single_window(df, list(group_cols), order_col, sum_cols, tie_cols, descending, with_next, next_cols, prefix)
    group_cols = list(group_cols)
    grouped = bool(group_cols)
    data = df if grouped else df.withColumn(_G, F.lit(0))
    gcols = group_cols if grouped else [_G]
    lead_cols = list(next_cols)

    value = F.col(order_col).cast("double")
    data = data.withColumn(_KEY, -value if descending else value)

    # Written before use, as a range's number only holds for one evaluation.
    shared_root(df.sparkSession)
    data = data.repartitionByRange(buckets, *gcols, _KEY, *tie_cols).withColumn(_B, F.spark_partition_id()).checkpoint(eager=True)

    first_row = F.min_by(
        F.struct(F.col(_KEY).alias("k"), *[F.col(c).alias(c) for c in lead_cols]),
        F.struct(F.col(_KEY), *[F.col(c) for c in tie_cols]),
    )
    totals = data.groupBy(*gcols, _B).agg(
        *[F.sum(c).alias(f"__bt_{c}") for c in sum_cols], first_row.alias("__first")
    )
    over_buckets = Window.partitionBy(*gcols).orderBy(_B)
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *gcols,
        _B,
        *[F.coalesce(F.sum(f"__bt_{c}").over(before), F.lit(0)).alias(f"__off_{c}") for c in sum_cols],
        F.lead("__first").over(over_buckets).alias(_NEXT_B),
    )

    within = Window.partitionBy(*gcols, _B).orderBy(_KEY, *tie_cols)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.select(
        "*",
        *[F.sum(c).over(upto).alias(f"__loc_{c}") for c in sum_cols],
        F.lead(_KEY).over(within).alias("__next_key"),
        *[F.lead(c).over(within).alias(f"__next_{c}") for c in lead_cols],
    )
    same = F.col(_B) == F.col("__range")
    for i, c in enumerate(gcols):  # groups may be null
        offsets = offsets.withColumnRenamed(c, f"__g{i}")
        same = same & F.col(c).eqNullSafe(F.col(f"__g{i}"))
    data = data.join(offsets.withColumnRenamed(_B, "__range"), same)
    last_in_bucket = F.col("__next_key").isNull()

    def following(inside: str, field: str):
        return F.when(last_in_bucket, F.col(_NEXT_B)[field]).otherwise(F.col(inside))

    sign = -1 if descending else 1
    return data.select(
        *[c for c in df.columns],
        *[(F.col(f"__loc_{c}") + F.col(f"__off_{c}")).alias(f"{prefix}{c}") for c in sum_cols],
        *([(F.lit(sign) * following("__next_key", "k")).alias(f"next_{order_col}")] if with_next else []),
        *[following(f"__next_{c}", c).alias(f"next_{c}") for c in lead_cols],
    )


def _single_window(df, group_cols, order_col, sum_cols, tie_cols, descending, with_next, next_cols, prefix):
    """The same result with one window per group, for groups small enough for one task."""
    key = F.col(order_col).cast("double")
    key = -key if descending else key
    data = df.withColumn(_KEY, key)
    parts = group_cols or [F.lit(0)]
    within = Window.partitionBy(*parts).orderBy(_KEY, *tie_cols)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sign = -1 if descending else 1
    return data.select(
        *df.columns,
        *[F.sum(c).over(upto).alias(f"{prefix}{c}") for c in sum_cols],
        *([(F.lit(sign) * F.lead(_KEY).over(within)).alias(f"next_{order_col}")] if with_next else []),
        *[F.lead(c).over(within).alias(f"next_{c}") for c in next_cols],
    )
