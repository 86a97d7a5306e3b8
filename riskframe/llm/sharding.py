"""Deal rows to shards of bounded size by extendible hashing.

A directory starts with one bucket. A bucket over the limit splits on the next bit of the rows'
hashes, others stay as they are, until every bucket fits. The sizes that decide this come from
counts over short hash prefixes, not from moving rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import sized, written

EXTRA_BITS = 4
MOST_BITS = 60


def _prefix(hashed: str | Column, kept: int) -> Column:
    """The first `kept` of MOST_BITS bits."""
    return F.shiftrightunsigned(hashed, 64 - kept) if kept else F.lit(0).cast("long")


def shard(rows: DataFrame, size: str, limit: int, place: Sequence[Column] = ()) -> DataFrame:
    """Append `shard`, the hash prefix (as bits) of the bucket of each row.

    `size` names the column of a row's bytes (null: 0). The sizes of a shard's rows add up to at
    most `limit`, except that a longer row is a shard of its own. Rows are told apart by their
    `place`, which has to be the same whenever they are read (as a file's path and row number are);
    then only sizes are written before the rows are dealt. Without it, all rows are written first and
    numbered, so that repeated rows spread like any others. A column already named `shard` is
    replaced; an empty table stays empty. The rows of a shard come in one partition.
    """
    kept = rows.drop("shard")
    identity = place or (*kept.columns, F.monotonically_increasing_id())
    full = kept.select(F.struct(*kept.columns).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.xxhash64(*identity).alias("hash"))
    if not place:
        full = written(full, "shard-rows")
    sizes = written(full.select("size", "hash"), "shard-sizes") if place else full.select("size", "hash")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    start, end = 0, min(MOST_BITS, max(0, math.ceil(math.log2(max(total / limit, 1)))) + EXTRA_BITS)
    label, shards = F.lit(None).cast("string"), 0
    while True:
        cells = sizes.groupBy(_prefix("hash", end).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        depths = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth")
        cells = written(cells, "shard-cells").select("*", depths).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {end} - depth)"))
        buckets = cells.groupBy("depth", "prefix").agg(F.sum("size").alias("total"), F.sum("n").alias("rows"))
        fitting = buckets.filter((F.col("total") <= limit) | (F.col("rows") == 1)).select("depth", "prefix")
        leaves = cells.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("leaf"))
        name = F.when(F.col("leaf.depth") > 0, F.expr("lpad(bin(leaf.prefix), leaf.depth, '0')")).otherwise("")
        leaves = written(leaves.select("cell", name.alias(f"leaf_{end}")), "shard-leaves")
        shards += leaves.select(f"leaf_{end}").distinct().count()
        leaves = sized(leaves)
        full = full.withColumn("cell", _prefix("hash", end)).join(leaves, "cell", "left").drop("cell")
        label = F.coalesce(label, f"leaf_{end}")
        sizes = sizes.withColumn("cell", _prefix("hash", end)).join(leaves, "cell", "left_anti").drop("cell")
        if sizes.isEmpty():
            break
        if end == MOST_BITS:
            raise ValueError(f"rows with equal hashes are together longer than {limit}")
        start, end = end, min(MOST_BITS, end + 2 * EXTRA_BITS)
    return full.select("row.*", label.alias("shard")).repartition(max(shards, 1), "shard")
