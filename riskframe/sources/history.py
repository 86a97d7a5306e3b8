"""Histories with a key: a run adds what is new or has changed, and running it again adds nothing.

A changed row is appended as the next revision of its key, so the history keeps what was known
when, and earlier files stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.versions import path_exists

REVISION = "revision"


def _newest(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], kind: str) -> DataFrame:
    """The newest revision of each key: the key, `row` (all columns) and the revision's number."""
    stored = T.StructType([*schema.fields, T.StructField(REVISION, T.LongType())])
    rows = spark.read.schema(stored).format(kind).load(path) if path_exists(spark, path) else spark.createDataFrame([], stored)
    row = F.struct(*schema.names)
    return rows.groupBy(*key).agg(F.max_by(row, REVISION).alias("row"), F.max(REVISION).alias(REVISION))


def read_history(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], kind: str = "parquet") -> DataFrame:
    """The current row of each key, with the columns of `schema`. A history never written is empty."""
    return _newest(spark, path, schema, key, kind).select("row.*")


def add_to_history(rows: DataFrame, path: str, key: Sequence[str], kind: str = "parquet") -> None:
    """Append those of `rows`, one for each key, that the history at `path` lacks or has otherwise.

    Keys may be null. `kind` is the format of the files (parquet or json).
    """
    known = _newest(rows.sparkSession, path, rows.schema, key, kind)
    same = F.lit(True)
    for name in key:
        same = same & F.col(f"new.{name}").eqNullSafe(F.col(f"known.{name}"))
    new = rows.select(*key, F.struct(*rows.columns).alias("row")).alias("new")
    changed = new.join(known.alias("known"), same, "left").where(~F.col("new.row").eqNullSafe(F.col("known.row")))
    added = changed.select("new.row.*", (F.coalesce(F.col(f"known.{REVISION}"), F.lit(0)) + 1).cast("long").alias(REVISION)).persist()
    if not added.isEmpty():
        added.write.mode("append").format(kind).save(path)
    added.unpersist()
