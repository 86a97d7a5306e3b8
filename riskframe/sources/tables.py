"""Readers and writers for the churn tables.

Tables are read with their declared schemas (no inference), so a scan only decodes the
columns a job selects and filters reach the Parquet reader.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.contract import (
    FEATURES,
    ID_COLUMN,
    LABEL_COLUMN,
    RAW_CUSTOMER_SCHEMA,
    TABLE_SCHEMAS,
)
from riskframe.sources.versions import current_version, new_version

# Text that a CSV reader should treat as a missing cell.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "None", "null", "NULL"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the churn tables with its declared schema (other tables as stored)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def check_feature_contract(df: DataFrame, require_label: bool = False) -> None:
    """Fail when a contract column is missing from a raw customer table."""
    needed = [ID_COLUMN, *FEATURES] + ([LABEL_COLUMN] if require_label else [])
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"raw customer table lacks contract columns: {missing}")


def read_raw_customers(spark: SparkSession, path: str) -> DataFrame:
    """Raw customer export as delivered: id, the 19 contract features in order, then the label.

    Values are untouched (no trimming or parsing). The stored column names are checked against
    the contract before the declared schema is applied; extra columns are dropped.
    """
    stored = spark.read.parquet(path)
    check_feature_contract(stored)
    columns = [ID_COLUMN, *FEATURES, LABEL_COLUMN]
    if LABEL_COLUMN not in stored.columns:
        stored = stored.withColumn(LABEL_COLUMN, F.lit(None).cast("string"))
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_CUSTOMER_SCHEMA.fields if f.name in columns])


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered raw customer CSV with the declared schema.

    TotalCharges stays text so that a one-space cell survives; tokens such as 'NA' and 'null'
    become missing in the typed columns.
    """
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .schema(RAW_CUSTOMER_SCHEMA)
        .csv(current_version(spark, path))
    )


def read_labeled(spark: SparkSession, path: str, label: str) -> tuple[DataFrame, list[str]]:
    """A processed table written as headered CSV parts: the rows and the feature columns (every
    column except the label). All CSV parts of the folder are read; a folder without one fails."""
    path = current_version(spark, path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/*.csv"))
    if statuses is None or len(statuses) == 0:
        raise FileNotFoundError(f"no CSV file in {path}")
    df = spark.read.option("header", True).option("inferSchema", True).option("pathGlobFilter", "*.csv").csv(path)
    if label not in df.columns:
        raise ValueError(f"label column {label} is missing")
    return df, [c for c in df.columns if c != label]


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows with a header as the current output at `path`, in place of earlier output."""
    with new_version(df.sparkSession, path) as folder:
        (
            df.write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(folder)
        )


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a report as JSON lines in one file, in place of the earlier report at `path`."""
    with new_version(df.sparkSession, path) as folder:
        df.coalesce(1).write.json(folder)


def read_log_partition(spark: SparkSession, root: str, day: str) -> DataFrame:
    """One day of a prediction log written partitioned by ``log_date``.

    The filter on the partition column prunes every other day's folder; a day without a
    folder gives an empty result rather than an error.
    """
    from riskframe.contract import PREDICTION_LOG_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType(PREDICTION_LOG_SCHEMA.fields + [T.StructField("log_date", T.DateType())])
    return spark.read.schema(schema).parquet(root).where(F.col("log_date") == F.lit(day).cast("date"))


def log_rows_of_day(logs: DataFrame, day: str, ts_col: str = "logged_at") -> DataFrame:
    """Rows of an unpartitioned log whose timestamp falls on the given UTC date.

    The day is turned into a half-open range of UTC instants, a predicate the Parquet reader
    can use to skip row groups.
    """
    start = datetime.datetime.combine(datetime.date.fromisoformat(str(day)), datetime.time(), datetime.timezone.utc)
    end = start + datetime.timedelta(days=1)
    return logs.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))
