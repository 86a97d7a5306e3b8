"""Jobs that read the raw customer export and turn it into the training table.

Each job takes a Spark session and the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.contract import CATEGORY_COLUMNS, FEATURES, ID_COLUMN, LABEL_COLUMN, MISSING_CATEGORY
from riskframe.functions.labels import lenient_label, strict_label
from riskframe.functions.numeric import parse_plain_decimal, round_half_up, trim_spaces
from riskframe.operators.prepare import (
    PreparationState,
    category_codes,
    coerce_total_charges,
    fit_preparation,
    fit_total_charges_median,
    prepare_table,
    profile,
    state_frames,
    upload_matrix,
)
from riskframe.session import new_work_dir
from riskframe.sources.tables import read_raw_customers, table_path, write_parquet
from riskframe.sources.versions import new_version

PREVIEW_ROWS = 8
# Rank accuracy of the approximate median: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_customers(spark, table_path(data_dir, "subscribers"))


def load_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with the declared schema, checked against the feature contract."""
    return raw_customers(spark, data_dir)


def coerce_total_charges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TotalCharges text parsed to a number; anything that is not a plain decimal is missing."""
    raw = raw_customers(spark, data_dir)
    return coerce_total_charges(raw).select(ID_COLUMN, "TotalCharges", "total_charges", "is_missing")


def impute_total_charges_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing TotalCharges filled with the exact median of the parsed values of all rows."""
    raw = raw_customers(spark, data_dir)
    median = fit_total_charges_median(raw)
    parsed = parse_plain_decimal("TotalCharges")
    fill = F.lit(median).cast("double")
    return raw.select(ID_COLUMN, F.coalesce(parsed, fill).alias("total_charges"), fill.alias("median_used"))


def approx_median_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of parsed TotalCharges (bounded rank error) with exact counts."""
    raw = raw_customers(spark, data_dir)
    v = parse_plain_decimal("TotalCharges")
    return raw.select(v.alias("v")).agg(
        F.count("v").alias("n_parsed"),
        F.count_if(F.col("v").isNull()).alias("n_missing"),
        F.percentile_approx("v", 0.5, APPROX_ACCURACY).alias("median_approx"),
    )


def binarize_churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn label under the strict training rule and the lenient upload rule."""
    raw = raw_customers(spark, data_dir)
    return raw.select(
        ID_COLUMN,
        LABEL_COLUMN,
        strict_label(LABEL_COLUMN).alias("churn_strict"),
        lenient_label(LABEL_COLUMN).alias("churn_lenient"),
    )


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every distinct value of each string feature, in code-point order."""
    return category_codes(raw_customers(spark, data_dir), CATEGORY_COLUMNS)


_FITTED: dict[tuple, PreparationState] = {}


def fitted_state(spark: SparkSession, data_dir: str) -> PreparationState:
    """The preparation fitted on the customer export of a data folder, fitted once per session
    and export version (file size and modification time) and reused by every job after that."""
    path = table_path(data_dir, "subscribers")
    try:
        info = os.stat(path)
        version = (info.st_size, info.st_mtime_ns)
    except OSError:
        version = None
    key = (spark.sparkContext.applicationId, os.path.abspath(path), version)
    if version is None or key not in _FITTED:
        state = fit_preparation(raw_customers(spark, data_dir))
        if version is None:
            return state
        _FITTED[key] = state
    return _FITTED[key]


def write_prepared(spark: SparkSession, prepared: DataFrame, state: PreparationState, out_dir: str) -> DataFrame:
    """Write the prepared table with its fitted state and profile, replacing earlier output; read it back."""
    with new_version(spark, out_dir) as folder:
        write_parquet(prepared, os.path.join(folder, "prepared"))
        codes_df, medians_df = state_frames(spark, state)
        write_parquet(codes_df.coalesce(1), os.path.join(folder, "category_codes"))
        write_parquet(medians_df.coalesce(1), os.path.join(folder, "medians"))
        written = spark.read.parquet(os.path.join(folder, "prepared"))
        profile(written).coalesce(1).write.json(os.path.join(folder, "profile"))
    return written


def prepare_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw export to the all-numeric training table, written with its fitted state."""
    raw = raw_customers(spark, data_dir)
    state = fitted_state(spark, data_dir)
    return write_prepared(spark, prepare_table(raw, state), state, out_dir or new_work_dir(spark, "prepared"))


def prepared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared training table, computed without writing (for jobs that use it directly)."""
    return prepare_table(raw_customers(spark, data_dir), fitted_state(spark, data_dir))


def churn_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and customers per contract type and internet service, copies counted once."""
    raw = raw_customers(spark, data_dir).distinct()
    keyed = raw.select(
        F.lower(trim_spaces("Contract")).alias("__c"),
        F.lower(trim_spaces("InternetService")).alias("__i"),
        "Contract",
        "InternetService",
        lenient_label(LABEL_COLUMN).alias("y"),
    )
    out = keyed.groupBy("__c", "__i").agg(
        F.min("Contract").alias("contract"),
        F.min("InternetService").alias("internet_service"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("y").cast("long").alias("churners"),
    )
    return out.select(
        "contract",
        "internet_service",
        "customers",
        "churners",
        round_half_up(F.col("churners") / F.col("customers"), 4).alias("churn_rate"),
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count (id, 19 features, label) and churn rate, overall and per contract."""
    raw = raw_customers(spark, data_dir)
    n_columns = 2 + len(FEATURES)
    rows = raw.select(
        F.coalesce(F.col("Contract"), F.lit(MISSING_CATEGORY)).alias("contract_text"),
        strict_label(LABEL_COLUMN).alias("y"),
    )
    out = rows.groupingSets([[F.col("contract_text")], []], F.col("contract_text")).agg(
        F.count(F.lit(1)).alias("n_rows"), round_half_up(F.avg("y"), 4).alias("churn_rate")
    )
    return out.select("contract_text", "n_rows", F.lit(n_columns).alias("n_columns"), "churn_rate")


def preview_rows(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows of an upload in a stable order: by customerID, then every other column."""
    raw = raw_customers(spark, data_dir)
    order = [ID_COLUMN] + [c for c in raw.columns if c != ID_COLUMN]
    top = raw.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    return top.select(ID_COLUMN, "Contract", "tenure", "MonthlyCharges", "TotalCharges", "Churn")


def upload_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """An upload prepared as the upload screen does: medians and codes refitted on the upload
    itself, then aligned to the 19-feature contract as doubles."""
    raw = raw_customers(spark, data_dir)
    state = fit_preparation(raw)
    return upload_matrix(raw.drop(LABEL_COLUMN), state)
