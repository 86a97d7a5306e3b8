"""Jobs over the training-run table: gates, newest runs, the model registry and run costs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.runs import (
    PROMOTION_GATE,
    entry_value,
    latest_runs,
    number_versions,
    registry_versions,
    run_durations as duration_rows,
    with_gates,
)
from riskframe.operators.evaluate import quality_gate
from riskframe.session import new_work_dir, shared_root
from riskframe.sources.tables import read_table


def training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every run: accuracy, its rounded value and the 0.75 / 0.80 gate decisions."""
    gated = with_gates(training_runs(spark, data_dir))
    return gated.select("run_id", "status", "accuracy", "rounded", "passes_training", "passes_promotion")


def latest_run_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest run of each experiment (ties to the greatest run id) with its params and metrics."""
    latest = latest_runs(training_runs(spark, data_dir))
    return latest.select(
        "experiment_id",
        "run_id",
        "start_time",
        "status",
        "n_runs",
        entry_value("metrics", "accuracy").alias("accuracy"),
        entry_value("metrics", "roc_auc").alias("roc_auc"),
        entry_value("metrics", "f1_score").alias("f1_score"),
        entry_value("params", "n_estimators").alias("n_estimators"),
        entry_value("params", "max_depth").alias("max_depth"),
    )


def model_registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs passing the 0.80 gate, numbered as successive versions of their model."""
    return registry_versions(training_runs(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run count and mean, min and max duration per experiment and status."""
    return duration_rows(training_runs(spark, data_dir))


def register_versions(spark: SparkSession, runs: DataFrame, registry_dir: str, threshold: float = PROMOTION_GATE) -> DataFrame:
    """Append the newly qualifying runs to an append-only registry without renumbering.

    New versions continue after each model's highest registered version. Nothing is rewritten:
    versions are appended, every move of a model's latest pointer is appended to a pointer log,
    and ``is_latest`` is derived when the registry is read.
    """
    path = os.path.join(registry_dir, "versions")
    acc = entry_value("metrics", "accuracy")
    qualifying = runs.where((F.col("status") == "FINISHED") & quality_gate(acc, threshold)).select(
        "model_name", "run_id", "start_time", acc.alias("accuracy")
    )
    existing = _read_or_none(spark, path)
    if existing is None:
        numbered = number_versions(qualifying)
    else:
        fresh = qualifying.join(existing.select("run_id"), "run_id", "left_anti")
        base = existing.groupBy("model_name").agg(F.max("version").alias("base"))
        numbered = number_versions(fresh, first_version=base)
    shared_root(spark)
    added = numbered.select("model_name", "version", "run_id", "start_time", "accuracy").checkpoint(eager=True)
    added.write.mode("append").parquet(path)
    moves = added.groupBy("model_name").agg(F.max("version").alias("version")).withColumn(
        "moved_at", F.current_timestamp()
    )
    moves.write.mode("append").parquet(os.path.join(registry_dir, "latest_pointer"))
    return registry_view(spark, registry_dir)


def registry_view(spark: SparkSession, registry_dir: str) -> DataFrame:
    """The registry with ``is_latest`` on each model's highest version."""
    versions = spark.read.parquet(os.path.join(registry_dir, "versions"))
    newest = versions.groupBy("model_name").agg(F.max("version").alias("__max"))
    return versions.join(newest, "model_name").select(
        "model_name", "version", "run_id", "start_time", "accuracy", (F.col("version") == F.col("__max")).alias("is_latest")
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        return None
    return spark.read.parquet(path)


def registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register qualifying runs into a fresh registry table and return it."""
    return register_versions(spark, training_runs(spark, data_dir), new_work_dir(spark, "registry"))
