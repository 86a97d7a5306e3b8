"""Jobs over the log of served predictions: cleaning, decisions, totals and model quality.

Every job first removes repeated deliveries (copies share their ``log_id``), selecting only the
columns it needs so the Parquet scan reads nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.contract import FEATURES
from riskframe.functions.labels import decision_label, risk_tier
from riskframe.functions.numeric import mean_half_up, utc_day
from riskframe.operators.dedupe import distinct_by_key, distinct_with_copies
from riskframe.operators.evaluate import (
    binned_auc,
    classification_report as classification_rows,
    confusion_counts,
    evaluation_table,
    nested_report,
    ranking_metrics,
    threshold_metrics as threshold_rows,
)
from riskframe.operators.prepare import positional_features
from riskframe.operators.score import attach_playbook, latest_per_key, score_totals
from riskframe.session import new_work_dir
from riskframe.sources.tables import log_rows_of_day, read_table, write_report, write_parquet

LATE_AFTER_SECONDS = 3600
DEFAULT_LOG_DAY = "2026-01-15"
# Log rows that one task compares for repeated deliveries.
ROWS_PER_TASK = 250_000
APPROX_AUC_BINS = 2000


def log_rows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Prediction-log rows, one per ``log_id``, restricted to the given columns.

    The log is dealt out by ``log_id`` to as many tasks as its rows need, so that the memory of a
    task stays the same however long the log is. Left to itself, Spark sizes tasks by compressed
    bytes, and a few narrow columns of millions of rows end up in one.
    """
    keep = ["log_id"] + [c for c in columns if c != "log_id"]
    logs = read_table(spark, data_dir, "prediction_logs").select(*keep)
    tasks = max(1, -(-logs.count() // ROWS_PER_TASK))
    return distinct_by_key(logs.repartition(tasks, "log_id"), "log_id")


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions with an observed outcome: label 1 when the outcome is 'Yes'."""
    rows = log_rows(spark, data_dir, ["model_version", "outcome", "predicted_churn", "churn_probability"])
    rows = rows.where(F.col("outcome").isNotNull() & F.col("predicted_churn").isNotNull())
    return rows.withColumn("label", (F.col("outcome") == "Yes").cast("int"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp and n of served predictions against outcomes, per model version."""
    rows = labelled_predictions(spark, data_dir)
    return confusion_counts(rows, "label", "predicted_churn", ["model_version"])


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall and F1 per model version (unrounded)."""
    counts = confusion_counts(labelled_predictions(spark, data_dir), "label", "predicted_churn", ["model_version"])
    return threshold_rows(counts, ["model_version"])


def scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_rows(spark, data_dir, ["model_version", "outcome", "churn_probability"])
    rows = rows.where(F.col("outcome").isNotNull() & F.col("churn_probability").isNotNull())
    return rows.withColumn("label", (F.col("outcome") == "Yes").cast("int"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of churn probabilities against outcomes per model version, ties half."""
    out = ranking_metrics(scored_outcomes(spark, data_dir), "label", "churn_probability", ["model_version"])
    return out.select("model_version", "n_pos", "n_neg", "auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step sum over distinct probabilities, descending) per model version."""
    out = ranking_metrics(scored_outcomes(spark, data_dir), "label", "churn_probability", ["model_version"])
    return out.select("model_version", "average_precision")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per model version from a fixed histogram of probabilities (exact class counts)."""
    return binned_auc(scored_outcomes(spark, data_dir), "label", "churn_probability", ["model_version"], APPROX_AUC_BINS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support and the accuracy/macro/weighted rows per version."""
    counts = confusion_counts(labelled_predictions(spark, data_dir), "label", "predicted_churn", ["model_version"])
    return classification_rows(counts, ["model_version"])


def evaluation_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_rows(spark, data_dir, ["model_version", "outcome", "predicted_churn", "churn_probability"])
    rows = rows.where(F.col("outcome").isNotNull()).withColumn("label", (F.col("outcome") == "Yes").cast("int"))
    return evaluation_table(rows, "label", "predicted_churn", "churn_probability", ["model_version"])


def evaluation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One rounded evaluation record per model version, also written as nested JSON."""
    report = evaluation_report_table(spark, data_dir)
    target = out_dir or new_work_dir(spark, "evaluation-report")
    write_report(nested_report(report, ["model_version"]), os.path.join(target, "report"))
    return report


def decision_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-facing decision text of each logged prediction."""
    rows = log_rows(spark, data_dir, ["predicted_churn"])
    return rows.select("log_id", "predicted_churn", decision_label("predicted_churn").alias("label"))


def risk_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk tier of each logged prediction (null probability gives a null tier)."""
    rows = log_rows(spark, data_dir, ["churn_probability"])
    return rows.select("log_id", "churn_probability", risk_tier("churn_probability").alias("risk_tier"))


def retention_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest risk tier with the playbook's two actions for it."""
    rows = log_rows(spark, data_dir, ["customer_id", "logged_at", "churn_probability"])
    scored = rows.where(F.col("customer_id").isNotNull() & F.col("churn_probability").isNotNull())
    latest = latest_per_key(scored, "customer_id", ["logged_at", "log_id"], ["churn_probability"])
    tiers = latest.withColumn("risk_tier", risk_tier("churn_probability"))
    playbook = read_table(spark, data_dir, "retention_playbook")
    out = attach_playbook(tiers, playbook, playbook_rows=playbook.count())
    return out.select(
        "customer_id", "logged_at", "churn_probability", "risk_tier", "action_rank", "action_code", "action_text"
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored, predicted churners and mean probability per (source, model version) and overall."""
    rows = log_rows(spark, data_dir, ["source", "model_version", "predicted_churn", "churn_probability"])
    rows = rows.where(F.col("churn_probability").isNotNull())
    out = score_totals(rows, [["source", "model_version"], []])
    return out.select("source", "model_version", "n_scored", "predicted_churners", "mean_probability")


def tier_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily predictions per risk tier and model version, with churners and mean probability."""
    rows = log_rows(spark, data_dir, ["logged_at", "model_version", "predicted_churn", "churn_probability"])
    rows = rows.where(F.col("churn_probability").isNotNull())
    keyed = rows.select(
        utc_day("logged_at").alias("day"),
        "model_version",
        risk_tier("churn_probability").alias("risk_tier"),
        "predicted_churn",
        "churn_probability",
    )
    return keyed.groupBy("day", "model_version", "risk_tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted_churn") == 1).alias("churners"),
        mean_half_up("churn_probability", 4).alias("mean_probability"),
    )


def clean_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery key with its copy count, UTC log date and late-arrival flag."""
    logs = read_table(spark, data_dir, "prediction_logs")
    once = distinct_with_copies(logs, "log_id")
    late = F.unix_micros("ingested_at") - F.unix_micros("logged_at") > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    return once.withColumn("log_date", utc_day("logged_at")).withColumn("late", late)


def dedupe_prediction_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the log, write it partitioned by log date and return the written rows."""
    clean = clean_prediction_log(spark, data_dir)
    target = os.path.join(out_dir or new_work_dir(spark, "clean-log"), "prediction_log")
    # Range partitioning on (log_date, log_id) keeps a hot day spread over several tasks while
    # each task writes files for only a few days.
    write_parquet(clean.repartitionByRange("log_date", "log_id"), target, partition_by=["log_date"])
    written = spark.read.parquet(target)
    return written.select("log_id", "log_date", "logged_at", "ingested_at", "customer_id", "copies", "late")


def load_log_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_LOG_DAY) -> DataFrame:
    """Rows logged on one UTC day, each delivery once; a day without rows gives no rows."""
    logs = read_table(spark, data_dir, "prediction_logs").select(
        "log_id", "logged_at", "customer_id", "model_version", "churn_probability"
    )
    return distinct_by_key(log_rows_of_day(logs, day), "log_id")


def positional_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 logged feature values by position as a vector; rows with a null are not usable."""
    rows = log_rows(spark, data_dir, FEATURES)
    return positional_features(rows.select("log_id", *FEATURES), len(FEATURES), keep=["log_id"])


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of logged_at: rows (each delivery once) and the shares that reached the log
    store more than an hour, a day and a week after scoring, with the largest delay in seconds.
    Sizes the lateness a stream over the log must tolerate."""
    rows = log_rows(spark, data_dir, ["logged_at", "ingested_at"])
    delay = (F.unix_micros("ingested_at") - F.unix_micros("logged_at")) / F.lit(1_000_000)
    keyed = rows.select(utc_day("logged_at").alias("day"), delay.alias("d"))
    return keyed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("d") > 3_600).cast("double")).alias("late_hour_share"),
        F.avg((F.col("d") > 86_400).cast("double")).alias("late_day_share"),
        F.avg((F.col("d") > 7 * 86_400).cast("double")).alias("late_week_share"),
        F.floor(F.max("d")).cast("long").alias("max_delay_seconds"),
    )
