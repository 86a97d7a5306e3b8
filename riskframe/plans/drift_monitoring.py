"""Daily and per-version drift of the served feature rows against the training baseline.

The baseline is the prepared training table (19 features); the current side is the prediction
log with repeated deliveries removed, grouped by the UTC day of ``logged_at`` or by model
version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.contract import FEATURES
from riskframe.functions.numeric import day_start, utc_day
from riskframe.operators import drift as D
from riskframe.operators.alarms import metric_points_from_summary
from riskframe.plans.preparation import prepared_customers
from riskframe.plans.serving_log import log_rows
from riskframe.session import new_work_dir
from riskframe.sources.history import add_to_history, read_history

GROUP = ["day"]
POINT_KEY = ["ts", "metric_name"]
# Grid cells per feature for the approximate KS statistic.
APPROX_KS_CELLS = 20_000


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_customers(spark, data_dir).select(*FEATURES)


def daily_current(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_rows(spark, data_dir, ["logged_at", *FEATURES])
    return rows.select(utc_day("logged_at").alias("day"), *FEATURES)


def drift_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and feature: baseline mean and sample std, day mean, shift and flag."""
    moments = D.baseline_moments(baseline(spark, data_dir), FEATURES)
    return D.mean_shift(moments, daily_current(spark, data_dir), GROUP, FEATURES)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drift_summary(drift_mean_shift(spark, data_dir), GROUP)


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: drift share of the 19 features and the dataset drift flag (share > 0.20)."""
    return daily_summary(spark, data_dir).drop("share_exact")


def drift_alerts(spark: SparkSession, data_dir: str, alert_dir: str | None = None) -> DataFrame:
    """Days whose drift summary raises an alert, with the alert message, from an alert table.

    Each day's alert is added to the table once. An alert that was raised stays on record.
    """
    alerts = D.drift_alerts(daily_summary(spark, data_dir), GROUP).select("day", "drift_share", "message")
    target = os.path.join(alert_dir or new_work_dir(spark, "drift-alerts"), "alerts")
    add_to_history(alerts, target, GROUP)
    return read_history(spark, target, alerts.schema, GROUP)


def drift_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-shift drift of all logged rows of each model version against the baseline."""
    moments = D.baseline_moments(baseline(spark, data_dir), FEATURES)
    current = log_rows(spark, data_dir, ["model_version", *FEATURES])
    per_column = D.mean_shift(moments, current, ["model_version"], FEATURES)
    summary = D.drift_summary(per_column, ["model_version"])
    return summary.select("model_version", "drifted_columns", "total_columns", "drift_share", "dataset_drift_detected")


def daily_drift_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily drift job over every UTC day of logs.

    Aggregates the baseline once and summarises each day. New and changed days are added to four
    histories: JSON summaries, DriftShare metric points, alerts of detected days, and the daily
    results, which are returned with the alert message (set only when detected).
    """
    target = out_dir or new_work_dir(spark, "daily-drift")
    summary = daily_summary(spark, data_dir).persist()
    message = F.when(
        F.col("dataset_drift_detected"),
        D.alert_message(F.col("share_exact"), F.col("drifted_columns"), F.col("total_columns")),
    )
    figures = ["drift_share", "drifted_columns", "total_columns", "dataset_drift_detected"]
    result = summary.select("day", *figures, message.alias("alert_message"))
    add_to_history(result.select(day_start("day").alias("timestamp"), *figures), os.path.join(target, "summaries"), ["timestamp"], "json")
    add_to_history(metric_points_from_summary(summary), os.path.join(target, "metric_points"), POINT_KEY)
    alerts = result.where("dataset_drift_detected").select("day", "drift_share", F.col("alert_message").alias("message"))
    add_to_history(alerts, os.path.join(target, "alerts"), GROUP)
    add_to_history(result, os.path.join(target, "daily"), GROUP)
    summary.unpersist()
    return read_history(spark, os.path.join(target, "daily"), result.schema, GROUP)


def metric_points_from_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One DriftShare metric point per day, from a metric table to which new and changed days are added."""
    points = metric_points_from_summary(daily_summary(spark, data_dir))
    target = os.path.join(out_dir or new_work_dir(spark, "metric-points"), "points")
    add_to_history(points, target, POINT_KEY)
    return read_history(spark, target, points.schema, POINT_KEY)


def _test_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ref = D.reference_counts(baseline(spark, data_dir), FEATURES)
    cur = D.current_counts(daily_current(spark, data_dir), GROUP, FEATURES)
    return ref, cur


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per UTC day and feature."""
    ref, cur = _test_inputs(spark, data_dir)
    return D.ks_test(ref, cur, GROUP)


def approx_ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS statistic per day and feature from value histograms on a fixed grid of cells per
    feature (between the feature's baseline extremes), exact counts.

    Snapping both sides to the same grid bounds the CDF error by the mass inside one cell, so
    wide continuous features shrink to a bounded number of points per day and feature.
    """
    reference = baseline(spark, data_dir)
    current = daily_current(spark, data_dir)
    cells = APPROX_KS_CELLS
    bounds = reference.agg(
        *[F.min(f).alias(f"lo_{f}") for f in FEATURES], *[F.max(f).alias(f"hi_{f}") for f in FEATURES]
    ).first()

    def snap(df: DataFrame, keep: list[str]) -> DataFrame:
        cols = []
        for f in FEATURES:
            lo, hi = bounds[f"lo_{f}"], bounds[f"hi_{f}"]
            if lo is None or hi is None or hi <= lo:
                cols.append(F.col(f))
                continue
            width = (hi - lo) / cells
            cols.append((F.ceil((F.col(f) - F.lit(lo)) / F.lit(width)) * F.lit(width) + F.lit(lo)).alias(f))
        return df.select(*keep, *cols)

    ref = D.reference_counts(snap(reference, []), FEATURES)
    cur = D.current_counts(snap(current, GROUP), GROUP, FEATURES)
    out = D.ks_test(ref, cur, GROUP)
    return out.select("day", "column_name", "n_ref", "n_cur", F.col("statistic").alias("statistic_approx"))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of each day's value counts against baseline shares."""
    ref, cur = _test_inputs(spark, data_dir)
    return D.chi_square_test(ref, cur, GROUP)


def drift_proportion_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-test per day for features with at most two values."""
    ref, cur = _test_inputs(spark, data_dir)
    return D.proportion_z_test(ref, cur, GROUP)


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised Wasserstein-1 distance per day and feature."""
    reference = baseline(spark, data_dir)
    ref = D.reference_counts(reference, FEATURES)
    cur = D.current_counts(daily_current(spark, data_dir), GROUP, FEATURES)
    return D.wasserstein_test(ref, cur, GROUP, D.baseline_moments(reference, FEATURES))


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of value frequencies per day and feature."""
    ref, cur = _test_inputs(spark, data_dir)
    return D.jensen_shannon_test(ref, cur, GROUP)


def statistical_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and feature the size- and type-dependent test, with the day's dataset verdict."""
    reference = baseline(spark, data_dir)
    n_rows = reference.count()
    report = D.statistical_report(reference, daily_current(spark, data_dir), GROUP, FEATURES, n_rows)
    return report.select("day", "column_name", "test", "score", "drifted", "day_share", "dataset_drift")


def drift_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-shift drift of all logged rows of each source (api, batch, stream, ui), to see which
    channel sends shifted feature rows."""
    moments = D.baseline_moments(baseline(spark, data_dir), FEATURES)
    current = log_rows(spark, data_dir, ["source", *FEATURES])
    per_column = D.mean_shift(moments, current, ["source"], FEATURES)
    summary = D.drift_summary(per_column, ["source"])
    return summary.select("source", "drifted_columns", "total_columns", "drift_share", "dataset_drift_detected")
