"""Jobs over the raw metric feed: cleaning, dashboard roll-ups and the monitoring alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import utc_day, utc_period_start
from riskframe.operators.alarms import (
    ACCURACY_RULE,
    DRIFT_RULE,
    LATENCY_METRIC,
    LATENCY_RULE,
    AlarmRule,
    clean_points,
    dashboard_rollup,
    metric_points_from_summary,
    rollup,
    rule_states,
    transitions_and_current,
    with_transitions,
)
from riskframe.operators.dedupe import distinct_with_copies
from riskframe.plans.drift_monitoring import daily_summary
from riskframe.plans.serving_log import log_rows
from riskframe.sources.tables import read_table

# Rank accuracy of the approximate p99: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def dedupe_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point id with its copy count and how late it arrived (whole seconds)."""
    points = metric_points(spark, data_dir).select(
        "point_id", "metric_ts", "received_at", "metric_name", "dimension_value", "value"
    )
    once = distinct_with_copies(points, "point_id")
    lateness = F.floor((F.unix_micros("received_at") - F.unix_micros("metric_ts")) / F.lit(1_000_000)).cast("long")
    return once.select(
        "point_id", "metric_ts", "metric_name", "dimension_value", "value", lateness.alias("lateness_seconds"), "copies"
    )


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean accuracy and 5-minute p99 latency (with maximum and count) per dimension value."""
    return dashboard_rollup(metric_points(spark, data_dir))


def approx_latency_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5-minute p99 latency per endpoint with a bounded rank error; exact counts."""
    clean = clean_points(metric_points(spark, data_dir)).where(F.col("metric_name") == LATENCY_METRIC)
    keyed = clean.select("dimension_value", utc_period_start("metric_ts", 300).alias("period_start"), "value")
    return keyed.groupBy("dimension_value", "period_start").agg(
        F.count(F.lit(1)).alias("n_points"), F.percentile_approx("value", 0.99, APPROX_ACCURACY).alias("p99")
    )


def _series(clean: DataFrame, rule: AlarmRule) -> DataFrame:
    values = rollup(clean, rule.metric_name, rule.period_seconds, rule.stat)
    return values.where(F.col("dimension_value") == rule.dimension_value).select("period_start", "value")


def alarm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period, the accuracy and latency rules' value, breach and state."""
    clean = clean_points(metric_points(spark, data_dir))
    rules = [ACCURACY_RULE, LATENCY_RULE]
    parts = [rule_states(_series(clean, r), r) for r in rules]
    return parts[0].unionByName(parts[1])


def drift_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum of the DriftShare points made from the daily drift summaries."""
    points = metric_points_from_summary(daily_summary(spark, data_dir))
    keyed = points.select(utc_period_start("ts", DRIFT_RULE.period_seconds).alias("period_start"), "value")
    return keyed.groupBy("period_start").agg(F.max("value").alias("value"))


def metric_alarm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three monitoring rules per period with state and transitions."""
    clean = clean_points(metric_points(spark, data_dir))
    parts = [rule_states(_series(clean, r), r) for r in (ACCURACY_RULE, LATENCY_RULE)]
    parts.append(rule_states(drift_share_series(spark, data_dir), DRIFT_RULE))
    states = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return with_transitions(states, [ACCURACY_RULE, LATENCY_RULE, DRIFT_RULE])


def alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries into ALARM, reported recoveries and each rule's current state."""
    return transitions_and_current(metric_alarm_states(spark, data_dir))


def drift_share_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drift-share alarm with entries and recoveries; days without logs have no value."""
    states = with_transitions(rule_states(drift_share_series(spark, data_dir), DRIFT_RULE), [DRIFT_RULE])
    return states.select(utc_day("period_start").alias("day"), "value", "state", "transition")


def hourly_live_accuracy_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly accuracy of served predictions from logged outcomes, under the accuracy rule."""
    rows = log_rows(spark, data_dir, ["logged_at", "outcome", "predicted_churn"])
    rows = rows.where(F.col("outcome").isNotNull() & F.col("predicted_churn").isNotNull())
    correct = (F.col("predicted_churn") == (F.col("outcome") == "Yes").cast("int")).cast("int")
    hourly = rows.select(utc_period_start("logged_at", 3_600).alias("period_start"), correct.alias("c")).groupBy(
        "period_start"
    ).agg(F.avg("c").alias("value"), F.count(F.lit(1)).alias("n"))
    states = rule_states(hourly.select("period_start", "value"), ACCURACY_RULE)
    counts = hourly.select("period_start", "n")
    out = states.join(counts, "period_start", "left")
    return out.select(
        F.col("period_start").alias("hour_start"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("value").alias("accuracy"),
        "breach",
        "state",
    )
