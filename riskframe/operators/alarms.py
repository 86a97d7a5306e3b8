"""Metric points, dashboard roll-ups and windowed alarm rules.

Periods are epoch-aligned UTC buckets. A rule breaches in a period when its statistic crosses
the threshold; it is in ALARM when the last N periods all breach. An empty period does not
breach, so it ends a run. Series are first aggregated per period, so the windows that follow
run over one row per period, never over raw points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import day_start, utc_period_start
from riskframe.operators.dedupe import distinct_by_key
from riskframe.session import shared_root

NAMESPACE = "Churn/Scoring"
DRIFT_METRIC = "DriftShare"
ACCURACY_METRIC = "ModelAccuracy"
LATENCY_METRIC = "PredictLatencyP99"


@dataclass(frozen=True)
class AlarmRule:
    """A threshold rule over one metric series."""

    name: str
    metric_name: str
    dimension_value: str
    stat: str  # 'avg', 'p99' or 'max'
    period_seconds: int
    periods: int
    threshold: float
    above: bool
    reports_recovery: bool

    def breach(self, value):
        v = F.col(value) if isinstance(value, str) else value
        crossed = v > F.lit(self.threshold) if self.above else v < F.lit(self.threshold)
        return F.coalesce(crossed, F.lit(False))


# The three monitoring rules: drift share, model accuracy and request latency.
DRIFT_RULE = AlarmRule("drift", DRIFT_METRIC, "churn-classifier", "max", 86_400, 1, 0.20, True, True)
ACCURACY_RULE = AlarmRule("accuracy", ACCURACY_METRIC, "churn-classifier", "avg", 3_600, 3, 0.80, False, False)
LATENCY_RULE = AlarmRule("latency", LATENCY_METRIC, "predict", "p99", 300, 3, 2000.0, True, False)


def metric_points_from_summary(summary: DataFrame, day_col: str = "day") -> DataFrame:
    """One DriftShare point per day summary: midnight UTC, model dimension, rounded share."""
    return summary.select(
        day_start(day_col).alias("ts"),
        F.lit(NAMESPACE).alias("namespace"),
        F.lit(DRIFT_METRIC).alias("metric_name"),
        F.lit("Model").alias("dimension_name"),
        F.lit("churn-classifier").alias("dimension_value"),
        F.col("drift_share").cast("double").alias("value"),
        F.lit("None").alias("unit"),
    )


def clean_points(points: DataFrame) -> DataFrame:
    """Metric points with repeated deliveries removed and null values skipped."""
    cols = ["point_id", "metric_ts", "metric_name", "dimension_value", "value"]
    return distinct_by_key(points.select(*cols), "point_id").where(F.col("value").isNotNull())


def rollup(points: DataFrame, metric_name: str, period_seconds: int, stat: str) -> DataFrame:
    """Per dimension value and period: the statistic, the maximum and the point count."""
    sel = points.where(F.col("metric_name") == metric_name).select(
        "dimension_value", utc_period_start("metric_ts", period_seconds).alias("period_start"), "value"
    )
    if stat == "avg":
        value = F.avg("value")
    elif stat == "p99":
        value = F.percentile("value", 0.99)
    elif stat == "max":
        value = F.max("value")
    else:
        raise ValueError(f"unknown statistic {stat}")
    out = sel.groupBy("dimension_value", "period_start").agg(
        value.alias("value"), F.max("value").alias("max_value"), F.count(F.lit(1)).alias("n_points")
    )
    return out.select(F.lit(metric_name).alias("metric_name"), "dimension_value", "period_start",
                      F.lit(stat).alias("stat"), "value", "max_value", "n_points")


def dashboard_rollup(points: DataFrame) -> DataFrame:
    """The dashboard series: hourly mean accuracy and 5-minute p99 latency per dimension value."""
    clean = clean_points(points)
    return rollup(clean, ACCURACY_METRIC, 3_600, "avg").unionByName(rollup(clean, LATENCY_METRIC, 300, "p99"))


def period_series(values: DataFrame, rule: AlarmRule) -> DataFrame:
    """Every period from the first to the last with data, empty ones with a null value."""
    span = values.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    periods = span.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(F.col("lo"), F.col("hi"), F.expr(f"INTERVAL {rule.period_seconds} SECONDS"))
        ).alias("period_start")
    )
    return periods.join(values.select("period_start", "value"), "period_start", "left")


def rule_states(values: DataFrame, rule: AlarmRule) -> DataFrame:
    """Per period: value, breach and state (ALARM when the last N periods all breach).

    No window is used: each breaching period votes for itself and the N - 1 periods after it
    (a fan-out of N rows), and a period is in ALARM when it collects N votes. The work is an
    explode and an aggregate, spread over all tasks, however long the series.
    """
    # One row per period: small, and used twice below, so written once as a checkpoint.
    shared_root(values.sparkSession)
    series = period_series(values, rule).withColumn("breach", rule.breach("value")).checkpoint(eager=True)
    offsets = F.sequence(F.lit(0), F.lit(rule.periods - 1))
    votes = series.where(F.col("breach")).select(
        F.explode(
            F.transform(offsets, lambda k: F.col("period_start") + F.make_dt_interval(secs=k * rule.period_seconds))
        ).alias("period_start")
    ).groupBy("period_start").agg(F.count(F.lit(1)).alias("__votes"))
    joined = series.join(votes, "period_start", "left")
    state = F.when(F.coalesce(F.col("__votes"), F.lit(0)) == rule.periods, F.lit("ALARM")).otherwise(F.lit("OK"))
    return joined.select(F.lit(rule.name).alias("rule"), "period_start", "value", "breach", state.alias("state"))


def with_transitions(states: DataFrame, rules: list[AlarmRule]) -> DataFrame:
    """Mark entries into ALARM, and recoveries for rules that report them (start state OK).

    The previous period's state comes from an equi-join on the period shifted by one length.
    """
    recovering = [r.name for r in rules if r.reports_recovery]
    lengths = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.period_seconds))])
    following = states.select(
        "rule",
        (F.col("period_start") + F.make_dt_interval(secs=F.element_at(lengths, F.col("rule")))).alias("period_start"),
        F.col("state").alias("__before"),
    )
    joined = states.join(following, ["rule", "period_start"], "left")
    before = F.coalesce(F.col("__before"), F.lit("OK"))
    transition = (
        F.when((F.col("state") == "ALARM") & (before == "OK"), F.lit("ALARM"))
        .when((F.col("state") == "OK") & (before == "ALARM") & F.col("rule").isin(recovering), F.lit("OK"))
    )
    return joined.withColumn("transition", transition).drop("__before")


def transitions_and_current(states: DataFrame) -> DataFrame:
    """Transition rows plus one CURRENT row per rule at its last period."""
    moves = states.where(F.col("transition").isNotNull()).select(
        "rule", "period_start", F.col("transition").alias("kind"), F.col("state").alias("state_now")
    )
    last = states.groupBy("rule").agg(F.max_by(F.struct("period_start", "state"), "period_start").alias("l"))
    current = last.select("rule", F.col("l.period_start").alias("period_start"), F.lit("CURRENT").alias("kind"),
                          F.col("l.state").alias("state_now"))
    return moves.unionByName(current)
