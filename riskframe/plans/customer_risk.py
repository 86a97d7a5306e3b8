"""Jobs for the retention team: who stays, whose risk has moved, and what a score really means."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.contract import ID_COLUMN, LABEL_COLUMN
from riskframe.functions.labels import risk_tier
from riskframe.functions.numeric import utc_day
from riskframe.operators.changes import state_changes
from riskframe.operators.dedupe import distinct_by_key
from riskframe.plans.preparation import raw_customers
from riskframe.plans.serving_log import log_rows

PROBE_ACCOUNT = "2745-STVOQ"


def probe_customer_report(spark: SparkSession, data_dir: str, probe: str = PROBE_ACCOUNT) -> DataFrame:
    """Daily rows and score spread of the probe account, apart from those of all other customers."""
    rows = log_rows(spark, data_dir, ["logged_at", "customer_id", "churn_probability"])
    group = F.when(F.col("customer_id") == probe, "probe").otherwise("customers")
    score = F.col("churn_probability")
    return rows.groupBy(utc_day("logged_at").alias("day"), group.alias("account_group")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(score).alias("n_scored"),
        F.min(score).alias("min_probability"),
        F.avg(score).alias("mean_probability"),
        F.max(score).alias("max_probability"),
        F.round(F.stddev_pop(score), 6).alias("std_probability"),
    )


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers retained after each month of tenure, per contract type.

    This is the product-limit estimate: a current customer counts among those at risk for as long
    as observed and never as lost. Customers are counted by contract and tenure first, so the
    running product covers months, not customers.
    """
    rows = raw_customers(spark, data_dir).select(ID_COLUMN, "Contract", "tenure", LABEL_COLUMN)
    left = F.lower(F.regexp_replace(LABEL_COLUMN, r"^\s+|\s+$", "")) == "yes"
    counts = distinct_by_key(rows, ID_COLUMN).groupBy(F.col("Contract").alias("contract"), "tenure").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(left).alias("churned")
    )
    months = Window.partitionBy("contract").orderBy("tenure")
    at_risk = F.sum("n").over(months.rowsBetween(0, Window.unboundedFollowing))
    kept = F.product(1 - F.col("churned") / F.col("at_risk")).over(months.rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("at_risk", at_risk).select("contract", "tenure", "at_risk", "churned", kept.alias("retained"))


def risk_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring that moved a customer to another risk tier, with the tier left and how long it was held."""
    rows = log_rows(spark, data_dir, ["customer_id", "logged_at", "churn_probability"])
    rows = rows.where(F.col("customer_id").isNotNull() & F.col("churn_probability").isNotNull())
    tiers = rows.withColumn("to_tier", risk_tier("churn_probability"))
    changes = state_changes(tiers, "customer_id", ["logged_at", "log_id"], "to_tier")
    return changes.select(
        "customer_id", "log_id", "logged_at", "churn_probability", F.col("from_state").alias("from_tier"), "to_tier", "held_since"
    )


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every served probability corrected by the outcomes observed at such scores, with its risk tier.

    One isotonic regression for each model version, fitted on the counts of each distinct
    probability. A version without observed outcomes has no corrected probabilities.
    """
    rows = log_rows(spark, data_dir, ["model_version", "churn_probability", "outcome"])
    rows = rows.where(F.col("churn_probability").isNotNull())
    label = (F.col("outcome") == "Yes").cast("double")
    evidence = rows.where(F.col("outcome").isNotNull()).groupBy("model_version", "churn_probability").agg(
        F.avg(label).alias("label"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    evidence = evidence.cache()
    fitter = IsotonicRegression(
        featuresCol="churn_probability", labelCol="label", weightCol="weight", predictionCol="calibrated_probability"
    )
    versions = sorted(r["model_version"] for r in evidence.select("model_version").distinct().collect())
    served = rows.select("log_id", "model_version", "churn_probability")
    parts = [
        fitter.fit(evidence.where(F.col("model_version") == v)).transform(served.where(F.col("model_version") == v)) for v in versions
    ]
    evidence.unpersist()
    unknown = served.where(~F.col("model_version").isin(versions)) if versions else served
    parts.append(unknown.withColumn("calibrated_probability", F.lit(None).cast("double")))
    return reduce(DataFrame.unionByName, parts).withColumn("calibrated_tier", risk_tier("calibrated_probability"))
