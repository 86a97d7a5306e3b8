"""Side outputs of the jobs: the tables and reports they write next to their results."""

import os

from pyspark.sql import functions as F

from riskframe.plans import drift_monitoring, preparation, serving_log
from support import data_dir


def test_cleaned_log_is_partitioned_by_day(spark, tmp_path):
    out = str(tmp_path / "clean")
    rows = serving_log.dedupe_prediction_logs(spark, data_dir("sf0.001"), out_dir=out)
    assert rows.groupBy("log_id").count().where(F.col("count") > 1).count() == 0
    folders = [f for f in os.listdir(os.path.join(out, "prediction_log")) if f.startswith("log_date=")]
    assert folders
    for folder in folders[:5]:
        day = folder.split("=", 1)[1]
        part = spark.read.parquet(os.path.join(out, "prediction_log", folder))
        assert part.where(F.to_date(F.col("logged_at")) != F.lit(day).cast("date")).count() == 0


def test_daily_drift_job_writes_summaries_points_and_alerts(spark, tmp_path):
    out = str(tmp_path / "daily")
    result = drift_monitoring.daily_drift_job(spark, data_dir("sf0.01"), out_dir=out)
    days = result.count()
    assert spark.read.json(os.path.join(out, "summaries")).count() == days
    points = spark.read.parquet(os.path.join(out, "metric_points"))
    assert points.count() == days and {r["metric_name"] for r in points.collect()} == {"DriftShare"}
    detected = result.where("dataset_drift_detected").count()
    assert spark.read.parquet(os.path.join(out, "alerts")).count() == detected
    assert result.where(F.col("dataset_drift_detected") != F.col("alert_message").isNotNull()).count() == 0


def test_prepared_table_is_written_with_state_and_profile(spark):
    prepared = preparation.prepare_training_table(spark, data_dir("sf0.001"))
    root = prepared.inputFiles()[0].rsplit("/prepared/", 1)[0].replace("file://", "").replace("file:", "")
    profile = spark.read.json(os.path.join(root, "profile")).first()
    assert profile["n_rows"] == prepared.count()
    assert profile["n_columns"] == 21
    codes = spark.read.parquet(os.path.join(root, "category_codes"))
    assert codes.select("column_name").distinct().count() == 15


def test_drift_jobs_run_twice_on_one_folder_repeat_nothing(spark, tmp_path):
    source, out = data_dir("sf0.001"), str(tmp_path / "out")
    jobs = [drift_monitoring.daily_drift_job, drift_monitoring.drift_alerts, drift_monitoring.metric_points_from_summaries]
    for number, job in enumerate(jobs):
        folder = f"{out}{number}"
        first = sorted(map(tuple, job(spark, source, folder).collect()))
        again = job(spark, source, folder)
        assert sorted(map(tuple, again.collect())) == first
        assert len(first) == len({row[0] for row in first})
    for name, kind in (("summaries", "json"), ("metric_points", "parquet"), ("daily", "parquet")):
        assert spark.read.format(kind).load(f"{out}0/{name}").count() == spark.read.parquet(f"{out}0/daily").count()
