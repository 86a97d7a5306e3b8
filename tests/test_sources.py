"""Readers and writers: CSV and JSON round trips, labelled folders, day partitions."""

import json
import os

import pytest
from pyspark.sql import functions as F

from riskframe.contract import RAW_CUSTOMER_SCHEMA
from riskframe.operators.prepare import drop_columns
from riskframe.plans.preparation import raw_customers
from riskframe.sources.history import add_to_history, read_history
from riskframe.sources.tables import read_customer_csv, read_labeled, read_log_partition, read_raw_customers, write_csv
from support import data_dir


def test_customer_csv_round_trip_keeps_blanks(spark, tmp_path):
    raw = raw_customers(spark, data_dir("sf0.001"))
    path = str(tmp_path / "customers")
    write_csv(raw, path)
    back = read_customer_csv(spark, path)
    assert back.schema == RAW_CUSTOMER_SCHEMA
    key = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in raw.columns]
    a = sorted(tuple(r) for r in raw.select(*key).collect())
    b = sorted(tuple(r) for r in back.select(*key).collect())
    assert a == b
    assert back.where(F.col("TotalCharges") == " ").count() == raw.where(F.col("TotalCharges") == " ").count() > 0


def test_raw_reader_fails_without_a_contract_column(spark, tmp_path):
    raw = raw_customers(spark, data_dir("sf0.001")).drop("tenure")
    path = str(tmp_path / "no_tenure")
    raw.write.parquet(path)
    with pytest.raises(ValueError):
        read_raw_customers(spark, path)


def test_labelled_folder(spark, tmp_path):
    df = spark.createDataFrame([(1.0, 2.0, 0), (3.0, 4.0, 1)], "a double, b double, Churn int")
    path = str(tmp_path / "processed")
    df.coalesce(2).write.option("header", True).csv(path)
    rows, features = read_labeled(spark, path, "Churn")
    assert features == ["a", "b"] and rows.count() == 2
    with pytest.raises(FileNotFoundError):
        read_labeled(spark, str(tmp_path), "Churn")


def test_drop_columns_strict_and_lenient(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["a", "zz"], strict=False).columns == ["b"]
    with pytest.raises(ValueError):
        drop_columns(df, ["zz"], strict=True)


def test_day_partition_read_prunes_and_tolerates_missing_days(spark, tmp_path):
    logs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "prediction_logs.parquet"))
    path = str(tmp_path / "log")
    logs.withColumn("log_date", F.to_date("logged_at")).write.partitionBy("log_date").parquet(path)
    day = read_log_partition(spark, path, "2026-01-15")
    assert day.count() == logs.where(F.to_date("logged_at") == "2026-01-15").count()
    assert read_log_partition(spark, path, "2026-02-14").count() == 0


@pytest.mark.parametrize("kind", ["parquet", "json"])
def test_history_takes_new_and_changed_rows_once(spark, tmp_path, kind):
    path, schema = str(tmp_path / "history"), "day int, name string, value double"
    rows = [(1, "a", 0.5), (1, None, None), (2, "a", 1.0)]
    for changed in (rows, rows, [(1, "a", 0.5), (1, None, 3.0)], [(3, "b", None)], []):
        add_to_history(spark.createDataFrame(changed, schema), path, ["day", "name"], kind)
    current = read_history(spark, path, spark.createDataFrame([], schema).schema, ["day", "name"], kind)
    assert {tuple(r) for r in current.collect()} == {(1, "a", 0.5), (1, None, 3.0), (2, "a", 1.0), (3, "b", None)}
    assert spark.read.format(kind).load(path).count() == 5
