"""The approximate jobs stay within their stated bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from riskframe.functions.numeric import parse_plain_decimal, utc_period_start
from riskframe.operators.alarms import clean_points
from riskframe.plans import alarms, drift_monitoring, preparation, serving_log
from riskframe.sources.tables import read_table
from support import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request):
    return data_dir(request.param)


def test_approx_roc_auc_within_half_a_hundredth(spark, folder):
    exact = {r["model_version"]: r for r in serving_log.roc_auc(spark, folder).collect()}
    approx = {r["model_version"]: r for r in serving_log.approx_roc_auc(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert (a["n_pos"], a["n_neg"]) == (e["n_pos"], e["n_neg"])
        assert abs(a["auc_approx"] - e["auc"]) <= 0.005


def test_approx_ks_within_a_hundredth(spark, folder):
    exact = {(r["day"], r["column_name"]): r for r in drift_monitoring.drift_ks(spark, folder).collect()}
    approx = {(r["day"], r["column_name"]): r for r in drift_monitoring.approx_ks_statistic(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        assert (approx[k]["n_ref"], approx[k]["n_cur"]) == (e["n_ref"], e["n_cur"])
        assert abs(approx[k]["statistic_approx"] - e["statistic"]) <= 0.01


def test_approx_median_rank_bound(spark, folder):
    row = preparation.approx_median_total_charges(spark, folder).first()
    values = sorted(
        r["v"] for r in preparation.raw_customers(spark, folder).select(parse_plain_decimal("TotalCharges").alias("v")).collect()
        if r["v"] is not None
    )
    n = len(values)
    assert row["n_parsed"] == n
    ranks = [i for i, v in enumerate(values) if v == row["median_approx"]]
    middle = (n - 1) / 2
    assert ranks and min(abs(i - middle) for i in ranks) <= max(0.001 * n, 1)


def test_approx_p99_rank_bound(spark, folder):
    got = {(r["dimension_value"], r["period_start"]): r for r in alarms.approx_latency_p99(spark, folder).collect()}
    points = clean_points(read_table(spark, folder, "metric_points")).where(F.col("metric_name") == "PredictLatencyP99")
    groups = points.select("dimension_value", utc_period_start("metric_ts", 300).alias("p"), "value").groupBy(
        "dimension_value", "p").agg(F.sort_array(F.collect_list("value")).alias("vs")).collect()
    assert len(groups) == len(got)
    for g in groups:
        r = got[(g["dimension_value"], g["p"])]
        vs = g["vs"]
        n = len(vs)
        assert r["n_points"] == n
        ranks = [i + 1 for i, v in enumerate(vs) if v == r["p99"]]
        assert ranks and min(abs(k - 0.99 * n) for k in ranks) <= 0.01 * n + 1
