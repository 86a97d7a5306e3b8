"""Operator tests on small hand-built rows, against known answers and brute force."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskframe.functions.labels import lenient_label, risk_tier, strict_label
from riskframe.functions.numeric import mean_half_up, parse_plain_decimal, round_half_up
from riskframe.functions.ordered import running_totals
from riskframe.functions.stats import chi_square_sf_values, kolmogorov_p_value
from riskframe.operators import drift as D
from riskframe.operators.alarms import AlarmRule, rule_states, with_transitions
from riskframe.operators.evaluate import classification_report, confusion_counts, evaluation_table, metric_columns, ranking_metrics
from riskframe.operators.prepare import category_codes, exact_median
from riskframe.operators.split import split_quotas, stratified_split


def test_parse_plain_decimal_rejects_non_plain_forms(spark):
    texts = ["29.85", " 1889.5 ", " ", None, "1,234.50", "abc", "1d", "-3", "+4.0", "0x1p3", "1e5", "Infinity", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_plain_decimal("t").alias("v")).collect()
    assert [r["v"] for r in rows] == [29.85, 1889.5, None, None, None, None, None, -3.0, 4.0, None, None, None, None]


def test_median_skips_missing_values(spark):
    df = spark.createDataFrame([(4.0,), (10.0,), (None,), (1.0,), (20.0,)], "v double")
    assert exact_median(df, "v").first()["median"] == 7.0


def test_exact_median_odd_even_and_groups(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(0, 20))) for g in range(3) for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"]).collect()}
    for g in range(3):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[g] == pytest.approx(want)


def test_label_rules(spark):
    df = spark.createDataFrame([("Yes",), (" Yes",), ("YES",), ("no",), (None,), ("yes\t",)], "c string")
    rows = df.select(strict_label("c").alias("s"), lenient_label("c").alias("l")).collect()
    assert [r["s"] for r in rows] == [1, 0, 0, 0, 0, 0]
    assert [r["l"] for r in rows] == [1, 1, 1, 0, 0, 1]


def test_category_codes_sort_by_code_point_with_nan(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a ",), ("a",), ("b",)], "gender string")
    got = {(r["value"], r["code"], r["n_rows"]) for r in category_codes(df, ["gender"]).collect()}
    assert got == {("B", 0, 1), ("a", 1, 1), ("a ", 2, 1), ("b", 3, 2), ("nan", 4, 1)}


def test_risk_tier_boundaries(spark):
    ps = [0.7, 0.69995, 0.69994, 0.35, 0.34994, 0.0, None, 1.0]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    tiers = [r["t"] for r in df.select(risk_tier("p").alias("t")).collect()]
    assert tiers == ["HIGH", "HIGH", "MEDIUM", "MEDIUM", "LOW", "LOW", None, "HIGH"]


def test_rounding_ties_round_up(spark):
    df = spark.createDataFrame([(0.03125,), (0.00015,), (0.79995,), (0.79994,)], "x double")
    assert [r["r"] for r in df.select(round_half_up("x", 4).alias("r")).collect()] == [0.0313, 0.0002, 0.8, 0.7999]


def test_mean_half_up_is_exact_on_ties(spark):
    # The mean is exactly 0.75335, which rounds up.
    vals = [0.7533, 0.7534, 0.75335, 0.7533, 0.7534, 0.75335]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    assert df.agg(mean_half_up("p", 4).alias("m")).first()["m"] == 0.7534


def test_known_confusion_counts_give_recorded_metrics(spark):
    counts = spark.createDataFrame([(4800, 374, 963, 906, 7043)], "tn long, fp long, fn long, tp long, n long")
    row = counts.select(*[round_half_up(e, 4).alias(k) for k, e in metric_columns().items()]).first()
    assert (row["accuracy"], row["balanced_accuracy"], row["f1"], row["precision"], row["recall"]) == (
        0.8102, 0.7062, 0.5754, 0.7078, 0.4848)


def test_four_row_ranking_fixture(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y int")
    row = ranking_metrics(df, "y", "s").first()
    assert row["auc"] == pytest.approx(0.75)
    assert row["average_precision"] == pytest.approx(0.8333333333)


def test_auc_equals_brute_force_pair_count_with_ties(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.random(), 2), rng.randint(0, 1)) for g in range(2) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, s double, y int")
    got = {r["g"]: r["auc"] for r in ranking_metrics(df, "y", "s", ["g"]).collect()}
    for g in range(2):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.2, 1), (0.3, 1)], "s double, y int")
    row = ranking_metrics(df, "y", "s").first()
    assert row["auc"] is None and row["average_precision"] == pytest.approx(1.0)


def test_classification_report_rows(spark):
    counts = spark.createDataFrame([(1, 50, 10, 5, 35)], "g int, tn long, fp long, fn long, tp long")
    counts = counts.withColumn("n", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))
    rows = {r["row_name"]: r for r in classification_report(counts, ["g"]).collect()}
    assert rows["1"]["precision"] == pytest.approx(35 / 45) and rows["1"]["support"] == 40
    assert rows["0"]["recall"] == pytest.approx(50 / 60) and rows["0"]["support"] == 60
    assert rows["accuracy"]["f1"] == pytest.approx(85 / 100)
    assert rows["weighted avg"]["recall"] == pytest.approx((50 / 60 * 60 + 35 / 40 * 40) / 100)


def test_confusion_counts_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "y int, p int")
    counts = confusion_counts(df, "y", "p")
    row = counts.select(*[e.alias(k) for k, e in metric_columns().items()]).first()
    assert row["precision"] == 0.0 and row["recall"] == 0.0 and row["f1"] == 0.0 and row["accuracy"] == 1.0


def test_running_totals_match_python_and_survive_repartitioning(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 2), rng.randint(-50, 50) + i * 1e-6, rng.randint(1, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, x double, w int")
    for parts in (1, 7):
        got = running_totals(df.repartition(parts), ["g"], "x", ["w"], buckets=16, with_next=True).collect()
        by_key = {(r["g"], r["x"]): (r["cum_w"], r["next_x"]) for r in got}
        for g in range(3):
            mine = sorted((x, w) for gg, x, w in rows if gg == g)
            total = 0
            for i, (x, w) in enumerate(mine):
                total += w
                nxt = mine[i + 1][0] if i + 1 < len(mine) else None
                assert by_key[(g, x)][0] == total
                assert by_key[(g, x)][1] == (pytest.approx(nxt) if nxt is not None else None)


def test_split_quotas_for_reference_size():
    # 7,043 rows with 1,869 positives: 4,507 / 1,127 / 1,409.
    q = split_quotas({0: 5174, 1: 1869})
    test = q[0][0] + q[1][0]
    val = q[0][1] + q[1][1]
    assert (7043 - test - val, val, test) == (4507, 1127, 1409)
    assert q[1][0] == round(Fraction(1409 * 1869, 7043))


def test_stratified_split_is_deterministic_and_complete(spark):
    rows = [(f"c{i:04d}", float(i % 13), 1 if i % 4 == 0 else 0) for i in range(403)]
    rows += [rows[5], rows[5]]  # exact repeats stay separate rows
    df = spark.createDataFrame(rows, "customerID string, x double, Churn int")
    a = stratified_split(df.repartition(1), "Churn").groupBy("split", "Churn").count().collect()
    b = stratified_split(df.repartition(5), "Churn").groupBy("split", "Churn").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    quotas = split_quotas({0: sum(1 for r in rows if r[2] == 0), 1: sum(1 for r in rows if r[2] == 1)})
    counts = {(r["split"], r["Churn"]): r["count"] for r in a}
    for k, (t, v) in quotas.items():
        assert counts[("test", k)] == t and counts[("validation", k)] == v
    assert sum(counts.values()) == len(rows)
    ids_a = sorted(map(tuple, stratified_split(df.repartition(3), "Churn").select("customerID", "split").collect()))
    ids_b = sorted(map(tuple, stratified_split(df.repartition(2), "Churn").select("customerID", "split").collect()))
    assert ids_a == ids_b


def test_kolmogorov_p_values_against_published_table(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (1.36,), (1.63,), (3.0,)], "l double")
    got = [r["p"] for r in df.select(kolmogorov_p_value("l").alias("p")).collect()]
    def series(lam):
        if lam == 0:
            return 1.0
        return 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 2000))

    want = [series(x) for x in (0.0, 0.5, 1.0, 1.36, 1.63, 3.0)]
    for g, w in zip(got, want):
        assert g == pytest.approx(w, rel=1e-9, abs=1e-12)
    assert got[3] == pytest.approx(0.0494, abs=1e-4)


def test_chi_square_tail_against_published_table():
    import pandas as pd

    got = chi_square_sf_values(pd.Series([3.841458820694124, 5.991464547107979, 0.0, 10.0, 1.0]), pd.Series([1, 2, 3, 0, 4]))
    assert list(got.round(6)) == [0.05, 0.05, 1.0, 1.0, round(0.9097959895689501, 6)]


def _brute_force_cdf_distances(ref, cur):
    xs = sorted(set(ref) | set(cur))
    fr = [sum(1 for v in ref if v <= x) / len(ref) for x in xs]
    fc = [sum(1 for v in cur if v <= x) / len(cur) for x in xs]
    ks = max(abs(a - b) for a, b in zip(fr, fc))
    w = sum(abs(fr[i] - fc[i]) * (xs[i + 1] - xs[i]) for i in range(len(xs) - 1))
    return ks, w


def test_ks_and_wasserstein_match_brute_force(spark):
    rng = random.Random(5)
    ref = [float(rng.randint(0, 30)) for _ in range(200)] + [rng.random() * 30 for _ in range(50)]
    cur = {d: [float(rng.randint(5, 40)) for _ in range(rng.randint(3, 60))] for d in range(4)}
    ref_df = spark.createDataFrame([(v,) for v in ref], "f double")
    cur_df = spark.createDataFrame([(d, v) for d, vs in cur.items() for v in vs], "day int, f double")
    rc = D.reference_counts(ref_df, ["f"])
    cc = D.current_counts(cur_df, ["day"], ["f"])
    ks = {r["day"]: r["statistic"] for r in D.ks_test(rc, cc, ["day"]).collect()}
    w = {r["day"]: r["distance"] for r in D.wasserstein_test(rc, cc, ["day"], D.baseline_moments(ref_df, ["f"])).collect()}
    for d, vs in cur.items():
        want_ks, want_w = _brute_force_cdf_distances(ref, vs)
        assert ks[d] == pytest.approx(want_ks)
        assert w[d] == pytest.approx(want_w)


def test_a_table_does_not_drift_from_itself(spark):
    rng = random.Random(9)
    rows = [(0, float(rng.randint(0, 3)), rng.random() * 100) for _ in range(300)]
    df = spark.createDataFrame(rows, "day int, a double, b double")
    ref = df.select("a", "b")
    moments = D.baseline_moments(ref, ["a", "b"])
    assert D.mean_shift(moments, df, ["day"], ["a", "b"]).where("drifted").count() == 0
    rc, cc = D.reference_counts(ref, ["a", "b"]), D.current_counts(df, ["day"], ["a", "b"])
    assert {r["statistic"] for r in D.ks_test(rc, cc, ["day"]).collect()} == {0.0}
    assert all(r["distance"] == pytest.approx(0.0, abs=1e-9) for r in D.jensen_shannon_test(rc, cc, ["day"]).collect())
    assert all(not r["drifted"] for r in D.chi_square_test(rc, cc, ["day"]).collect())


def test_proportion_z_and_unseen_chi_square(spark):
    ref = spark.createDataFrame([(0.0,)] * 60 + [(1.0,)] * 40, "f double")
    cur = spark.createDataFrame([(0, 0.0)] * 20 + [(0, 1.0)] * 80 + [(1, 2.0)] * 5, "day int, f double")
    rc, cc = D.reference_counts(ref, ["f"]), D.current_counts(cur, ["day"], ["f"])
    z = {r["day"]: r for r in D.proportion_z_test(rc, cc, ["day"]).collect()}
    assert set(z) == {0}
    p = (40 + 80) / 200
    want = (0.8 - 0.4) / math.sqrt(p * (1 - p) * (1 / 100 + 1 / 100))
    assert z[0]["z"] == pytest.approx(want) and z[0]["drifted"]
    chi = {r["day"]: r for r in D.chi_square_test(rc, cc, ["day"]).collect()}
    assert chi[1]["unseen"] and chi[1]["drifted"]
    expected = [100 * 0.6, 100 * 0.4]
    assert chi[0]["statistic"] == pytest.approx((20 - expected[0]) ** 2 / expected[0] + (80 - expected[1]) ** 2 / expected[1])


def test_alarm_states_treat_gaps_as_non_breaching(spark):
    rule = AlarmRule("t", "m", "d", "avg", 3600, 3, 0.8, False, True)
    import datetime

    t0 = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    hours = [0, 1, 2, 3, 5, 6, 7]  # hour 4 has no data
    values = spark.createDataFrame(
        [(t0 + datetime.timedelta(hours=h), 0.5) for h in hours], "period_start timestamp, value double"
    )
    states = with_transitions(rule_states(values, rule), [rule]).orderBy("period_start").collect()
    assert [s["state"] for s in states] == ["OK", "OK", "ALARM", "ALARM", "OK", "OK", "OK", "ALARM"]
    assert [s["transition"] for s in states] == [None, None, "ALARM", None, "OK", None, None, "ALARM"]


def test_statistical_report_dispatch(spark):
    rng = random.Random(21)
    ref = spark.createDataFrame([(float(rng.randint(0, 1)), float(rng.randint(0, 3)), rng.random()) for _ in range(400)],
                                "a double, b double, c double")
    cur = spark.createDataFrame([(d, float(rng.randint(0, 1)), float(rng.randint(0, 3)), rng.random() + 0.3 * d)
                                 for d in range(3) for _ in range(60)], "day int, a double, b double, c double")
    feats = ["a", "b", "c"]
    small = {(r["day"], r["column_name"]): r for r in D.statistical_report(ref, cur, ["day"], feats, 400).collect()}
    assert {r["test"] for r in small.values()} == {"proportion_z", "chi_square", "ks"}
    assert all(small[(d, "a")]["test"] == "proportion_z" and small[(d, "b")]["test"] == "chi_square" for d in range(3))
    rc, cc = D.reference_counts(ref, feats), D.current_counts(cur, ["day"], feats)
    ks = {(r["day"], r["column_name"]): r["p_value"] for r in D.ks_test(rc, cc, ["day"]).collect()}
    for d in range(3):
        assert small[(d, "c")]["score"] == pytest.approx(ks[(d, "c")])
    large = D.statistical_report(ref, cur, ["day"], feats, 5000).collect()
    assert {r["test"] for r in large} == {"jensen_shannon", "wasserstein"}
    for d in range(3):
        day_rows = [r for r in large if r["day"] == d]
        drifted = sum(1 for r in day_rows if r["drifted"])
        assert all(r["day_share"] == pytest.approx(drifted / 3) for r in day_rows)
        assert all(r["dataset_drift"] == (drifted * 2 >= 3) for r in day_rows)


def test_small_table_prepares_as_expected(spark):
    # Four customers made up for this test, one with a blank TotalCharges.
    from riskframe.contract import FEATURES, RAW_CUSTOMER_SCHEMA
    from riskframe.operators.prepare import prepare

    base = {f.name: None for f in RAW_CUSTOMER_SCHEMA.fields}
    rows = []
    spec = [
        ("A1", "Male", 1, "Yes", "Yes", 60, "Yes", "Fiber optic", "Two year", 90.0, "5400", "No"),
        ("A2", "Female", 0, "No", "No", 3, "Yes", "No", "Month-to-month", 20.0, "60.5", "Yes"),
        ("A3", "Female", 0, "No", "Yes", 0, "No", "DSL", "One year", 35.5, " ", "No"),
        ("A4", "Male", 0, "Yes", "No", 12, "Yes", "Fiber optic", "Month-to-month", 80.25, "963", "Yes"),
    ]
    for cid, g, sc, pa, de, te, ph, inet, con, mc, tc, ch in spec:
        r = dict(base)
        r.update(customerID=cid, gender=g, SeniorCitizen=sc, Partner=pa, Dependents=de, tenure=te, PhoneService=ph,
                 InternetService=inet, Contract=con, MonthlyCharges=mc, TotalCharges=tc, Churn=ch)
        rows.append(tuple(r[f.name] for f in RAW_CUSTOMER_SCHEMA.fields))
    raw = spark.createDataFrame(rows, RAW_CUSTOMER_SCHEMA)
    prepared, _ = prepare(raw)
    out = {r["customerID"]: r for r in prepared.collect()}
    assert prepared.columns == ["customerID", *FEATURES, "Churn"]
    assert [out[k]["gender"] for k in sorted(out)] == [1, 0, 0, 1]
    assert [out[k]["InternetService"] for k in sorted(out)] == [1, 2, 0, 1]
    assert [out[k]["Contract"] for k in sorted(out)] == [2, 0, 1, 0]
    assert [out[k]["Churn"] for k in sorted(out)] == [0, 1, 0, 1]
    assert out["A3"]["TotalCharges"] == 963.0  # the median of 60.5, 963 and 5400
    assert all(v is not None for r in out.values() for v in r)


def test_registry_appends_without_renumbering(spark, tmp_path):
    import datetime

    from riskframe.plans.run_history import register_versions

    t0 = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    schema = (
        "run_id string, status string, start_time timestamp, model_name string, "
        "metrics array<struct<key:string,value:double>>"
    )

    def runs(rows):
        return spark.createDataFrame(
            [(r, s, t0 + datetime.timedelta(days=d), "m", [("accuracy", a)]) for r, s, d, a in rows], schema
        )

    root = str(tmp_path / "registry")
    first = register_versions(spark, runs([("a", "FINISHED", 1, 0.81), ("b", "FINISHED", 2, 0.7), ("c", "FAILED", 3, 0.9)]), root)
    assert {(r["run_id"], r["version"], r["is_latest"]) for r in first.collect()} == {("a", 1, True)}
    second = register_versions(spark, runs([("a", "FINISHED", 1, 0.81), ("d", "FINISHED", 0, 0.85), ("e", "FINISHED", 5, 0.79996)]), root)
    got = {(r["run_id"], r["version"], r["is_latest"]) for r in second.collect()}
    assert got == {("a", 1, False), ("d", 2, False), ("e", 3, True)}


def test_running_totals_in_ranges_keep_null_groups_and_outliers(spark):
    from riskframe.functions.ordered import running_totals

    rows = [(None, 1.0, 1), (None, 2.0, 1), ("a", 1.0, 1), ("a", 1e12, 1)]
    df = spark.createDataFrame(rows, "g string, x double, w long")
    got = running_totals(df, ["g"], "x", ["w"], buckets=3).collect()
    assert sorted((r["g"] or "", r["x"], r["cum_w"]) for r in got) == [("", 1.0, 1), ("", 2.0, 2), ("a", 1.0, 1), ("a", 1e12, 2)]



def test_evaluation_counts_scored_rows_of_every_group(spark):
    rows = [(1, 0.9, 1, 1), (1, 0.2, 0, None), (1, None, 0, 0), (2, 0.4, 1, None), (3, None, 1, 1)]
    report = evaluation_table(spark.createDataFrame(rows, "v int, p double, y int, c int"), "y", "c", "p", ["v"])
    found = {r["v"]: (r["dataset_size"], r["tn"], r["fp"], r["fn"], r["tp"], r["accuracy"]) for r in report.collect()}
    assert found == {1: (2, 1, 0, 0, 1, 1.0), 2: (1, 0, 0, 0, 0, 0.0)}
