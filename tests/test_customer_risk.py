"""State changes of busy and quiet keys, and corrected probabilities, against plain Python."""

import datetime
import random

from pyspark.sql import functions as F

from riskframe.operators.changes import state_changes
from riskframe.plans import serving_log
from riskframe.plans.customer_risk import recalibrate_scores
from riskframe.plans.serving_log import log_rows
from support import data_dir


def test_changes_match_a_walk_over_each_key(spark):
    chance = random.Random(4)
    start = datetime.datetime(2026, 1, 1)
    times = [start + datetime.timedelta(hours=chance.choice([1, 5, 30]) * chance.randrange(20)) for _ in range(600)]
    rows = [(chance.choice(["busy", "busy", "a", "b"]), i, t, chance.choice("xxxy")) for i, t in enumerate(times)] + [("single", 900, start, "x")]
    found = state_changes(spark.createDataFrame(rows, "k string, id long, at timestamp, state string"), "k", ["at", "id"], "state")
    expected, last = [], {}
    for key, number, at, state in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        before, since = last.get(key, (None, None))
        if before != state:
            if before is not None:
                expected.append((number, before, state, since))
            last[key] = (state, at)
    assert sorted((r.id, r.from_state, r.state, r.held_since) for r in found.collect()) == sorted(expected)


def pooled(points):
    """Least-squares non-decreasing fit of (score, label) rows: pool neighbours while they fall."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        labels = [y for s, y in points if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2] + scores]
    return {s: total / count for total, count, scores in blocks for s in scores}


def test_corrected_probabilities_are_the_best_rising_fit(spark):
    folder = data_dir("odd")
    logged = log_rows(spark, folder, ["model_version", "churn_probability", "outcome"]).where("churn_probability is not null").collect()
    found = {r.log_id: r for r in recalibrate_scores(spark, folder).collect()}
    assert found.keys() == {r.log_id for r in logged}
    for version in {r.model_version for r in logged}:
        own = [r for r in logged if r.model_version == version]
        best = pooled([(r.churn_probability, r.outcome == "Yes") for r in own if r.outcome is not None])
        for row in own:
            corrected = found[row.log_id].calibrated_probability
            if row.churn_probability in best:
                assert abs(corrected - best[row.churn_probability]) < 1e-9
            else:
                below = [s for s in best if s < row.churn_probability]
                above = [s for s in best if s > row.churn_probability]
                low, high = best[max(below or above[:0] or [min(best)])], best[min(above or [max(best)])]
                assert low - 1e-9 <= corrected <= high + 1e-9


def test_a_longer_log_gets_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(serving_log, "ROWS_PER_TASK", 100)
    for copies in (1, 4):
        folder = f"{tmp_path}/{copies}"
        ids = spark.range(1000 * copies).select(F.col("id").alias("log_id"), F.lit(0.5).alias("churn_probability"))
        ids.unionByName(ids.limit(50)).write.parquet(f"{folder}/prediction_logs.parquet")
        sizes = log_rows(spark, folder, ["churn_probability"]).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in sizes) == 1000 * copies
        assert max(r["count"] for r in sizes) < 200
