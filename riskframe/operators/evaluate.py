"""Exact evaluation of binary predictions and scores, grouped by any columns.

Confusion counts and the threshold metrics come from one aggregation pass. ROC AUC and average
precision come from per-distinct-score counts and distributed running sums, so ties are
handled exactly (counted half for AUC) and no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import round_half_up, safe_ratio
from riskframe.functions.ordered import running_totals

METRIC_NAMES = ["accuracy", "balanced_accuracy", "precision", "recall", "f1"]


def confusion_counts(scored: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """tn, fp, fn, tp and n per group, in one aggregate."""
    by = list(by or [])
    y, p = F.col(label), F.col(prediction)
    aggs = [
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    ]
    grouped = scored.groupBy(*by) if by else scored
    counts = grouped.agg(*aggs)
    return counts.withColumn("n", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))


def metric_columns() -> dict[str, Column]:
    """Threshold metrics as expressions over tn, fp, fn, tp, n; a zero denominator gives 0."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))
    recall = safe_ratio(tp, tp + fn)
    specificity = safe_ratio(tn, tn + fp)
    return {
        "accuracy": safe_ratio(tp + tn, n),
        "balanced_accuracy": (recall + specificity) / 2,
        "precision": safe_ratio(tp, tp + fp),
        "recall": recall,
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    }


def threshold_metrics(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by or [])
    return counts.select(*by, *[e.alias(k) for k, e in metric_columns().items()])


def ranking_metrics(scored: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC (ties half) and average precision (step sum) per group.

    Scores are first counted per distinct value, then running positive and negative counts
    are taken in descending score order. AUC = sum(neg * (cum_pos - pos / 2)) / (P * N);
    AP = sum(pos / P * cum_pos / (cum_pos + cum_neg)). Null when a class is absent.
    """
    by = list(by or [])
    counts = scored.groupBy(*by, score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"), F.sum((1 - F.col(label)).cast("long")).alias("neg")
    )
    ranked = running_totals(counts, by, score, ["pos", "neg"], descending=True)
    grouped = ranked.groupBy(*by) if by else ranked
    sums = grouped.agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg") * (F.col("cum_pos").cast("double") - F.col("pos") / 2)).alias("__auc_num"),
        F.sum(F.col("pos").cast("double") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("__ap_num"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return sums.select(
        *by,
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        F.when(both, F.col("__auc_num") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        F.when(F.col("n_pos") > 0, F.col("__ap_num") / F.col("n_pos")).alias("average_precision"),
    )


def binned_auc(scored: DataFrame, label: str, score: str, by: list[str] | None = None, bins: int = 1000) -> DataFrame:
    """ROC AUC from a fixed histogram of scores in [0, 1]: cheap, within about 1 / bins of exact.

    Each bin acts as one tied score, so the error is bounded by the pairs that share a bin.
    """
    by = list(by or [])
    binned = scored.withColumn("__bin", F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int"))
    out = ranking_metrics(binned, label, "__bin", by)
    return out.select(*by, "n_pos", "n_neg", F.col("auc").alias("auc_approx"))


def classification_report(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and weighted rows."""
    by = list(by or [])
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))

    def per_class(pos_tp, pos_fp, pos_fn):
        prec = safe_ratio(pos_tp, pos_tp + pos_fp)
        rec = safe_ratio(pos_tp, pos_tp + pos_fn)
        f1 = safe_ratio(2 * pos_tp, 2 * pos_tp + pos_fp + pos_fn)
        return prec, rec, f1

    p1, r1, f1_1 = per_class(tp, fp, fn)
    p0, r0, f1_0 = per_class(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    acc = safe_ratio(tp + tn, n)

    def weighted(a, b):
        return safe_ratio(a * s0 + b * s1, n)

    rows = [
        ("0", p0, r0, f1_0, s0),
        ("1", p1, r1, f1_1, s1),
        ("accuracy", acc, acc, acc, n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        ("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    ]
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("row_name"),
                pr.cast("double").alias("precision"),
                rc.cast("double").alias("recall"),
                f.cast("double").alias("f1"),
                s.cast("long").alias("support"),
            )
            for name, pr, rc, f, s in rows
        ]
    )
    return counts.select(*by, F.explode(entries).alias("r")).select(*by, "r.*")


def evaluation_table(
    scored: DataFrame, label: str, prediction: str, score: str, by: list[str] | None = None, digits: int = 4
) -> DataFrame:
    """Confusion counts, the five threshold metrics, ROC AUC and average precision per group,
    rounded as reports show them.

    There is one record for each group with scored rows, and ``dataset_size`` counts these. Rows
    without a prediction count only for the ranking metrics, rows without a score only for the
    confusion counts; a group without any prediction has zeros there.
    """
    by = list(by or [])
    counts = confusion_counts(scored.where(F.col(prediction).isNotNull()), label, prediction, by)
    ranking = ranking_metrics(scored.where(F.col(score).isNotNull()), label, score, by).withColumnRenamed("average_precision", "__ap")
    if by:
        joined = ranking.join(counts, by, "left")
    else:
        joined = ranking.withColumn("__k", F.lit(0)).join(counts.withColumn("__k", F.lit(0)), "__k", "left")
    joined = joined.na.fill(0, ["tn", "fp", "fn", "tp", "n"])
    return joined.select(
        *by,
        (F.col("n_pos") + F.col("n_neg")).alias("dataset_size"),
        "tn",
        "fp",
        "fn",
        "tp",
        *[round_half_up(e, digits).alias(k) for k, e in metric_columns().items()],
        round_half_up("auc", digits).alias("roc_auc"),
        round_half_up("__ap", digits).alias("average_precision"),
    )


def nested_report(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The evaluation record in its nested form: a ``{value}`` struct per metric and the
    confusion matrix as a struct, ready for a JSON writer."""
    by = list(by or [])
    metric_struct = F.struct(
        *[F.struct(F.col(m).alias("value")).alias(m) for m in [*METRIC_NAMES, "roc_auc", "average_precision"]],
        F.struct("tn", "fp", "fn", "tp").alias("confusion_matrix"),
    )
    return report.select(*by, metric_struct.alias("metrics"), "dataset_size")


def quality_gate(accuracy, threshold: float) -> Column:
    """True when the accuracy rounded half up to 4 decimals reaches the threshold; false when null."""
    return F.coalesce(round_half_up(accuracy, 4) >= F.lit(threshold), F.lit(False))
