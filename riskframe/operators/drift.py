"""Drift of current feature values against a training baseline, per group (a day, a version).

Design for scale:

* The baseline is aggregated once into per-column summaries (moments, value counts); it is
  never replicated per group. Per-column summaries are at most one row per feature and are
  broadcast.
* Current values are counted per (group, column, distinct value) with map-side combining, so a
  hot value or a hot customer is one row per task before the shuffle.
* Everything that needs the two CDFs (Kolmogorov-Smirnov, Wasserstein) is computed from
  distributed running sums (``running_totals``) over a union of baseline and current points,
  so no (group x baseline value) pairs are ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import round_half_up
from riskframe.functions.ordered import running_totals
from riskframe.functions.stats import chi_square_p_value, erfc, kolmogorov_p_value
from riskframe.session import shared_root

MEAN_SHIFT_LIMIT = 2.0
SHARE_THRESHOLD = 0.20
KS_ALPHA = 0.05
CHI_ALPHA = 0.05
Z_ALPHA = 0.05
WASSERSTEIN_LIMIT = 0.1
JENSEN_SHANNON_LIMIT = 0.1
MIN_STD = 0.001
# Baseline size up to which the small-sample tests are used.
SMALL_BASELINE_ROWS = 1000

C = "column_name"


def _unpivot(df: DataFrame, keep: list[str], features: list[str], value: str = "value") -> DataFrame:
    entries = F.array(*[F.struct(F.lit(f).alias(C), F.col(f).cast("double").alias(value)) for f in features])
    return df.select(*keep, F.explode(entries).alias("__e")).select(*keep, f"__e.{C}", f"__e.{value}")


def baseline_moments(reference: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: mean, sample std, population std and count of non-null values."""
    aggs = []
    for f in features:
        aggs += [
            F.avg(f).alias(f"m_{f}"),
            F.stddev_samp(f).alias(f"s_{f}"),
            F.stddev_pop(f).alias(f"p_{f}"),
            F.count(f).alias(f"n_{f}"),
        ]
    wide = reference.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias(C),
                F.col(f"m_{f}").alias("ref_mean"),
                F.col(f"s_{f}").alias("ref_std"),
                F.col(f"p_{f}").alias("ref_pop_std"),
                F.col(f"n_{f}").alias("n_ref"),
            )
            for f in features
        ]
    )
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def mean_shift(reference_moments: DataFrame, current: DataFrame, group_cols: list[str], features: list[str]) -> DataFrame:
    """Per group and feature: |cur_mean - ref_mean| / ref_std and the drift flag (> 2.0).

    The current side is one wide aggregate per group; only the result is unpivoted.
    """
    wide = current.groupBy(*group_cols).agg(*[F.avg(f).alias(f) for f in features])
    return shift_from_means(reference_moments, _unpivot(wide, group_cols, features, "cur_mean"), group_cols)


def shift_from_means(reference_moments: DataFrame, current_means: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mean-shift rows from (group..., column_name, cur_mean) and the baseline moments."""
    ref = F.broadcast(reference_moments.select(C, "ref_mean", "ref_std"))
    joined = current_means.join(ref, C)
    shift = F.when(
        (F.col("ref_std") > 0) & F.col("cur_mean").isNotNull(),
        F.abs(F.col("cur_mean") - F.col("ref_mean")) / F.col("ref_std"),
    )
    return joined.select(
        *group_cols,
        C,
        "ref_mean",
        "ref_std",
        "cur_mean",
        shift.alias("shift"),
        F.coalesce(shift > F.lit(MEAN_SHIFT_LIMIT), F.lit(False)).alias("drifted"),
    )


def drift_summary(per_column: DataFrame, group_cols: list[str], threshold: float = SHARE_THRESHOLD) -> DataFrame:
    """Drift share per group; the dataset flag compares the unrounded share with the threshold.

    ``share_exact`` keeps the unrounded share for alert messages.
    """
    counts = per_column.groupBy(*group_cols).agg(
        F.count_if(F.col("drifted")).alias("drifted_columns"), F.count(F.lit(1)).alias("total_columns")
    )
    share = F.col("drifted_columns") / F.greatest(F.col("total_columns"), F.lit(1))
    return counts.select(
        *group_cols,
        round_half_up(share, 4).alias("drift_share"),
        "drifted_columns",
        "total_columns",
        (share > F.lit(threshold)).alias("dataset_drift_detected"),
        share.alias("share_exact"),
    )


def alert_message(share_exact, drifted, total):
    """'Drift Share: 21.1%, Drifted Columns: 4 / 19'."""
    return F.format_string(
        "Drift Share: %.1f%%, Drifted Columns: %d / %d", share_exact * F.lit(100.0), drifted, total
    )


def drift_alerts(summary: DataFrame, group_cols: list[str], threshold: float = SHARE_THRESHOLD) -> DataFrame:
    """Groups whose dataset flag is set or whose unrounded share exceeds the threshold, with a message."""
    kept = summary.where(F.col("dataset_drift_detected") | (F.col("share_exact") > F.lit(threshold)))
    return kept.select(
        *group_cols,
        "drift_share",
        alert_message(F.col("share_exact"), F.col("drifted_columns"), F.col("total_columns")).alias("message"),
    )


# ---------------------------------------------------------------------------------------------
# Value counts and the statistical tests


def reference_counts(reference: DataFrame, features: list[str]) -> DataFrame:
    """(column_name, value, n) over the non-null baseline values."""
    long = _unpivot(reference, [], features).where(F.col("value").isNotNull())
    return long.groupBy(C, "value").agg(F.count(F.lit(1)).alias("n"))


def current_counts(current: DataFrame, group_cols: list[str], features: list[str]) -> DataFrame:
    """(group..., column_name, value, n) over the non-null current values."""
    long = _unpivot(current, group_cols, features).where(F.col("value").isNotNull())
    return long.groupBy(*group_cols, C, "value").agg(F.count(F.lit(1)).alias("n"))


def _reference_columns(ref_counts: DataFrame) -> DataFrame:
    """Per column: n_ref, the sum of values, the number and the largest of distinct values."""
    return ref_counts.groupBy(C).agg(
        F.sum("n").alias("n_ref"),
        F.sum(F.col("value") * F.col("n")).alias("s_ref"),
        F.count(F.lit(1)).alias("k_ref"),
        F.max("value").alias("max_ref"),
    )


def _current_totals(cur_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    return cur_counts.groupBy(*group_cols, C).agg(F.sum("n").alias("n_cur"))


def _with_reference_cdf(ref_counts: DataFrame, cur_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Current points with the baseline count and value-sum at or below them and the baseline
    count exactly at them (a union of both sides ordered by value, baseline first on ties)."""
    ref_side = ref_counts.select(
        C,
        "value",
        F.lit(0).alias("__side"),
        F.col("n").alias("rn"),
        (F.col("value") * F.col("n")).alias("rs"),
        F.lit(0).cast("long").alias("cn"),
        *[F.lit(None).alias(g) for g in group_cols],
    )
    cur_side = cur_counts.select(
        C,
        "value",
        F.lit(1).alias("__side"),
        F.lit(0).cast("long").alias("rn"),
        F.lit(0.0).alias("rs"),
        F.col("n").alias("cn"),
        *group_cols,
    )
    typed = [F.col(g).cast(cur_counts.schema[g].dataType).alias(g) for g in group_cols]
    union = ref_side.select(C, "value", "__side", "rn", "rs", "cn", *typed).unionByName(cur_side)
    ordered = running_totals(union, [C], "value", ["rn", "rs"], tie_cols=["__side"])
    cur_points = ordered.where(F.col("__side") == 1).select(
        *group_cols, C, "value", "cn", F.col("cum_rn").alias("r_le"), F.col("cum_rs").alias("s_le")
    )
    at = ref_counts.select(C, "value", F.col("n").alias("r_at"))
    return cur_points.join(at, [C, "value"], "left").withColumn("r_at", F.coalesce(F.col("r_at"), F.lit(0)))


def ks_test(ref_counts: DataFrame, cur_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic, asymptotic p-value and flag per group and column.

    D is the largest CDF gap; it is reached at a current point, either at it or just below it,
    so it suffices to evaluate both CDFs there.
    """
    points = _with_reference_cdf(ref_counts, cur_counts, group_cols)
    ordered = running_totals(points, [*group_cols, C], "value", ["cn"])
    ref_cols = F.broadcast(_reference_columns(ref_counts).select(C, "n_ref"))
    totals = _current_totals(cur_counts, group_cols)
    rows = ordered.join(totals, [*group_cols, C]).join(ref_cols, C)
    fr_le = F.col("r_le") / F.col("n_ref")
    fr_lt = (F.col("r_le") - F.col("r_at")) / F.col("n_ref")
    fc_le = F.col("cum_cn") / F.col("n_cur")
    fc_lt = (F.col("cum_cn") - F.col("cn")) / F.col("n_cur")
    gap = F.greatest(F.abs(fr_le - fc_le), F.abs(fr_lt - fc_lt))
    stats = rows.groupBy(*group_cols, C).agg(
        F.first("n_ref").cast("long").alias("n_ref"),
        F.first("n_cur").cast("long").alias("n_cur"),
        F.max(gap).alias("statistic"),
    )
    lam = F.col("statistic") * F.sqrt(F.col("n_ref").cast("double") * F.col("n_cur") / (F.col("n_ref") + F.col("n_cur")))
    p = kolmogorov_p_value(lam)
    return stats.select(*group_cols, C, "n_ref", "n_cur", "statistic", p.alias("p_value")).withColumn(
        "drifted", F.col("p_value") <= F.lit(KS_ALPHA)
    )


def chi_square_test(ref_counts: DataFrame, cur_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pearson goodness of fit of current counts to baseline shares, per group and column.

    With shares p over the K baseline categories, sum (o - e)^2 / e over all of them equals
    sum_seen o^2 / (n_cur p) - 2 * (current count in seen categories) + n_cur, so only current
    values are visited. An unseen category counts as drift.
    """
    ref_cols = _reference_columns(ref_counts)
    shares = ref_counts.join(F.broadcast(ref_cols.select(C, "n_ref")), C).select(
        C, "value", (F.col("n") / F.col("n_ref")).alias("share")
    )
    joined = cur_counts.join(shares, [C, "value"], "left")
    seen = F.col("share").isNotNull()
    stats = joined.groupBy(*group_cols, C).agg(
        F.sum("n").alias("n_cur"),
        F.sum(F.when(seen, F.col("n"))).alias("o_seen"),
        F.sum(F.when(seen, F.col("n").cast("double") * F.col("n") / F.col("share"))).alias("q_seen"),
        F.count_if(~seen).alias("n_unseen"),
    )
    stats = stats.join(F.broadcast(ref_cols.select(C, "k_ref")), C)
    statistic = (
        F.coalesce(F.col("q_seen"), F.lit(0.0)) / F.col("n_cur")
        - 2 * F.coalesce(F.col("o_seen"), F.lit(0))
        + F.col("n_cur")
    )
    out = stats.select(
        *group_cols,
        C,
        F.greatest(statistic, F.lit(0.0)).alias("statistic"),
        (F.col("k_ref") - 1).cast("long").alias("dof"),
        (F.col("n_unseen") > 0).alias("unseen"),
    )
    out = out.withColumn("p_value", chi_square_p_value("statistic", "dof"))
    return out.withColumn("drifted", (F.col("p_value") < F.lit(CHI_ALPHA)) | F.col("unseen"))


def distinct_union(ref_counts: DataFrame, cur_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and column: distinct values over both sides, and facts for the two-value test."""
    ref_cols = F.broadcast(_reference_columns(ref_counts))
    at = ref_counts.select(C, "value", F.col("n").alias("r_at"))
    joined = cur_counts.join(at, [C, "value"], "left")
    per = joined.groupBy(*group_cols, C).agg(
        F.sum("n").alias("n_cur"),
        F.count(F.lit(1)).alias("k_cur"),
        F.count_if(F.col("r_at").isNotNull()).alias("k_common"),
        F.max("value").alias("max_cur"),
        F.max_by("n", "value").alias("n_at_max_cur"),
    )
    per = per.join(ref_cols, C)
    # One row per column: the baseline count at its largest value (bounded by the feature count).
    ref_at_max = ref_counts.join(
        _reference_columns(ref_counts).select(C, F.col("max_ref").alias("value")), [C, "value"]
    ).select(C, F.col("value").alias("max_ref"), F.col("n").alias("r_at_max_ref"))
    per = per.join(F.broadcast(ref_at_max), [C, "max_ref"], "left")
    return per.withColumn("k_union", F.col("k_ref") + F.col("k_cur") - F.col("k_common"))


def proportion_z_test(ref_counts: DataFrame, cur_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pooled two-proportion z-test for columns with at most two distinct values in the group.

    The tracked value is the larger of the (at most two) values.
    """
    per = distinct_union(ref_counts, cur_counts, group_cols).where(F.col("k_union") <= 2)
    tracked = F.greatest(F.col("max_ref"), F.col("max_cur"))
    x_ref = F.when(F.col("max_ref") == tracked, F.col("r_at_max_ref")).otherwise(F.lit(0))
    x_cur = F.when(F.col("max_cur") == tracked, F.col("n_at_max_cur")).otherwise(F.lit(0))
    n_ref, n_cur = F.col("n_ref"), F.col("n_cur")
    p_ref = x_ref / n_ref
    p_cur = x_cur / n_cur
    pooled = (x_ref + x_cur) / (n_ref + n_cur)
    z = F.when(
        (pooled > 0) & (pooled < 1),
        (p_cur - p_ref) / F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n_ref + F.lit(1.0) / n_cur)),
    ).otherwise(F.lit(0.0))
    out = per.select(*group_cols, C, p_ref.alias("p_ref"), p_cur.alias("p_cur"), z.alias("z"))
    out = out.withColumn("p_value", erfc(F.abs(F.col("z")) / F.lit(math.sqrt(2.0))))
    return out.withColumn("drifted", F.col("p_value") < F.lit(Z_ALPHA))


def jensen_shannon_test(ref_counts: DataFrame, cur_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Jensen-Shannon distance (natural log) of value frequencies per group and column.

    A category present on one side only contributes share * ln 2 of that side, so the sum
    over the union needs only the current values joined to the baseline counts. The one-sided
    mass is taken from integer counts, so identical distributions give exactly 0.
    """
    ref_cols = F.broadcast(_reference_columns(ref_counts).select(C, "n_ref"))
    at = ref_counts.select(C, "value", F.col("n").alias("r_at"))
    totals = _current_totals(cur_counts, group_cols)
    joined = cur_counts.join(totals, [*group_cols, C]).join(at, [C, "value"], "left").join(ref_cols, C)
    q = F.col("n") / F.col("n_cur")
    p = F.col("r_at") / F.col("n_ref")
    m = (p + q) / 2
    both = F.col("r_at").isNotNull()
    common = F.when(both, p * F.log(p / m) + q * F.log(q / m))
    stats = joined.groupBy(*group_cols, C).agg(
        F.coalesce(F.sum(common), F.lit(0.0)).alias("__common"),
        F.coalesce(F.sum(F.when(both, F.col("r_at"))), F.lit(0)).alias("__r_seen"),
        F.coalesce(F.sum(F.when(both, F.col("n"))), F.lit(0)).alias("__c_seen"),
        F.first("n_ref").alias("__n_ref"),
        F.first("n_cur").alias("__n_cur"),
    )
    ln2 = F.lit(math.log(2.0))
    ref_only = (F.col("__n_ref") - F.col("__r_seen")) / F.col("__n_ref")
    cur_only = (F.col("__n_cur") - F.col("__c_seen")) / F.col("__n_cur")
    divergence = (F.col("__common") + ln2 * (ref_only + cur_only)) / 2
    distance = F.sqrt(F.greatest(divergence, F.lit(0.0)))
    out = stats.select(*group_cols, C, distance.alias("distance"))
    return out.withColumn("drifted", F.col("distance") >= F.lit(JENSEN_SHANNON_LIMIT))


def wasserstein_test(
    ref_counts: DataFrame, cur_counts: DataFrame, group_cols: list[str], ref_moments: DataFrame
) -> DataFrame:
    """Wasserstein-1 distance between the empirical CDFs, normalised by the baseline population
    std (at least 0.001), per group and column.

    With A(x) = integral of F_ref up to x = (x * N_le(x) - S_le(x)) / n_ref, the integral of
    |F_ref - G| over a stretch [a, b) where the current CDF is the constant G splits at the
    baseline quantile x* = Q_ref(G): it is (A(b) - A(a)) - G (b - a) + 2 (G (m - a) - (A(m) - A(a)))
    with m = x* clamped to [a, b]. Only per-point running sums and one quantile lookup per
    current point are needed.
    """
    ref_cols = F.broadcast(_reference_columns(ref_counts).select(C, "n_ref", "s_ref"))
    # Baseline points in order: count and value-sum at or below, and the point's rank.
    ref_points = running_totals(
        ref_counts.select(C, "value", "n", (F.col("value") * F.col("n")).alias("vs"), F.lit(1).alias("one")),
        [C],
        "value",
        ["n", "vs", "one"],
    ).join(ref_cols, C)
    ref_points = ref_points.select(
        C,
        F.col("cum_one").alias("idx"),
        F.col("value").alias("x_star"),
        (F.col("cum_n") / F.col("n_ref")).alias("level"),
        ((F.col("value") * F.col("cum_n") - F.col("cum_vs")) / F.col("n_ref")).alias("a_star"),
    )

    points = _with_reference_cdf(ref_counts, cur_counts, group_cols).join(ref_cols, C)
    points = points.withColumn("a_x", (F.col("value") * F.col("r_le") - F.col("s_le")) / F.col("n_ref"))
    totals = _current_totals(cur_counts, group_cols)
    ordered = running_totals(points, [*group_cols, C], "value", ["cn"], with_next=True, next_cols=["a_x"])
    ordered = ordered.join(totals, [*group_cols, C]).withColumn("g", F.col("cum_cn") / F.col("n_cur"))

    # Quantile lookup: the number of baseline points whose CDF level is below g.
    q_ref = ref_points.select(C, "level", F.lit(1).alias("__side"), F.lit(1).alias("is_ref"))
    q_cur = ordered.select(
        C, F.col("g").alias("level"), F.lit(0).alias("__side"), F.lit(0).alias("is_ref"), *group_cols, "value"
    )
    q_union = q_ref.select(
        C, "level", "__side", "is_ref",
        *[F.lit(None).cast(cur_counts.schema[g].dataType).alias(g) for g in group_cols],
        F.lit(None).cast("double").alias("value"),
    ).unionByName(q_cur)
    below = running_totals(q_union, [C], "level", ["is_ref"], tie_cols=["__side"]).where(F.col("__side") == 0)
    below = below.select(*group_cols, C, "value", (F.col("cum_is_ref") + 1).alias("idx"))
    star = below.join(ref_points.select(C, "idx", "x_star", "a_star"), [C, "idx"], "left").drop("idx")

    rows = ordered.join(star, [*group_cols, C, "value"], "left")
    a, b = F.col("value"), F.col("next_value")
    g = F.col("g")
    aa, ab = F.col("a_x"), F.col("next_a_x")
    xs = F.col("x_star")
    m = F.when(xs.isNull() | (xs >= b), b).when(xs <= a, a).otherwise(xs)
    am = F.when(xs.isNull() | (xs >= b), ab).when(xs <= a, aa).otherwise(F.col("a_star"))
    interval = (ab - aa) - g * (b - a) + 2 * (g * (m - a) - (am - aa))
    head = F.when(F.col("cum_cn") == F.col("cn"), aa).otherwise(F.lit(0.0))
    tail_value = (
        (F.col("s_ref") - F.col("s_le")) - a * (F.col("n_ref") - F.col("r_le"))
    ) / F.col("n_ref")
    piece = head + F.when(b.isNull(), tail_value).otherwise(interval)
    dist = rows.groupBy(*group_cols, C).agg(F.sum(piece).alias("distance"))
    std = F.broadcast(ref_moments.select(C, "ref_pop_std"))
    out = dist.join(std, C).select(
        *group_cols,
        C,
        F.greatest(F.col("distance"), F.lit(0.0)).alias("distance"),
        (F.greatest(F.col("distance"), F.lit(0.0)) / F.greatest(F.col("ref_pop_std"), F.lit(MIN_STD))).alias("score"),
    )
    return out.withColumn("drifted", F.col("score") >= F.lit(WASSERSTEIN_LIMIT))


def statistical_report(
    reference: DataFrame, current: DataFrame, group_cols: list[str], features: list[str], reference_rows: int
) -> DataFrame:
    """Per group and column, the size- and type-dependent test, plus the dataset verdict.

    Up to 1,000 baseline rows: over 5 distinct values Kolmogorov-Smirnov, over 2 chi-square,
    else the two-proportion z-test. Larger baselines: over 5 distinct values Wasserstein,
    else Jensen-Shannon. Distinct values are counted over both sides. A group drifts as a
    dataset when at least half of the columns drift.
    """
    # Both count tables feed several tests: write them once as checkpoints (lineage cut).
    shared_root(reference.sparkSession)
    ref_counts = reference_counts(reference, features).checkpoint(eager=True)
    cur_counts = current_counts(current, group_cols, features).checkpoint(eager=True)
    kinds = distinct_union(ref_counts, cur_counts, group_cols).select(*group_cols, C, "k_union")
    small = reference_rows <= SMALL_BASELINE_ROWS
    keys = [*group_cols, C]
    if small:
        ks = ks_test(ref_counts, cur_counts, group_cols).select(*keys, F.col("p_value").alias("ks_s"), F.col("drifted").alias("ks_d"))
        chi = chi_square_test(ref_counts, cur_counts, group_cols).select(*keys, F.col("p_value").alias("chi_s"), F.col("drifted").alias("chi_d"))
        z = proportion_z_test(ref_counts, cur_counts, group_cols).select(*keys, F.col("p_value").alias("z_s"), F.col("drifted").alias("z_d"))
        rows = kinds.join(ks, keys, "left").join(chi, keys, "left").join(z, keys, "left")
        k = F.col("k_union")
        test = F.when(k > 5, F.lit("ks")).when(k > 2, F.lit("chi_square")).otherwise(F.lit("proportion_z"))
        score = F.when(k > 5, F.col("ks_s")).when(k > 2, F.col("chi_s")).otherwise(F.col("z_s"))
        drifted = F.when(k > 5, F.col("ks_d")).when(k > 2, F.col("chi_d")).otherwise(F.col("z_d"))
    else:
        moments = baseline_moments(reference, features)
        w = wasserstein_test(ref_counts, cur_counts, group_cols, moments).select(*keys, F.col("score").alias("w_s"), F.col("drifted").alias("w_d"))
        js = jensen_shannon_test(ref_counts, cur_counts, group_cols).select(*keys, F.col("distance").alias("js_s"), F.col("drifted").alias("js_d"))
        rows = kinds.join(w, keys, "left").join(js, keys, "left")
        k = F.col("k_union")
        test = F.when(k > 5, F.lit("wasserstein")).otherwise(F.lit("jensen_shannon"))
        score = F.when(k > 5, F.col("w_s")).otherwise(F.col("js_s"))
        drifted = F.when(k > 5, F.col("w_d")).otherwise(F.col("js_d"))
    per = rows.select(*keys, test.alias("test"), score.alias("score"), F.coalesce(drifted, F.lit(False)).alias("drifted"))
    n_features = len(features)
    verdict = per.groupBy(*group_cols).agg(F.count_if(F.col("drifted")).alias("__d"))
    verdict = verdict.select(
        *group_cols,
        (F.col("__d") / F.lit(n_features)).alias("day_share"),
        (F.col("__d") * 2 >= F.lit(n_features)).alias("dataset_drift"),
    )
    return per.join(verdict, group_cols)
