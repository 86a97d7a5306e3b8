"""Summaries and decisions over scored rows: tiers, labels, totals and retention actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import decision_label, risk_tier
from riskframe.functions.numeric import mean_half_up

# The playbook is a fixed lookup (two actions for each of three tiers); beyond this size it is
# joined without a broadcast hint.
MAX_BROADCAST_PLAYBOOK_ROWS = 10_000


def with_decisions(scored: DataFrame, probability: str = "churn_probability", prediction: str = "predicted_churn") -> DataFrame:
    """Append the risk tier and the decision text of each scored row."""
    return scored.withColumn("risk_tier", risk_tier(probability)).withColumn("label", decision_label(prediction))


def score_totals(scored: DataFrame, group_sets: list[list[str]], probability: str = "churn_probability",
                 prediction: str = "predicted_churn") -> DataFrame:
    """Rows scored, predicted churners and mean probability (4 decimals) per grouping set.

    All grouping sets come from one pass over the data (an Expand before a single aggregate).
    """
    all_cols = sorted({c for s in group_sets for c in s})
    aggs = [
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col(prediction) == 1).alias("predicted_churners"),
        mean_half_up(probability, 4).alias("mean_probability"),
    ]
    grouped = scored.groupingSets([[F.col(c) for c in s] for s in group_sets], *[F.col(c) for c in all_cols])
    return grouped.agg(*aggs)


def latest_per_key(df: DataFrame, key: str, order_cols: list[str], payload: list[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` per key, via a max over a struct.

    A hash aggregate combines map-side, so a hot key (one customer with a tenth of all rows)
    is reduced to one partial per task before the shuffle.
    """
    ordered = F.struct(*[F.col(c).alias(c) for c in order_cols], *[F.col(c).alias(c) for c in payload])
    return df.groupBy(key).agg(F.max(ordered).alias("__r")).select(key, "__r.*")


def attach_playbook(tiers: DataFrame, playbook: DataFrame, playbook_rows: int | None = None) -> DataFrame:
    """Two retention actions per customer: join the tier to the playbook.

    The playbook is broadcast when its row count is known to be small.
    """
    side = playbook.select("risk_tier", "action_rank", "action_code", "action_text")
    if playbook_rows is not None and playbook_rows <= MAX_BROADCAST_PLAYBOOK_ROWS:
        side = F.broadcast(side)
    return tiers.join(side, "risk_tier")
