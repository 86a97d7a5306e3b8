"""Label and decision expressions shared by training, scoring and monitoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.numeric import round_half_up

POSITIVE_TEXT = "Yes"
CHURN_TEXT = "Will Churn"
STAY_TEXT = "Will Stay"

# Risk tier lower bounds on the rounded probability: HIGH from 0.7, MEDIUM from 0.35.
HIGH_FROM = 0.7
MEDIUM_FROM = 0.35
DECISION_THRESHOLD = 0.5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_label(c) -> Column:
    """1 when the text is exactly 'Yes', else 0 (null included): the training rule."""
    return F.coalesce((_col(c) == F.lit(POSITIVE_TEXT)).cast("int"), F.lit(0))


def lenient_label(c) -> Column:
    """1 when the white-space-trimmed, lower-cased text is 'yes', else 0: the upload rule."""
    t = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.coalesce((t == F.lit("yes")).cast("int"), F.lit(0))


def risk_tier(probability) -> Column:
    """HIGH, MEDIUM or LOW on the probability rounded to 4 decimals; null stays null."""
    p = round_half_up(_col(probability), 4)
    return (
        F.when(p >= HIGH_FROM, F.lit("HIGH"))
        .when(p >= MEDIUM_FROM, F.lit("MEDIUM"))
        .when(p.isNotNull(), F.lit("LOW"))
    )


def decision_label(prediction) -> Column:
    """The customer-facing decision: 'Will Churn' for class 1, otherwise 'Will Stay'."""
    return F.when(_col(prediction) == 1, F.lit(CHURN_TEXT)).otherwise(F.lit(STAY_TEXT))


def predicted_class(probability) -> Column:
    """Class 1 when the probability is above 0.5."""
    return (_col(probability) > F.lit(DECISION_THRESHOLD)).cast("int")
