"""Scalar column expressions for parsing, rounding and UTC time buckets.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A decimal number that may also carry an exponent, such as 0e0 or -1.5E+3.
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters (not tabs)."""
    return F.trim(_col(c))


def parse_plain_decimal(c) -> Column:
    """Double value of text that, space-trimmed, is a plain decimal number; otherwise null.

    The regex guard keeps out forms Spark's cast would accept but a strict reader does not
    (``1d``, ``0x1p3``, ``Infinity``, thousands separators).
    """
    t = trim_spaces(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def nan_to_null(c) -> Column:
    """Turn a floating-point NaN into SQL NULL, so comparisons treat it as missing."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def round_half_up(c, digits: int = 4) -> Column:
    """Round half up to a number of decimals, as reports show values."""
    return F.round(_col(c), digits)


def mean_half_up(c, digits: int = 4) -> Column:
    """Aggregate: the mean rounded half up, computed in decimal so that a mean lying exactly on
    a rounding tie (such as 0.75335) is not pushed either way by binary floating point."""
    exact = F.avg(_col(c).cast("decimal(30,12)"))
    return F.round(exact, digits).cast("double")


def safe_ratio(num, den) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d).otherwise(F.lit(0.0))


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def utc_period_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned period of the given length that holds the timestamp."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(step)).cast("long") * F.lit(step))


def day_start(day) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(SECONDS_PER_DAY))
