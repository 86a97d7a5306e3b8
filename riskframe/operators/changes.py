"""Compare each row of a key with the row before it, also for keys with very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import utc_day


def with_previous(rows: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Append ``name``: ``value`` of the preceding row of the same key (null for its first row).

    Rows are ordered by ``order``, whose first column is a timestamp. Each UTC day of a key is
    ordered for itself, and only the last row of each day is carried to the next one, so that the
    rows of one busy key spread over tasks.
    """
    dated = rows.withColumn("__day", utc_day(order[0]))
    days = dated.groupBy(key, "__day").agg(F.max_by(F.struct(value), F.struct(*order)).alias("__last"))
    earlier = days.select(key, "__day", F.lag("__last").over(Window.partitionBy(key).orderBy("__day")).alias("__earlier"))
    same_day = F.lag(F.struct(value)).over(Window.partitionBy(key, "__day").orderBy(*order))
    joined = dated.withColumn("__before", same_day).join(earlier, [key, "__day"])
    return joined.withColumn(name, F.coalesce("__before", "__earlier")[value]).select(*rows.columns, name)


def state_changes(rows: DataFrame, key: str, order: list[str], state: str) -> DataFrame:
    """Rows whose state differs from that of the key's row before, with ``from_state`` and ``held_since``.

    ``held_since`` is the time of the first row of the unbroken run in ``from_state``. The first row
    of a key is no change. ``key``, ``order`` and ``state`` must not be null.
    """
    compared = with_previous(rows, key, order, state, "from_state")
    starts = compared.where(F.col("from_state").isNull() | (F.col("from_state") != F.col(state)))
    return with_previous(starts, key, order, order[0], "held_since").where(F.col("from_state").isNotNull())
