"""Tables that a job writes between its steps, in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import new_work_dir

BROADCAST_IDS = 1_000_000


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet and read it again, so that later steps and lost tasks start there.

    Each call writes to a new folder under `spark.checkpoint.dir`.
    """
    path = f"{new_work_dir(frame.sparkSession, purpose)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sized(ids: DataFrame) -> DataFrame:
    """A table of ids to join with: broadcast if it has at most BROADCAST_IDS rows, else as it is."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
