"""Standard scaling with moments fitted on the training rows only.

Population standard deviation; a constant feature divides by 1. Fitting is one aggregate over
all features; applying is a projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Scaler:
    features: list[str]
    means: dict[str, float]
    stds: dict[str, float]

    def column(self, feature: str, source=None):
        c = F.col(feature) if source is None else source
        return (c.cast("double") - F.lit(self.means[feature])) / F.lit(self.stds[feature])

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = [c for c in (keep if keep is not None else df.columns) if c not in self.features]
        return df.select(*keep, *[self.column(f).alias(f) for f in self.features])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, self.means[f], self.stds[f]) for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "position int, feature string, mean double, std double")

    @staticmethod
    def from_frame(df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return Scaler([r["feature"] for r in rows], {r["feature"]: r["mean"] for r in rows}, {r["feature"]: r["std"] for r in rows})


def fit_scaler(train: DataFrame, features: list[str]) -> Scaler:
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    means = {f: float(row[f"m_{f}"] or 0.0) for f in features}
    stds = {}
    for f in features:
        s = row[f"s_{f}"]
        stds[f] = 1.0 if s is None or s == 0 else float(s)
    return Scaler(list(features), means, stds)
