"""Text classifiers learned from positive examples and unlabelled text.

Only positives are known to be what they are; unlabelled text is a mixture of both classes. With
the share of positives in it (the class prior), the risk over negatives is the risk over all
unlabelled text less what the positives in it contribute. That difference is held at or above
zero, since a flexible model would otherwise drive it below (non-negative risk estimation).

A featurizer is a module-level function (bytes, offsets) -> (row, feature, per_row): one entry for
each occurrence of a feature in a row, and the number to divide counts by. Features are hashed
into BUCKETS.

The sample that is fitted is bounded (`positives`, `unlabelled`); scoring runs over every text.
Sampled texts are dealt to at most GROUPS groups, each group fits its own numpy classifier in its
own task, and the weights are averaged. Few positives stay together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.text_arrays import give_back_memory, text_chunks

BUCKETS = 1 << 20
GROUPS = 4
GROUP_POSITIVES = 1_000
LEAST_SHARE_SURPRISE = 2.5
LEAST_PRESENCE_SURPRISE = 4.0

Featurizer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass
class TextModel:
    """Averaged weights of the selected features. `shares`: values are roots of shares, not presence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    shares: bool


def _values(counts: np.ndarray, totals: np.ndarray, shares: bool) -> np.ndarray:
    return np.sqrt(counts / np.maximum(totals, 1)) if shares else np.ones(len(counts))


def estimate_prior(labelled: DataFrame, label: str, unknown: float = 0.5) -> float:
    """Share of positives among labelled rows, kept inside (0, 1); `unknown` if no row is labelled."""
    ones, rows = labelled.agg(F.count_if(F.col(label) == 1), F.count(label)).first()
    if not rows:
        return unknown
    return min(max((ones + 1) / (rows + 2), 0.001), 0.999)


def _sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Rows chosen by a hash of their key, `size` of them on average, or all."""
    count = rows.count()
    if count <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * size / count))


def non_negative_fit(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, positive: np.ndarray, width: int, prior: float,
    steps: int = 400, rate: float = 0.1, decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model that minimises the non-negative risk.

    Positives are pulled up by their log loss. The risk over negatives counts the chance given to
    the wrong class, which is bounded, so that sure positives do not outweigh unlabelled texts.
    While the estimated risk over negatives is below zero, the step raises it again instead of
    lowering the total.
    """
    weights, first, second = (np.zeros(width + 1) for _ in range(3))
    n_positive, n_unlabelled = max(positive.sum(), 1), max((~positive).sum(), 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns] * values, len(positive)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        steep = chance * (1 - chance)
        negative_risk = chance[~positive].sum() / n_unlabelled - prior * chance[positive].sum() / n_positive
        pull = np.where(positive, -prior * steep / n_positive, steep / n_unlabelled)
        if negative_risk < 0:
            pull = -pull
        else:
            pull -= np.where(positive, prior * (1 - chance) / n_positive, 0)
        slope = np.append(np.bincount(columns, pull[rows] * values, width)[:width], pull.sum())
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _featurize(featurizer: Featurizer) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                row, feature, totals = featurizer(data, offsets)
                keys, counts = np.unique(row.astype(np.int64) * BUCKETS + feature, return_counts=True)
                bounds = np.searchsorted(keys, np.arange(len(offsets)) * BUCKETS)
                found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys % BUCKETS, pa.int32()))
                times = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(counts, pa.int32()))
                part = batch.slice(at, len(offsets) - 1)
                yield pa.record_batch(
                    [part.column("positive"), part.column("part"), found, times, pa.array(totals, pa.int64())],
                    names=["positive", "part", "features", "counts", "total"],
                )

    return run


def _fit_group(shares: bool, prior: float, width: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        positive, totals = group["positive"].to_numpy().astype(bool), group["total"].to_numpy()
        lists = group["features"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        # Millions of features: short numbers, and nothing is kept that was only needed for the values.
        rows = np.repeat(np.arange(len(group), dtype=np.int32), sizes)
        features = lists.flatten().to_numpy()
        values = _values(group["counts"].combine_chunks().flatten().to_numpy(), np.repeat(totals, sizes), shares)
        give_back_memory()
        n_positive, n_unlabelled = max(positive.sum(), 1), max((~positive).sum(), 1)
        # Keep the features that differ most surely between the two kinds of text.
        among = np.bincount(features, values * positive[rows], BUCKETS) / n_positive
        overall = np.bincount(features, values * ~positive[rows], BUCKETS) / n_unlabelled
        if shares:
            spread = np.bincount(features, values**2, BUCKETS) / len(group)
            surprise = np.abs(among - overall) / np.sqrt((spread + 1 / len(group)) * (1 / n_positive + 1 / n_unlabelled))
        else:  # Root of the likelihood ratio, which rare features do not inflate.
            expected = overall + 1 / n_unlabelled
            surprise = np.sqrt(2 * n_positive * np.maximum(among * np.log((among + 1e-12) / expected) - among + expected, 0))
        chosen = np.argsort(-surprise, kind="stable")[:width]
        chosen = np.sort(chosen[surprise[chosen] > (LEAST_SHARE_SURPRISE if shares else LEAST_PRESENCE_SURPRISE)])
        place = np.full(BUCKETS, -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[features] >= 0
        weights, bias = non_negative_fit(
            rows[kept], place[features[kept]], values[kept], positive, len(chosen), prior
        )
        return pa.table({"feature": np.append(chosen, -1), "weight": np.append(weights, bias)})

    return run


def train(
    documents: DataFrame, labels: DataFrame, label: str, featurizer: Featurizer, *, shares: bool, prior: float,
    key: str = "doc_id", positives: int = 8_000, unlabelled: int = 24_000, width: int = 3_000,
) -> TextModel:
    """Fit on at most about `positives` rows with label 1 and `unlabelled` rows of `documents`.

    `documents` has `key` and `text`; `labels` has `key` and `label`. Labels other than 1 are not
    used. Without a positive or without documents the model scores every text at the prior.
    """
    groups = min(max(labels.filter(F.col(label) == 1).count() // GROUP_POSITIVES, 1), GROUPS)
    sure = _sample(labels.filter(F.col(label) == 1).select(key).distinct(), key, positives)
    mixed = _sample(documents.select(key), key, unlabelled)
    chosen = sure.withColumn("positive", F.lit(True)).unionAll(mixed.withColumn("positive", F.lit(False)))
    sampled = (
        documents.select(key, "text")
        .join(F.broadcast(chosen), key)  # at most about `positives` + `unlabelled` keys
        .select("positive", F.pmod(F.xxhash64(key), F.lit(groups)).cast("int").alias("part"), "text")
    )
    found = sampled.mapInArrow(
        _featurize(featurizer),
        "positive boolean, part int, features array<int>, counts array<int>, total bigint",
    )
    fitted = found.groupBy("part").applyInArrow(_fit_group(shares, prior, width), "feature bigint, weight double")
    rows = fitted.groupBy("feature").agg(F.sum("weight").alias("weight")).orderBy("feature").toPandas()
    bias = rows.loc[rows["feature"] == -1, "weight"]
    rows = rows[rows["feature"] >= 0]
    start = float(np.log(prior / (1 - prior)))
    return TextModel(
        rows["feature"].to_numpy(np.int64), rows["weight"].to_numpy() / groups,
        float(bias.iloc[0]) / groups if len(bias) and len(rows) else start, shares,
    )


def score(documents: DataFrame, model: TextModel, featurizer: Featurizer, column: str = "score") -> DataFrame:
    """Append to each row the chance, from 0 to 1, that its `text` is of the positive class.

    Null and empty texts are scored by the bias alone. A column that is already named `column` is
    replaced; all other columns stay.
    """
    kept = documents.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(BUCKETS, -1)
        place[model.features] = np.arange(len(model.features))
        width = max(len(model.features), 1)
        for batch in batches:
            chances = np.zeros(batch.num_rows)
            for at, data, offsets in text_chunks(batch.column("text")):
                row, feature, totals = featurizer(data, offsets)
                used = place[feature] >= 0
                keys, counts = np.unique(row[used] * width + place[feature[used]], return_counts=True)
                values = _values(counts, totals[keys // width], model.shares)
                margin = np.bincount(keys // width, model.weights[keys % width] * values, len(totals)) + model.bias
                chances[at : at + len(totals)] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            yield pa.record_batch([*batch.columns, pa.array(chances)], names=[*batch.schema.names, column])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(column, T.DoubleType())]))
