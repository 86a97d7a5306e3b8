"""Nearest vectors by balanced posting lists.

A bounded sample is halved again and again along its widest split, so that each part holds equally
many vectors; the parts' means are the centroids of the lists. Every vector is put in the list of
its nearest centroid, and near a boundary also in those that are hardly farther away. A search
walks a graph of neighbouring centroids and opens the lists whose distance is within some ratio of
the nearest one's. The ratio is measured: for a few vectors, all others are compared, and the
ratio that finds the wanted share of their true neighbours is taken.

Equal vectors are kept once with their smallest ids, so many copies make no list long. Lists that
are long all the same are compared in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.storage import written

LIST_ROWS = 500
MOST_LISTS = 1 << 12
SAMPLED_PER_LIST = 64
COPIES = 3
COPY_RATIO = 1.08
WANTED_RECALL = 0.97
MEASURED_QUERIES = 200
PART_ROWS = 20_000
_LINKS = 24
_OPENED = 1.2  # the walk goes on from centroids within this ratio at least
_PAIRS = 1 << 20


@dataclass(frozen=True)
class Centroids:
    """Centres of the lists, the nearest other centres of each, and where a walk starts."""

    points: np.ndarray
    links: np.ndarray
    starts: np.ndarray


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split points into two equally large groups around two means."""
    centre = points.mean(0)
    first = points[((points - centre) ** 2).sum(1).argmax()]
    axis = first - centre
    for _ in range(6):
        order = np.argsort(points @ axis, kind="stable")
        low, high = order[: len(order) // 2], order[len(order) // 2 :]
        axis = points[high].mean(0) - points[low].mean(0)
    return low, high


def fit_centroids(sample: np.ndarray, lists: int) -> Centroids:
    """Balanced centroids of a sample; `lists` is a power of two, and no part gets empty."""
    parts = [sample]
    while len(parts) < lists and min(map(len, parts)) > 1:
        parts = [part[half] for part in parts for half in _halves(part)]
    points = np.array([part.mean(0) for part in parts])
    links = np.zeros((len(points), min(_LINKS, len(points))), np.int64)
    squares = (points**2).sum(1)
    for first in range(0, len(points), 512):
        near = squares - 2 * points[first : first + 512] @ points.T
        links[first : first + 512] = np.argpartition(near, links.shape[1] - 1, 1)[:, : links.shape[1]]
    # Parts that were split last lie side by side, so even steps reach all regions.
    return Centroids(points, links, np.arange(0, len(points), max(1, round(len(points) ** 0.5) // 2)))


def near_lists(points: np.ndarray, centroids: Centroids, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of `points` with the lists within `ratio` of the nearest one's distance, and the distances.

    Returned by row, nearest list first.
    """
    n = len(centroids.points)
    answers = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    step = max(1, _PAIRS // n)
    for first in range(0, len(points), step):
        block = points[first : first + step]
        seen = np.zeros(len(block) * n, bool)
        best = np.full(len(block), np.inf)
        pairs = (np.arange(len(block))[:, None] * n + centroids.starts).ravel()
        found, distances = [], []
        while len(pairs):
            seen[pairs] = True
            away = np.concatenate([
                ((block[some // n] - centroids.points[some % n]) ** 2).sum(1) ** 0.5
                for some in np.split(pairs, range(1 << 15, len(pairs), 1 << 15))
            ])
            np.minimum.at(best, pairs // n, away)
            found.append(pairs)
            distances.append(away)
            opened = pairs[away <= max(ratio, _OPENED) * best[pairs // n]]
            pairs = np.unique((opened // n * n)[:, None] + centroids.links[opened % n])
            pairs = pairs[~seen[pairs]]
        pairs, away = np.concatenate(found), np.concatenate(distances)
        near = away <= ratio * best[pairs // n]
        pairs, away = pairs[near], away[near]
        order = np.lexsort((away, pairs // n))
        answers.append((first + pairs[order] // n, pairs[order] % n, away[order]))
    return tuple(np.concatenate(column) for column in zip(*answers, strict=True))


def _own_lists(points: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `points` and the up to COPIES lists that hold each."""
    rows, lists, _ = near_lists(points, centroids, COPY_RATIO)
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < COPIES], lists[place < COPIES]


def _nearest(queries: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries and their `count` nearest vectors (more if they tie), and the exact distances."""
    answers = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    squares = (vectors**2).sum(1)
    step = max(1, 2 * _PAIRS // max(len(vectors), 1))
    for first in range(0, len(queries) if len(vectors) else 0, step):
        block = queries[first : first + step]
        own = (block**2).sum(1)[:, None]
        about = own + squares - 2 * block @ vectors.T
        last = np.partition(about, min(count, len(vectors)) - 1, 1)[:, min(count, len(vectors)) - 1]
        # What is left out is farther away even if the quick form errs.
        rows, places = np.nonzero(about <= last[:, None] + 1e-9 * (own + squares.max()))
        answers.append((first + rows, places, ((block[rows] - vectors[places]) ** 2).sum(1) ** 0.5))
    return tuple(np.concatenate(column) for column in zip(*answers, strict=True))


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, vector of doubles) without those that are null, empty, zero or not finite."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    cast = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return cast.filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def _smallest(rows: DataFrame, group: str, order: list[str], count: int, name: str) -> DataFrame:
    """For each group, the `count` smallest structs of `order` in one sorted array; tasks shorten before the shuffle."""
    ranked = rows.withColumn("place", F.dense_rank().over(Window.partitionBy(group).orderBy(*order)))
    entry = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return ranked.filter(F.col("place") <= count).groupBy(group).agg(F.sort_array(F.collect_set(entry)).alias(name))


def _true_neighbours(distinct: DataFrame, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare some queries with all vectors: places of queries, and the vectors nearest to each."""
    shared = distinct.sparkSession.sparkContext.broadcast(queries)  # MEASURED_QUERIES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, away = _nearest(shared.value, _matrix(batch.column("vector"), shared.value.shape[1]), count)
            yield pa.record_batch([pa.array(rows), pa.array(away), batch.column("vector").take(pa.array(places))], names=["query", "distance", "vector"])

    found = distinct.select("vector").mapInArrow(run, "query long, distance double, vector array<double>")
    ranked = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("distance", "vector")))
    nearest = ranked.filter(F.col("place") <= count).toArrow()
    return nearest["query"].to_numpy(), _matrix(nearest["vector"], queries.shape[1])


def measured_ratio(distinct: DataFrame, centroids: Centroids, queries: np.ndarray, count: int) -> float:
    """The smallest ratio at which lists hold WANTED_RECALL of the true neighbours of `queries`."""
    query, neighbours = _true_neighbours(distinct, queries, count)
    away = np.array([((q - centroids.points) ** 2).sum(1) ** 0.5 for q in queries])
    rows, lists = _own_lists(neighbours, centroids)
    needed = np.full(len(neighbours), np.inf)
    np.minimum.at(needed, rows, (away / np.maximum(away.min(1), 1e-12)[:, None])[query[rows], lists])
    return float(np.quantile(needed, WANTED_RECALL, method="higher")) * (1 + 1e-9)


def _listed(rows: DataFrame, centroids: Centroids, ratio: float | None) -> DataFrame:
    """Append `list`, with a row for each list that holds a vector (ratio None) or is searched for it."""
    shared = rows.sparkSession.sparkContext.broadcast(centroids)  # MOST_LISTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), shared.value.points.shape[1])
            found = _own_lists(points, shared.value) if ratio is None else near_lists(points, shared.value, ratio)[:2]
            yield pa.record_batch([*batch.take(pa.array(found[0])).columns, pa.array(found[1])], names=[*batch.schema.names, "list"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("list", T.LongType())]))


def _in_parts(rows: DataFrame, parts: DataFrame, own: str, other: str) -> DataFrame:
    """Deal each list's rows to its parts, and repeat them for all parts of the other side."""
    dealt = rows.join(F.broadcast(parts), "list")  # a row for each list
    return dealt.withColumn(own, F.pmod(F.xxhash64("number"), F.col(own))).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, count: int = 10, *, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The `count` nearest of `rows` found for each of `queries`, by Euclidean distance.

    Both have a `key` and a `vector`. Returns query_id, rank (from 1), `key` and score (the exact
    distance); ties go to the smaller key. A query is never its own neighbour. Rows whose key or
    vector is null, or whose vector is zero or has null or non-finite numbers, take no part, nor do
    vectors of another length than most have. Repeated rows count once. Other columns are ignored.
    """
    spark = rows.sparkSession
    kind = rows.schema[key].dataType
    usable_rows, usable_queries = usable(rows, key, vector), usable(queries, key, vector)
    lengths = usable_rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    alike = F.size("vector") == size
    distinct = _smallest(usable_rows.filter(alike), "vector", ["id"], count + 1, "ids")
    distinct = written(distinct.withColumn("number", F.monotonically_increasing_id()), "vectors")
    asked = usable_queries.filter(alike).select("vector").distinct()
    asked = written(asked.withColumn("number", F.monotonically_increasing_id()), "query-vectors")
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], f"query_id {kind.simpleString()}, rank int, {key} {kind.simpleString()}, score double")

    lists = min(MOST_LISTS, 1 << max(0, round(np.log2(total / LIST_ROWS))))
    share = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) / float(1 << 30)
    sample = _matrix(distinct.filter(share * total <= SAMPLED_PER_LIST * lists).select("vector").toArrow()["vector"], size)
    if not len(sample):
        sample = _matrix(distinct.select("vector").limit(1).toArrow()["vector"], size)
    centroids = fit_centroids(sample, lists)
    ratio = measured_ratio(distinct, centroids, sample[:: max(1, -(-len(sample) // MEASURED_QUERIES))], count + 1)

    postings = written(_listed(distinct, centroids, None), "posting-lists")
    searched = written(_listed(asked, centroids, ratio), "searched-lists")
    sizes = (postings.groupBy("list").agg((F.count("*") / PART_ROWS).alias("held"), F.lit(0.0).alias("asked"))
             .unionAll(searched.groupBy("list").agg(F.lit(0.0), F.count("*") / PART_ROWS)))
    parts = sizes.groupBy("list").agg(*(F.ceil(F.greatest(F.sum(c), F.lit(1))).alias(c) for c in ("held", "asked")))

    def compare(held: pa.Table, wanted: pa.Table) -> pa.Table:
        found, places, away = _nearest(_matrix(wanted["vector"], size), _matrix(held["vector"], size), count + 1)
        return pa.table({"number": wanted["number"].take(pa.array(found)), "distance": pa.array(away), "ids": held["ids"].take(pa.array(places))})

    together = ["list", "held", "asked"]
    held = _in_parts(postings, parts, "held", "asked").groupBy(*together)
    wanted = _in_parts(searched, parts, "asked", "held").groupBy(*together)
    found = held.cogroup(wanted).applyInArrow(compare, f"number long, distance double, ids array<{kind.simpleString()}>")
    best = _smallest(found.select("number", "distance", F.explode("ids").alias("id")), "number", ["distance", "id"], count + 1, "near")
    answers = asked.join(best, "number").select("vector", "near")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, count)
    return (
        usable_queries.filter(alike).distinct().withColumnRenamed("id", "query_id").join(answers, "vector")
        .select("query_id", F.posexplode(others).alias("place", "near"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias(key), F.col("near.distance").alias("score"))
    )
