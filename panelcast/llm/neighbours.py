"""Nearest neighbours by an inverted multi-index.

Each vector is cut into two halves and each half is assigned to one of K
centroids, so K centroids a side give K x K cells.  A query orders the
centroids of both sides by distance and walks the cells by the sum of the two
distances, taking the next cell from a heap.  It stops once the visited cells
hold a given share of all entries, and the entries of those cells are ranked by
their exact distance.

Centroids and that share come from a bounded sample: the share is the smallest
at which sample queries find the wanted part of their true neighbours.
Clustered data needs a small share; vectors without structure need a large one.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.sampling import chosen
from panelcast.sources.tables import stage

MAX_CENTROIDS = 256
BLOCK = 4000


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre."""
    return np.maximum((rows**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * rows @ centres.T, 0)


def _centroids(rows: np.ndarray, count: int, passes: int = 12) -> np.ndarray:
    centres = rows[np.random.default_rng(0).choice(len(rows), count, replace=False)]
    for _ in range(passes):
        own = _distances(rows, centres).argmin(axis=1)
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def cells_by_distance(left: np.ndarray, right: np.ndarray) -> Iterator[int]:
    """Cells ``i * len(right) + j`` in ascending order of ``left[i] + right[j]``."""
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, seen = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]) * len(right) + int(b[j])
        for step in ((i + 1, j), (i, j + 1)):
            if step[0] < len(a) and step[1] < len(b) and step not in seen:
                seen.add(step)
                heapq.heappush(heap, (left[a[step[0]]] + right[b[step[1]]], *step))


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves and the share of entries that a query visits."""

    left: np.ndarray
    right: np.ndarray
    share: float

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.left.shape[1]
        return _distances(rows[:, :cut], self.left), _distances(rows[:, cut:], self.right)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        a, b = self.halves(rows)
        return a.argmin(axis=1) * len(self.right) + b.argmin(axis=1)

    def visited(self, row: np.ndarray, sizes: np.ndarray, share: float | None = None) -> list[int]:
        """Non-empty cells in visiting order until they hold the share of all entries."""
        a, b = self.halves(row[None])
        wanted, out = np.ceil((self.share if share is None else share) * sizes.sum()), []
        for cell in cells_by_distance(a[0], b[0]):
            if wanted <= 0:
                break
            if sizes[cell]:
                out.append(cell)
                wanted -= sizes[cell]
        return out


def fit_index(sample: np.ndarray, entries: int, k: int = 10, recall: float = 0.95, queries: int = 200) -> MultiIndex:
    """Centroids for ``entries`` vectors, and the share that finds ``recall`` of the ``k`` nearest in the sample."""
    count = int(min(np.clip(entries**0.5 / 16, 4, MAX_CENTROIDS), len(sample)))
    cut = sample.shape[1] // 2
    index = MultiIndex(_centroids(sample[:, :cut], count), _centroids(sample[:, cut:], count), 1.0)
    cells = index.cells(sample)
    sizes = np.bincount(cells, minlength=count * count)
    needed = []
    for row in range(min(queries, len(sample))):
        near = _distances(sample[row:row + 1], sample)[0]
        near[row] = np.inf
        order = index.visited(sample[row], sizes, 1.0)
        covered = dict(zip(order, np.cumsum(sizes[order]) / len(sample)))
        needed += [covered[c] for c in cells[np.argpartition(near, min(k, len(near)) - 1)[:k]]]
    return MultiIndex(index.left, index.right, float(np.quantile(needed, recall)))


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of finite vectors that are not zero and have the most common length."""
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 1)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` (both ``vec_id``, ``embedding``).

    Returns (query_id, rank, vec_id, score) with the Euclidean distance as
    score; ties go to the smaller ``vec_id``, and a row is never its own
    neighbour.  Vectors that are NULL, zero, not finite or of another length
    take no part.  Centroids are fitted on about ``sample_rows`` vectors at
    most; every vector is indexed.  Of equal vectors only the k + 1 with the
    smallest ids can be among the nearest, so a group of copies costs no more
    than that.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("vector").orderBy("vec_id")
    entries = stage(
        _usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    total = entries.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], result)
    sample = entries.where(chosen(min(1.0, sample_rows / total), "vec_id")).orderBy(F.xxhash64("vec_id")).select("vector")
    rows = np.array([r[0] for r in sample.collect()] or [entries.first()["vector"]])
    index = fit_index(rows, total, k)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(cell=index.cells(np.stack(frame["vector"])))

    placed = stage(entries.mapInPandas(assign, "vec_id long, vector array<double>, cell long"), "cells")
    # One row for each cell, at most MAX_CENTROIDS squared.
    sizes = np.zeros(len(index.left) * len(index.right), np.int64)
    for cell, count in placed.groupBy("cell").count().collect():
        sizes[cell] = count

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(cell=[index.visited(v, sizes) for v in frame["vector"]])

    asked = stage(
        _usable(queries).dropDuplicates(["vec_id"]).repartition("vec_id")
        .mapInPandas(visit, "vec_id long, vector array<double>, cell array<long>")
        .select(F.col("vec_id").alias("query_id"), "vector", F.explode("cell").alias("cell")), "visits")
    # Large cells are cut into blocks of entries and blocks of queries that meet pairwise.
    blocks = F.broadcast(
        placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")).join(
            asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("askers")), "cell"))
    held = placed.join(blocks, "cell").select(
        "cell", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("askers") - 1)).alias("asker"))
    wanted = asked.join(blocks, "cell").select(
        "cell", "query_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.pmod(F.xxhash64("query_id"), "askers").alias("asker"))

    def rank(asking: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(entries) and len(asking):
            ids, rows = entries["vec_id"].to_numpy(), np.stack(entries["vector"])
            for query, vector in zip(asking["query_id"], asking["vector"]):
                score = np.sqrt(((rows - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids, score))
                best = best[ids[best] != query][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["cell", "part", "asker"]
    found = wanted.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every row whose ``vec_id`` is divisible by 100."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
