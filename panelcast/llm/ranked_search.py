"""Ranked lexical search: the best documents for each of a set of query items, by a dual-tree search.

A term counts more the fewer documents hold it, and less the longer the
document is (integer arithmetic, close to BM25).  Scores are sums over
terms, so each document is a sparse vector of term values and each item a
vector of term weights.  The steps:

1. One pass over the texts keeps, for each document, the counts of the terms
   that some item uses.  Document frequencies come from these vectors.
2. Items and documents are arranged in two hierarchies whose nodes hold the
   greatest weight or value of each term.  The product of two nodes is then an
   upper bound for every pair below them.
3. A task walks both hierarchies over its documents at once.  A pair of nodes
   whose bound is below the weakest kth score of its items is dropped with all
   it contains; everything else is scored exactly.
4. The best documents of all tasks are merged by item.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import text as words_of
from panelcast.sources.tables import stage

# Bytes of item texts that one pass over the documents serves; their terms are sent to every task.
ITEM_BYTES = 8_000_000
# Items and distinct terms of one item hierarchy, at most (a single item may have more terms).
GROUP_ITEMS, GROUP_TERMS = 512, 16_384
# Documents, and cells of their table of term values, that a task works on at once.
DOCUMENTS, TABLE_CELLS = 1000, 1_000_000
# Children of a node.
FAN = 8

_ALNUM = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(documents, document of each term, hash of each term) for slices of ``texts``."""
    inside = words_of.byte_class(_ALNUM)
    for piece in words_of.slices(texts):
        found = words_of.words(piece, inside)
        yield piece.last - piece.first, found.doc, found.hash


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term): the distinct term hashes of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for rows, doc, hashes in _terms(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + first)), pa.array(hashes.view(np.int64))], ["item_id", "term"])
                first += rows

    return items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null").mapInArrow(
        run, "item_id long, term long").distinct()


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): number of terms, and how often each term of the sorted ``vocabulary`` occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            first = 0
            for rows, doc, hashes in _terms(batch.column(1)):
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                pairs, counts = np.unique(doc[hit] * len(known) + place[hit], return_counts=True)
                limits = pa.array(np.searchsorted(pairs, np.arange(rows + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows), pa.array(np.bincount(doc, minlength=rows)),
                    pa.ListArray.from_arrays(limits, pa.array(pairs % len(known), pa.int32())),
                    pa.ListArray.from_arrays(limits, pa.array(counts, pa.int32())),
                ], ["doc_id", "n", "terms", "counts"])
                first += rows

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


def _maxima(table: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(table, np.arange(0, len(table), FAN), axis=0)


@dataclass
class ItemTree:
    """Items of one group.  ``terms`` are its columns; ``levels`` hold, from single items to the root, the
    columns that each node uses and its greatest weights there."""

    ids: np.ndarray
    terms: np.ndarray
    levels: list[list[tuple[np.ndarray, np.ndarray]]]

    @classmethod
    def of(cls, ids: list[int], own: list[np.ndarray], weights: np.ndarray) -> ItemTree:
        terms = np.unique(np.concatenate(own))
        level = [np.searchsorted(terms, np.sort(places)) for places in own]
        levels = [level]
        while len(level) > 1:
            level = [np.unique(np.concatenate(level[at:at + FAN])) for at in range(0, len(level), FAN)]
            levels.append(level)
        # A term weighs the same in every item that has it.
        return cls(np.array(ids), terms, [[(columns, weights[terms[columns]]) for columns in level] for level in levels])


def item_trees(found: dict[int, np.ndarray], weights: np.ndarray) -> list[ItemTree]:
    """Cut the items into groups of bounded size; items with the same common terms stand together."""
    by_weight = {item: places[np.argsort(weights[places], kind="stable")] for item, places in found.items()}
    groups, size = [[]], 0
    for item in sorted(found, key=lambda i: (by_weight[i][:3].tolist(), i)):
        size += len(found[item])
        if groups[-1] and (len(groups[-1]) == GROUP_ITEMS or size > GROUP_TERMS):
            groups.append([])
            size = len(found[item])
        groups[-1].append(item)
    return [ItemTree.of(group, [found[i] for i in group], weights) for group in groups if group]


class _Best:
    """The ``k`` best documents so far of each item of a tree: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores, self.docs = np.zeros((items, k)), np.zeros((items, k), np.int64)
        self.counts = np.zeros(items, int)

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.scores[item, -1])
        if good.any():
            held = self.counts[item]
            scores = np.concatenate((self.scores[item, :held], scores[good]))
            docs = np.concatenate((self.docs[item, :held], docs[good]))
            order = np.lexsort((docs, -scores))[:self.k]
            self.counts[item] = len(order)
            self.scores[item, :len(order)], self.docs[item, :len(order)] = scores[order], docs[order]


def _visit(tree: ItemTree, best: _Best, levels: list[np.ndarray], docs: np.ndarray,
           item_level: int, item: int, doc_level: int, nodes: np.ndarray) -> None:
    """Score an item node against document ``nodes``, without the pairs that cannot matter."""
    # Product of the item node's greatest weights and each document node's greatest values.
    columns, weights = tree.levels[item_level][item]
    bounds = levels[doc_level][np.ix_(nodes, columns)] @ weights
    if not item_level and not doc_level:
        best.add(item, bounds, docs[nodes])
        return
    below = slice(item * FAN ** item_level, (item + 1) * FAN ** item_level)
    nodes = nodes[(bounds > 0) & (bounds >= best.scores[below, -1].min())]
    if not len(nodes):
        return
    if doc_level and doc_level >= item_level:
        children = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        children = children[children < len(levels[doc_level - 1])]
        _visit(tree, best, levels, docs, item_level, item, doc_level - 1, children)
    else:
        for child in range(item * FAN, min((item + 1) * FAN, len(tree.levels[item_level - 1]))):
            _visit(tree, best, levels, docs, item_level - 1, child, doc_level, nodes)


def _walk(tree: ItemTree, best: _Best, values: np.ndarray, docs: np.ndarray) -> None:
    """Score the documents (rows of ``values``) against all items of the tree."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(_maxima(levels[-1]))
    _visit(tree, best, levels, docs, len(tree.levels) - 1, 0, len(levels) - 1, np.zeros(1, int))


def _search(vectors: DataFrame, trees: list[ItemTree], terms: int, documents: int, length: int, k: int) -> DataFrame:
    """(item_id, doc_id, score): the ``k`` best documents of each task for each item."""
    shared = vectors.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [_Best(len(tree.ids), k) for tree in shared.value]
        columns = []
        for tree in shared.value:
            column = np.full(terms, -1)
            column[tree.terms] = np.arange(len(tree.terms))
            columns.append(column)
        for batch in (whole.slice(at, DOCUMENTS) for whole in batches for at in range(0, whole.num_rows, DOCUMENTS)):
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            lengths = batch.column(1).to_numpy()
            limits = batch.column(2).offsets.to_numpy()
            places = batch.column(2).values.to_numpy()[limits[0]:limits[-1]]
            counts = batch.column(3).values.to_numpy()[limits[0]:limits[-1]].astype(np.int64)
            m = 10 + 90 * lengths * documents // length
            owner = np.repeat(np.arange(len(docs)), np.diff(limits))
            values = 1_000_000_000 * counts // (1000 * counts + 8 * m[owner])
            for tree, best, column in zip(shared.value, kept, columns):
                rows = max(FAN, TABLE_CELLS // len(tree.terms))
                own = column[places]
                for at in range(0, len(docs), rows):
                    part = slice(*np.searchsorted(owner, (at, at + rows)))
                    used = own[part] >= 0
                    table = np.zeros((min(rows, len(docs) - at), len(tree.terms)), np.float32)
                    table[owner[part][used] - at, own[part][used]] = values[part][used]
                    # Documents whose values are alike stand together, which keeps the bounds tight.
                    order = np.lexsort((table.max(axis=1), table.argmax(axis=1)))
                    _walk(tree, best, table[order], docs[at:at + rows][order])
        for tree, best in zip(shared.value, kept):
            held = np.arange(k) < best.counts[:, None]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(tree.ids, best.counts)), pa.array(best.docs[held]),
                pa.array(best.scores[held].astype(np.int64)),
            ], ["item_id", "doc_id", "score"])

    return vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z are compared without case.  Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``; equal scores are ranked by ``doc_id``.  Only
    documents that share a term with the item are returned, so an item may get
    fewer than ``k``, and none if its text is NULL or has no term.

    Rows that repeat an ``item_id`` form one item with the terms of all of
    them; items without id are left out.  Every row of ``docs`` counts in the
    statistics; rows without ``doc_id`` are never returned, and rows that repeat
    one are ranked one by one.  Other columns are ignored.  Each 8 MB of item
    texts take one pass over the documents.  Scores are exact integers for items
    of up to 300,000 distinct terms; beyond that they could be rounded.
    """
    spark = docs.sparkSession
    passes = int(items.agg(F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()[0]) // ITEM_BYTES + 1
    best = None
    for number in range(passes):
        mine = items.where(F.pmod(F.xxhash64(F.col("item_id").cast("long")), F.lit(passes)) == number)
        own: dict[int, list[int]] = {}
        for row in item_terms(mine).toLocalIterator():
            own.setdefault(row["item_id"], []).append(row["term"])
        if not own:
            continue
        hashes = {item: np.array(terms, np.int64).view(np.uint64) for item, terms in own.items()}
        vocabulary = np.unique(np.concatenate(list(hashes.values())))
        vectors = stage(term_vectors(docs, vocabulary), "term-vectors")
        documents, length = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            continue
        holding = np.zeros(len(vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], float)
        trees = item_trees({item: np.searchsorted(vocabulary, h) for item, h in hashes.items()}, weights)
        found = _search(vectors, trees, len(vocabulary), documents, length, k)
        best = found if best is None else best.unionByName(found)
    if best is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best rows of ``documents`` for every item of ``benchmark``."""
    docs, items = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return ranked_search(docs, items)
