"""Documents that share most of their word runs, by a join of signature trees.

Two documents are linked when the sets of their three-word runs overlap by at
least 90% of their union.  The steps:

1. Each set is dealt by hash into a few more parts than such a pair can have
   differences.  So at least one part is equal in both, and documents without
   an equal part can never be linked.  Documents connected by equal parts form
   a family; most documents have none.
2. A family becomes a signature tree.  Its leaves are documents, each with a bitmap
   of its set; every node above holds the OR of the bitmaps and the range of
   the sizes below it.
3. A walk over pairs of nodes drops those whose sizes or greatest possible
   overlap rule out a link, and those that are connected already.  What is left
   at the leaves is compared exactly.

A family too large for one task is cut into blocks, each with a tree of its own.
They are connected through one typical document first; then only the documents
that it did not reach are joined with the other blocks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import text as words_of
from panelcast.llm.components import components
from panelcast.sources.tables import stage

# Word runs of all documents in one tree, 8 bytes each.
BLOCK_RUNS = 250_000
FAN = 8
# Bits of a document's bitmap: four for each run, within these bounds.
LEAST_BITS, MOST_BITS = 64, 8192

_NOT_SPACE = words_of.byte_class(words_of.SPACES, True)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for piece in words_of.slices(texts):
        found = words_of.words(piece, _NOT_SPACE)
        hashes, limits = words_of.shingles(found, found.bounds(piece.last - piece.first), size)
        for first, last in zip(limits[:-1], limits[1:]):
            yield np.unique(hashes[first:last])


def _band(size: int) -> int:
    """Number of the size band: each one reaches from a fourth power root of 2 to the next."""
    return int(4 * np.log2(size))


def part_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts of one set; two sets that overlap by ``percent`` percent have one in common.

    Sets only meet within a size band, so that they are cut alike.  One that could
    have a smaller partner in the band below is posted there too.
    """
    keys = []
    band = _band(len(own))
    lowest = _band(-(-len(own) * percent // 100))
    for number in range(lowest, band + 1):
        # The smaller set of a linked pair differs from the larger in this many runs at most.
        greatest = int(2 ** ((number + 1) / 4)) + 1
        parts = greatest * (100 - percent) // percent + 1
        salted = words_of.mix(own ^ np.uint64(number + 1))
        part = salted % np.uint64(parts)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part.astype(np.int64), salted)
        keys.append(words_of.mix(sums + words_of.mix(np.arange(parts, dtype=np.uint64) + np.uint64(number << 40))))
    return np.concatenate(keys)


def set_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, keys) of every row; NULL keys where a text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for own in _sets(batch.column(1), words):
                sizes.append(len(own))
                names.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                keys.append(part_keys(own, percent).view(np.int64) if len(own) else None)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_key", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, keys array<long>")


class SignatureTree:
    """A hierarchy over ``sets``, which are sorted by size; ``first`` is the number of the first one."""

    def __init__(self, sets: list[np.ndarray], first: int, bits: int):
        self.first = first
        sizes = np.array([len(s) for s in sets])
        cells = np.zeros((len(sets), bits), bool)
        cells[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % np.uint64(bits)).astype(np.int64)] = True
        maps = np.packbits(cells, axis=1).view(np.uint64)
        # Runs that share a bit with another one of their set.
        hidden = sizes - np.bitwise_count(maps).sum(axis=1)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(maps) > 1:
            maps, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(maps), FAN)
            maps = np.bitwise_or.reduceat(maps, at, axis=0)
            self.levels.append((maps, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    @property
    def root(self) -> tuple[int, int]:
        return len(self.levels) - 1, 0

    def below(self, level: int, node: int) -> np.ndarray:
        """The node's children; a leaf stands for itself."""
        return np.arange(node * FAN, min((node + 1) * FAN, len(self.levels[level - 1][0]))) if level else np.array([node])

    def span(self, level: int, node: int) -> slice:
        return slice(self.first + node * FAN ** level, self.first + min((node + 1) * FAN ** level, len(self.levels[0][0])))


class TreeJoin:
    """Finds links between ``sets`` until everything that is linked is connected.

    ``labels`` names the component of each set; ``links`` collects one pair of
    numbers for each connection made.
    """

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        self.sets, self.labels, self.percent = sets, labels, percent
        self.links: list[tuple[int, int]] = []

    def _possible(self, a: tuple, b: tuple) -> np.ndarray:
        """Which pairs of the nodes ``a`` and ``b`` could hold a link, by sizes and greatest possible overlap."""
        (maps, low, high, hidden), (maps2, low2, high2, hidden2) = [x[:, None] for x in a], b
        sizes = 100 * np.minimum(high, high2) >= self.percent * np.maximum(low, low2)
        overlap = np.bitwise_count(maps & maps2[None]).sum(axis=2) + np.minimum(hidden, hidden2)
        return sizes & ((100 + self.percent) * overlap >= self.percent * (low + low2))

    def within(self, tree: SignatureTree, level: int, node: int) -> None:
        if level:
            children = tree.below(level, node)
            for child in children:
                self.within(tree, level - 1, child)
            self._pairs(tree, level - 1, children, tree, level - 1, children)

    def between(self, tree: SignatureTree, level: int, node: int, other: SignatureTree, level2: int, node2: int) -> None:
        own, theirs = self.labels[tree.span(level, node)], self.labels[other.span(level2, node2)]
        if own[0] == theirs[0] and (own == own[0]).all() and (theirs == own[0]).all():
            return
        if level or level2:
            self._pairs(tree, max(level - 1, 0), tree.below(level, node), other, max(level2 - 1, 0), other.below(level2, node2))
            return
        x, y = tree.first + node, other.first + node2
        shared = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
        if 100 * shared >= self.percent * (len(self.sets[x]) + len(self.sets[y]) - shared):
            self.links.append((x, y))
            self.labels[self.labels == self.labels[y]] = self.labels[x]

    def _pairs(self, tree: SignatureTree, level: int, nodes: np.ndarray, other: SignatureTree, level2: int, nodes2: np.ndarray) -> None:
        possible = self._possible([x[nodes] for x in tree.levels[level]], [x[nodes2] for x in other.levels[level2]])
        for i, j in zip(*np.nonzero(np.triu(possible, 1) if tree is other and nodes is nodes2 else possible)):
            self.between(tree, level, nodes[i], other, level2, nodes2[j])


def _bits(sets: list[np.ndarray]) -> int:
    wanted = 4 * max(len(s) for s in sets)
    return min(max(1 << (wanted - 1).bit_length(), LEAST_BITS), MOST_BITS)


def _links(unit: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links within one tree, or between the documents that ask and the others if any ask."""
    unit = unit.assign(n=unit["hashes"].str.len()).sort_values(["asks", "n", "doc"])
    sets = [np.frombuffer(h, np.uint64) for h in unit["hashes"]]
    docs, asks = unit["doc"].to_numpy(), int(unit["asks"].sum())
    join = TreeJoin(sets, unit["label"].to_numpy().copy(), percent)
    bits = _bits(sets)
    if asks:
        others = len(sets) - asks
        if others:
            tree, asking = SignatureTree(sets[:others], 0, bits), SignatureTree(sets[others:], others, bits)
            join.between(tree, *tree.root, asking, *asking.root)
    else:
        tree = SignatureTree(sets, 0, bits)
        join.within(tree, *tree.root)
    return [(docs[x], docs[y]) for x, y in join.links]


def _joined(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found in the trees of each ``unit``; a task gets all units of one ``bin``."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, unit in frame.groupby("unit", sort=False) for link in _links(unit, percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.select("bin", "unit", "doc", "label", "asks", "hashes").groupBy("bin").applyInPandas(compare, "a long, b long")


def _families(classes: DataFrame) -> DataFrame:
    """(doc, family, weight) of the documents that have a part in common with another one.

    ``weight`` counts the documents that a document has parts in common with.
    """
    posted = classes.select(F.col("doc_id").alias("doc"), F.explode("keys").alias("key"))
    common = posted.groupBy("key").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("posted")).where("posted > 1")
    met = stage(posted.join(common, "key").groupBy("doc", "first").agg(F.sum("posted").alias("weight")), "equal-parts")
    labels = components(met.select(F.col("doc").alias("a"), F.col("first").alias("b")))
    weights = met.groupBy("doc").agg(F.sum("weight").alias("weight"))
    return labels.select(F.col("node").alias("doc"), F.col("component").alias("family")).join(weights, "doc")


def _blocks(members: DataFrame, count: str) -> F.Column:
    return F.pmod(F.xxhash64("doc"), count).cast("int")


def _first_links(members: DataFrame, percent: int) -> DataFrame:
    """Links within every block; each block of a large family also holds the family's typical document."""
    large = members.where("blocks > 1")
    typical = large.groupBy("family").agg(F.max_by("doc", F.struct("weight", "doc")).alias("doc"))
    guests = large.join(typical, ["family", "doc"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where(F.col("block") != _blocks(large, "blocks"))
    rows = members.withColumn("block", _blocks(members, "blocks")).unionByName(guests)
    bins = int(members.agg(F.sum("n")).first()[0] or 0) // BLOCK_RUNS + 1
    unit = F.xxhash64("family", "block")
    return _joined(rows.select(
        "doc", "hashes", F.col("doc").alias("label"), F.lit(False).alias("asks"), unit.alias("unit"),
        F.when(F.col("blocks") > 1, unit).otherwise(F.pmod(unit, F.lit(bins))).alias("bin")), percent)


def _later_links(members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links of the documents of large families that are not yet connected with the typical document."""
    named = members.where("blocks > 1").join(
        labels.select(F.col("node").alias("doc"), F.col("component").alias("label")), "doc", "left").withColumn(
        "label", F.coalesce("label", "doc"))
    main = named.groupBy("family").agg(F.max_by("label", F.struct("weight", "doc")).alias("main"))
    stray = named.join(main, "family").withColumn("stray", F.col("label") != F.col("main"))
    sizes = stray.where("stray").groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_RUNS).cast("int").alias("strays"))
    open_rows = stray.join(sizes, "family")
    asking = open_rows.where("stray").select(
        "family", "doc", "label", "hashes", F.lit(True).alias("asks"), _blocks(open_rows, "strays").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    asked = open_rows.select(
        "family", "doc", "label", "hashes", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.col("strays") - 1)).alias("i"), _blocks(open_rows, "blocks").alias("j"))
    unit = F.xxhash64("family", "i", "j")
    return _joined(asking.unionByName(asked).withColumns({"unit": unit, "bin": unit}), percent)


def similar_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Label every document with its group of linked documents.

    Returns one row per row of ``docs`` (columns ``doc_id`` and ``text``; others are
    ignored): ``n_shingles`` (size of its set) and ``component_id`` (smallest
    ``doc_id`` reachable over links, itself included).  ASCII letters are compared
    without case; words end at ASCII white space.  A text with fewer than
    ``words`` words has its whole word sequence as its only run.  NULL, empty and
    blank texts have no runs and are linked with nothing.  Rows with a NULL
    ``doc_id`` get no component; rows that repeat a ``doc_id`` count as one document.
    """
    signed = stage(set_keys(docs, words, percent), "part-keys")
    named = signed.where("set_key is not null and doc_id is not null")
    smallest = stage(named.groupBy("set_key").agg(F.min("doc_id").alias("smallest")), "equal-sets")
    classes = named.join(smallest.withColumnRenamed("smallest", "doc_id"), ["set_key", "doc_id"], "left_semi") \
        .select("doc_id", "keys").dropDuplicates(["doc_id"])
    families = stage(_families(classes), "families")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column(1), words))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
            ], ["doc", "n", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string")).join(
        families.select("doc"), "doc", "left_semi")
    sets = stage(texts.mapInArrow(run, "doc long, n long, hashes binary").dropDuplicates(["doc"]), "run-sets")
    joined = sets.join(families, "doc")
    blocks = joined.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_RUNS).cast("int").alias("blocks"))
    members = stage(joined.join(blocks, "family"), "family-members")

    links = stage(_first_links(members, percent), "tree-links")
    labels = components(links)
    if not members.where("blocks > 1").isEmpty():
        more = stage(_later_links(members, labels, percent), "later-links")
        if not more.isEmpty():
            labels = components(links.unionByName(more))

    reached = smallest.join(labels.select(F.col("node").alias("smallest"), "component"), "smallest", "left").select(
        "set_key", F.coalesce("component", "smallest").alias("component"))
    out = signed.select("doc_id", "n_shingles", "set_key").join(reached, "set_key", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the whole ``documents`` table that share 90% of their three-word runs."""
    return similar_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
