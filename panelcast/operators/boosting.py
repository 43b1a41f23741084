"""Boosted regression trees over a few numbers and the one-hot block of a column with very many values.

``GBTRegressor.fit`` keeps a cell for every slot of a one-hot block in every
row, so its work grows with rows times slots.  A row fills only one of them.
Here each row keeps that slot's number, and the rows lie in ranges of slots:
almost every slot is complete in one partition, which then reports only its best
one.  The trees follow the same rules and become a ``GBTRegressionModel``.

A level of a tree needs the sums of all partitions, so it is a job of its own.  Few
enough rows for one partition need no exchange: their trees grow in one job.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.common import _java2py, _py2java
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows in one partition, about 25 bytes each.  A level takes one job, so few partitions are faster than many.
ROWS_PER_PARTITION = 300_000
# Evenly spaced ranks of each number from which its thresholds are chosen.
RANKS = 2_000
# A node's variance below this share of its mean square is rounding.
ROUNDING = 1e-14
# Partition results that the driver adds up by itself; more are added in tasks first.
DIRECT_RESULTS = 64

# Bins of the numbers, slots in ascending order, and the value to explain.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def ranked_values(rows: DataFrame, columns: list[str]) -> list[Sequence[float]]:
    """The values at evenly spaced ranks of each column, as ``approxQuantile`` gives them.

    They come from the JVM in one piece; that method fetches tens of thousands of numbers one by one.
    """
    context = rows.sparkSession.sparkContext
    names = context._gateway.new_array(context._jvm.java.lang.String, len(columns))
    for i, column in enumerate(columns):
        names[i] = column
    shares = _py2java(context, DenseVector([i / RANKS for i in range(RANKS + 1)])).values()
    return _java2py(context, rows._jdf.stat().approxQuantile(names, shares, 1 / RANKS), encoding="latin1")


def thresholds(ranked: Sequence[float], most: int) -> np.ndarray:
    """At most ``most`` thresholds between the sorted values: all, or those that divide the values most evenly."""
    values, counts = np.unique(ranked, return_counts=True)
    between = (values[:-1] + values[1:]) / 2
    if len(between) <= most:
        return between
    stride, below, chosen = len(ranked) / (most + 1), np.cumsum(counts), []
    for i in range(len(between)):
        wanted = stride * (len(chosen) + 1)
        if abs(below[i] - wanted) < abs(below[i + 1] - wanted):
            chosen.append(between[i])
    return np.array(chosen)


@dataclass
class Tree:
    """Nodes by number, from the root 0.  ``column`` is -1 in a leaf and the count of numbers in a split by slot."""

    column: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    # Rows, sum and sum of squares of the values the tree is fitted to.
    stats: list[np.ndarray] = field(default_factory=list)

    def add(self, stats: np.ndarray) -> int:
        for values, value in ((self.column, -1), (self.cut, 0), (self.left, 0), (self.gain, 0.0), (self.stats, stats)):
            values.append(value)
        return len(self.column) - 1

    def variance(self, node: int) -> float:
        n, total, squares = self.stats[node]
        return max(squares - total * total / n, 0.0) / n

    def prediction(self, node: int) -> float:
        return float(self.stats[node][1] / self.stats[node][0])

    def nodes_of(self, bins: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """The node in which each row ends."""
        ends = np.zeros(len(slots), np.min_scalar_type(len(self.column)))
        # Children have higher numbers than their parent, so one pass over the nodes leads every row down.
        for node, column in enumerate(self.column):
            if column >= 0:
                right = slots == self.cut[node] if column == len(bins) else bins[column] > self.cut[node]
                here = ends == node
                ends += here * ends.dtype.type(self.left[node] - node)
                ends += here & right
        return ends


def scores(part: np.ndarray, whole: np.ndarray, least: int) -> np.ndarray:
    """How well dividing ``whole`` into ``part`` and the rest explains it; -inf where either has fewer than ``least`` rows."""
    n, total = part[0], part[1]
    rest, rest_total = whole[0] - n, whole[1] - total
    allowed = (n >= least) & (rest >= least)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(allowed, total * total / n + rest_total * rest_total / rest, -np.inf)


@dataclass
class LevelSums:
    """What one partition, or several, know of the open nodes.  Sums hold rows, sum and sum of squares."""

    bins: np.ndarray  # sums by column, node and bin
    best: np.ndarray  # by node: score, slot and sums of the best slot that lies whole in one partition
    shared: dict[int, np.ndarray]  # sums by node of slots that may go on in the next partition

    def merge(self, other: LevelSums) -> LevelSums:
        better = (other.best[0] > self.best[0]) | ((other.best[0] == self.best[0]) & (other.best[1] < self.best[1]))
        shared = dict(self.shared)
        for slot, sums in other.shared.items():
            shared[slot] = shared[slot] + sums if slot in shared else sums
        return LevelSums(self.bins + other.bins, np.where(better, other.best, self.best), shared)


def _sums(keys: np.ndarray, target: np.ndarray, squares: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(keys, weights, size) for weights in (None, target, squares)]).astype(float)


def level_sums(block: Block, tree: Tree, opened: list[int], width: int, least: int) -> LevelSums:
    """The sums of one block's rows in the nodes ``opened``; its rows are in order of their slots."""
    bins, slots, target = block
    # The kind of integer that bincount reads without a copy.
    place = np.full(len(tree.column), -1, np.intp)
    place[opened] = np.arange(len(opened))
    node = place[tree.nodes_of(bins, slots)]
    if (node < 0).any():
        kept = np.flatnonzero(node >= 0)
        bins, slots, target, node = bins[:, kept], slots[kept], target[kept], node[kept]
    squares = target * target
    binned = np.stack([_sums(node * width + column, target, squares, len(opened) * width) for column in bins], axis=1)
    sums = LevelSums(binned.reshape(3, len(bins), len(opened), width), np.full((5, len(opened)), -np.inf), {})
    if not len(slots):
        return sums
    first, last = block[1][0], block[1][-1]
    span = int(last - first) + 1
    by_slot = _sums(node * span + (slots - first), target, squares, len(opened) * span).reshape(3, len(opened), span)
    sums.shared = {int(slot): by_slot[:, :, slot - first] for slot in {first, last}}
    if span > 2:
        inner = by_slot[:, :, 1:-1]
        score = scores(inner, np.stack([tree.stats[i] for i in opened], axis=1)[:, :, None], least)
        at = score.argmax(axis=1)
        own = np.arange(len(opened))
        sums.best = np.vstack([score[own, at], first + 1.0 + at, inner[:, own, at]])
    return sums


def split_node(tree: Tree, node: int, place: int, sums: LevelSums, least: int, least_gain: float) -> bool:
    """Give ``node`` its best split, the first of equal ones, and two children; False if none is good enough."""
    whole = tree.stats[node]
    # Bins after a column's last threshold are empty, so no split falls there.
    below = sums.bins[:, :, place].cumsum(axis=2)[:, :, :-1]
    score = scores(below, whole[:, None, None], least)
    column, cut = np.unravel_index(score.argmax(), score.shape) if score.size else (0, 0)
    options = [(score[column, cut], int(column), int(cut), below[:, column, cut])] if score.size else []
    slots = [(int(sums.best[1, place]), sums.best[2:, place])] if np.isfinite(sums.best[0, place]) else []
    slots += [(slot, own[:, place]) for slot, own in sums.shared.items()]
    for slot, own in sorted(slots, key=lambda x: x[0]):
        # Rows of other slots have 0 there and go left.
        options.append((scores(own, whole, least), sums.bins.shape[1], slot, whole - own))
    score, column, cut, left = max(options, key=lambda x: x[0])
    gain = float(score - whole[1] * whole[1] / whole[0]) / whole[0]
    if not gain > 0 or gain < least_gain:
        return False
    tree.column[node], tree.cut[node], tree.gain[node] = column, cut, gain
    tree.left[node] = tree.add(left)
    tree.add(whole - left)
    return True


@dataclass(frozen=True)
class Settings:
    trees: int
    depth: int
    step: float
    width: int  # bins of a number
    least: int  # rows in a child
    least_gain: float


def grow_tree(total: Callable[[Tree, list[int]], LevelSums], root: np.ndarray, settings: Settings) -> Tree:
    """One tree, level by level.  ``total`` sums all rows in the open nodes of a tree; ``root`` holds the sums of all rows."""
    tree, least = Tree(), settings.least
    opened = [tree.add(root)]
    for _ in range(settings.depth):
        if not opened:
            break
        sums = total(tree, opened)
        if len(tree.column) == 1:
            tree.stats[0] = sums.bins[:, 0, 0].sum(axis=1)
        divided = [node for place, node in enumerate(opened) if split_node(tree, node, place, sums, least, settings.least_gain)]
        children = [child for node in divided for child in (tree.left[node], tree.left[node] + 1)]
        opened = [c for c in children if tree.variance(c) > ROUNDING * tree.stats[c][2] / tree.stats[c][0]]
    return tree


def residuals(block: Block, tree: Tree, scale: float, weight: float) -> Block:
    """The block with what ``tree`` leaves unexplained as its new target."""
    bins, slots, target = block
    values = np.array([tree.prediction(i) for i in range(len(tree.column))])
    return bins, slots, scale * target - weight * values[tree.nodes_of(bins, slots)]


def _root(block: Block) -> np.ndarray:
    return np.array([len(block[2]), block[2].sum(), (block[2] * block[2]).sum()])


def _next_target(number: int, root: np.ndarray, tree: Tree, settings: Settings) -> tuple[float, float, np.ndarray]:
    """Factors of the target and of tree ``number``'s predictions in the next target, and that target's ``root``."""
    # The slope of the squared error is twice the residual.
    scale, weight = (1.0, 2 * settings.step) if number else (2.0, 2.0)
    return scale, weight, np.array([root[0], (scale - weight) * tree.stats[0][1], 0.0])


def boost(blocks: RDD, settings: Settings) -> list[Tree]:
    """The trees, each fitted to what the earlier ones leave unexplained."""
    if blocks.getNumPartitions() == 1:
        return blocks.map(lambda block: boost_block(block, settings)).first()
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    if blocks.context.getCheckpointDir():
        # Every job would otherwise send its tasks the whole plan of the rows.
        blocks.checkpoint()
    root = blocks.map(_root).reduce(np.add)
    trees: list[Tree] = []
    kept = [blocks]

    def total(tree: Tree, opened: list[int]) -> LevelSums:
        width, least = settings.width, settings.least
        level = kept[-1].map(lambda block: level_sums(block, tree, opened, width, least))
        return level.treeReduce(LevelSums.merge, 1 if level.getNumPartitions() <= DIRECT_RESULTS else 2)

    try:
        for number in range(settings.trees):
            trees.append(tree := grow_tree(total, root, settings))
            # The first level has stored the new targets, so the ones before are no longer read.
            for earlier in kept[:-1]:
                earlier.unpersist()
            scale, weight, root = _next_target(number, root, tree, settings)
            rest = kept[-1].map(lambda block, tree=tree, scale=scale, weight=weight: residuals(block, tree, scale, weight))
            kept = [kept[-1], rest.persist(StorageLevel.MEMORY_AND_DISK)]
    finally:
        for earlier in kept:
            earlier.unpersist()
    return trees


def boost_block(block: Block, settings: Settings) -> list[Tree]:
    """The same trees from the only block of rows."""
    root, trees = _root(block), []
    for number in range(settings.trees):
        tree = grow_tree(lambda tree, opened: level_sums(block, tree, opened, settings.width, settings.least), root, settings)
        trees.append(tree)
        scale, weight, root = _next_target(number, root, tree, settings)
        block = residuals(block, tree, scale, weight)
    return trees


def as_blocks(rows: DataFrame, cuts: list[np.ndarray]) -> RDD:
    """One block for each partition of ``rows``, which hold the numbers, the slot and the value to explain."""
    kind = np.min_scalar_type(max(len(c) for c in cuts))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        parts = [(np.stack([np.searchsorted(c, values).astype(kind) for c, values in zip(cuts, part)]), *part[-2:]) for part in parts]
        if parts:
            arrays = [np.concatenate(part, axis=-1).tobytes() for part in zip(*parts)]
            yield pa.RecordBatch.from_arrays([pa.array([a], pa.binary()) for a in arrays], ["bins", "slots", "target"])

    def unpack(row) -> Block:
        slots = np.frombuffer(row[1], np.int32)
        return np.frombuffer(row[0], kind).reshape(-1, len(slots)), slots, np.frombuffer(row[2], np.float64)

    return rows.mapInArrow(pack, "bins binary, slots binary, target binary").rdd.map(unpack)


def fit_trees(regressor: GBTRegressor, rows: DataFrame, numbers: list[str], slot: str, slots: int) -> GBTRegressionModel:
    """Fit ``regressor``'s trees for squared loss on the columns ``numbers``, then a one-hot block of ``slots`` slots.

    ``slot`` holds each row's number in that block.  No value may be missing, and
    every row and every column counts for every split.  ``rows`` are read a few times.
    """
    narrow = rows.select(*[F.col(c).cast("double").alias(c) for c in numbers], F.col(slot).cast("int").alias("__slot"),
                         F.col(regressor.getLabelCol()).cast("double").alias("__label"))
    ranked = ranked_values(narrow, numbers)
    if not ranked[0]:
        raise ValueError("there are no complete rows to fit trees on")
    cuts = [thresholds(values, regressor.getMaxBins() - 1) for values in ranked]
    settings = Settings(regressor.getMaxIter(), regressor.getMaxDepth(), regressor.getStepSize(), max(len(c) for c in cuts) + 1,
                        regressor.getMinInstancesPerNode(), regressor.getMinInfoGain())
    # The hash divides the rows of one slot, should they be too many for a partition.
    ranges = narrow.repartitionByRange(narrow.count() // ROWS_PER_PARTITION + 1, "__slot", F.xxhash64(*narrow.columns))
    trees = boost(as_blocks(ranges.sortWithinPartitions("__slot"), cuts), settings)
    return _as_model(regressor, trees, cuts, len(numbers) + slots)


def _as_model(regressor: GBTRegressor, trees: list[Tree], cuts: list[np.ndarray], width: int) -> GBTRegressionModel:
    """The trees as Spark's own model, which scores, saves and loads like any other."""
    context = SparkContext.getOrCreate()
    ml = context._jvm.org.apache.spark.ml
    leaf, inner, one_tree = ml.tree.LeafNode, ml.tree.InternalNode, ml.regression.DecisionTreeRegressionModel
    calculators = context._jvm.org.apache.spark.mllib.tree.impurity.VarianceAggregator()
    split = functools.cache(ml.tree.ContinuousSplit)

    def node_of(tree: Tree, stats, i: int):
        own = calculators.getCalculator(stats, 4 * i)
        if tree.column[i] < 0:
            return leaf(tree.prediction(i), tree.variance(i), own)
        column, cut = tree.column[i], tree.cut[i]
        place = split(column, float(cuts[column][cut])) if column < len(cuts) else split(column + cut, 0.5)
        children = [node_of(tree, stats, child) for child in (tree.left[i], tree.left[i] + 1)]
        return inner(tree.prediction(i), tree.variance(i), tree.gain[i], *children, place, own)

    def model_of(tree: Tree):
        # Rows, sum, sum of squares and again the rows, which Spark keeps with and without weights.
        stats = _py2java(context, DenseVector(np.concatenate([[*own, own[0]] for own in tree.stats]))).values()
        return one_tree(node_of(tree, stats, 0), width)

    models = context._gateway.new_array(one_tree, len(trees))
    # Every node takes a few calls to the JVM, which mostly wait; several trees can wait at once.
    with ThreadPoolExecutor(8) as pool:
        for i, model in enumerate(pool.map(model_of, trees)):
            models[i] = model
    weights = _py2java(context, DenseVector([1.0] + [regressor.getStepSize()] * (len(trees) - 1))).values()
    java_model = ml.regression.GBTRegressionModel(regressor.uid, models, weights, width)
    return regressor._copyValues(GBTRegressionModel(java_model))
