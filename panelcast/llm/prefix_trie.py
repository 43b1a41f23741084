"""Statistics of the prefix trie of conversations: where they share beginnings, and what that saves.

Every distinct sequence of first turns is a node; the empty sequence is the
root.  A node never needs the text above it: it is known by a digest of its
whole prefix.  The steps:

1. A window over each conversation gives every prefix its digest: the
   exclusive or of one 128-bit hash for each turn and place.  An aggregation
   by digest then counts the members of each node.
2. Conversations are dealt to shards.  A shard enumerates the distinct prefixes
   of its conversations and gives each a slot by a minimal perfect hash, which
   is checked against the stored digests.  Counts are scattered into flat
   arrays over the slots and added to the parents' slots, deepest level first.
3. Every node's own weight is counted in one shard only, that of its smallest
   member, so the sums of all shards add up to the sums over the whole trie.
   However many conversations share a beginning, they spread over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.text import mix
from panelcast.sources.tables import stage

# Prefixes in one shard, about 100 bytes each while the shard is worked on.
SHARD_PREFIXES = 500_000
# Members whose ids are joined into one piece of text before hashing.
BLOCK_IDS = 4096

_NODE = ["high", "low"]


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: ``n`` digests get the slots 0 to ``n - 1``.

    Each level hashes the digests that are still without a slot to twice as
    many cells; those alone in their cell stay there.  Slots number the cells
    taken over all levels.  ``find`` compares with the digest stored in the slot,
    so an unknown digest gets -1, never another one's slot.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.firsts = [0]
        self.digests = np.empty_like(digests)
        left = digests
        while len(left):
            cells = self._cells(left, len(self.levels), 2 * len(left))
            alone = np.bincount(cells, minlength=2 * len(left)) == 1
            rank = np.cumsum(alone) - 1
            placed = alone[cells]
            self.digests[self.firsts[-1] + rank[cells[placed]]] = left[placed]
            self.levels.append(np.where(alone, rank, -1))
            self.firsts.append(self.firsts[-1] + int(alone.sum()))
            left = left[~placed]

    @staticmethod
    def _cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF)
        return (mix(digests[:, 0] + mix(digests[:, 1] ^ salt)) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        open_rows = np.arange(len(digests))
        for level, (ranks, first) in enumerate(zip(self.levels, self.firsts)):
            rank = ranks[self._cells(digests[open_rows], level, len(ranks))]
            slots[open_rows[rank >= 0]] = first + rank[rank >= 0]
            open_rows = open_rows[rank < 0]
        known = slots >= 0
        known[known] = (self.digests[slots[known]] == digests[known]).all(axis=1)
        return np.where(known, slots, -1)


def _paths(turns: DataFrame) -> DataFrame:
    """One row for every prefix of every conversation, the empty one left out."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.xxhash64(*text).alias("a"), F.xxhash64(F.lit(1), *text).alias("b"), F.char_length(text[1]).alias("size"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.select("*", F.row_number().over(ordered).alias("depth"), F.lead("conv_id").over(ordered).isNull().alias("ends"))
    own = placed.select("conv_id", "turn", "a", "b", "size", "depth", "ends", F.xxhash64("depth", "a", "b").alias("own_high"),
                        F.xxhash64("b", "depth", "a").alias("own_low"))
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    digests = own.select("conv_id", "depth", "size", "ends", "own_high", "own_low",
                         F.bit_xor("own_high").over(upto).alias("high"), F.bit_xor("own_low").over(upto).alias("low"))
    return digests.select(
        "conv_id", "depth", "size", "ends", "high", "low",
        F.col("high").bitwiseXOR(F.col("own_high")).alias("parent_high"),
        F.col("low").bitwiseXOR(F.col("own_low")).alias("parent_low"))


def _subtree_sums(frame: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and saved characters below each prefix of one shard, from the weights it was given."""
    digests = frame[_NODE].to_numpy().view(np.uint64)
    distinct, first = np.unique(digests, axis=0, return_index=True)
    slots = SlotTable(distinct)
    at = slots.find(distinct)
    size = len(distinct)
    depth, parent = np.zeros(size, np.int64), np.full(size, -1)
    depth[at] = frame["depth"].to_numpy()[first]
    parents = frame[["parent_high", "parent_low"]].to_numpy().view(np.uint64)[first]
    parent[at] = np.where(depth[at] > 0, slots.find(parents), -1)
    own = frame["weighs"].to_numpy()
    place = slots.find(digests[own])
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    leaves[place] = frame["leaf"].to_numpy()[own]
    saved[place] = frame["saved"].to_numpy()[own]
    below = place[parent[place] >= 0]
    np.add.at(children, parent[below], 1)
    by_depth = np.argsort(depth, kind="stable")
    limits = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
    for level in range(int(depth.max()), 0, -1):
        nodes = by_depth[limits[level]:limits[level + 1]]
        np.add.at(leaves, parent[nodes], leaves[nodes])
        np.add.at(saved, parent[nodes], saved[nodes])
    ids = slots.digests.view(np.int64)
    return pd.DataFrame({"high": ids[:, 0], "low": ids[:, 1], "n_children": children, "n_leaves": leaves, "saved": saved})


def _ends_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, in ascending order.

    Ids are joined in blocks first; one task then streams a node's blocks through
    the hash, however many conversations end there.
    """
    blocks = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (high, low) == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (high, low), hashlib.sha256()
                state.update(ids.encode())
            yield _hash_rows(done)
        if node is not None:
            yield _hash_rows([(*node, state.hexdigest())])

    return blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids").mapInArrow(
        run, "high long, low long, ends_sha256 string")


def _hash_rows(rows: list[tuple]) -> pa.RecordBatch:
    high, low, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(digest, pa.string())], [*_NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  A conversation's turns are taken in order of ``turn``, NULL first;
    turns with the same number are ordered by a hash of their content, so reruns
    agree.  A NULL role or text counts as empty.  Rows without ``conv_id`` are
    left out.  ``members`` (column ``conv_id``) may name further conversations
    that have no turns: they are members of the root.  Without any
    conversation the result is empty.

    Returns ``conv_id`` (smallest member), ``depth`` (number of turns),
    ``parent_conv_id`` (the parent's smallest member, NULL for the root),
    ``n_convs`` (conversations that begin with this prefix), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, the node itself
    included), ``saved_tokens`` (characters that are stored once instead of once
    for each conversation, over the subtree) and ``ends_sha256`` (hash of the ids
    of the conversations that end here).

    A conversation's own path of digests must fit in one task, at about 100
    bytes for each of its turns; texts are hashed before that.
    """
    paths = stage(_paths(turns), "conversation-paths")
    named = paths.where("depth = 1").select("conv_id")
    roots = named.withColumn("ends", F.lit(False))
    if members is not None:
        turnless = members.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(
            named, "conv_id", "left_anti")
        roots = roots.unionByName(turnless.withColumn("ends", F.lit(True)))
    zero = F.lit(0).cast("long")
    roots = roots.select("conv_id", F.lit(0).alias("depth"), F.lit(0).alias("size"), "ends", zero.alias("high"), zero.alias("low"),
                         zero.alias("parent_high"), zero.alias("parent_low"))
    everything = paths.unionByName(roots)

    nodes = stage(everything.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
        *[F.first(c).alias(c) for c in ("depth", "size", "parent_high", "parent_low")]), "trie-nodes")

    shards = paths.count() // SHARD_PREFIXES + 1
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    link = [*_NODE, "parent_high", "parent_low", "depth"]
    # A shard knows a prefix once, and the root always.
    known = everything.select(shard, *link, F.lit(False).alias("weighs"), F.lit(0).alias("leaf"), zero.alias("saved")).distinct()
    weights = nodes.select(
        shard, *link, F.lit(True).alias("weighs"), (F.col("n_ends") == F.col("n_convs")).cast("int").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    sums = known.unionByName(weights).groupBy("shard").applyInPandas(
        _subtree_sums, "high long, low long, n_children long, n_leaves long, saved long")

    facts = ["conv_id", "n_convs", "depth", "parent_high", "parent_low"]
    totals = ["n_children", "n_leaves", "saved"]
    parts = nodes.select(*_NODE, *facts).unionByName(sums, allowMissingColumns=True).unionByName(
        _ends_hashes(everything.where("ends").select(*_NODE, "conv_id")), allowMissingColumns=True)
    whole = parts.groupBy(*_NODE).agg(
        *[F.max(c).alias(c) for c in (*facts, "ends_sha256")], *[F.sum(c).alias(c) for c in totals])
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                           F.col("conv_id").alias("parent_conv_id"))
    found = whole.where("depth > 0").join(parents, ["parent_high", "parent_low"]).unionByName(
        whole.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
