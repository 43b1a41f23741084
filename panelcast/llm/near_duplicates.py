"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Documents are linked when the sets of their word runs ("shingles") overlap by
at least ``percent`` percent of their union.  The steps:

1. Every text becomes its set of hashed shingles; equal sets form one class,
   and only the class's smallest ``doc_id`` goes on.
2. A MinHash signature gives each set ``COORDINATES`` values.  A set is posted
   under each coordinate-value pair, and pairs that occur once are dropped.
3. Two sets above the threshold agree in at least ``AGREEING`` coordinates.
   Ordering each signature from rare to common pairs, they must therefore meet
   within the first ``COORDINATES - AGREEING + 1``.  Later postings are
   skipped, which removes the ones of passages that many documents share.
4. Each posting list is first compared with its most typical member only.  That
   joins large groups of near copies without listing their pairs.  Afterwards,
   only documents still in different components are compared with each other,
   in blocks of bounded size.
5. Both comparisons first count the coordinates in which two signatures
   collide.  Full shingle sets are fetched only for documents with a partner
   that reaches ``AGREEING``, and confirm every link.

The signatures decide only which sets are compared.  Two documents at exactly
75% fall short of ``AGREEING`` about once in 25 million, and more similar ones
far more rarely.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm import text as words_of
from panelcast.llm.components import components
from panelcast.sources.tables import stage

COORDINATES = 96
# A link at 75% agrees in 72 coordinates on average.
AGREEING = 48
# Shingles (or coordinates) of all documents in one block of a posting list, 8 bytes each.
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(75)
_FACTORS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_NOT_SPACE = words_of.byte_class(words_of.SPACES, True)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for piece in words_of.slices(texts):
        found = words_of.words(piece, _NOT_SPACE)
        hashes, limits = words_of.shingles(found, found.bounds(piece.last - piece.first), size)
        for i in range(piece.last - piece.first):
            own = np.sort(hashes[limits[i]:limits[i + 1]])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own


def _minima(own: np.ndarray) -> np.ndarray:
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(own), 4096):
        part = np.multiply.outer(_FACTORS, own[at:at + 4096])
        part += _SHIFTS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low


def signatures(docs: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_key, coordinates) of every row; NULLs where a text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, coordinates = [], [], []
            for own in _sets(batch.column(1), words):
                sizes.append(len(own))
                if len(own):
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    coordinates.append((_minima(own) >> np.uint64(32)).astype(np.uint32).view(np.int32))
                else:
                    keys.append(None)
                    coordinates.append(None)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.array(coordinates, pa.list_(pa.int32())),
            ], ["doc_id", "n_shingles", "set_key", "coordinates"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, coordinates array<int>")


def _postings(classes: DataFrame) -> DataFrame:
    """(key, doc, n, weight): the coordinate-value pairs under which a set can still meet a partner.

    ``weight`` adds up how common the set's pairs are: the most typical member
    of a group of near copies has the highest.
    """
    posted = classes.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), F.posexplode("coordinates")) \
        .select("doc", "n", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col")).alias("key"))
    common = posted.groupBy("key").agg(F.count(F.lit(1)).alias("posted")).where("posted > 1")
    by_doc = Window.partitionBy("doc")
    ranked = posted.join(common, "key").select(
        "key", "doc", "n",
        F.row_number().over(by_doc.orderBy("posted", "key")).alias("place"),
        F.count(F.lit(1)).over(by_doc).alias("shared"),
        F.sum("posted").over(by_doc).alias("weight"),
    )
    # Pairs that occur once come first in the order from rare to common.
    first = F.lit(COORDINATES - AGREEING + 1) - (F.lit(COORDINATES) - F.col("shared"))
    return ranked.where(F.col("place") <= first).select("key", "doc", "n", "weight")


def _sizes_fit(a: str, b: str, percent: int):
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _colliding(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree in enough coordinates."""
    same = F.filter(F.zip_with("left", "right", lambda x, y: x == y), lambda equal: equal)
    return (
        pairs.join(classes.select(F.col("doc_id").alias("a"), F.col("coordinates").alias("left")), "a")
        .join(classes.select(F.col("doc_id").alias("b"), F.col("coordinates").alias("right")), "b")
        .where(F.size(same) >= AGREEING).select("a", "b")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = []
            for i in range(batch.num_rows):
                x, y = (np.frombuffer(side[i].as_buffer(), np.uint64) for side in (left, right))
                shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = (
        pairs.join(sets.select(F.col("doc").alias("a"), F.col("hashes").alias("left")), "a")
        .join(sets.select(F.col("doc").alias("b"), F.col("hashes").alias("right")), "b")
        .select("a", "b", "left", "right")
    )
    return joined.mapInArrow(run, "a long, b long")


def _labelled(postings: DataFrame, labels: DataFrame) -> DataFrame:
    named = labels.select(F.col("node").alias("doc"), "component")
    return postings.join(named, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _typical_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each posted document with the most typical member of each of its posting lists."""
    top = postings.groupBy("key").agg(F.max(F.struct("weight", "doc", "n")).alias("top")) \
        .select("key", F.col("top.doc").alias("b"), F.col("top.n").alias("m"))
    return postings.join(top, "key").where((F.col("doc") != F.col("b")) & _sizes_fit("n", "m", percent)) \
        .select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct()


def _block_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of each block of strays (``asks``) and each block of members that it meets, by ``group``.

    A list of several blocks has a group for each pair (``i``, ``j``) of them, so a
    group's size does not grow with the list.  Short lists share groups.
    """
    blocks = members.groupBy("list").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("members"),
        F.ceil(F.sum(F.when(F.col("stray"), F.col("n"))) / BLOCK_SHINGLES).cast("int").alias("strays"),
    ).where("members > 1")
    # Few lists are long, so a list's members need not come together to learn its blocks.
    sized = members.join(blocks, "list", "left").join(sets, "doc") \
        .withColumn("long", F.col("members").isNotNull()).fillna(1, ["members", "strays"])
    place = F.xxhash64("doc")
    columns = ["list", "doc", "component", "stray", "hashes", "long"]
    asking = sized.where("stray").select(
        *columns, F.lit(True).alias("asks"), F.pmod(place, "strays").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("members") - 1)).alias("j"))
    asked = sized.select(
        *columns, F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.col("strays") - 1)).alias("i"), F.pmod(place, "members").cast("int").alias("j"))
    total = members.agg(F.sum("n")).first()[0] or 0
    shared = F.pmod(F.xxhash64("list"), F.lit(total // BLOCK_SHINGLES + 1))
    return asking.unionByName(asked).withColumn("group", F.when(F.col("long"), F.xxhash64("list", "i", "j")).otherwise(shared)) \
        .drop("long")


class _Pool:
    """The values of many documents in one sorted array, to count what each shares with another document."""

    def __init__(self, values: list[np.ndarray]):
        self.sizes = np.array([len(v) for v in values], np.int64)
        pool = np.concatenate(values) if values else np.zeros(0, np.uint64)
        order = np.argsort(pool, kind="stable")
        self._pool, self._owner = pool[order], np.repeat(np.arange(len(values)), self.sizes)[order]

    def shared(self, wanted: np.ndarray) -> np.ndarray:
        first, last = np.searchsorted(self._pool, wanted, "left"), np.searchsorted(self._pool, wanted, "right")
        count = last - first
        at = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        return np.bincount(self._owner[at], minlength=len(self.sizes))


def _open_members(postings: DataFrame) -> DataFrame:
    """(list, doc, n, component, stray): documents that share a posting list but not yet a component.

    Lists with the same most typical member are merged; "strays" are the
    members outside that member's component.
    """
    top = postings.groupBy("key").agg(
        F.max(F.struct("weight", "doc", "component")).alias("top"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low < high").select("key", F.col("top.doc").alias("list"), F.col("top.component").alias("main"))
    return postings.join(top, "key") \
        .select("list", "doc", "n", "component", (F.col("component") != F.col("main")).alias("stray")).distinct()


def _with_partners(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members whose signature agrees enough with one of another component in their list."""
    places = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)

    def posted(coordinates: np.ndarray) -> np.ndarray:
        return np.asarray(coordinates, np.int32).view(np.uint32).astype(np.uint64) | places

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (name, _, _), unit in frame.groupby(["list", "i", "j"], sort=False):
            others = unit[~unit["asks"]]
            doc, component = others["doc"].to_numpy(), others["component"].to_numpy()
            pool, met = _Pool([posted(v) for v in others["hashes"]]), np.zeros(len(others), bool)
            for x, own, coordinates in unit.loc[unit["asks"], ["doc", "component", "hashes"]].itertuples(index=False):
                partners = (pool.shared(posted(coordinates)) >= AGREEING) & (component != own)
                if partners.any():
                    met |= partners
                    found.append((name, x))
            found += [(name, y) for y in doc[met]]
        return pd.DataFrame(found, columns=["list", "doc"], dtype="int64")

    signed = classes.select(F.col("doc_id").alias("doc"), F.col("coordinates").alias("hashes"))
    met = _block_pairs(members.withColumn("n", F.lit(COORDINATES)), signed).groupBy("group") \
        .applyInPandas(count, "list long, doc long")
    return members.join(met.distinct(), ["list", "doc"], "left_semi")


def _open_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one list that are in different components, on the full sets.

    Each stray is compared with all members of other components.  One link for
    each stray and component is enough to join them, so no group ever lists all
    its pairs.  Long lists are cut into blocks of strays and blocks of members
    that meet pairwise.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, unit in frame.groupby(["list", "i", "j"], sort=False):
            others = unit[~unit["asks"]]
            doc, component, stray = (others[c].to_numpy() for c in ("doc", "component", "stray"))
            pool = _Pool([np.frombuffer(h, np.uint64) for h in others["hashes"]])
            for x, own, packed in unit.loc[unit["asks"], ["doc", "component", "hashes"]].itertuples(index=False):
                wanted = np.frombuffer(packed, np.uint64)
                shared = pool.shared(wanted)
                # Two strays meet twice; the smaller one asks.
                linked = (100 * shared >= percent * (pool.sizes + len(wanted) - shared)) & (component != own)
                linked = np.flatnonzero(linked & (~stray | (doc > x)))
                linked = linked[np.unique(component[linked], return_index=True)[1]]
                links += [(x, y) for y in doc[linked]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return _block_pairs(members, sets).groupBy("group").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Label every document with its group of near duplicates.

    Returns one row per row of ``docs`` (columns ``doc_id`` and ``text``;
    others are ignored): ``n_shingles`` (size of the set), ``component_id``
    (smallest ``doc_id`` reachable over links, itself included) and ``kept``
    (true for that smallest document).  ASCII letters are compared without
    case; words end at ASCII white space.  A text with fewer than ``words``
    words has its whole word sequence as its only shingle.  NULL, empty and
    blank texts have no shingles and are linked with nothing.  Rows with a
    NULL ``doc_id`` are kept and get no component.  Rows that repeat a
    ``doc_id`` count as one document.
    """
    signed = stage(signatures(docs, words), "signatures")
    named = signed.where("set_key is not null and doc_id is not null")
    smallest = stage(named.groupBy("set_key").agg(F.min("doc_id").alias("smallest")), "set-classes")
    classes = stage(
        named.join(smallest.withColumnRenamed("smallest", "doc_id"), ["set_key", "doc_id"], "left_semi")
        .select("doc_id", "n_shingles", "coordinates"), "class-signatures")
    postings = stage(_postings(classes), "postings")

    posted = postings.select(F.col("doc").alias("doc_id")).distinct()
    hashes = _hashed_sets(docs.join(posted, "doc_id", "left_semi"), words)
    sets = stage(hashes, "shingle-sets")

    links = stage(_confirmed(_colliding(_typical_pairs(postings, percent), classes), sets, percent), "links")
    labels = components(links)
    members = stage(_open_members(_labelled(postings, labels)), "open-lists")
    partnered = stage(_with_partners(members, classes), "partnered")
    more = stage(_open_links(partnered, sets, percent), "open-links")
    if not more.isEmpty():
        labels = components(links.unionByName(more))

    reached = labels.select(F.col("node").alias("smallest"), "component")
    grouped = smallest.join(reached, "smallest", "left").select(
        "set_key", F.coalesce("component", "smallest").alias("component"))
    out = signed.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _hashed_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc, hashes): the full shingle set as packed 64-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([own.tobytes() for own in _sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["doc", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc long, hashes binary")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
