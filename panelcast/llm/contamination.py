"""Benchmark passages in training documents, by latent semantic retrieval.

1. Documents are read as overlapping passages of ``PASSAGE`` words.  The columns
   of the passage-term matrix are the benchmark's words, weighted by their
   frequency in the passage and inverse passage frequency over the corpus.
2. A distributed randomised SVD finds the matrix's leading directions: the tasks
   multiply their passages with a small random matrix and add up the results.
3. Passages and benchmark items are compared by cosine in that latent space,
   which also finds paraphrases.  Items with too few rare words for that, such
   as those that very many documents quote, are looked up by all their words.
4. Each candidate is checked on the words themselves: enough of the item must
   appear in order (longest common subsequence), and so must its answer, the
   item's rarest words.

Items longer than a passage are cut into overlapping passages.  Each is looked up
and checked like an item of its own, and any of them is enough.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import text as words_of

PASSAGE = 64
STEP = 32
DIRECTIONS = 128
# Words in more than this share of passages are left out of the latent space.
COMMON = 0.02
COSINE = 0.1
IN_ORDER = 0.7
ANSWER_WORDS, ANSWER = 5, 0.6
# Benchmark text handled in one pass over the documents.
BLOCK_BYTES = 500_000
# Steps compared with all items at once, so that memory does not grow with the length of a text.
BLOCK_STEPS = 4096

_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


@dataclass(frozen=True)
class Items:
    """Passages of benchmark items as word hashes, the item (row) and its id for each, and their vocabulary (sorted hashes)."""

    ids: list
    rows: list[int]
    words: list[np.ndarray]
    vocabulary: np.ndarray

    def terms(self, hashed: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of word hashes; -1 for other words."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashed), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashed, at, -1)


def cut(own: np.ndarray) -> list[np.ndarray]:
    """Passages of an item's words, at most ``STEP`` words apart: 95 words in a row always hold a whole one."""
    more = max(len(own) - PASSAGE, 0)
    return [own[at:at + PASSAGE] for at in np.linspace(0, more, -(-more // STEP) + 1).astype(int)]


def _read_items(rows: list) -> Items | None:
    found = []
    for piece in words_of.slices(pa.array([r["text"] for r in rows], pa.string())):
        own = words_of.words(piece, _WORD)
        found += np.split(own.hash, own.bounds(piece.last - piece.first)[1:-1])
    kept = [(r["item_id"], row, part) for row, (r, own) in enumerate(zip(rows, found)) if len(own) for part in cut(own)]
    if not kept:
        return None
    ids, numbers, words = map(list, zip(*kept))
    return Items(ids, numbers, words, np.unique(np.concatenate(words)))


def _passages(texts: pa.Array, items: Items, margin: int = 0) -> Iterator[tuple]:
    """For each block of steps: all words around, their ranges by document, and (step, term) of every vocabulary word.

    Passage ``p`` holds the words of steps ``p`` and ``p + 1``; a step never
    spans two documents.  Also yields each step's document and first word, and
    which steps are the block's own: up to ``margin`` more on either side belong
    to its neighbours.
    """
    for piece in words_of.slices(texts):
        found = words_of.words(piece, _WORD)
        bounds = found.bounds(piece.last - piece.first)
        steps = -(-np.diff(bounds) // STEP)
        offset = np.concatenate(([0], np.cumsum(steps)))
        place = np.arange(len(found.doc)) - bounds[found.doc] if len(found.doc) else np.zeros(0, np.int64)
        step = offset[found.doc] + place // STEP if len(found.doc) else place
        owner = np.repeat(np.arange(len(steps)), steps)
        first = bounds[owner] + (np.arange(offset[-1]) - offset[owner]) * STEP
        term = items.terms(found.hash)
        step, term = step[term >= 0], term[term >= 0]
        for low in range(0, len(owner), BLOCK_STEPS):
            start, high = max(low - margin, 0), min(low + BLOCK_STEPS, len(owner))
            block = slice(start, high + margin)
            held = slice(*np.searchsorted(step, [start, high + margin]))
            yield piece, found, bounds, owner[block], first[block], step[held] - start, term[held], slice(low - start, high - start)


def _weighted_steps(step: np.ndarray, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (step, term, value) of the weighted step-term matrix, by step."""
    keep = weight[term] > 0
    key, count = np.unique(step[keep] * len(weight) + term[keep], return_counts=True)
    step, term = np.divmod(key, len(weight))
    return step, term, ((1 + np.log(count)) * weight[term]).astype(np.float32)


def _add_sums(total: np.ndarray, group: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Add the sums of ``rows`` by ascending ``group`` number to the rows of ``total``."""
    if len(group):
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        total[group[first]] += np.add.reduceat(rows, first, axis=0)
    return total


def _with_next(rows: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Passage rows: each step's row plus the next one's of the same document."""
    out = rows.copy()
    out[:-1] += np.where((owner[1:] == owner[:-1])[:, None], rows[1:], 0)
    return out


def _term_weights(docs: DataFrame, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Inverse frequency of each vocabulary word over the steps of all documents, and which words are common."""
    size = len(items.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(size, np.int64), 0
        for batch in batches:
            for _, _, _, owner, _, step, term, _ in _passages(batch.column(1), items):
                held += np.bincount(np.unique(step * size + term) % size, minlength=size)
                total += len(owner)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, -1)), pa.array(np.append(held[seen], total))], ["term", "passages"])

    # One row for each vocabulary word.
    rows = dict(docs.mapInArrow(run, "term long, passages long").groupBy("term").agg(F.sum("passages")).collect())
    total = max(rows.pop(-1, 0), 1)
    held = np.zeros(size)
    held[list(rows)] = list(rows.values())
    return np.log((total + 1) / (held + 0.5)), held > max(COMMON * total, 10)


def _directions(docs: DataFrame, items: Items, weight: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the corpus's weighted passage-term matrix A.

    With Z = A'A R for a random matrix R, the eigenvectors of A'A follow from Z
    alone, so one pass over the documents is enough.
    """
    size = len(weight)
    rank = min(DIRECTIONS, size)
    random = np.random.default_rng(7).standard_normal((size, rank)).astype(np.float32)
    names = [f"d{i}" for i in range(rank)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank), np.float32)
        for batch in batches:
            for _, _, _, owner, _, step, term, own in _passages(batch.column(1), items, margin=2):
                step, term, value = _weighted_steps(step, term, weight)
                if not len(step):
                    continue
                rows = _with_next(_add_sums(np.zeros((len(owner), rank), np.float32), step, value[:, None] * random[term]), owner)
                # A step belongs to its own passage and to the one before.
                rows = _with_next(rows[::-1], owner[::-1])[::-1]
                inside = np.flatnonzero((step >= own.start) & (step < own.stop))
                order = inside[np.argsort(term[inside], kind="stable")]
                _add_sums(total, term[order], value[order, None] * rows[step[order]])
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), *[pa.array(c) for c in np.ascontiguousarray(total[seen].T)]], ["term", *names])

    sums = docs.mapInArrow(run, "term long, " + ", ".join(f"{n} float" for n in names)) \
        .groupBy("term").agg(F.array(*[F.sum(n) for n in names]).alias("row"))
    # One row for each vocabulary word.
    z = np.zeros((size, rank))
    for term, row in sums.collect():
        z[term] = row
    core = random.T.astype(float) @ z
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-6 * max(values[-1], 1e-12)
    left, _, _ = np.linalg.svd(z @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return left.astype(np.float32)


def in_order(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each item word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words.tolist():
        match = places.get(word)
        if match:
            both = row & match
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


def _words_nearby(step: np.ndarray, term: np.ndarray, owner: np.ndarray, reach: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (passage, term) of all words at most ``reach`` steps before or after each passage."""
    step, term = np.divmod(np.unique(step * size + term), size)
    found = []
    for shift in range(-reach - 1, reach + 1):
        passage = step + shift
        inside = (passage >= 0) & (passage < len(owner))
        inside[inside] = owner[passage[inside]] == owner[step[inside]]
        found.append(passage[inside] * size + term[inside])
    return np.divmod(np.unique(np.concatenate(found)), size)


def _matches(docs: DataFrame, items: Items, rarity: np.ndarray, weight: np.ndarray, axes: np.ndarray) -> DataFrame:
    """(doc_id, item_id, similarity, overlap): checked candidates, the best one of each document and item."""
    queries = []
    for own in items.words:
        term, count = np.unique(items.terms(own), return_counts=True)
        queries.append(((1 + np.log(count)) * weight[term]) @ axes[term])
    queries = np.array(queries, np.float32)
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    answers = []
    for own in items.words:
        different = np.unique(own)
        answers.append(different[np.argsort(-rarity[items.terms(different)], kind="stable")[:ANSWER_WORDS]])
    needed = np.ceil(ANSWER * np.array([len(a) for a in answers])).astype(np.float32)
    # Where an answer word is common, a match may share too few rare words for the latent space.
    common = [i for i, a in enumerate(answers) if len(a) < ANSWER_WORDS or (weight[items.terms(a)] == 0).any()]
    common_terms = np.zeros(len(weight), bool)
    for i in common:
        common_terms[items.terms(items.words[i])] = True
    reach = -(-max((len(items.words[i]) for i in common), default=0) // STEP)
    # Items by the term that is one of their answer words.
    asked = np.repeat(np.arange(len(answers)), [len(a) for a in answers])
    term_asked = items.terms(np.concatenate(answers))
    asked, limits = asked[np.argsort(term_asked, kind="stable")], np.searchsorted(np.sort(term_asked), np.arange(len(weight) + 1))

    def answered(step: np.ndarray, term: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Answer words of each item (column) near each passage (row)."""
        step, term = np.divmod(np.unique(step * len(weight) + term), len(weight))
        count = limits[term + 1] - limits[term]
        at = np.repeat(limits[term] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        key = np.repeat(step, count) * len(answers) + asked[at]
        held = np.bincount(key, minlength=len(owner) * len(answers)).reshape(len(owner), -1).astype(np.float32)
        near = _with_next(held, owner)
        # An item may begin a step earlier or end a step later than its best passage.
        near[1:] += np.where((owner[1:] == owner[:-1])[:, None], held[:-1], 0)
        near[:-2] += np.where((owner[2:] == owner[:-2])[:, None], held[2:], 0)
        return near

    def worded(step: np.ndarray, term: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each item with common answer words, and the passages (rows) near which enough of its words stand."""
        asked_for = common_terms[term]
        passage, term = _words_nearby(step[asked_for], term[asked_for], owner, reach, len(weight))
        for i in common:
            times = np.bincount(items.terms(items.words[i]), minlength=len(weight))
            yield i, np.bincount(passage, times[term], len(owner)) >= IN_ORDER * len(items.words[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, int]] = {}
            for piece, found, bounds, owner, first, step, term, own in _passages(batch.column(1), items, margin=max(reach + 1, 2)):
                if not len(step):
                    continue
                possible = answered(step, term, owner) >= needed
                by_words = list(worded(step, term, owner)) if common else []
                step, term, value = _weighted_steps(step, term, weight)
                rows = _add_sums(np.zeros((len(owner), axes.shape[1]), np.float32), step, value[:, None] * axes[term])
                rows = _with_next(rows, owner)
                rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
                cosine = rows @ queries.T
                alike = cosine >= COSINE
                for i, enough in by_words:
                    alike[:, i] = enough
                for passage, number in zip(*np.nonzero((alike & possible)[own])):
                    passage += own.start
                    doc = owner[passage]
                    item, start = items.words[number], first[passage]
                    key = (piece.first + int(doc), items.rows[number])
                    similar = float(cosine[passage, number])
                    if key in best and best[key][0] >= 1:
                        continue
                    near = found.hash[max(bounds[doc], start - len(item)):min(bounds[doc + 1], start + PASSAGE + len(item))]
                    if np.isin(answers[number], near).mean() < ANSWER:
                        continue
                    share = in_order(item, near) / len(item)
                    if share >= IN_ORDER:
                        best[key] = max(best.get(key, (0, 0, 0)), (share, similar, items.ids[number]))
            rows = list(best)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array([r for r, _ in rows], pa.int64())),
                pa.array([best[r][2] for r in rows], pa.int64()),
                pa.array([min(1.0, best[r][1]) for r in rows], pa.float64()), pa.array([best[r][0] for r in rows], pa.float64()),
            ], ["doc_id", "item_id", "similarity", "overlap"])

    return docs.mapInArrow(run, "doc_id long, item_id long, similarity double, overlap double")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) found in documents (``doc_id``, ``text``).

    Returns one row for each document and item that match: ``similarity`` is the
    latent cosine of the best passage (0 if all its words are common) and
    ``overlap`` the share of the item's words found there in order; for items of
    more than ``PASSAGE`` words, both are those of the item's best passage.  ASCII letters count without case, and marks of
    punctuation do not count.  NULL, empty and wordless texts match nothing.  A
    benchmark larger than ``BLOCK_BYTES`` is handled in blocks.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    wanted = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, overlap double")
    for block in range(blocks):
        items = _read_items(wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect())
        if items is not None:
            rarity, common = _term_weights(texts, items)
            weight = np.where(common, 0, rarity)
            out = out.unionByName(_matches(texts, items, rarity, weight, _directions(texts, items, weight)))
    return out


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the ``benchmark`` table, with the items."""
    docs, benchmark = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return contaminated(docs, benchmark)
