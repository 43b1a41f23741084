"""Text quality: gradient-boosted trees over document statistics.

The statistics come from a few numpy passes over each batch's bytes.  The trees
are grown on histograms of binned statistics and stored as flat arrays, so a
batch walks down all trees with array indexing.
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
from panelcast.llm.sampling import labelled_texts

STATISTICS = (
    "bytes", "words", "word_length", "upper", "digits", "sentence_marks", "other_marks", "line_breaks",
    "distinct_words", "distinct_pairs", "repeated_neighbours",
)
_CLASSES = np.zeros(256, np.int64)  # 0: letters and everything beyond ASCII
for _number, _members in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n", b" \t\r\x0b\x0c"), 1
):
    _CLASSES[list(_members)] = _number
_NOT_SPACE = words_of.byte_class(words_of.SPACES, True)


def _distinct(doc: np.ndarray, hashed: np.ndarray, documents: int) -> np.ndarray:
    """Number of different hashes in each document."""
    keys = np.sort((doc.astype(np.uint64) << np.uint64(44)) | (hashed >> np.uint64(20)))
    first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
    return np.bincount((keys[first] >> np.uint64(44)).astype(np.int64), minlength=documents)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; NULL and empty texts are all zero."""
    out = [np.zeros((0, len(STATISTICS)))]
    for piece in words_of.slices(texts):
        documents = piece.last - piece.first
        lengths = np.diff(piece.offsets)
        owner = np.repeat(np.arange(documents) * 8, lengths)
        kinds = np.bincount(owner + _CLASSES[piece.data], minlength=documents * 8).reshape(documents, 8)
        found = words_of.words(piece, _NOT_SPACE)
        count = np.bincount(found.doc, minlength=documents)
        same = found.doc[1:] == found.doc[:-1]
        pairs = words_of.mix(found.hash[1:] * np.uint64(3) + found.hash[:-1])[same]
        repeated = np.bincount(found.doc[1:][same & (found.hash[1:] == found.hash[:-1])], minlength=documents)
        size, several = np.maximum(lengths, 1), np.maximum(count, 1)
        out.append(np.column_stack([
            lengths, count, np.bincount(found.doc, found.end - found.start, documents) / several,
            kinds[:, 1] / size, kinds[:, 2] / size, kinds[:, 3] / size, kinds[:, 4] / size, kinds[:, 5] / several,
            _distinct(found.doc, found.hash, documents) / several,
            _distinct(found.doc[1:][same], pairs, documents) / several, repeated / several,
        ]))
    return np.concatenate(out)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays: split statistic and limit by inner node, value by leaf."""

    statistic: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.bias)
        every = np.arange(len(rows))
        inner = self.statistic.shape[1]
        for statistic, limit, value in zip(self.statistic, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and (len(node) and node[0] < inner):
                node = 2 * node + 1 + (rows[every, statistic[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
              bins: int = 64, least: float = 2.0) -> Trees:
    """Boost ``trees`` trees of ``depth`` splits on the logistic loss.

    Each statistic is cut into ``bins`` bins of equal counts; a split is chosen
    from sums of gradients in the bins.  ``least`` is the smallest sum of second
    derivatives on either side and also pulls leaf values towards zero.
    """
    inner, width = (1 << depth) - 1, rows.shape[1]
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
    bias = float(np.log(share / (1 - share)))
    shape = (trees, inner)
    out = Trees(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((trees, inner + 1)), bias)
    if not len(labels):
        return out
    cuts = np.quantile(rows, np.arange(1, bins) / bins, axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, f], rows[:, f], "left") for f in range(width)])
    total = np.full(len(rows), bias)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first = (1 << level) - 1
            for own in range(first, 2 * first + 1):
                here = np.flatnonzero(node == own)
                at = (binned[here] + np.arange(width) * bins).ravel()
                g, h = (np.bincount(at, np.repeat(v[here], width), width * bins).reshape(width, bins).cumsum(axis=1)
                        for v in (slope, curve))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + least) + rest_g**2 / (rest_h + least) - g[:, -1:]**2 / (h[:, -1:] + least)
                gain[(h < least) | (rest_h < least)] = 0
                gain[:, -1] = 0
                f, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[f, cut] > 0:
                    out.statistic[tree, own], out.limit[tree, own] = f, cuts[cut, f]
                node[here] = 2 * own + 1 + (rows[here, out.statistic[tree, own]] > out.limit[tree, own])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        out.value[tree] = rate * g / (h + least)
        total += out.value[tree, leaf]
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000) -> Trees:
    """Fit on about ``rows`` labelled documents at most; only their statistics reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(text_statistics(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["label", "values"])

    sample = labelled_texts(docs, labels, label, rows).mapInArrow(run, "label int, values array<double>").collect()
    found = np.array(sorted((*r["values"], r["label"]) for r in sample)).reshape(-1, len(STATISTICS) + 1)
    return fit_trees(found[:, :-1], found[:, -1])


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """(doc_id, score) of every row: the probability of good quality; NULL and empty texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(text_statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from three quarters of the ``labels``.

    Rows whose CRC-32 of the ``doc_id`` leaves 2 when divided by 4 are held out.
    A document is predicted to be good from a score of 0.7.
    """
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
