"""Best-fit packing of documents into training sequences of limited length.

Every piece of a document is a vector: its tokens, one document, and its
attention cost (tokens squared).  Every sequence is a bin with a capacity in
each of the three.  Pieces are placed from long to short; each goes to the bin
whose weighted residual vector is shortest after the placement, among the
bins where all three capacities hold, and opens a new bin only if there is
none.

Pieces are dealt to groups of about ``GROUP`` by a hash, and the groups are
packed in parallel.  A group of that size leaves at most a few bins partly
filled, so the number of sequences barely depends on the number of groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.encoding import encoder, tokenizer_file
from panelcast.sources.tables import stage

END_ID = 2
GROUP = 4000


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence and the weight of each in the choice of a bin.

    By default only the tokens bind: a sequence of ``tokens`` tokens can hold
    neither more documents nor a higher attention cost.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.1)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def document_pieces(docs: DataFrame, tokenizer: str, tokens: int = 1024, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): whole documents, or pieces of those over ``tokens`` tokens.

    Only the first piece of a cut document may be shorter than ``tokens``.  A
    NULL or empty text has only the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows, piece, start, length, sums = [], [], [], [], []
            for row, ids in enumerate(encode.encode(batch.column(1).to_pylist(), end_id)):
                cuts = [0, *range(len(ids) % tokens or tokens, len(ids) + 1, tokens)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    sums.append(zlib.crc32(ids[a:b].astype("<u4").tobytes()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(rows, pa.int64())), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; ``lengths`` must descend."""
    full = capacity.vector()
    scale = np.array(capacity.weights) / full**2
    tokens, documents, attention = (np.full(len(lengths), limit) for limit in full)
    bins, offsets = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    # Pieces as long as a sequence come first, and their bins are never searched.
    first = used = int(np.searchsorted(-lengths, -capacity.tokens, "right"))
    for i, size in enumerate(lengths[first:].tolist(), first):
        cost = size * size
        fits = first + np.flatnonzero(
            (tokens[first:used] >= size) & (documents[first:used] >= 1) & (attention[first:used] >= cost))
        if len(fits):
            left = (tokens[fits] - size) ** 2 * scale[0] + (documents[fits] - 1) ** 2 * scale[1]
            at = fits[np.argmin(left + (attention[fits] - cost) ** 2 * scale[2])]
        else:
            at, used = used, used + 1
        bins[i], offsets[i] = at, full[0] - tokens[at]
        tokens[at] -= size
        documents[at] -= 1
        attention[at] -= cost
    return bins, offsets


def packed(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Give every piece (``doc_id``, ``piece``, ``length``, more columns) its ``sequence_id`` and ``offset``.

    A piece longer than a sequence must have been cut before.  Sequence numbers
    are unique but not consecutive.  Pieces with equal keys are packed like any
    others; no pieces give no sequences.  Columns named ``sequence_id`` or
    ``offset`` are replaced.
    """
    if capacity.attention is not None and capacity.attention < capacity.tokens**2:
        raise ValueError("a full sequence of one document must fit the attention capacity")
    stored = stage(pieces.drop("sequence_id", "offset"), "pieces")
    groups = stored.count() // GROUP + 1
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    schema = T.StructType([
        *stored.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = best_fit(frame["length"].to_numpy(), capacity)
        frame["sequence_id"] = (int(key[0]) << 32) + bins
        frame["offset"] = offsets
        return frame

    return stored.groupBy(group).applyInPandas(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenize, cut and pack ``docs`` (``doc_id``, ``text``)."""
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    return packed(document_pieces(docs, path, capacity.tokens), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of the whole ``documents`` table."""
    return pack_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
