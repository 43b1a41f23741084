"""Language identification with a string kernel.

Two texts are similar if they contain the same short letter sequences, however
often: the blended-spectrum presence kernel counts the n-grams of two to four
bytes that both contain, divided by the root of the product of their own
counts.  A sample of texts serves as Nyström landmarks; their kernel values,
whitened by the landmarks' own kernel matrix, are the features of one ridge
regression for each language.  As the kernel is a dot product of presence
vectors, landmarks and regressions fold into one matrix, and a batch of texts
is scored by one matrix product.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import text as words_of
from panelcast.llm.sampling import chosen

UNKNOWN = "und"
GRAMS = (2, 3, 4)
BITS = 15

_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def _presence(texts: pa.Array, rows: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(has ASCII letters, presence vectors) of up to ``rows`` texts at a time.

    Letters count without case; everything else is a blank, so n-grams also
    show how words begin and end.
    """
    size = 1 << BITS
    for piece in words_of.slices(pc.utf8_lower(texts.fill_null(""))):
        data = _LETTERS[piece.data]
        hashed, code = [], data
        for n in range(2, max(GRAMS) + 1):
            code = (code[:-1] << np.uint32(8)) | data[n - 1:] if len(code) else code
            hashed.append((code * np.uint32(0x9E3779B1) ^ np.uint32(n * 0x1B873593)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BITS))
        plain = np.concatenate(([0], np.cumsum((data >= 97) & (data <= 122))))
        letters = plain[piece.offsets[1:]] > plain[piece.offsets[:-1]]
        documents = piece.last - piece.first
        for at in range(0, documents, rows):
            block = np.zeros((min(rows, documents - at), size), np.float32)
            for row in range(len(block)):
                first, last = piece.offsets[at + row], piece.offsets[at + row + 1]
                for n, codes in zip(GRAMS, hashed):
                    block[row, codes[first:max(first, last - n + 1)]] = 1
            yield letters[at:at + rows], block


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` maps a presence vector, scaled to length one, to a score for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without any letter."""
        labels, scores = [], []
        for letters, block in _presence(texts):
            count = block.sum(axis=1)
            values = (block @ self.weights) / np.sqrt(np.maximum(count, 1))[:, None] + self.bias
            best = values.argmax(axis=1) if self.languages else np.zeros(len(block), int)
            for row, (own, plain) in enumerate(zip(best, letters)):
                known = self.languages and (plain or any(map(str.isalpha, texts[len(labels)].as_py() or "")))
                labels.append(self.languages[own] if known else UNKNOWN)
                scores.append(float(np.clip(values[row, own], 0, 1)) if known else 0.0)
        return labels, np.array(scores)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared n-grams of every pair of packed presence vectors, unpacked a few columns at a time."""
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, left.shape[1], 128):
        a, b = (np.unpackbits(side[:, at:at + 128], axis=1).astype(np.float32) for side in (left, right))
        total += a @ b.T
    return total


def fit_languages(labelled: DataFrame, key: str = "doc_id", rows: int = 4800, landmarks: int = 800,
                  ridge: float = 1e-4, most: int = 1000) -> LanguageModel:
    """Fit on a sample of ``labelled`` (``key``, ``lang``, ``text``) with equal shares for all languages.

    ``rows`` bounds the sample and ``landmarks`` the part of it that texts are
    compared with.  Rows without language or text are left out.  ``most`` bounds
    the number of languages learned; with more in the labels, the most frequent
    ones are learned.  The tasks return packed presence vectors, never texts.
    """
    usable = labelled.where("lang is not null and length(text) > 0")
    counts = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most).collect()
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 1), np.float32), np.zeros(1, np.float32))
    quota = rows / len(languages)
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, quota / r["count"]))])
    sample = usable.where(chosen(F.coalesce(share[F.col("lang")], F.lit(0.0)), key)).select(
        F.xxhash64(key).alias("place"), "lang", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(row > 0).tobytes() for _, block in _presence(batch.column(2)) for row in block]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             ["place", "lang", "grams"])

    found = sorted(sample.mapInArrow(run, "place long, lang string, grams binary").collect())
    wanted = np.array([[r["lang"] == name for name in languages] for r in found], float)

    packed = np.frombuffer(b"".join(r["grams"] for r in found), np.uint8).reshape(len(found), -1)
    scale = 1 / np.sqrt(np.maximum(np.bitwise_count(packed).sum(axis=1), 1))
    # Landmarks in turn from each language.
    turn = (np.cumsum(wanted, axis=0) * wanted).sum(axis=1)
    chosen_marks = np.argsort(turn, kind="stable")[:landmarks]
    marks = packed[chosen_marks]
    kernel = _products(packed, marks) * scale[:, None] * scale[chosen_marks]
    values, axes = np.linalg.eigh(kernel[chosen_marks])
    good = values > 1e-6 * values[-1]
    whiten = axes[:, good] / np.sqrt(values[good])
    features = kernel @ whiten
    centre, bias = features.mean(axis=0), wanted.mean(axis=0)
    centred = features - centre
    solved = np.linalg.solve(centred.T @ centred + ridge * len(found) * np.eye(good.sum()), centred.T @ (wanted - bias))
    shares = (scale[chosen_marks][:, None] * (whiten @ solved)).astype(np.float32)
    weights = np.concatenate([
        np.unpackbits(marks[:, at:at + 128], axis=1).astype(np.float32).T @ shares for at in range(0, marks.shape[1], 128)])
    return LanguageModel(languages, weights, (bias - centre @ solved).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs``, which has a ``text`` column.

    Columns of these names are replaced.  NULL, empty and letterless texts get
    ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "lang_score")
    place = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = shared.value.predict(batch.column(place))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{columns}, lang_pred string, lang_score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from three quarters of its ``lang`` labels.

    Rows whose CRC-32 of the ``doc_id`` leaves 2 when divided by 4 are held out.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
