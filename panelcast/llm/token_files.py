"""Token-id files: flat unsigned integers that training jobs map into memory.

A data set is a folder of parts in ascending ``doc_id`` order.  Each part has

* ``<part>.ids``: all token ids as little-endian unsigned integers, two bytes
  each if the vocabulary fits, else four;
* ``<part>.offsets``: little-endian unsigned 64-bit offsets, one more than
  documents, so document ``i`` has the ids from offset ``i`` to ``i + 1``;
* ``<part>.docs``: the documents' ids as signed 64-bit integers (NULL is the
  smallest one).

The manifest (a Parquet table with one row for each part) adds every part's
first document and first token in the whole data set, which are prefix sums
over the parts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.encoding import encoder, tokenizer_file
from panelcast.sources.tables import stage, workspace_root

END_ID = 2
_NULL_DOC = np.iinfo(np.int64).min
_PARTS = "part int, name string, width int, documents long, tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) into ``folder``; returns the manifest.

    Texts are sorted over the whole cluster by ``doc_id`` (NULLs first, repeated
    ids by text), so the parts follow one another.  A NULL or empty text has only the end
    id.  A retried task writes files of another name, and the manifest names
    the ones of the attempt that counted.  The folder may be in any store that
    Arrow can write to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        kind = np.dtype("<u2") if max(encode.vocabulary, end_id + 1) <= 1 << 16 else np.dtype("<u4")
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        store, root = fs.FileSystem.from_uri(folder)
        lengths, docs_seen, out = [], [], None
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}.ids")
            for ids in encode.encode(batch.column(1).to_pylist(), end_id):
                lengths.append(len(ids))
                out.write(ids.astype(kind).tobytes())
            docs_seen.append(batch.column(0).fill_null(int(_NULL_DOC)).to_numpy())
        if out is None:
            return
        out.close()
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype("<u8")
        for suffix, values in ((".offsets", offsets), (".docs", np.concatenate(docs_seen).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}{suffix}") as target:
                target.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([kind.itemsize], pa.int32()),
            "documents": pa.array([len(lengths)], pa.int64()), "tokens": pa.array([int(offsets[-1])], pa.int64())})

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = stage(ordered.mapInArrow(run, _PARTS), "token-parts")
    # One row for each part, never for each document.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stage(parts.select(
        "*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"first_{c[:-1]}") for c in ("documents", "tokens")],
    ), "token-manifest")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: mapped into memory on a local or mounted disk, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


def read_part(folder: str, name: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, offsets, token ids) of one part."""
    store, root = fs.FileSystem.from_uri(folder)
    return tuple(_mapped(store, f"{root}/{name}.{suffix}", kind)
                 for suffix, kind in (("docs", "<i8"), ("offsets", "<u8"), ("ids", f"<u{width}")))


def token_index(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files back: (doc_id, start, n_tokens, ids_crc32) of each document.

    ``start`` counts the ids of all earlier documents; the checksum covers the
    document's ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, offsets, ids = read_part(folder, row["name"], row["width"])
                for at in range(0, len(docs), 10_000):
                    limits = offsets[at:at + 10_001].astype(np.int64)
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(limits[:-1], limits[1:])]
                    own = np.asarray(docs[at:at + 10_000])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(own, pa.int64(), mask=own == _NULL_DOC),
                        "start": pa.array(limits[:-1] + row["first_token"], pa.int64()),
                        "n_tokens": pa.array(np.diff(limits), pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64())})

    parts = max(1, manifest.count())
    return manifest.repartitionByRange(parts, "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and index them as read back."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = os.path.join(workspace_root(spark), "panelcast", "token-files", uuid.uuid4().hex)
    manifest = write_token_files(docs, folder, tokenizer or tokenizer_file("word_bpe_49k.json"))
    return token_index(manifest, folder)
