"""The jobs over a whole documents table, against plain Python over the same rows.

Besides the given documents the table holds odd rows and personal data that are made up for the tests.
"""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import language, packing, personal_data, quality, sharding, token_files, toxicity
from panelcast.llm.encoding import tokenizer_file

MADE_UP = [
    None, "", " \n\t ", "12345 !?", "mail a.b+c@ex-ample.co.uk, x@y or d@e.f.", "from 10.0.0.255 to 256.1.1.1 and 1.2.3.4.5",
    "card 4111 1111-1111 1111, not 4111 1111 1111 1112", "call +49 (30) 1234-5678 or +1 23", "é 😀 j@k.lm 😀 0.0.0.0",
    "word " * 3000,
]


@pytest.fixture(scope="module")
def rows(spark, tiny_dir, tmp_path_factory):
    """The folder of the tables, and doc_id and text of every row."""
    folder = str(tmp_path_factory.mktemp("tables"))
    given = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    added = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(MADE_UP)], "doc_id long, text string")
    docs = given.unionByName(added.select(F.col("doc_id").cast(given.schema["doc_id"].dataType), "text"), allowMissingColumns=True)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.read.parquet(os.path.join(tiny_dir, "labels.parquet")).write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, {r["doc_id"]: r["text"] for r in docs.collect()}


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_every_document_in_order(spark, rows):
    folder, texts = rows
    tokenizer, start, want = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0, []
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), checksum(ids)))
        start += len(ids)
    found = token_files.encoded_documents(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == want


def test_sequences_hold_every_token_once(spark, rows):
    folder, texts = rows
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    total = 0
    for doc, own in pieces.items():
        ids = [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        own.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 1024)))
        assert all(r["length"] == 1024 for r in own[1:])
        at = 0
        for r in own:
            assert r["start"] == at and r["ids_crc32"] == checksum(ids[at:at + r["length"]])
            at += r["length"]
        assert at == len(ids)
        total += at
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= -(-total // 1024) * 1.02 + 1


def test_shards_are_even_and_gapless(spark, rows):
    folder, texts = rows[0], dict(rows[1])
    slots = collections.defaultdict(list)
    for r in sharding.document_shards(spark, folder).collect():
        data = (texts.pop(r["doc_id"]) or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert not texts and set(slots) == set(range(40))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def luhn(digits):
    doubled = [2 * int(d) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    """The four base kinds by their patterns: (start, order of the kind, kind, end)."""
    def digits(found):
        return re.sub("[^0-9]", "", found)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return sorted((m.start(), order, kind, m.end()) for order, (kind, (pattern, valid)) in enumerate(kinds.items())
                  for m in re.finditer(pattern, text) if valid(m.group()))


def test_personal_data_equals_the_plain_patterns(spark, rows):
    folder, texts = rows[0], dict(rows[1])
    seen = collections.Counter()
    for r in personal_data.document_personal_data(spark, folder).collect():
        spans = plain_spans(texts.pop(r["doc_id"]) or "")
        counts = collections.Counter(kind for _, _, kind, _ in spans)
        seen += counts
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert [r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [counts[k] for k in ("email", "ip", "card", "phone")]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(","))
    assert not texts and len(seen) == 4


def changed_tables(spark, folder, target, name, column, held_out, value):
    """The same tables in another folder, with ``column`` of ``name`` replaced in the held-out (or the other) rows."""
    for table in ("documents", "labels"):
        df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
        if table == name:
            df = df.withColumn(column, F.when(held_out, value).otherwise(F.col(column)).cast(df.schema[column].dataType))
        df.write.parquet(os.path.join(target, f"{table}.parquet"))
    return target


@pytest.mark.parametrize("job, divisor, rest, table, column, limit", [
    (language.document_languages, 4, 2, "documents", "lang", None),
    (toxicity.document_toxicity, 5, 0, "labels", "toxic", 0.5),
    (quality.document_quality, 4, 2, "labels", "quality", 0.7),
])
def test_held_out_labels_are_never_learned(spark, rows, tmp_path, job, divisor, rest, table, column, limit):
    folder, texts = rows
    value = F.lit("made-up") if column == "lang" else 1 - F.col(column)
    held_out = F.crc32(F.col("doc_id").cast("string")) % divisor == rest
    found = {r["doc_id"]: r for r in job(spark, folder).collect()}
    assert set(found) == set(texts)
    for doc, r in found.items():
        assert r["held_out"] == (remainder(doc, divisor) == rest) and 0 <= r["score"] <= 1
        if limit is None:
            assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[doc] or ""))
        else:
            assert r["predicted"] == int(r["score"] >= limit)
    other = {r["doc_id"]: r for r in job(spark, changed_tables(
        spark, folder, str(tmp_path / "held"), table, column, held_out, value)).collect()}
    assert other == found
    learned = {r["doc_id"]: r for r in job(spark, changed_tables(
        spark, folder, str(tmp_path / "learned"), table, column, ~held_out, value)).collect()}
    assert learned != found
