"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "iban")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried once, from its start, so long runs stay linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

# Words that make a kind likelier when they stand shortly before a span.
CONTEXT = {
    "email": ("mail", "contact", "write", "address"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
}
CONTEXT_CHARS = 40
_SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType()),
]))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Check digit of payment cards: every second digit from the right counts double."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(number: str) -> bool:
    """Check digits of bank accounts: the rotated number, letters as 10 to 35, leaves 1."""
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        # Leading zeros go first: a part can be longer than a number may be.
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if 15 <= len(number := m[0].replace(" ", "")) <= 34 and mod_97(number):
            yield "iban", *m.span()


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans of a text, by start and kind; offsets count code points."""
    spans = []
    for kind, start, end in _proposed(text or ""):
        near = text[max(0, start - CONTEXT_CHARS):start].lower()
        score = _SCORES[kind] + (0.1 if any(word in near for word in CONTEXT[kind]) else 0.0)
        spans.append(Span(kind, start, end, round(score, 2)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans share the first one's."""
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]]) if spans else text


def personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` (kind, start, end, score) and ``masked_text`` to ``docs``, which has a ``text`` column.

    NULL and empty texts have no spans, and their masked text is the same as
    their text.  Existing columns of these two names are replaced.
    """
    docs = docs.drop("spans", "masked_text")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found = [find_spans(text) for text in texts]
            spans = pa.array([[s._asdict() for s in own] for own in found], kind)
            clean = pa.array([masked(text, own) for text, own in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, spans, clean], [*batch.schema.names, "spans", "masked_text"])

    schema = T.StructType([
        *docs.schema.fields, T.StructField("spans", SPANS), T.StructField("masked_text", T.StringType())])
    return docs.mapInArrow(run, schema)


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in the whole ``documents`` table.

    ``spans`` lists ``kind:start:end`` of all spans; ``base_sha256`` is the hash
    of that list for e-mail addresses, IP addresses, cards and phones only.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    found = personal_data(docs).select("doc_id", "spans")
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts[:4], F.sha2(_listed(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        counts[4])
