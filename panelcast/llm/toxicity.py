"""Toxicity by a weighted pattern grammar over clauses.

Every word of a clause belongs to a class: insult (a lexicon of words and word
beginnings learned from labelled texts, each with a weight), threat, target
("you", "they"), negation, reporting verb or other.  A chain of small
finite-state transducers reads the classes in order.  The first turns insults
and threats that closely follow a negation into denied ones, unless a new
target stands between; the second turns those that closely follow a reporting
verb into quoted ones; the last collects what is left and names the clause's
pattern.  Composed, they are one transition table.

A document's evidence is the combined weight of its clauses in each pattern.
A logistic regression over the patterns turns that into a score, so how much
negation or reported speech excuses is learned as well.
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
from panelcast.llm.sampling import labelled_texts

# Closed word classes in English, German, French and Spanish.
THREATS = "kill hurt destroy burn hang beat töten schlagen vernichten tuer frapper brûler matar golpear quemar".split()
TARGETS = ("you your he him she her they them du dich dein ihr euch er ihn sie tu toi ton vous il elle ils "
           "tú ti te usted ustedes él ella ellos").split()
NEGATIONS = "not no never don't isn't aren't nicht kein keine nie ne pas jamais ni nunca jamás".split()
REPORTS = "said says wrote called quoted reported sagte sagt schrieb dit écrit dijo dice escribió".split()

# Word classes, and what the transducers write for covered insults and threats.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, DENIED, QUOTED = range(8)
PATTERNS = ("insult", "insult_target", "threat", "threat_target", "negated", "reported")
# Words after a negation or a reporting verb that it still covers.
NEGATION_REACH, REPORT_REACH = 3, 5

_LETTERS = np.array([97 <= b <= 122 or b >= 128 or b == 39 for b in range(256)])
_BREAKS = words_of.byte_class(b".,;:!?\n()\"")
# A lexicon entry must be right this often, and its counts e**SURPRISE times likelier than by chance:
# texts hold millions of different words and beginnings, some of which only toxic texts hold by luck.
SURE, SURPRISE = 0.9, 12.0
# Beginnings of a word count from four bytes on; 0 stands for the whole word.
_BEGINNINGS = (0, 4, 5, 6, 7, 8)
_MARKS = {
    words_of.word_hash(word): kind
    for kind, members in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
    for word in members
}
_MARK_HASHES = np.array(sorted(_MARKS), np.uint64)
_MARK_CLASSES = np.array([_MARKS[int(h)] for h in _MARK_HASHES])


@dataclass(frozen=True)
class Transducer:
    """Tables of the next state and the written symbol, by state and symbol read; reading starts in state 0."""

    following: np.ndarray
    written: np.ndarray

    def then(self, other: Transducer) -> Transducer:
        """One transducer that feeds what this one writes to ``other``."""
        count = len(other.following)
        own, theirs = np.divmod(np.arange(len(self.following) * count), count)
        passed = self.written[own]
        return Transducer(self.following[own] * count + other.following[theirs[:, None], passed], other.written[theirs[:, None], passed])

    def read(self, symbols: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(final state of each clause, symbol written for each word); a clause is ``symbols[first:last]``.

        All clauses are read at once, word by word.
        """
        order = np.argsort(first - last, kind="stable")
        start, length = first[order], (last - first)[order]
        state, out = np.zeros(len(first), int), symbols.copy()
        for place in range(int(length[0]) if len(length) else 0):
            going = int(np.searchsorted(-length, -place, "left"))
            at = start[:going] + place
            seen, now = symbols[at], state[:going]
            out[at] = self.written[now, seen]
            state[:going] = self.following[now, seen]
        final = np.empty_like(state)
        final[order] = state
        return final, out


def _scope(trigger: int, reach: int, written: int, end: int | None = None) -> Transducer:
    """Insults and threats up to ``reach`` words after ``trigger`` become ``written``; ``end`` closes the scope early."""
    state, symbol = np.indices((reach + 1, 8))
    following = np.where(symbol == trigger, reach, np.maximum(state - 1, 0))
    if end is not None:
        following[symbol == end] = 0
    return Transducer(following, np.where((state > 0) & ((symbol == INSULT) | (symbol == THREAT)), written, symbol))


# States of the collector: the strongest symbol so far (in this order), doubled for whether a target was seen.
_STRENGTH = (OTHER, DENIED, QUOTED, THREAT, INSULT)


def _collector() -> Transducer:
    state, symbol = np.indices((2 * len(_STRENGTH), 8))
    rank = np.array([_STRENGTH.index(s) if s in _STRENGTH else 0 for s in range(8)])[symbol]
    return Transducer(2 * np.maximum(state // 2, rank) + ((state % 2 == 1) | (symbol == TARGET)), symbol)


_SCOPES = _scope(NEGATION, NEGATION_REACH, DENIED, end=TARGET).then(_scope(REPORT, REPORT_REACH, QUOTED))
_CLAUSES = _SCOPES.then(_collector())
# Pattern of each collector state; -1 without insult or threat.
_NAMES = np.array([-1, -1, *[PATTERNS.index(n) for n in ("negated", "negated", "reported", "reported", "threat", "threat_target",
                                                        "insult", "insult_target")]])


def _classes(found: words_of.Words) -> np.ndarray:
    """Class of each word as far as the fixed lists know it."""
    at = np.minimum(np.searchsorted(_MARK_HASHES, found.hash), len(_MARK_HASHES) - 1)
    return np.where(_MARK_HASHES[at] == found.hash, _MARK_CLASSES[at], OTHER)


def _clauses(piece: words_of.Slice, found: words_of.Words) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges of the clauses; one ends at a mark of punctuation or with its document."""
    breaks = np.concatenate(([0], np.cumsum(_BREAKS[piece.data])))[found.start] + found.doc
    first = np.flatnonzero(np.diff(breaks, prepend=-1))
    return first, np.append(first[1:], len(breaks)) if len(first) else first


def _features(found: words_of.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, hashes) of the words themselves and of their beginnings."""
    length = found.end - found.start
    for size in _BEGINNINGS:
        if size:
            long = np.flatnonzero(length > size)
            part = words_of.Words(found.doc[long], found.start[long], found.end[long], found.hash[long], found.sums)
            yield long, words_of.mix(part.hash_to(part.start + size) + np.uint64(size))
        else:
            yield np.arange(len(length)), found.hash


@dataclass(frozen=True)
class Grammar:
    """Insult lexicon (sorted hashes and weights from 0 to 1) and the regression over the patterns."""

    lexicon: np.ndarray
    weights: np.ndarray
    pattern_weights: np.ndarray
    bias: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Combined clause weight of each text in each pattern, one row for each text."""
        out = [np.zeros((0, len(PATTERNS)))]
        for piece in words_of.slices(pc.utf8_lower(texts.fill_null(""))):
            documents = piece.last - piece.first
            found = words_of.words(piece, _LETTERS, lower=False)
            insult = np.zeros(len(found.doc))
            for word, hashed in _features(found):
                at = np.minimum(np.searchsorted(self.lexicon, hashed), max(len(self.lexicon) - 1, 0))
                hit = self.lexicon[at] == hashed if len(self.lexicon) else np.zeros(len(hashed), bool)
                np.maximum.at(insult, word[hit], self.weights[at[hit]])
            classes = np.where(insult > 0, INSULT, _classes(found))
            weight = np.where(insult > 0, insult, np.where(classes == THREAT, 0.5, 0))
            table = np.zeros((documents, len(PATTERNS)))
            first, last = _clauses(piece, found)
            if len(first):
                heaviest = np.maximum.reduceat(weight, first)
                matched = heaviest > 0
                first, last, heaviest = first[matched], last[matched], heaviest[matched]
                names = _NAMES[_CLAUSES.read(classes, first, last)[0] % len(_NAMES)]
                # Independent evidence: 1 - product of (1 - weight).
                np.add.at(table, (found.doc[first], names), np.log1p(-np.minimum(heaviest, 0.99)))
            out.append(-np.expm1(table))
        return np.concatenate(out)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.evidence(texts) @ self.pattern_weights + self.bias)))


def _learn_lexicon(sample: DataFrame, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and beginnings that mark toxic texts: weight is how much surer they make the label.

    Words that would be denied or quoted as insults do not count, so an insult is
    learned however often harmless texts deny or quote it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_numpy()
            row = 0
            for piece in words_of.slices(pc.utf8_lower(batch.column(1).fill_null(""))):
                found = words_of.words(piece, _LETTERS, lower=False)
                own = label[row:row + piece.last - piece.first]
                row += piece.last - piece.first
                # Read every word that has no other class as an insult: what stays one is neither denied nor quoted.
                classes = _classes(found)
                classes[classes == OTHER] = INSULT
                plain = _SCOPES.read(classes, *_clauses(piece, found))[1] == INSULT
                for word, hashed in _features(found):
                    word, hashed = word[plain[word]], hashed[plain[word]]
                    doc = found.doc[word]
                    order = np.lexsort((doc, hashed))
                    h, d = hashed[order], doc[order]
                    once = np.concatenate(([True], (h[1:] != h[:-1]) | (d[1:] != d[:-1]))) if len(h) else np.zeros(0, bool)
                    keys, at = np.unique(h[once], return_inverse=True)
                    toxic = np.bincount(at, own[d[once]], len(keys)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(keys)))],
                        ["feature", "toxic", "texts"])

    counts = sample.mapInArrow(run, "feature long, toxic long, texts long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    share = sample.agg(F.avg("label")).first()[0] or 0.5
    sure = (F.col("toxic") - 0.5) / (F.col("texts") + 0.5)
    # How many times likelier the counts are than by chance, as a logarithm.
    surprise = F.col("toxic") * F.log(sure / share) + (F.col("texts") - F.col("toxic")) * F.log((1 - sure) / (1 - share))
    rows = counts.where("toxic > 0").withColumn("sure", sure).withColumn("surprise", surprise) \
        .where((F.col("sure") > SURE) & (F.col("surprise") > SURPRISE)) \
        .orderBy(F.desc("surprise"), "feature").limit(entries).collect()
    hashes = np.array([r["feature"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array([r["sure"] for r in rows], float)[order]


def _regress(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps; the intercept is not shrunk."""
    full = np.column_stack([rows, np.ones(len(rows))])
    penalty = np.diag([ridge] * rows.shape[1] + [1e-6])
    weights = np.zeros(full.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(full @ weights, -30, 30)))
        step = np.linalg.solve((full * (p * (1 - p))[:, None]).T @ full + penalty, full.T @ (labels - p) - penalty @ weights)
        weights = weights + np.clip(step, -4, 4)
    return weights[:-1], float(weights[-1])


def fit_grammar(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 20_000,
                entries: int = 20_000) -> Grammar:
    """Learn lexicon and pattern weights from about ``rows`` labelled documents at most.

    A word enters the lexicon if most texts that hold it are toxic, and too many
    for chance; ``entries`` bounds the lexicon.  Without labelled texts every
    score is 0.5.
    """
    sample = labelled_texts(docs, labels, label, rows)
    lexicon, weights = _learn_lexicon(sample, entries)
    draft = Grammar(lexicon, weights, np.zeros(len(PATTERNS)), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(draft.evidence(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["label", "values"])

    found = np.array(sorted((*r["values"], r["label"]) for r in
                            sample.mapInArrow(run, "label int, values array<double>").collect()))
    if not len(found):
        return draft
    return Grammar(lexicon, weights, *_regress(found[:, :-1], found[:, -1]))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score, patterns) of every row; NULL and empty texts match nothing.

    ``patterns`` lists the kinds of clauses that matched.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    names = np.array(PATTERNS, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = shared.value.evidence(batch.column(1))
            scores = 1 / (1 + np.exp(-(evidence @ shared.value.pattern_weights + shared.value.bias)))
            matched = pa.array([list(names[row > 0]) for row in evidence], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), matched],
                                             ["doc_id", "score", "patterns"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, patterns array<string>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from four fifths of the ``labels``.

    Rows whose CRC-32 of the ``doc_id`` is divisible by 5 are held out.
    """
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_toxicity(docs, fit_grammar(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "patterns")
