"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it kept, with the
columns of ``docs``; the last one returns packed pieces.  ``run`` writes every
stage's result to the shared folder and hands that copy to the next one, so a
lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.contamination import contaminated
from panelcast.llm.language import UNKNOWN, fit_languages, identify_languages
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.llm.personal_data import personal_data
from panelcast.sources.tables import stage

# Below this score a text resembles none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.3


def _wrapped(docs: DataFrame) -> DataFrame:
    """``row`` (all columns) and ``text``, so that columns an operator adds never replace the documents' own."""
    return docs.select(F.struct("*").alias("row"), "text")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts in a language that the labelled documents hold; texts without letters go."""
    found = identify_languages(_wrapped(docs), fit_languages(docs))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    found = stage(contaminated(docs, benchmark), "contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, as in ``[EMAIL]``; no document goes."""
    found = personal_data(_wrapped(docs))
    new = {"text": F.col("masked_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("masked_text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``.

    NULL, empty and letterless texts go in the first stage.  Of repeated rows, one
    document's worth stays: rows that share the kept ``doc_id`` all stay.  An
    empty table gives no sequences.  Further columns of ``documents`` pass
    through all stages but the last, whatever their names.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
