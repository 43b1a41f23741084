"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chosen(share: Column | float, *key: str) -> Column:
    """True for about ``share`` of the rows, decided by a hash of ``key``, so reruns choose the same rows."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(label, text) of about ``rows`` labelled documents at most; NULL labels and keys are left out.

    Only the sample's keys are broadcast, which ``rows`` bounds.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, rows / max(usable.count(), 1))
    sample = usable.where(chosen(share, "doc_id")).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
