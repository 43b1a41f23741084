"""Shards along a Hilbert curve through the documents' metadata.

Sorting by one column keeps only that column's values close together.  Here
several columns are cut into levels of equal row counts, the levels are the
coordinates of a cell, and rows are ordered by the cell's place on a Hilbert
curve.  Neighbours on the curve are neighbours in every dimension, so each run
of rows covers a narrow range of all columns, and a filter on any of them can
skip most files.  All steps are DataFrame functions.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.ordering import global_position

BITS = 4


def _numbered(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add an ordered number for any column: the value itself, or for text the rank of its distinct value."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.NumericType):
        return df.withColumn(name, F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double")))
    if isinstance(kind, (T.DateType, T.TimestampType)):
        return df.withColumn(name, F.col(column).cast("timestamp").cast("double"))
    values = df.select(F.col(column).alias("__value")).where("__value is not null").distinct()
    ranks = global_position(values, [F.col("__value")], name).withColumn(name, F.col(name).cast("double"))
    return df.join(ranks, F.col(column) == F.col("__value"), "left").drop("__value")


def hilbert_index(df: DataFrame, levels: Sequence[str], bits: int = BITS, name: str = "curve") -> DataFrame:
    """Add the place on the Hilbert curve of the cell with coordinates ``levels`` (0 to 2**bits - 1).

    Works from the highest bit down: each step mirrors or swaps the lower bits
    as the curve turns, then the coordinates are Gray-decoded and interleaved.
    """
    axes = [f"__axis{i}" for i in range(len(levels))]
    df = df.withColumns({a: F.col(c).cast("long") for a, c in zip(axes, levels)})
    first = F.col(axes[0])
    for bit in range(bits - 1, 0, -1):
        low = F.lit((1 << bit) - 1)
        for axis in axes:
            own = F.col(axis)
            turned = own.bitwiseAND(F.lit(1 << bit)) != 0
            swap = first.bitwiseXOR(own).bitwiseAND(low)
            changed = {axes[0]: F.when(turned, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))}
            if axis != axes[0]:
                changed[axis] = F.when(turned, own).otherwise(own.bitwiseXOR(swap))
            df = df.withColumns(changed)
    for before, axis in zip(axes, axes[1:]):
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    last, flips = F.col(axes[-1]), F.lit(0).cast("long")
    for bit in range(bits - 1, 0, -1):
        flips = flips.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << bit)) != 0, (1 << bit) - 1).otherwise(0))
    df = df.withColumn("__flips", flips)
    place = F.lit(0).cast("long")
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place * 2 + F.shiftright(F.col(axis).bitwiseXOR(F.col("__flips")), bit).bitwiseAND(F.lit(1))
    return df.withColumn(name, place).drop(*axes, "__flips")


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], key: str, shards: int, bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard) to every row.

    Shards are runs of the curve order, with row counts at most one apart.
    Each dimension's level cuts are quantiles over all rows; a NULL or NaN is
    on the lowest level.  Text is ordered by its whole value.  Rows in one cell are
    ordered by ``key``; rows that repeat a key stand next to each other in any
    order.  With fewer rows than shards, some shards stay empty.  Columns named
    ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    numbers = df
    for i, column in enumerate(dimensions):
        numbers = _numbered(numbers, column, f"__number{i}")
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    # 2**bits - 1 cut points for each dimension.
    cuts = numbers.agg(*[F.percentile_approx(f"__number{i}", shares, 10_000) for i in range(len(dimensions))]).first()
    levels = {}
    for i in range(len(dimensions)):
        above = [F.when(F.col(f"__number{i}") > cut, 1).otherwise(0) for cut in cuts[i] or []]
        levels[f"__level{i}"] = sum(above, F.lit(0))
    placed = hilbert_index(numbers.withColumns(levels), list(levels), bits, "__curve")
    placed = placed.select(*df.columns, "__curve")
    ordered = global_position(placed, [F.col("__curve"), F.col(key)], "__position", start=0)
    rows = ordered.count()
    shard = F.expr(f"__position * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    return (
        ordered.withColumn("shard", shard).withColumn("slot", F.col("__position") - first)
        .withColumn("shard", F.col("shard").cast("int")).drop("__curve", "__position")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every row of the ``documents`` table with its shard, ordered by source, language and length.

    ``size`` is the text's UTF-8 bytes plus 16 for the row; a NULL text counts
    as empty.  The shards' row counts are at most one apart (``law``), so
    ``grown_shard``, the place with one more shard, does not apply.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        "source", "lang", "n_chars")
    return hilbert_shards(rows, ["source", "lang", "n_chars"], "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "n_chars")
