"""Declared schemas and readers for the two earnings feeds and the dashboard tables.

Feeds are always read with a declared schema: inference costs an extra pass
over every file and can type ``net_income`` as int in one load and bigint in
the next.  Tables live as ``<root>/<name>.parquet`` (or ``.csv``) under a data
folder given by the caller.
"""

from __future__ import annotations

import csv
import functools
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS_HISTORY = T.StructType([
    T.StructField("act_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("reported", T.DoubleType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

INCOME_STATEMENT = T.StructType([
    T.StructField("act_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("period", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("net_income", T.LongType()),
    T.StructField("average_shares", T.DoubleType()),
    T.StructField("income_from_continuing_operations", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Stored result table: the sink's contract (two EPS columns at four decimals).
RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("reported_eps", T.DecimalType(10, 4)),
    T.StructField("estimated_eps", T.DecimalType(10, 4)),
    T.StructField("net_income", T.LongType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("average_shares", T.DoubleType()),
    T.StructField("income_from_continuing_operations", T.DoubleType()),
    T.StructField("predicted_eps", T.DoubleType()),
    T.StructField("difference", T.DoubleType()),
])

SCENARIO_INPUTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("company_symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("estimated_eps", T.DoubleType()),
    T.StructField("net_income", T.DoubleType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("average_shares", T.DoubleType()),
    T.StructField("income_from_continuing_operations", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])

COMPARE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("company_symbol", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "eps_history": EPS_HISTORY,
    "income_statement": INCOME_STATEMENT,
    "eps_analysis": RESULTS,
    "scenario_inputs": SCENARIO_INPUTS,
    "compare_requests": COMPARE_REQUESTS,
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one named table from a data folder with its declared schema."""
    schema = SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema, optional=["loaded_at"])
    return spark.read.schema(schema).parquet(path)


# Blanks are part of a symbol ("ABC " is not "ABC"), empty text is quoted and NULL is not, and quotes are doubled.
_CSV = {
    "header": True, "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": '""',
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header, in the form that :func:`read_csv` reads back unchanged."""
    rows.write.options(**_CSV).csv(path)


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header row."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place"),
    ).where("_metadata.file_block_start = 0")
    found: dict[tuple[str, ...], list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "place").alias("header")).orderBy("file").toLocalIterator():
        found.setdefault(tuple(next(csv.reader([row["header"].lstrip("\ufeff")]))), []).append(row["file"])
    return found


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, optional: Sequence[str] = ()) -> DataFrame:
    """CSV files with a header row.  Without a schema, types are inferred.

    With a schema nothing is inferred: columns are matched by name, in each file on
    its own, and other columns are left out.  A file without a column of the
    schema is refused, unless the column is ``optional``; it is NULL then.  A
    value that does not fit its type fails the read.
    """
    # The reader stands an absent value for NULL, so its mark must differ from empty text.
    options = {**_CSV, "nullValue": "\u0000", "emptyValue": "", "multiLine": True, "lineSep": "\n"}
    if schema is None:
        return spark.read.options(**options).option("inferSchema", True).csv(path)
    parts = []
    for header, files in _headers(spark, path).items():
        missing = [name for name in schema.fieldNames() if name not in header and name not in optional]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        own = T.StructType([schema[name] if name in schema.fieldNames() else T.StructField(name, T.StringType()) for name in header])
        part = spark.read.schema(own).options(**options).option("mode", "FAILFAST").csv(files)
        parts.append(part.select(*[
            F.col(f"`{f.name}`") if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]))
    return functools.reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def eps_history(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, root, "eps_history", fmt)


def income_statement(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, root, "income_statement", fmt)


def results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eps_analysis")


def scenario_inputs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenario_inputs")


def compare_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "compare_requests")
