"""Small helpers shared by the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import math

from pyspark.sql import types as T

OBS_SCHEMA = T.StructType([
    T.StructField("company_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("reported_eps", T.DoubleType()),
    T.StructField("estimated_eps", T.DoubleType()),
    T.StructField("net_income", T.LongType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("average_shares", T.DoubleType()),
    T.StructField("income_from_continuing_operations", T.DoubleType()),
])


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def obs_rows(spark, rows):
    """Observation rows (symbol, date, reported, estimate, net_income[, sales]); other measures 10.0."""
    full = []
    for r in rows:
        sym, date, rep, est, ni = r[:5]
        sales = r[5] if len(r) > 5 else 10.0
        full.append((sym, d(date) if isinstance(date, str) else date, rep, est, ni, sales, 10.0, 10.0))
    return spark.createDataFrame(full, OBS_SCHEMA)


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 9)
    return v


def bag(df, cols=None):
    """Rows of a DataFrame as a sorted list of tuples with floats normalised."""
    cols = cols or df.columns
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


@contextlib.contextmanager
def partitions(spark, count):
    """Shuffle into exactly ``count`` partitions, so that small data spans as many segments."""
    settings = {"spark.sql.shuffle.partitions": str(count), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
