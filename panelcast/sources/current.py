"""Current-version tables of the two feeds: upserts that keep the latest load of each key.

A feed sends rows again when a company restates a period.  The current table
holds, per key, the row with the greatest ``loaded_at``.  Merging is a
``max_by`` aggregation over the old content and the new rows, so:

* loads merged in any order or grouping give the same table (max is
  associative and commutative);
* merging the same rows again changes nothing;
* an older row never replaces a newer one.

Partial aggregation keeps a key that is sent millions of times from landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.tables import VersionedTable

EPS_KEY = ["company_symbol", "date"]
INCOME_KEY = ["company_symbol", "date", "period"]

EPS_CURRENT = T.StructType([
    T.StructField("company_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("reported_eps", T.DoubleType()),
    T.StructField("estimated_eps", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

INCOME_CURRENT = T.StructType([
    T.StructField("company_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("period", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("net_income", T.LongType()),
    T.StructField("average_shares", T.DoubleType()),
    T.StructField("income_from_continuing_operations", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def eps_current_rows(eps: DataFrame) -> DataFrame:
    """EPS feed rows in current-table shape; rows with a NULL symbol or date are ignored."""
    return eps.where(F.col("act_symbol").isNotNull() & F.col("date").isNotNull()).select(
        F.col("act_symbol").alias("company_symbol"), "date",
        F.col("reported").alias("reported_eps"), F.col("estimate").alias("estimated_eps"), "loaded_at",
    )


def income_current_rows(income: DataFrame) -> DataFrame:
    return income.where(F.col("act_symbol").isNotNull() & F.col("date").isNotNull()).select(
        F.col("act_symbol").alias("company_symbol"), "date", "period", "sales", "net_income",
        "average_shares", "income_from_continuing_operations", "loaded_at",
    )


def _latest(rows: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Latest row per key; among equal ``loaded_at`` the greatest row wins, so merges commute."""
    others = [c for c in columns if c not in key]
    order = F.struct(F.col("loaded_at"), *[F.col(c) for c in others if c != "loaded_at"])
    packed = F.struct(*[F.col(c) for c in others])
    return (
        rows.groupBy(*key)
        .agg(F.max_by(packed, order).alias("__r"))
        .select(*key, *[F.col(f"__r.{c}").alias(c) for c in others])
        .select(*columns)
    )


def eps_current(eps: DataFrame) -> DataFrame:
    """The current EPS table built from all loads at once."""
    return _latest(eps_current_rows(eps), EPS_KEY, EPS_CURRENT.fieldNames())


def income_current(income: DataFrame) -> DataFrame:
    return _latest(income_current_rows(income), INCOME_KEY, INCOME_CURRENT.fieldNames())


def feed_as_of(eps: DataFrame, as_of) -> DataFrame:
    """The current EPS table as it stood at ``as_of``: only loads at or before it count.

    ``as_of`` is a timestamp, or ISO text; text without an offset is read in
    the session time zone, so pass e.g. ``2015-01-01T00:00:00Z`` for UTC.
    """
    return eps_current(eps.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp")))


class CurrentTable:
    """A stored current-version table that feed loads are merged into."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: T.StructType):
        # Partitioned by the period's calendar year: a load rewrites only the
        # years it touches (mostly recent ones, plus restated and late periods).
        self.table = VersionedTable(spark, root, schema, partition_by=lambda: F.year("date"))
        self.key = key
        self.schema = schema

    @classmethod
    def eps(cls, spark: SparkSession, root: str) -> CurrentTable:
        return cls(spark, root, EPS_KEY, EPS_CURRENT)

    @classmethod
    def income(cls, spark: SparkSession, root: str) -> CurrentTable:
        return cls(spark, root, INCOME_KEY, INCOME_CURRENT)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, rows: DataFrame) -> int:
        """Upsert rows already in current-table shape; returns the new version."""
        cols = self.schema.fieldNames()

        def combine(old: DataFrame, new: DataFrame) -> DataFrame:
            return _latest(old.select(*cols).unionByName(new.select(*cols)), self.key, cols)

        return self.table.rewrite_partitions(rows.select(*cols), combine)
