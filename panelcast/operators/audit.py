"""Feed audits: repeated keys, unjoinable rows, one-sided keys and stale results.

These expose what the exact-key inner join of the two feeds silently does
(fan-out on repeated keys, dropped keys present in one feed only) before any
feature work runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.earnings import latest_version
from panelcast.operators.panel import entity_scan

FEEDS = ("eps_history", "income_statement")
MAX_SYMBOL_LENGTH = 20
# Feed rows that one task groups at a time; nearly all are distinct, so it keeps them in memory.
ROWS_PER_TASK = 1_000_000


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("act_symbol").isNotNull() & F.col("date").isNotNull())


def in_small_parts(feed: DataFrame) -> DataFrame:
    """The rows dealt out by chance to tasks of a bounded number of rows; small feeds are read in such parts anyway."""
    parts = feed.count() // ROWS_PER_TASK
    if parts <= feed.sparkSession.sparkContext.defaultParallelism:
        return feed
    return feed.withColumn("__spread", F.rand(1)).repartition(parts, "__spread").drop("__spread")


def key_audit(feed: DataFrame, name: str) -> DataFrame:
    """Keys of one feed that occur more than once, with row and version counts.

    Versions are distinct rows without ``loaded_at`` (NULL equals NULL and NaN
    equals NaN, as in grouping).  The distinct count is a two-level
    aggregation, so a key repeated millions of times never sits in one task.
    A task's memory follows the rows it groups first, so large feeds are dealt
    out in small parts, whatever the size of their files.
    """
    value_cols = [c for c in feed.columns if c not in ("act_symbol", "date", "loaded_at")]
    keyed = in_small_parts(_keyed(feed))
    per_version = keyed.groupBy("act_symbol", "date", *value_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min("loaded_at").alias("__lo"), F.max("loaded_at").alias("__hi")
    )
    return (
        per_version.groupBy("act_symbol", "date")
        .agg(
            F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("version_count"),
            F.min("__lo").alias("first_loaded_at"), F.max("__hi").alias("last_loaded_at"),
        )
        .where(F.col("row_count") > 1)
        .select(
            F.lit(name).alias("feed"), F.col("act_symbol").alias("company_symbol"), "date",
            F.col("row_count").cast("long").alias("row_count"), "version_count",
            "first_loaded_at", "last_loaded_at",
        )
    )


def feed_key_audit(eps: DataFrame, income: DataFrame) -> DataFrame:
    return key_audit(eps, "eps_history").unionByName(key_audit(income, "income_statement"))


FEED_KEY_AUDIT_SQL = """
WITH e AS (
  SELECT act_symbol, date, count(*) AS row_count, count(DISTINCT (reported, estimate)) AS version_count,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM eps_history WHERE act_symbol IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
), i AS (
  SELECT act_symbol, date, count(*) AS row_count,
         count(DISTINCT (period, sales, net_income, average_shares, income_from_continuing_operations)) AS version_count,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM income_statement WHERE act_symbol IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT 'eps_history' AS feed, act_symbol AS company_symbol, date, row_count, version_count,
       first_loaded_at, last_loaded_at FROM e
UNION ALL
SELECT 'income_statement', act_symbol, date, row_count, version_count, first_loaded_at, last_loaded_at FROM i
"""


def quarantine_reason() -> F.Column:
    """First failed check of a feed row, or NULL when the row can join and be stored."""
    sym = F.col("act_symbol")
    # Any leading or trailing white space (not only blanks), then upper case.
    canonical = F.upper(F.regexp_replace(sym, r"^\s+|\s+$", ""))
    return (
        F.when(sym.isNull(), F.lit("null_symbol"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(sym != canonical, F.lit("symbol_not_canonical"))
        .when(F.char_length(sym) > MAX_SYMBOL_LENGTH, F.lit("symbol_too_long"))
    )


def split_feed_rows(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass every check, unchanged; failing rows with their reason)."""
    tagged = feed.withColumn("__reason", quarantine_reason())
    good = tagged.where(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return good, bad


def feed_row_quarantine(eps: DataFrame, income: DataFrame) -> DataFrame:
    """Every feed row whose key cannot join or cannot be stored, with the first reason."""
    out = []
    for name, feed in zip(FEEDS, (eps, income)):
        _, bad = split_feed_rows(feed)
        out.append(bad.select(F.lit(name).alias("feed"), "reason", "act_symbol", "date", "loaded_at"))
    return out[0].unionByName(out[1])


FEED_ROW_QUARANTINE_SQL = r"""
WITH r AS (
  SELECT 'eps_history' AS feed, act_symbol, date, loaded_at FROM eps_history
  UNION ALL SELECT 'income_statement', act_symbol, date, loaded_at FROM income_statement
), t AS (
  SELECT feed, CASE
    WHEN act_symbol IS NULL THEN 'null_symbol'
    WHEN date IS NULL THEN 'null_date'
    WHEN act_symbol <> upper(regexp_replace(act_symbol, '^\s+|\s+$', '', 'g')) THEN 'symbol_not_canonical'
    WHEN length(act_symbol) > 20 THEN 'symbol_too_long' END AS reason,
    act_symbol, date, loaded_at
  FROM r
)
SELECT * FROM t WHERE reason IS NOT NULL
"""


def unmatched_feed_keys(eps: DataFrame, income: DataFrame) -> DataFrame:
    """Keys present in exactly one feed, with their row count there.

    Both sides are reduced to one row per key before the full outer join, so
    a repeated key never skews it.
    """
    e = _keyed(eps).groupBy("act_symbol", "date").agg(F.count(F.lit(1)).alias("__ne"))
    i = _keyed(income).groupBy("act_symbol", "date").agg(F.count(F.lit(1)).alias("__ni"))
    both = e.join(i, ["act_symbol", "date"], "full_outer")
    one_sided = both.where(F.col("__ne").isNull() | F.col("__ni").isNull())
    return one_sided.select(
        F.when(F.col("__ne").isNotNull(), F.lit("eps_history")).otherwise(F.lit("income_statement")).alias("feed"),
        F.col("act_symbol").alias("company_symbol"), "date",
        F.coalesce("__ne", "__ni").alias("row_count"),
    )


UNMATCHED_FEED_KEYS_SQL = """
WITH e AS (SELECT act_symbol, date, count(*) AS n FROM eps_history
           WHERE act_symbol IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
     i AS (SELECT act_symbol, date, count(*) AS n FROM income_statement
           WHERE act_symbol IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT 'eps_history' AS feed, e.act_symbol AS company_symbol, e.date, e.n AS row_count
FROM e ANTI JOIN i ON e.act_symbol = i.act_symbol AND e.date = i.date
UNION ALL
SELECT 'income_statement', i.act_symbol, i.date, i.n
FROM i ANTI JOIN e ON e.act_symbol = i.act_symbol AND e.date = i.date
"""


def results_feed_reconcile(results: DataFrame, eps: DataFrame) -> DataFrame:
    """Stored results whose reported EPS differs from the latest EPS feed version."""
    latest_result = results.groupBy("company_symbol", "date").agg(
        F.max_by(F.col("reported_eps"), F.col("id")).alias("__rr")
    )
    latest_feed = latest_version(_keyed(eps).select("act_symbol", "date", "reported", "loaded_at"),
                                 ["act_symbol", "date"])
    joined = latest_result.join(
        latest_feed.withColumnRenamed("act_symbol", "company_symbol"), ["company_symbol", "date"], "inner"
    )
    result_reported = F.col("__rr").cast("double")
    feed_reported = F.round(F.col("reported"), 4)
    differs = (
        (result_reported.isNull() != feed_reported.isNull())
        | F.coalesce(F.isnan(feed_reported), F.lit(False))
        | F.coalesce(result_reported != feed_reported, F.lit(False))
    )
    return joined.where(differs).select(
        "company_symbol", "date", result_reported.alias("result_reported"),
        feed_reported.alias("feed_reported"), F.col("loaded_at").alias("feed_loaded_at"),
    )


def active_companies_by_year(eps: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting companies per calendar year, with exact row counts.

    ``approx_count_distinct`` (HyperLogLog++) keeps a fixed-size sketch per
    year however many rows a year holds; symbols compare as exact text.
    """
    keyed = _keyed(eps)
    return keyed.groupBy(F.year("date").alias("year")).agg(
        F.approx_count_distinct("act_symbol", relative_sd).alias("companies"),
        F.count(F.lit(1)).alias("rows"),
    )


def restatement_log(eps: DataFrame) -> DataFrame:
    """Every load that changed a period's reported EPS, with the value it replaced.

    Loads of one (symbol, date) are ordered by ``loaded_at`` (ties by their
    values); a load is listed when its ``reported`` differs from the previous
    load's (NULL equals NULL, NaN equals NaN).  ``days_after_period_end`` is
    how late the change came.  The per-period scan is segmented like the
    panel scans, so a period sent millions of times never fills one task.
    """
    keyed = _keyed(eps).select(
        F.struct("act_symbol", "date").alias("__key"), "act_symbol", "date", "reported", "estimate", "loaded_at"
    )
    scanned = entity_scan(
        keyed, "__key", "loaded_at", tiebreak=["reported", "estimate"],
        lag={"previous_reported": "reported", "previous_loaded_at": "loaded_at"},
        first_flag="__first",
    )
    changed = scanned.where(~F.col("__first") & ~F.col("reported").eqNullSafe(F.col("previous_reported")))
    return changed.select(
        F.col("act_symbol").alias("company_symbol"), "date", "previous_loaded_at", "loaded_at",
        "previous_reported", "reported",
        # The load's calendar day in UTC, whatever the session time zone.
        F.datediff(F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")),
                   F.col("date")).alias("days_after_period_end"),
    )


RESTATEMENT_LOG_SQL = """
WITH k AS (
  SELECT act_symbol, date, reported, loaded_at,
         lag(reported) OVER w AS previous_reported, lag(loaded_at) OVER w AS previous_loaded_at,
         row_number() OVER w AS rn
  FROM eps_history WHERE act_symbol IS NOT NULL AND date IS NOT NULL
  WINDOW w AS (PARTITION BY act_symbol, date
               ORDER BY loaded_at, reported ASC NULLS FIRST, estimate ASC NULLS FIRST)
)
SELECT act_symbol AS company_symbol, date, previous_loaded_at, loaded_at, previous_reported, reported,
       CAST(datediff('day', date, CAST(loaded_at AS DATE)) AS INTEGER) AS days_after_period_end
FROM k WHERE rn > 1 AND reported IS DISTINCT FROM previous_reported
"""


def feed_load_days(feed: DataFrame, name: str, key: list[str], measures: list[str]) -> DataFrame:
    """What one feed delivered on each UTC day of ``loaded_at``.

    Rows are grouped by all columns first, so repeats collapse before the
    shuffle.  A key is new on the first day that has it and resent on later ones.
    """
    # Microseconds since 1970, so the session time zone never shifts a day.
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    empty = sum([(F.col(m).isNull() | F.isnan(F.col(m).cast("double"))).cast("long") for m in measures], F.lit(0))
    dated = feed.withColumn("load_date", day)
    distinct = dated.groupBy("load_date", *feed.columns).agg(F.count(F.lit(1)).alias("__n"))
    unusable = F.col("act_symbol").isNull() | F.col("date").isNull()
    rows = distinct.groupBy("load_date").agg(
        F.sum("__n").alias("row_count"), F.sum(F.when(unusable, F.col("__n")).otherwise(0)).alias("unusable_rows"),
        F.sum(F.col("__n") - 1).alias("repeat_rows"), F.sum(empty * F.col("__n")).alias("missing_values"))
    complete = F.lit(True)
    for c in key:
        complete = complete & F.col(c).isNotNull()
    days = dated.where(complete).select("load_date", *key).distinct()
    first = days.groupBy(*key).agg(F.min("load_date").alias("load_date"))
    # A day's resent keys are its distinct keys without the new ones.
    news = first.groupBy("load_date").agg(F.count(F.lit(1)).alias("new_keys"))
    keys = days.groupBy("load_date").agg(F.count(F.lit(1)).alias("__keys"))
    new = F.coalesce("new_keys", F.lit(0))
    return rows.join(keys, "load_date", "left").join(news, "load_date", "left").select(
        F.lit(name).alias("feed"), "load_date", "row_count", "unusable_rows", "repeat_rows", "missing_values",
        new.alias("new_keys"), (F.coalesce("__keys", F.lit(0)) - new).alias("resent_keys"))


def feed_load_report(eps: DataFrame, income: DataFrame) -> DataFrame:
    """Per feed and load day: rows, unusable rows, repeats, missing values, new and resent keys."""
    income_measures = ["sales", "net_income", "average_shares", "income_from_continuing_operations"]
    return feed_load_days(eps, "eps_history", ["act_symbol", "date"], ["reported", "estimate"]).unionByName(
        feed_load_days(income, "income_statement", ["act_symbol", "date", "period"], income_measures))


_LOAD_DAYS_SQL = """
SELECT '{name}' AS feed, r.load_date, r.row_count, r.unusable_rows, r.row_count - d.n AS repeat_rows, r.missing_values,
       coalesce(k.new_keys, 0) AS new_keys, coalesce(k.keys - k.new_keys, 0) AS resent_keys
FROM (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS row_count,
             count(*) FILTER (act_symbol IS NULL OR date IS NULL) AS unusable_rows, CAST(sum({missing}) AS BIGINT) AS missing_values
      FROM {name} GROUP BY 1) r
JOIN (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS n
      FROM (SELECT DISTINCT * FROM {name}) GROUP BY 1) d USING (load_date)
LEFT JOIN (
  SELECT load_date, count(*) AS keys, count(*) FILTER (load_date = first_date) AS new_keys
  FROM (SELECT DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, {key},
               min(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY {key}) AS first_date
        FROM {name} WHERE act_symbol IS NOT NULL AND date IS NOT NULL)
  GROUP BY 1) k USING (load_date)
"""


def _missing_sql(columns: list[str]) -> str:
    return " + ".join(f"CAST(({c} IS NULL OR isnan(CAST({c} AS DOUBLE))) AS INTEGER)" for c in columns)


FEED_LOAD_REPORT_SQL = " UNION ALL ".join([
    _LOAD_DAYS_SQL.format(name="eps_history", key="act_symbol, date", missing=_missing_sql(["reported", "estimate"])),
    _LOAD_DAYS_SQL.format(name="income_statement", key="act_symbol, date, period", missing=_missing_sql(
        ["sales", "net_income", "average_shares", "income_from_continuing_operations"])),
])
