"""Dashboard views over the stored result table, as Spark queries over all companies.

The result table is append-only: every daily run stores the whole history
again, so most (company, date) keys occur several times.  Views that count
periods first keep the most recently appended row of each key (greatest id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import absolute_error, quarter_label
from panelcast.operators.earnings import DATE, ENTITY
from panelcast.operators.ordering import global_position
from panelcast.operators.panel import select_entities

RESULT_MEASURES = ["net_income", "average_shares", "income_from_continuing_operations"]
METRICS = RESULT_MEASURES


def latest_run(results: DataFrame) -> DataFrame:
    """The most recently appended row (greatest id) of each (company, date), columns unchanged."""
    others = [c for c in results.columns if c not in (ENTITY, DATE)]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        results.groupBy(ENTITY, DATE)
        .agg(F.max_by(packed, F.col("id")).alias("__r"))
        .select(*[F.col(f"__r.{c}").alias(c) if c not in (ENTITY, DATE) else F.col(c) for c in results.columns])
    )


RESULTS_LATEST_RUN_SQL = """
SELECT * FROM eps_analysis
QUALIFY row_number() OVER (PARTITION BY company_symbol, date ORDER BY id DESC) = 1
"""


def results_as_double(results: DataFrame) -> DataFrame:
    return results.withColumns({
        "reported_eps": F.col("reported_eps").cast("double"),
        "estimated_eps": F.col("estimated_eps").cast("double"),
    })


def dashboard_results(results: DataFrame) -> DataFrame:
    """Every stored row, EPS as double, numbered in (company, date, id) order."""
    typed = results_as_double(results)
    numbered = global_position(typed, [F.col(ENTITY).asc(), F.col(DATE).asc(), F.col("id").asc()], "position")
    return numbered.select(
        F.col("position").cast("long").alias("position"), "id", ENTITY, DATE, "reported_eps", "estimated_eps",
        "net_income", "sales", "average_shares", "income_from_continuing_operations", "predicted_eps",
        "difference",
    )


DASHBOARD_RESULTS_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY company_symbol, date, id) AS position, id, company_symbol, date,
       CAST(reported_eps AS DOUBLE) AS reported_eps, CAST(estimated_eps AS DOUBLE) AS estimated_eps,
       net_income, sales, average_shares, income_from_continuing_operations, predicted_eps, difference
FROM eps_analysis
"""


def accuracy_series(results: DataFrame, entities: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Reported EPS, predicted EPS and absolute error per stored row of the chosen companies."""
    rows = select_entities(results, entities)
    return rows.select(
        "id", ENTITY, DATE, F.col("reported_eps").cast("double").alias("reported_eps"), "predicted_eps",
        absolute_error("difference").alias("abs_error"),
    )


ACCURACY_SERIES_SQL = """
SELECT id, company_symbol, date, CAST(reported_eps AS DOUBLE) AS reported_eps, predicted_eps,
       abs(difference) AS abs_error
FROM eps_analysis
"""


def quarterly_metrics(results: DataFrame, entities: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Net income, average shares and continuing income per stored row, labelled by calendar quarter."""
    rows = select_entities(results, entities)
    return rows.select("id", ENTITY, DATE, quarter_label(DATE).alias("quarter_label"), *RESULT_MEASURES)


QUARTERLY_METRICS_SQL = """
SELECT id, company_symbol, date, CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter_label,
       net_income, average_shares, income_from_continuing_operations
FROM eps_analysis
"""


def company_list(results: DataFrame) -> DataFrame:
    """Distinct companies numbered from 1 in code-point order."""
    distinct = results.select(ENTITY).distinct()
    numbered = global_position(distinct, [F.col(ENTITY).asc()], "position")
    return numbered.select(F.col("position").cast("int").alias("position"), ENTITY)


COMPANY_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY company_symbol) AS INTEGER) AS position, company_symbol
FROM (SELECT DISTINCT company_symbol FROM eps_analysis)
"""


def latest_period(results: DataFrame) -> DataFrame:
    """Greatest stored date of each company: the anchor of future scenarios."""
    return results.groupBy(ENTITY).agg(F.max(DATE).alias("last_date"))


LATEST_PERIOD_SQL = "SELECT company_symbol, max(date) AS last_date FROM eps_analysis GROUP BY 1"


def last_rows(results: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of each company's last row (greatest date, then greatest id), NULLs kept."""
    order = F.struct(F.col(DATE), F.col("id"))
    return results.groupBy(ENTITY).agg(
        F.max(DATE).alias("last_date"),
        *[F.max_by(F.col(c), order).alias(c) for c in cols],
    )


def latest_metric_value(results: DataFrame) -> DataFrame:
    """Each company's three headline metrics on its last stored row."""
    return last_rows(results, RESULT_MEASURES).select(ENTITY, "last_date", *RESULT_MEASURES)


LATEST_METRIC_VALUE_SQL = """
SELECT company_symbol, date AS last_date, net_income, average_shares, income_from_continuing_operations
FROM eps_analysis
QUALIFY row_number() OVER (PARTITION BY company_symbol ORDER BY date DESC, id DESC) = 1
"""


def compare_companies(requests: DataFrame, results: DataFrame) -> DataFrame:
    """The requested metric's latest value for every slot of every comparison request.

    A company absent from the results, or an empty slot, gives 0.0; a NULL
    metric on the company's last row stays NULL.  Request order and repeats are
    kept through (request_id, position).
    """
    last = last_rows(results, RESULT_MEASURES).withColumn("__known", F.lit(True))
    joined = requests.join(last, ENTITY, "left")
    value = F.lit(None).cast("double")
    for m in METRICS:
        value = F.when(F.col("metric") == m, F.col(m).cast("double")).otherwise(value)
    return joined.select(
        "request_id", "position", ENTITY, "metric",
        F.when(F.col("__known").isNull(), F.lit(0.0)).otherwise(value).alias("value"),
    )


def comparison_history(requests: DataFrame, results: DataFrame) -> DataFrame:
    """The requested metric of every requested company, one row for each calendar quarter with stored rows.

    A quarter's value is that of its last row (greatest date, then greatest id),
    NULLs kept.  Only requested companies' rows are aggregated; unknown
    companies and empty slots give no rows.
    """
    order = F.struct(F.col(DATE), F.col("id"))
    quarters = select_entities(results, requests.select(ENTITY)).groupBy(ENTITY, quarter_label(DATE).alias("quarter_label")).agg(
        F.max(DATE).alias(DATE), *[F.max_by(F.col(m), order).alias(m) for m in METRICS])
    value = F.coalesce(*[F.when(F.col("metric") == m, F.col(m).cast("double")) for m in METRICS])
    return requests.select("request_id", "position", ENTITY, "metric").join(quarters, ENTITY).select(
        "request_id", "position", "quarter_label", ENTITY, "metric", DATE, value.alias("value"))


COMPARISON_HISTORY_SQL = """
WITH q AS (
  SELECT *, CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter_label FROM eps_analysis
  QUALIFY row_number() OVER (PARTITION BY company_symbol, year(date), quarter(date) ORDER BY date DESC, id DESC) = 1
)
SELECT r.request_id, r.position, q.quarter_label, r.company_symbol, r.metric, q.date,
       CASE r.metric WHEN 'net_income' THEN CAST(q.net_income AS DOUBLE) WHEN 'average_shares' THEN q.average_shares
                     WHEN 'income_from_continuing_operations' THEN q.income_from_continuing_operations END AS value
FROM compare_requests r JOIN q USING (company_symbol)
"""

COMPARE_COMPANIES_SQL = """
WITH last AS (
  SELECT * FROM eps_analysis
  QUALIFY row_number() OVER (PARTITION BY company_symbol ORDER BY date DESC, id DESC) = 1
)
SELECT r.request_id, r.position, r.company_symbol, r.metric,
  CASE WHEN l.company_symbol IS NULL THEN 0.0
       WHEN r.metric = 'net_income' THEN CAST(l.net_income AS DOUBLE)
       WHEN r.metric = 'average_shares' THEN l.average_shares
       WHEN r.metric = 'income_from_continuing_operations' THEN l.income_from_continuing_operations
  END AS value
FROM compare_requests r LEFT JOIN last l ON r.company_symbol = l.company_symbol
"""


def company_error_summary(results: DataFrame) -> DataFrame:
    """Per company: periods, scored periods, mean and max absolute error, last date (in-sample)."""
    latest = latest_run(results.select("id", ENTITY, DATE, "difference"))
    err = F.abs(F.col("difference"))
    return latest.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("periods"),
        F.count("difference").alias("scored"),
        F.avg(err).alias("mean_abs_error"),
        F.max(err).alias("max_abs_error"),
        F.max(DATE).alias("last_date"),
    )


COMPANY_ERROR_SUMMARY_SQL = """
WITH l AS (""" + RESULTS_LATEST_RUN_SQL + """)
SELECT company_symbol, count(*) AS periods, count(difference) AS scored,
       avg(abs(difference)) AS mean_abs_error, max(abs(difference)) AS max_abs_error, max(date) AS last_date
FROM l GROUP BY 1
"""


def error_by_quarter(results: DataFrame) -> DataFrame:
    """Prediction error across companies by calendar quarter, each company period once."""
    latest = latest_run(results.select("id", ENTITY, DATE, "difference"))
    return latest.groupBy(quarter_label(DATE).alias("quarter_label")).agg(
        F.count_distinct(ENTITY).alias("companies"),
        F.count("difference").alias("scored"),
        F.avg(F.abs("difference")).alias("mean_abs_error"),
        F.avg("difference").alias("mean_signed_error"),
    )


ERROR_BY_QUARTER_SQL = """
WITH l AS (""" + RESULTS_LATEST_RUN_SQL + """)
SELECT CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter_label,
       count(DISTINCT company_symbol) AS companies, count(difference) AS scored,
       avg(abs(difference)) AS mean_abs_error, avg(difference) AS mean_signed_error
FROM l GROUP BY 1
"""


def results_copy_counts(results: DataFrame) -> DataFrame:
    """How often reruns stored each company period, and how many distinct predictions they hold."""
    return results.groupBy(ENTITY, DATE).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("predicted_eps").alias("distinct_predictions"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


RESULTS_COPY_COUNTS_SQL = """
SELECT company_symbol, date, count(*) AS copies, count(DISTINCT predicted_eps) AS distinct_predictions,
       min(id) AS first_id, max(id) AS last_id
FROM eps_analysis GROUP BY 1, 2
"""


def approx_error_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of |difference| per company, each period once.

    ``percentile_approx`` keeps a bounded sketch per company and merges them
    across partitions, so a company with billions of rows needs no sort.
    """
    latest = latest_run(results).where(F.col("difference").isNotNull())
    err = F.abs(F.col("difference"))
    q = F.percentile_approx(err, [0.5, 0.9], accuracy)
    return (
        latest.groupBy(ENTITY)
        .agg(F.count(F.lit(1)).alias("scored"), q.alias("__q"))
        .select(ENTITY, "scored", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )
