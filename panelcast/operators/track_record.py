"""A company's record over time: twelve-month totals, beats and misses, and quarters derived from annual statements.

All three work on the latest version of each report, so a company has at most
one row for a day, however often its rows were sent.  That bounds what a
window or group of one company can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import growth_rate, missing, quarter_label
from panelcast.operators.earnings import CURRENT_OBSERVATIONS_SQL, DATE, ENTITY, EPS_LATEST_ORDER_SQL, latest_order_sql

_QUARTER = "__quarter"


def _quarter_number(date: str = DATE) -> Column:
    """Calendar quarters counted without gaps, so that neighbours differ by one."""
    return F.year(date) * 4 + F.quarter(date)


def _last_of_quarter(rows: DataFrame) -> DataFrame:
    """Each company's row with the greatest date in each calendar quarter."""
    numbered = rows.withColumn(_QUARTER, _quarter_number())
    values = [c for c in rows.columns if c != ENTITY]
    return numbered.groupBy(ENTITY, _QUARTER).agg(F.max_by(F.struct(*values), DATE).alias("__row")).select(
        ENTITY, _QUARTER, *[F.col(f"__row.{c}").alias(c) for c in values])


def trailing_year_results(current: DataFrame) -> DataFrame:
    """Twelve-month EPS, net income and sales of each company and calendar quarter, with growth over the year before.

    A total needs a value in all four quarters; a missing quarter is never
    filled from another one.  Growth divides by the earlier total with its
    sign, and is NULL if that is zero or missing.
    """
    by_company = Window.partitionBy(ENTITY).orderBy(_QUARTER)
    year, year_before = by_company.rangeBetween(-3, 0), by_company.rangeBetween(-4, -4)

    def total(column: str) -> Column:
        known = F.when(~missing(column), F.col(column))
        return F.when(F.count(known).over(year) == 4, F.sum(known).over(year))

    totals = _last_of_quarter(current).select(
        ENTITY, _QUARTER, quarter_label(DATE).alias("quarter_label"), DATE,
        (F.round(total("reported_eps"), 4) + 0.0).alias("eps_year"), total("net_income").alias("net_income_year"),
        (F.round(total("sales"), 2) + 0.0).alias("sales_year"))
    return totals.select(
        ENTITY, "quarter_label", DATE, "eps_year", "net_income_year", "sales_year",
        growth_rate("eps_year", F.first("eps_year").over(year_before)).alias("eps_growth"),
        growth_rate("net_income_year", F.first("net_income_year").over(year_before)).alias("net_income_growth"))


TRAILING_YEAR_RESULTS_SQL = f"""
WITH q AS (
  SELECT *, year(date) * 4 + quarter(date) AS n FROM ({CURRENT_OBSERVATIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY company_symbol, year(date), quarter(date) ORDER BY date DESC) = 1
), y AS (
  SELECT a.company_symbol, a.n, a.date,
         CASE WHEN count(CASE WHEN NOT isnan(b.reported_eps) THEN 1 END) = 4 THEN round(sum(b.reported_eps), 4) END AS eps_year,
         CASE WHEN count(b.net_income) = 4 THEN CAST(sum(b.net_income) AS BIGINT) END AS net_income_year,
         CASE WHEN count(CASE WHEN NOT isnan(b.sales) THEN 1 END) = 4 THEN round(sum(b.sales), 2) END AS sales_year
  FROM q a JOIN q b ON a.company_symbol = b.company_symbol AND b.n BETWEEN a.n - 3 AND a.n
  GROUP BY ALL
)
SELECT y.company_symbol, year(y.date) || 'Q' || quarter(y.date) AS quarter_label, y.date,
       y.eps_year, y.net_income_year, y.sales_year,
       (y.eps_year - p.eps_year) / nullif(p.eps_year, 0) AS eps_growth,
       (CAST(y.net_income_year AS DOUBLE) - p.net_income_year) / nullif(p.net_income_year, 0) AS net_income_growth
FROM y LEFT JOIN y p ON p.company_symbol = y.company_symbol AND p.n = y.n - 4
"""


def surprise_record(reports: DataFrame) -> DataFrame:
    """How often each company beat or missed the estimate, and its present run of equal outcomes.

    ``reports`` has one row for a company and date.  Reports without both
    numbers are passed over and do not end a run.
    """
    counted = reports.where(~missing("reported_eps") & ~missing("estimated_eps"))
    outcome = (
        F.when(F.col("reported_eps") > F.col("estimated_eps"), "beat")
        .when(F.col("reported_eps") < F.col("estimated_eps"), "miss").otherwise("met")
    )
    in_order = Window.partitionBy(ENTITY).orderBy(DATE)
    marked = counted.select(ENTITY, DATE, outcome.alias("outcome"))
    changed = marked.withColumn("change", (~F.lag("outcome").over(in_order).eqNullSafe(F.col("outcome"))).cast("int"))
    runs = changed.withColumn("run", F.sum("change").over(in_order)).groupBy(ENTITY, "run").agg(
        F.first("outcome").alias("outcome"), F.count(F.lit(1)).alias("length"), F.min(DATE).alias("start"))
    length, beat = F.col("length"), F.col("outcome") == "beat"
    return runs.groupBy(ENTITY).agg(
        F.sum(length).alias("reports"),
        F.sum(F.when(beat, length).otherwise(0)).alias("beats"),
        F.sum(F.when(F.col("outcome") == "miss", length).otherwise(0)).alias("misses"),
        F.max_by("outcome", "run").alias("latest_outcome"),
        F.max_by("length", "run").alias("run_length"),
        F.max_by("start", "run").alias("run_start"),
        F.max(F.when(beat, length).otherwise(0)).alias("longest_beat_run"))


SURPRISE_RECORD_SQL = f"""
WITH r AS (
  SELECT act_symbol AS company_symbol, date, reported, estimate FROM eps_history
  WHERE act_symbol IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY act_symbol, date ORDER BY {EPS_LATEST_ORDER_SQL}) = 1
), o AS (
  SELECT company_symbol, date,
         CASE WHEN reported > estimate THEN 'beat' WHEN reported < estimate THEN 'miss' ELSE 'met' END AS outcome
  FROM r WHERE NOT isnan(reported) AND NOT isnan(estimate)
), n AS (
  SELECT *, row_number() OVER (PARTITION BY company_symbol ORDER BY date)
          - row_number() OVER (PARTITION BY company_symbol, outcome ORDER BY date) AS island
  FROM o
), g AS (
  SELECT company_symbol, outcome, count(*) AS length, min(date) AS start, max(date) AS until
  FROM n GROUP BY company_symbol, outcome, island
)
SELECT company_symbol, CAST(sum(length) AS BIGINT) AS reports,
       CAST(coalesce(sum(length) FILTER (outcome = 'beat'), 0) AS BIGINT) AS beats,
       CAST(coalesce(sum(length) FILTER (outcome = 'miss'), 0) AS BIGINT) AS misses,
       arg_max(outcome, until) AS latest_outcome, arg_max(length, until) AS run_length,
       arg_max(start, until) AS run_start, coalesce(max(length) FILTER (outcome = 'beat'), 0) AS longest_beat_run
FROM g GROUP BY company_symbol
"""


def quarters_from_annual(reports: DataFrame, statements: DataFrame) -> DataFrame:
    """The one quarterly statement that a year lacks, as the annual statement minus the other three.

    An annual statement covers the calendar quarter of its date and the three
    before.  It gives a row if exactly three of them have a quarterly statement
    and the company reported its EPS in the fourth.  A measure is NULL if one of
    its four values is missing; the shares are the annual statement's.
    """
    measures = ["net_income", "sales", "income_from_continuing_operations"]
    quarterly = _last_of_quarter(statements.where("period = 'Quarter'").select(ENTITY, DATE, *measures)).select(
        ENTITY, _QUARTER, F.struct(*measures).alias("part"))
    annual = statements.where("period = 'Year'").select(
        ENTITY, F.col(DATE).alias("annual_date"), "average_shares", F.struct(*measures).alias("whole"),
        F.explode(F.sequence(_quarter_number() - 3, _quarter_number())).alias(_QUARTER))

    def rest(measure: str) -> Column:
        part, whole = F.col(f"part.{measure}"), F.first(f"whole.{measure}")
        known = F.when(~missing(part), part)
        return F.when((F.count(known) == 3) & ~missing(whole), whole - F.sum(known))

    years = annual.join(quarterly, [ENTITY, _QUARTER], "left").groupBy(ENTITY, "annual_date").agg(
        F.count("part").alias("present"), F.max(F.when(F.col("part").isNull(), F.col(_QUARTER))).alias(_QUARTER),
        rest("net_income").alias("net_income"),
        *[(F.round(rest(m), 2) + 0.0).alias(m) for m in measures[1:]],
        F.first("average_shares").alias("average_shares"))
    eps = _last_of_quarter(reports.select(ENTITY, DATE, "reported_eps", "estimated_eps"))
    return years.where("present = 3").join(eps, [ENTITY, _QUARTER]).select(
        ENTITY, DATE, "annual_date", "reported_eps", "estimated_eps", "net_income", "sales", "average_shares",
        "income_from_continuing_operations")


QUARTERS_FROM_ANNUAL_SQL = f"""
WITH s AS (
  SELECT *, year(date) * 4 + quarter(date) AS n FROM income_statement WHERE act_symbol IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY act_symbol, date, period ORDER BY
    {latest_order_sql(["sales", "net_income", "average_shares", "income_from_continuing_operations"])}) = 1
), q AS (
  SELECT * FROM s WHERE period = 'Quarter' QUALIFY row_number() OVER (PARTITION BY act_symbol, n ORDER BY date DESC) = 1
), e AS (
  SELECT *, year(date) * 4 + quarter(date) AS n FROM eps_history WHERE act_symbol IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY act_symbol, date ORDER BY {EPS_LATEST_ORDER_SQL}) = 1
), r AS (
  SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY act_symbol, n ORDER BY date DESC) = 1
), y AS (
  SELECT a.act_symbol, a.date AS annual_date, a.n, sum(q.n) AS present,
         CASE WHEN count(q.net_income) = 3 THEN CAST(a.net_income - sum(q.net_income) AS BIGINT) END AS net_income,
         CASE WHEN count(CASE WHEN NOT isnan(q.sales) THEN 1 END) = 3 AND NOT isnan(a.sales)
              THEN round(a.sales - sum(q.sales), 2) END AS sales, a.average_shares,
         CASE WHEN count(CASE WHEN NOT isnan(q.income_from_continuing_operations) THEN 1 END) = 3
                   AND NOT isnan(a.income_from_continuing_operations)
              THEN round(a.income_from_continuing_operations - sum(q.income_from_continuing_operations), 2)
         END AS income_from_continuing_operations
  FROM s a JOIN q ON q.act_symbol = a.act_symbol AND q.n BETWEEN a.n - 3 AND a.n
  WHERE a.period = 'Year'
  GROUP BY a.act_symbol, a.date, a.n, a.net_income, a.sales, a.average_shares, a.income_from_continuing_operations
  HAVING count(*) = 3
)
SELECT y.act_symbol AS company_symbol, r.date, y.annual_date, r.reported AS reported_eps, r.estimate AS estimated_eps,
       y.net_income, y.sales, y.average_shares, y.income_from_continuing_operations
FROM y JOIN r ON r.act_symbol = y.act_symbol AND r.n = 4 * y.n - 6 - y.present
"""
