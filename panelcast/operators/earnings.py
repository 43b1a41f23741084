"""Earnings layer: joins the EPS and income-statement feeds and derives features.

Two different feature rules exist on purpose:

* :func:`training_features` lags over *observations*, drops first rows and
  zero or missing lags, and keeps NULL ratios (the model's assembler drops
  them later);
* :func:`scoring_features` lags over the *filled panel*, falls back to the
  row's own value and turns NULL ratios into 0.0, so no panel row is lost.

``eps_growth`` and ``eps_surprise`` are computed from the label, so any
in-sample accuracy measured with them is optimistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import (
    epoch_seconds,
    growth_rate,
    is_nan_safe,
    ratio_or_zero,
    surprise,
)
from panelcast.operators.panel import (
    calendar_skeleton,
    entity_scan,
    place_on_skeleton,
)
from panelcast.sources.tables import stage

ENTITY = "company_symbol"
DATE = "date"
LABEL = "reported_eps"
MEASURES = ["estimated_eps", "net_income", "sales", "average_shares", "income_from_continuing_operations"]
INCOME_MEASURES = ["net_income", "sales", "average_shares", "income_from_continuing_operations"]
OBSERVATION_COLUMNS = [ENTITY, DATE, LABEL, *MEASURES]
PANEL_COLUMNS = [*OBSERVATION_COLUMNS, "reported_eps_filled"]
FEATURE_COLUMNS = [
    "date_ts", "estimated_eps", "net_income", "sales", "average_shares",
    "income_from_continuing_operations", "lag_eps", "lag_netinc", "eps_growth",
    "inc_growth", "eps_surprise", "year", "quarter",
]
# Tie-break for rows of one company on one date: the row's own values.
TIEBREAK = [LABEL, *MEASURES]
SCORING_TIEBREAK = ["reported_eps_filled", LABEL, *MEASURES]


def _order_sql(cols: list[str]) -> str:
    """ORDER BY text matching the Spark window order (ascending, NULLs first)."""
    return ", ".join([DATE, *[f"{c} ASC NULLS FIRST" for c in cols]])


OBS_ORDER_SQL = _order_sql(TIEBREAK)
SCORING_ORDER_SQL = _order_sql(SCORING_TIEBREAK)


def eps_rows(eps: DataFrame) -> DataFrame:
    """EPS feed with result-table names: act_symbol, reported and estimate renamed."""
    return eps.select(
        F.col("act_symbol").alias(ENTITY), F.col("date").alias(DATE),
        F.col("reported").alias(LABEL), F.col("estimate").alias("estimated_eps"),
    )


def income_rows(income: DataFrame, quarterly_only: bool = False) -> DataFrame:
    rows = income.where(F.col("period") == "Quarter") if quarterly_only else income
    return rows.select(F.col("act_symbol").alias(ENTITY), DATE, *INCOME_MEASURES)


def observations(eps: DataFrame, income: DataFrame, quarterly_only: bool = False,
                 entities: DataFrame | None = None) -> DataFrame:
    """Inner join of the two feeds on exact symbol and period date.

    NULL keys never match; repeated keys multiply.  ``period`` and
    ``loaded_at`` are dropped.  With ``quarterly_only`` annual statements
    (which share the fourth quarter's date) take no part, so they cannot fan
    rows out.  ``entities`` (one column of symbols) restricts both feeds
    before the join, for work that concerns only some companies.
    """
    e = eps_rows(eps).where(F.col(ENTITY).isNotNull() & F.col(DATE).isNotNull())
    i = income_rows(income, quarterly_only).where(F.col(ENTITY).isNotNull() & F.col(DATE).isNotNull())
    if entities is not None:
        keys = entities.select(F.col(entities.columns[0]).alias(ENTITY)).distinct()
        e = e.join(keys, ENTITY, "left_semi")
        i = i.join(keys, ENTITY, "left_semi")
    return e.join(i, [ENTITY, DATE], "inner").select(*OBSERVATION_COLUMNS)


OBSERVATIONS_SQL = """
SELECT e.act_symbol AS company_symbol, e.date, e.reported AS reported_eps,
       e.estimate AS estimated_eps, i.net_income, i.sales, i.average_shares,
       i.income_from_continuing_operations
FROM eps_history e JOIN income_statement i
  ON e.act_symbol = i.act_symbol AND e.date = i.date
"""

QUARTERLY_OBSERVATIONS_SQL = OBSERVATIONS_SQL + " WHERE i.period = 'Quarter'"


def latest_version(df: DataFrame, keys: list[str], version: str = "loaded_at") -> DataFrame:
    """Keep the row with the greatest ``version`` per key.

    Rows sharing the greatest version are ordered by their own values (NULL
    lowest, NaN highest), so every run keeps the same one.  A ``max_by``
    aggregation: partial aggregation on the map side keeps a key that is
    repeated millions of times from landing in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(F.col(version), *[F.col(c) for c in others if c != version])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, order).alias("__row"))
        .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])
    )


def latest_order_sql(columns: list[str], version: str = "loaded_at") -> str:
    """ORDER BY text that puts first the row :func:`latest_version` keeps."""
    return ", ".join([f"{version} DESC", *[f"{c} DESC NULLS LAST" for c in columns]])


EPS_LATEST_ORDER_SQL = latest_order_sql(["reported", "estimate"])
INCOME_LATEST_ORDER_SQL = latest_order_sql(
    ["period", "sales", "net_income", "average_shares", "income_from_continuing_operations"])


def current_observations(eps: DataFrame, income: DataFrame) -> DataFrame:
    """Latest EPS version joined to the latest quarterly statement: one row per key."""
    e = latest_version(eps.where(F.col("act_symbol").isNotNull() & F.col("date").isNotNull()),
                       ["act_symbol", "date"])
    i = latest_version(
        income.where((F.col("period") == "Quarter") & F.col("act_symbol").isNotNull() & F.col("date").isNotNull()),
        ["act_symbol", "date"],
    )
    return observations(e, i)


CURRENT_OBSERVATIONS_SQL = """
WITH e AS (
  SELECT * FROM eps_history WHERE act_symbol IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY act_symbol, date ORDER BY {eps_latest}) = 1
), i AS (
  SELECT * FROM income_statement WHERE period = 'Quarter' AND act_symbol IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY act_symbol, date ORDER BY {income_latest}) = 1
)
SELECT e.act_symbol AS company_symbol, e.date, e.reported AS reported_eps, e.estimate AS estimated_eps,
       i.net_income, i.sales, i.average_shares, i.income_from_continuing_operations
FROM e JOIN i ON e.act_symbol = i.act_symbol AND e.date = i.date
""".format(eps_latest=EPS_LATEST_ORDER_SQL, income_latest=INCOME_LATEST_ORDER_SQL)


def _lagged_observations(obs: DataFrame) -> DataFrame:
    lagged = entity_scan(
        obs, ENTITY, DATE, tiebreak=TIEBREAK,
        lag={"lag_eps": LABEL, "lag_netinc": "net_income"},
        first_flag="__first",
    )
    return lagged.select(
        "*",
        growth_rate(LABEL, "lag_eps").alias("eps_growth"),
        growth_rate("net_income", "lag_netinc").alias("inc_growth"),
        surprise(LABEL, "estimated_eps").alias("eps_surprise"),
    )


def _drop_reason() -> F.Column:
    lag_missing = (
        F.col("lag_eps").isNull() | is_nan_safe("lag_eps") | F.col("lag_netinc").isNull()
    )
    lag_zero = (F.col("lag_eps") == 0) | (F.col("lag_netinc") == 0)
    nan_ratio = is_nan_safe("eps_growth") | is_nan_safe("inc_growth") | is_nan_safe("eps_surprise")
    return (
        F.when(F.col("__first"), F.lit("first_row"))
        .when(lag_missing, F.lit("null_lag"))
        .when(lag_zero, F.lit("zero_lag"))
        .when(nan_ratio, F.lit("nan_ratio"))
    )


def _date_features() -> list[F.Column]:
    return [
        epoch_seconds(DATE).alias("date_ts"),
        F.year(DATE).alias("year"),
        F.quarter(DATE).alias("quarter"),
    ]


def training_features(obs: DataFrame) -> DataFrame:
    """Lags, growth and surprise ratios over each company's observations, for training.

    Lags come from the previous observation however old, and are taken before
    any row is dropped, so a dropped row still serves as a predecessor.
    """
    lagged = _lagged_observations(obs)
    kept = lagged.where(_drop_reason().isNull())
    return kept.select(
        *OBSERVATION_COLUMNS, "lag_eps", "lag_netinc", "eps_growth", "inc_growth", "eps_surprise",
        *_date_features(),
    )


def training_row_drops(obs: DataFrame) -> DataFrame:
    """Every observation that does not become a training row, with the first reason that applies."""
    lagged = _lagged_observations(obs)
    return (
        lagged.select(ENTITY, DATE, LABEL, _drop_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


_LAGGED_SQL = """
WITH o AS ({obs}), l AS (
  SELECT *, lag(reported_eps) OVER w AS lag_eps, lag(net_income) OVER w AS lag_netinc,
         row_number() OVER w AS rn
  FROM o WINDOW w AS (PARTITION BY company_symbol ORDER BY {order})
), r AS (
  SELECT *, (reported_eps - lag_eps) / NULLIF(lag_eps, 0) + 0.0 AS eps_growth,
         (CAST(net_income AS DOUBLE) - lag_netinc) / NULLIF(lag_netinc, 0) + 0.0 AS inc_growth,
         (reported_eps - estimated_eps) / NULLIF(estimated_eps, 0) + 0.0 AS eps_surprise
  FROM l
), d AS (
  SELECT *, CASE
      WHEN rn = 1 THEN 'first_row'
      WHEN lag_eps IS NULL OR isnan(lag_eps) OR lag_netinc IS NULL THEN 'null_lag'
      WHEN lag_eps = 0 OR lag_netinc = 0 THEN 'zero_lag'
      WHEN coalesce(isnan(eps_growth), false) OR coalesce(isnan(inc_growth), false)
           OR coalesce(isnan(eps_surprise), false) THEN 'nan_ratio'
    END AS reason
  FROM r
)
"""

TRAINING_FEATURES_SQL = _LAGGED_SQL.format(obs=OBSERVATIONS_SQL, order=OBS_ORDER_SQL) + """
SELECT company_symbol, date, reported_eps, estimated_eps, net_income, sales, average_shares,
       income_from_continuing_operations, lag_eps, lag_netinc, eps_growth, inc_growth, eps_surprise,
       CAST(epoch(CAST(date AS TIMESTAMP)) AS DOUBLE) AS date_ts,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter
FROM d WHERE reason IS NULL
"""

TRAINING_ROW_DROPS_SQL = _LAGGED_SQL.format(obs=OBSERVATIONS_SQL, order=OBS_ORDER_SQL) + """
SELECT company_symbol, date, reported_eps, reason FROM d WHERE reason IS NOT NULL
"""


def _placed_rows(obs: DataFrame, stage_input: bool) -> DataFrame:
    """Observations plus one all-NULL row per skeleton date without an observation.

    The observations feed three branches (skeleton, keys, rows); staging them
    once keeps the feed join from running three times.
    """
    rows = obs.select(*OBSERVATION_COLUMNS)
    if stage_input:
        rows = stage(rows, "observations")
    return place_on_skeleton(calendar_skeleton(rows, ENTITY, DATE), rows, ENTITY, DATE)


def _fill_spec() -> dict[str, str]:
    fill = {f"__f_{m}": m for m in MEASURES}
    fill["reported_eps_filled"] = LABEL
    return fill


def filled_panel(obs: DataFrame, stage_input: bool = True) -> DataFrame:
    """Observations placed on the calendar skeleton with the measures carried forward.

    Each measure becomes the last non-null value at or before the row (NaN and
    zero count as values).  ``reported_eps`` stays as observed and its filled
    copy goes to ``reported_eps_filled``.
    """
    placed = _placed_rows(obs, stage_input)
    scanned = entity_scan(placed, ENTITY, DATE, tiebreak=TIEBREAK, fill=_fill_spec())
    return scanned.select(
        ENTITY, DATE, LABEL, *[F.col(f"__f_{m}").alias(m) for m in MEASURES], "reported_eps_filled",
    )


def panel_features(obs: DataFrame, stage_input: bool = True) -> DataFrame:
    """Filled panel and its scoring features from observations, in one ordered scan.

    Equivalent to ``scoring_features(filled_panel(obs))`` but the fills and the
    lags of the filled values share one scan (one shuffle and one sort).
    """
    placed = _placed_rows(obs, stage_input)
    scanned = entity_scan(
        placed, ENTITY, DATE, tiebreak=TIEBREAK, fill=_fill_spec(),
        lag_filled={"__lag_eps": "reported_eps_filled", "__lag_ni": "__f_net_income"},
    )
    panel = scanned.select(
        ENTITY, DATE, LABEL, *[F.col(f"__f_{m}").alias(m) for m in MEASURES], "reported_eps_filled",
        "__lag_eps", "__lag_ni",
    )
    return _scoring_columns(panel)


def _scoring_columns(lagged: DataFrame) -> DataFrame:
    lag_eps = F.coalesce(F.col("__lag_eps"), F.col("reported_eps_filled"))
    lag_ni = F.coalesce(F.col("__lag_ni"), F.col("net_income"))
    return lagged.select(
        *PANEL_COLUMNS,
        lag_eps.alias("lag_eps"),
        lag_ni.alias("lag_netinc"),
        ratio_or_zero("reported_eps_filled", lag_eps).alias("eps_growth"),
        ratio_or_zero("net_income", lag_ni).alias("inc_growth"),
        ratio_or_zero("reported_eps_filled", "estimated_eps").alias("eps_surprise"),
        *_date_features(),
    )


CALENDAR_SKELETON_SQL_TEMPLATE = """
WITH o AS ({obs}), s AS (
  SELECT company_symbol, min(date) AS lo, max(date) AS hi FROM o GROUP BY 1
), md AS (
  SELECT DISTINCT company_symbol, month(date) AS m, day(date) AS d FROM o
), y AS (
  SELECT company_symbol, lo, hi, unnest(range(year(lo), year(hi) + 1)) AS yr FROM s
)
SELECT DISTINCT y.company_symbol,
       try_cast(printf('%04d-%02d-%02d', yr, m, d) AS DATE) AS date
FROM y JOIN md USING (company_symbol)
WHERE try_cast(printf('%04d-%02d-%02d', yr, m, d) AS DATE) BETWEEN lo AND hi
"""

CALENDAR_SKELETON_SQL = CALENDAR_SKELETON_SQL_TEMPLATE.format(obs=OBSERVATIONS_SQL)

FILLED_PANEL_SQL = """
WITH o AS ({obs}), sk AS ({skel}), p AS (
  SELECT sk.company_symbol, sk.date, o.reported_eps, o.estimated_eps, o.net_income, o.sales,
         o.average_shares, o.income_from_continuing_operations
  FROM sk LEFT JOIN o ON sk.company_symbol = o.company_symbol AND sk.date = o.date
)
SELECT company_symbol, date, reported_eps,
  last(estimated_eps IGNORE NULLS) OVER w AS estimated_eps,
  last(net_income IGNORE NULLS) OVER w AS net_income,
  last(sales IGNORE NULLS) OVER w AS sales,
  last(average_shares IGNORE NULLS) OVER w AS average_shares,
  last(income_from_continuing_operations IGNORE NULLS) OVER w AS income_from_continuing_operations,
  last(reported_eps IGNORE NULLS) OVER w AS reported_eps_filled
FROM p
WINDOW w AS (PARTITION BY company_symbol ORDER BY {order}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""".format(obs=OBSERVATIONS_SQL, skel=CALENDAR_SKELETON_SQL, order=OBS_ORDER_SQL)


def scoring_features(panel: DataFrame) -> DataFrame:
    """Model inputs for every row of a (stored) filled panel; no row is dropped.

    ``lag_eps`` and ``lag_netinc`` are the previous row's filled values, or the
    row's own when there is no previous row or it is NULL.  NULL ratios
    (including zero divisors) become 0.0; NaN stays NaN.  Use
    :func:`panel_features` to build panel and features from observations in
    one scan.
    """
    lagged = entity_scan(
        panel, ENTITY, DATE, tiebreak=SCORING_TIEBREAK,
        lag={"__lag_eps": "reported_eps_filled", "__lag_ni": "net_income"},
    )
    return _scoring_columns(lagged)


SCORING_FEATURES_SQL = """
WITH p AS ({panel}), l AS (
  SELECT *, coalesce(lag(reported_eps_filled) OVER w, reported_eps_filled) AS lag_eps,
         coalesce(lag(net_income) OVER w, net_income) AS lag_netinc
  FROM p WINDOW w AS (PARTITION BY company_symbol ORDER BY {order})
)
SELECT company_symbol, date, reported_eps, estimated_eps, net_income, sales, average_shares,
       income_from_continuing_operations, reported_eps_filled, lag_eps, lag_netinc,
       coalesce((reported_eps_filled - lag_eps) / NULLIF(lag_eps, 0), 0.0) + 0.0 AS eps_growth,
       coalesce((CAST(net_income AS DOUBLE) - lag_netinc) / NULLIF(lag_netinc, 0), 0.0) + 0.0 AS inc_growth,
       coalesce((reported_eps_filled - estimated_eps) / NULLIF(estimated_eps, 0), 0.0) + 0.0 AS eps_surprise,
       CAST(epoch(CAST(date AS TIMESTAMP)) AS DOUBLE) AS date_ts,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter
FROM l
""".format(panel=FILLED_PANEL_SQL, order=SCORING_ORDER_SQL)

# Panel and scoring features in one pass: the lags follow the fill order.
PANEL_FEATURES_SQL = """
WITH o AS ({obs}), sk AS ({skel}), p AS (
  SELECT sk.company_symbol, sk.date, o.reported_eps, o.estimated_eps, o.net_income, o.sales,
         o.average_shares, o.income_from_continuing_operations
  FROM sk LEFT JOIN o ON sk.company_symbol = o.company_symbol AND sk.date = o.date
), f AS (
  SELECT company_symbol, date, reported_eps,
    estimated_eps AS r1, net_income AS r2, sales AS r3, average_shares AS r4,
    income_from_continuing_operations AS r5,
    last(estimated_eps IGNORE NULLS) OVER w AS estimated_eps,
    last(net_income IGNORE NULLS) OVER w AS net_income,
    last(sales IGNORE NULLS) OVER w AS sales,
    last(average_shares IGNORE NULLS) OVER w AS average_shares,
    last(income_from_continuing_operations IGNORE NULLS) OVER w AS income_from_continuing_operations,
    last(reported_eps IGNORE NULLS) OVER w AS reported_eps_filled
  FROM p
  WINDOW w AS (PARTITION BY company_symbol ORDER BY {order}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), l AS (
  SELECT *, coalesce(lag(reported_eps_filled) OVER w2, reported_eps_filled) AS lag_eps,
         coalesce(lag(net_income) OVER w2, net_income) AS lag_netinc
  FROM f WINDOW w2 AS (PARTITION BY company_symbol ORDER BY date, reported_eps ASC NULLS FIRST,
      r1 ASC NULLS FIRST, r2 ASC NULLS FIRST, r3 ASC NULLS FIRST, r4 ASC NULLS FIRST, r5 ASC NULLS FIRST)
)
SELECT company_symbol, date, reported_eps, estimated_eps, net_income, sales, average_shares,
       income_from_continuing_operations, reported_eps_filled, lag_eps, lag_netinc,
       coalesce((reported_eps_filled - lag_eps) / NULLIF(lag_eps, 0), 0.0) + 0.0 AS eps_growth,
       coalesce((CAST(net_income AS DOUBLE) - lag_netinc) / NULLIF(lag_netinc, 0), 0.0) + 0.0 AS inc_growth,
       coalesce((reported_eps_filled - estimated_eps) / NULLIF(estimated_eps, 0), 0.0) + 0.0 AS eps_surprise,
       CAST(epoch(CAST(date AS TIMESTAMP)) AS DOUBLE) AS date_ts,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter
FROM l
""".format(obs=OBSERVATIONS_SQL, skel=CALENDAR_SKELETON_SQL, order=OBS_ORDER_SQL)


def usable_rows(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows whose feature scalars are all present (no NULL, no NaN): what the model can score."""
    cols = columns or FEATURE_COLUMNS
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~is_nan_safe(c)
    return features.where(cond)


def fiscal_calendar_profile(obs: DataFrame) -> DataFrame:
    """Each company's reporting calendar: which quarter-end months it uses and how it picks the day.

    ``quarter_months`` is 'Mar/Jun/Sep/Dec', 'Jan/Apr/Jul/Oct', 'Feb/May/Aug/Nov' or
    'mixed'; ``day_rule`` is 'month_end', 'last_saturday' (a Saturday in the
    month's last seven days) or 'mixed'.  A last-Saturday calendar drifts by year,
    so it adds month/day pairs, and with them calendar-skeleton dates, every year.
    """
    d = F.col(DATE)
    phase = F.month(d) % 3
    month_end = d == F.last_day(d)
    last_saturday = (F.dayofweek(d) == 7) & (F.datediff(F.last_day(d), d) < 7)
    per = obs.where(d.isNotNull()).groupBy(ENTITY).agg(
        F.count_distinct(d).alias("observed_dates"),
        F.count_distinct(F.month(d), F.dayofmonth(d)).alias("month_day_pairs"),
        F.min(phase).alias("__p0"), F.max(phase).alias("__p1"),
        F.bool_and(month_end).alias("__end"), F.bool_and(last_saturday).alias("__sat"),
    )
    months = (
        F.when(F.col("__p0") != F.col("__p1"), F.lit("mixed"))
        .when(F.col("__p0") == 0, F.lit("Mar/Jun/Sep/Dec"))
        .when(F.col("__p0") == 1, F.lit("Jan/Apr/Jul/Oct"))
        .otherwise(F.lit("Feb/May/Aug/Nov"))
    )
    rule = (
        F.when(F.col("__end"), F.lit("month_end"))
        .when(F.col("__sat"), F.lit("last_saturday"))
        .otherwise(F.lit("mixed"))
    )
    return per.select(ENTITY, "observed_dates", "month_day_pairs", months.alias("quarter_months"),
                      rule.alias("day_rule"))


FISCAL_CALENDAR_PROFILE_SQL = """
WITH o AS ({obs})
SELECT company_symbol, count(DISTINCT date) AS observed_dates,
       count(DISTINCT (month(date), day(date))) AS month_day_pairs,
       CASE WHEN min(month(date) % 3) <> max(month(date) % 3) THEN 'mixed'
            WHEN min(month(date) % 3) = 0 THEN 'Mar/Jun/Sep/Dec'
            WHEN min(month(date) % 3) = 1 THEN 'Jan/Apr/Jul/Oct'
            ELSE 'Feb/May/Aug/Nov' END AS quarter_months,
       CASE WHEN bool_and(date = last_day(date)) THEN 'month_end'
            WHEN bool_and(dayofweek(date) = 6 AND datediff('day', date, last_day(date)) < 7) THEN 'last_saturday'
            ELSE 'mixed' END AS day_rule
FROM o GROUP BY 1
""".format(obs=OBSERVATIONS_SQL)
