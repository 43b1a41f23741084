"""Ready-to-run jobs over a data folder of the earnings tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<name>.parquet``) with declared schemas and returns a lazy
DataFrame.  Jobs that store something write under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
Jobs that score rows load the current model, which ``gbt_fit`` fits and stores;
fitting 50 boosting rounds would dominate every one of them.
"""

from __future__ import annotations

import functools
import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import audit, earnings, forecast, model as model_ops, track_record, views
from panelcast.operators.panel import calendar_skeleton as skeleton_of
from panelcast.operators.panel import entity_span, place_on_skeleton
from panelcast.operators.panel import reporting_days as reporting_days_of
from panelcast.plans.refresh import RefreshTargets, read_batch, run_refresh, train_share
from panelcast.sources import current, feeds, stores
from panelcast.sources.results import conform_results as conform_result_rows
from panelcast.sources.tables import VersionedTable, stage, workspace_root

# Load time used by the as-of job when none is given (UTC).
DEFAULT_AS_OF = "2015-01-01T00:00:00Z"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one call of ``job`` under the shared checkpoint folder."""
    return os.path.join(workspace_root(spark), "panelcast", job, uuid.uuid4().hex)


# -- shared inputs ----------------------------------------------------------------
def _eps(spark, d):
    return feeds.eps_history(spark, d)


def _income(spark, d):
    return feeds.income_statement(spark, d)


def _results(spark, d):
    return feeds.results(spark, d)


def _obs(spark, d):
    return earnings.observations(_eps(spark, d), _income(spark, d))


def _staged_obs(spark, d):
    """Observations written once, for jobs that read them in several branches."""
    return stage(_obs(spark, d), "observations")


def _training(spark, d):
    return earnings.training_features(_obs(spark, d))


def _panel(spark, d):
    return earnings.filled_panel(_obs(spark, d))


def _scoring(spark, d):
    return earnings.panel_features(_obs(spark, d))


def _index(spark, d):
    return model_ops.company_index(_training(spark, d))


def stored_place(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which ``job`` keeps its outputs for ``data_dir``, the same for every call."""
    return os.path.join(workspace_root(spark), "panelcast", job, hashlib.sha256(data_dir.encode()).hexdigest()[:16])


def _model_place(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model of the feeds as they are now: it is named by their files' paths, sizes and times."""
    paths = [feeds.table_path(data_dir, name) for name in ("eps_history", "income_statement")]
    # Only the listing is read, not the files.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    mark = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.count("path")).first()
    return os.path.join(stored_place(spark, "models", data_dir), f"{mark[0] & (2**64 - 1):016x}-{mark[1]}")


@functools.lru_cache(maxsize=4)
def _loaded(application: str, path: str) -> PipelineModel:
    return stores.load_model(path)


def fit_current_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit on the training share of ``data_dir`` and store the model, replacing the earlier one of the same feeds."""
    place = _model_place(spark, data_dir)
    model = model_ops.fit_model(train_share(_training(spark, data_dir)))
    stores.save_model(model, os.path.join(place, "model"))
    # Written last: a model without it was not saved whole.
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(os.path.join(place, "saved"))
    _loaded.cache_clear()
    return model


def fitted_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The stored model of the feeds in ``data_dir``; fitted first if there is none, or if the feeds have changed since."""
    place = _model_place(spark, data_dir)
    try:
        spark.read.parquet(os.path.join(place, "saved"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fit_current_model(spark, data_dir)
    return _loaded(spark.sparkContext.applicationId, os.path.join(place, "model"))


def _valid_scenarios(spark, d):
    return forecast.complete_scenarios(feeds.scenario_inputs(spark, d))


def _scenario_features(spark, d):
    # A company's panel depends only on its own rows, so only the requested
    # companies' feed rows are joined and filled.
    valid = _valid_scenarios(spark, d)
    obs = earnings.observations(_eps(spark, d), _income(spark, d), entities=valid.select("company_symbol"))
    return forecast.scenario_features(earnings.filled_panel(obs), valid)


def _forecasts(spark, d):
    return forecast.what_if_forecast(fitted_model(spark, d), _scenario_features(spark, d))


# -- feeds and joins -----------------------------------------------------------------
def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _obs(spark, data_dir)


def quarterly_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.observations(_eps(spark, data_dir), _income(spark, data_dir), quarterly_only=True)


def current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.current_observations(_eps(spark, data_dir), _income(spark, data_dir))


def feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.feed_key_audit(_eps(spark, data_dir), _income(spark, data_dir))


def feed_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing feed rows, stored in a quarantine table; the other rows are stored unchanged for the next step."""
    eps, income = _eps(spark, data_dir), _income(spark, data_dir)
    root = scratch_dir(spark, "feed_quarantine")
    for name, feed in zip(audit.FEEDS, (eps, income)):
        VersionedTable(spark, os.path.join(root, name)).append(audit.split_feed_rows(feed)[0])
    table = VersionedTable(spark, os.path.join(root, "quarantine"))
    table.append(audit.feed_row_quarantine(eps, income))
    return table.read()


def unmatched_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unmatched_feed_keys(_eps(spark, data_dir), _income(spark, data_dir))


def eps_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the EPS feed into a fresh current table, twice: the rerun changes nothing."""
    table = current.CurrentTable.eps(spark, scratch_dir(spark, "eps_current"))
    rows = current.eps_current_rows(_eps(spark, data_dir))
    table.merge(rows)
    table.merge(rows)
    return table.read()


def income_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    table = current.CurrentTable.income(spark, scratch_dir(spark, "income_current"))
    rows = current.income_current_rows(_income(spark, data_dir))
    table.merge(rows)
    table.merge(rows)
    return table.read()


def feed_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return current.feed_as_of(_eps(spark, data_dir), as_of)


def results_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.results_feed_reconcile(_results(spark, data_dir), _eps(spark, data_dir))


def restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.restatement_log(_eps(spark, data_dir))


def feed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.feed_load_report(_eps(spark, data_dir), _income(spark, data_dir))


def approx_active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.active_companies_by_year(_eps(spark, data_dir))


# -- company records --------------------------------------------------------------------
def _latest_reports(spark, d):
    return earnings.latest_version(current.eps_current_rows(_eps(spark, d)), current.EPS_KEY)


def trailing_year_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month totals and their growth, so that seasonal companies can be compared."""
    return track_record.trailing_year_results(current_observations(spark, data_dir))


def surprise_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reliably each company beats the analysts' estimate, and how long its current run has lasted."""
    return track_record.surprise_record(_latest_reports(spark, data_dir))


def quarters_from_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing quarterly statements derived from annual ones, beside the EPS reports that the feed join drops."""
    statements = earnings.latest_version(current.income_current_rows(_income(spark, data_dir)), current.INCOME_KEY)
    return track_record.quarters_from_annual(_latest_reports(spark, data_dir), statements)


# -- panel ----------------------------------------------------------------------------
def company_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_span(_obs(spark, data_dir))


def reporting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_days_of(_obs(spark, data_dir))


def calendar_skeleton(spark: SparkSession, data_dir: str) -> DataFrame:
    return skeleton_of(_obs(spark, data_dir))


def filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the filled panel, replacing the previous one of ``data_dir``, and return the stored rows.

    The new panel takes over in one step; results that still read the previous one stay valid.
    """
    table = VersionedTable(spark, stored_place(spark, "filled_panel", data_dir), stores.PANEL_SCHEMA)
    table.replace(stores.arranged_panel(_panel(spark, data_dir)))
    return table.read()


def fiscal_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.fiscal_calendar_profile(_obs(spark, data_dir))


def panel_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: panel rows, gap rows (dates without observation), leap-year 28 February gaps."""
    obs = _staged_obs(spark, data_dir)
    gaps = skeleton_of(obs).join(obs.select("company_symbol", "date").distinct(), ["company_symbol", "date"],
                              "left_anti")
    leap_feb28 = (
        (F.month("date") == 2) & (F.dayofmonth("date") == 28)
        & (F.dayofmonth(F.last_day(F.col("date"))) == 29)
    )
    rows = obs.select("company_symbol", "date", F.lit(0).alias("gap"), F.lit(0).alias("leap")).unionByName(
        gaps.select("company_symbol", "date", F.lit(1).alias("gap"), leap_feb28.cast("int").alias("leap"))
    )
    return rows.groupBy("company_symbol").agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.sum("gap").cast("long").alias("gap_rows"),
        F.sum("leap").cast("long").alias("leap_feb28_gaps"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def panel_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filled panel (twice, replacing) and read it back in a fresh session."""
    path = os.path.join(scratch_dir(spark, "panel_store"), "panel")
    panel = _panel(spark, data_dir)
    stores.write_panel(panel, path)
    stores.write_panel(panel, path)
    return stores.read_panel(spark.newSession(), path)


def panel_partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the filled panel and list its files with the companies that each one spans."""
    path = os.path.join(scratch_dir(spark, "panel_layout"), "panel")
    stores.write_panel(_panel(spark, data_dir), path)
    return stores.panel_files(spark, path)


# -- features -------------------------------------------------------------------------
def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training(spark, data_dir)


def training_row_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.training_row_drops(_obs(spark, data_dir))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scoring(spark, data_dir)


# -- model ----------------------------------------------------------------------------
def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = model_ops.train_test_split(_training(spark, data_dir))
    return split.select("company_symbol", "date", "reported_eps", "lag_eps", "eps_growth", "eps_surprise", "split")


def company_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _index(spark, data_dir)


def company_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    # The panel adds dates to a company, never companies.
    return model_ops.company_slots(_obs(spark, data_dir), _index(spark, data_dir))


def unseen_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel companies absent from the company index, with their panel and observation counts."""
    obs = _staged_obs(spark, data_dir)
    indexed = earnings.training_features(obs).select("company_symbol").distinct()
    unseen = obs.join(indexed, "company_symbol", "left_anti").select("company_symbol", "date", F.lit(1).alias("observed"))
    return place_on_skeleton(skeleton_of(unseen), unseen).groupBy("company_symbol").agg(
        F.count(F.lit(1)).alias("panel_rows"), F.count("observed").alias("observations"))


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ops.assembled_features(_scoring(spark, data_dir), _index(spark, data_dir))


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fitted tree; the model is saved, replacing the previous one."""
    model = fit_current_model(spark, data_dir)
    rows = model_ops.tree_summary(model)
    return spark.createDataFrame(rows, "tree_index int, weight double, depth int, node_count int")


def historical_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_ops.historical_predictions(fitted_model(spark, data_dir), _scoring(spark, data_dir))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    split = model_ops.train_test_split(_training(spark, data_dir))
    return model_ops.holdout_evaluation(fitted_model(spark, data_dir), split)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of what the fitted trees explain, from their stored nodes."""
    model = fitted_model(spark, data_dir)
    return model_ops.feature_importance(stores.model_nodes(spark, model, os.path.join(_model_place(spark, data_dir), "model")))


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model (replacing any earlier one), reload it in another session and score with both.

    The rows scored before are stored too, and the other session scores that
    copy, so every row carries its before and after value side by side.
    """
    model = fitted_model(spark, data_dir)
    root = scratch_dir(spark, "model_store")
    path, rows = os.path.join(root, "model"), os.path.join(root, "rows")
    stores.save_model(model, path)
    stores.save_model(model, path)
    scored = model.transform(_scoring(spark, data_dir)).withColumnRenamed("prediction", "prediction_before")
    scored.drop("company_idx", "company_vec", "features").write.parquet(rows)
    other = spark.newSession()
    both = stores.load_model(path, other).transform(other.read.parquet(rows))
    return both.select("company_symbol", "date", "prediction_before", F.col("prediction").alias("prediction_after"))


# -- scenarios --------------------------------------------------------------------------
def complete_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_scenarios(spark, data_dir)


def scenario_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.scenario_template(_results(spark, data_dir))


def scenario_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    # A company's last panel date is its last observed one.
    return forecast.scenario_date_check(feeds.scenario_inputs(spark, data_dir), _obs(spark, data_dir))


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario_features(spark, data_dir)


def what_if_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecasts(spark, data_dir)


def next_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.next_year_forecast(fitted_model(spark, data_dir), _obs(spark, data_dir))


def scenario_sensitivity(spark: SparkSession, data_dir: str, changes: tuple[int, ...] = (-10, 10)) -> DataFrame:
    """Every submitted request forecast again with one measure at a time changed by ``changes`` percent."""
    variants = stage(forecast.scenario_variants(feeds.scenario_inputs(spark, data_dir), list(changes)), "variants")
    valid = forecast.complete_scenarios(variants)
    obs = earnings.observations(_eps(spark, data_dir), _income(spark, data_dir), entities=valid.select("company_symbol"))
    features = forecast.scenario_features(earnings.filled_panel(obs), valid)
    forecasts = stage(forecast.what_if_forecast(fitted_model(spark, data_dir), features), "variant-forecasts")
    return forecast.scenario_sensitivity(forecasts, variants)


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_timeline(_results(spark, data_dir), stage(_forecasts(spark, data_dir), "forecasts"))


# -- result table and dashboard views -----------------------------------------------------
def conform_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled-panel rows brought to the sink contract; rejected rows go to a quarantine table."""
    good, rejected = conform_result_rows(stage(_panel(spark, data_dir), "panel"))
    VersionedTable(spark, scratch_dir(spark, "conform_quarantine")).append(rejected)
    return good.select(
        "company_symbol", "date", "reported_eps", "estimated_eps", "net_income", "sales", "average_shares",
        "income_from_continuing_operations",
    )


def eps_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily refresh of ``data_dir``; returns the rows it scored.

    Each call is a run of its own: it replaces the panel and the model of the
    last one and appends the whole history to the same result table again.
    """
    targets = RefreshTargets(root=stored_place(spark, "refresh", data_dir))
    run = run_refresh(spark, _eps(spark, data_dir), _income(spark, data_dir), targets, run_id=uuid.uuid4().hex)
    return read_batch(spark, run)


def dashboard_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.dashboard_results(_results(spark, data_dir))


def accuracy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.accuracy_series(_results(spark, data_dir))


def quarterly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.quarterly_metrics(_results(spark, data_dir))


def compare_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.compare_companies(feeds.compare_requests(spark, data_dir), _results(spark, data_dir))


def comparison_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.comparison_history(feeds.compare_requests(spark, data_dir), _results(spark, data_dir))


def company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.company_list(_results(spark, data_dir))


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_period(_results(spark, data_dir))


def latest_metric_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_metric_value(_results(spark, data_dir))


def company_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.company_error_summary(_results(spark, data_dir))


def error_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.error_by_quarter(_results(spark, data_dir))


def results_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_run(_results(spark, data_dir))


def results_copy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.results_copy_counts(_results(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.approx_error_quantiles(_results(spark, data_dir))


# -- reference SQL of the jobs above, over the raw tables (DuckDB dialect) ------------------
_OBS = earnings.OBSERVATIONS_SQL

COMPANY_SPAN_SQL = f"""
SELECT company_symbol, min(date) AS first_date, max(date) AS last_date,
       CAST(year(min(date)) AS INTEGER) AS first_year, CAST(year(max(date)) AS INTEGER) AS last_year
FROM ({_OBS}) GROUP BY 1
"""

REPORTING_DAYS_SQL = f"""
SELECT DISTINCT company_symbol, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM ({_OBS})
"""

PANEL_GAP_REPORT_SQL = f"""
WITH o AS ({_OBS}), sk AS ({earnings.CALENDAR_SKELETON_SQL}),
g AS (SELECT * FROM sk WHERE NOT EXISTS (
        SELECT 1 FROM o WHERE o.company_symbol = sk.company_symbol AND o.date = sk.date)),
r AS (SELECT company_symbol, date, 0 AS gap, 0 AS leap FROM o
      UNION ALL
      SELECT company_symbol, date, 1, CASE WHEN month(date) = 2 AND day(date) = 28
                                          AND day(last_day(date)) = 29 THEN 1 ELSE 0 END FROM g)
SELECT company_symbol, count(*) AS panel_rows, CAST(sum(gap) AS BIGINT) AS gap_rows,
       CAST(sum(leap) AS BIGINT) AS leap_feb28_gaps, min(date) AS first_date, max(date) AS last_date
FROM r GROUP BY 1
"""

EPS_FEED_MERGE_SQL = f"""
SELECT act_symbol AS company_symbol, date, reported AS reported_eps, estimate AS estimated_eps, loaded_at
FROM eps_history WHERE act_symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY act_symbol, date ORDER BY {earnings.EPS_LATEST_ORDER_SQL}) = 1
"""

INCOME_FEED_MERGE_SQL = f"""
SELECT act_symbol AS company_symbol, date, period, sales, net_income, average_shares,
       income_from_continuing_operations, loaded_at
FROM income_statement WHERE act_symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY act_symbol, date, period ORDER BY
  {earnings.latest_order_sql(["sales", "net_income", "average_shares", "income_from_continuing_operations"])}) = 1
"""

FEED_AS_OF_SQL = f"""
SELECT act_symbol AS company_symbol, date, reported AS reported_eps, estimate AS estimated_eps, loaded_at
FROM eps_history WHERE act_symbol IS NOT NULL AND date IS NOT NULL
  AND loaded_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY act_symbol, date ORDER BY {earnings.EPS_LATEST_ORDER_SQL}) = 1
"""

RESULTS_FEED_RECONCILE_SQL = f"""
WITH r AS (
  SELECT company_symbol, date, CAST(reported_eps AS DOUBLE) AS result_reported FROM eps_analysis
  QUALIFY row_number() OVER (PARTITION BY company_symbol, date ORDER BY id DESC) = 1
), f AS (
  SELECT act_symbol, date, reported, loaded_at FROM eps_history
  WHERE act_symbol IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY act_symbol, date ORDER BY {earnings.latest_order_sql(["reported"])}) = 1
), j AS (
  SELECT r.company_symbol, r.date, r.result_reported,
         CASE WHEN isnan(f.reported) THEN f.reported
              ELSE CAST(round(CAST(CAST(f.reported AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) END
           AS feed_reported,
         f.loaded_at AS feed_loaded_at
  FROM r JOIN f ON r.company_symbol = f.act_symbol AND r.date = f.date
)
SELECT * FROM j
WHERE (result_reported IS NULL) <> (feed_reported IS NULL)
   OR coalesce(isnan(feed_reported), false)
   OR coalesce(result_reported <> feed_reported, false)
"""

CONFORM_RESULTS_SQL = f"""
WITH p AS ({earnings.FILLED_PANEL_SQL}),
r AS (
  SELECT *,
    CAST(round(CAST(CAST(reported_eps AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS r4,
    CAST(round(CAST(CAST(estimated_eps AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS e4
  FROM p WHERE NOT coalesce(isnan(reported_eps), false) AND NOT coalesce(isnan(estimated_eps), false)
)
SELECT company_symbol, date, CAST(r4 AS DECIMAL(10, 4)) AS reported_eps,
       CAST(e4 AS DECIMAL(10, 4)) AS estimated_eps, net_income, sales, average_shares,
       income_from_continuing_operations
FROM r
WHERE company_symbol IS NOT NULL AND length(company_symbol) <= 20 AND date IS NOT NULL
  AND coalesce(abs(r4) < 1000000, true) AND coalesce(abs(e4) < 1000000, true)
"""

UNSEEN_COMPANIES_SQL = f"""
WITH t AS ({earnings.TRAINING_FEATURES_SQL}), p AS ({earnings.FILLED_PANEL_SQL}), o AS ({_OBS}),
u AS (SELECT company_symbol, count(*) AS panel_rows FROM p
      WHERE company_symbol NOT IN (SELECT company_symbol FROM t) GROUP BY 1)
SELECT u.company_symbol, u.panel_rows,
       CAST(coalesce((SELECT count(*) FROM o WHERE o.company_symbol = u.company_symbol), 0) AS BIGINT) AS observations
FROM u
"""
