"""Forecasts of a period's EPS from what is known before its report.

The model in service has features made from the label, so it cannot serve a
period that is still open.  This one sees only the period's date and analysts'
estimate and the company's earlier rows.  It learns how far reports fall from
an anchor (the estimate, else the last report) in units of the company's usual
EPS, so companies that report millions weigh no more than others.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import missing
from panelcast.operators import earnings, model as model_ops
from panelcast.operators.earnings import DATE, ENTITY, LABEL
from panelcast.plans.jobs import scratch_dir
from panelcast.sources import feeds, stores
from panelcast.sources.tables import stage

SPLIT = dt.date(2024, 1, 1)
# Least unit in which distances from the anchor are measured, in currency units.
LEAST_SCALE = 0.05
FEATURES = ["estimate", "last", "year_ago", "usual", "last_surprise", "has_estimate", "reports", "quarter"]
_TARGET = "distance"


def known_before(current: DataFrame) -> DataFrame:
    """Each row of ``current`` with its anchor, scale and features; only LABEL and ``distance`` hold its own report.

    ``current`` has one row for a company and date, which bounds a company's window by its days.
    """
    by_date = Window.partitionBy(ENTITY).orderBy(DATE)
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    reported, estimate = (F.when(~missing(c), F.col(c)) for c in (LABEL, "estimated_eps"))
    rows = current.select(
        ENTITY, DATE, LABEL, "estimated_eps", estimate.alias("__estimate"),
        F.last(reported, ignorenulls=True).over(earlier).alias("last_reported_eps"),
        F.lag(reported, 4).over(by_date).alias("__year_ago"),
        F.avg(F.abs(reported)).over(earlier).alias("__usual"),
        F.last(reported - estimate, ignorenulls=True).over(earlier).alias("__surprise"),
        F.count(reported).over(earlier).cast("double").alias("reports"),
    )
    anchor = F.coalesce("__estimate", "last_reported_eps", F.lit(0.0))
    rows = rows.withColumn("anchor", anchor).withColumn(
        "scale", F.greatest(F.coalesce("__usual", F.abs("anchor")), F.lit(LEAST_SCALE)))

    def scaled(value: str) -> Column:
        return F.coalesce(F.col(value) / F.col("scale"), F.lit(0.0))

    # Few reports lie further away than the company's usual EPS; those count as that far.
    distance = F.greatest(F.least((F.col(LABEL) - F.col("anchor")) / F.col("scale"), F.lit(1.0)), F.lit(-1.0))
    return rows.select(
        ENTITY, DATE, LABEL, "estimated_eps", "last_reported_eps", "anchor", "scale",
        scaled("__estimate").alias("estimate"), scaled("last_reported_eps").alias("last"),
        scaled("__year_ago").alias("year_ago"), scaled("__usual").alias("usual"),
        scaled("__surprise").alias("last_surprise"), F.col("__estimate").isNotNull().cast("double").alias("has_estimate"),
        "reports", F.quarter(DATE).cast("double").alias("quarter"), distance.alias(_TARGET))


def forecast_before_report(current: DataFrame, split: dt.date, model_path: str,
                           params: model_ops.GbtParams = model_ops.GbtParams()) -> DataFrame:
    """Fit on the reports dated before ``split``, save the model to ``model_path`` and forecast the rows from then on.

    Every row gets a forecast: a new company without an estimate is forecast
    from an anchor of 0, and without any earlier report the anchor itself is
    the forecast (then no model is saved).
    """
    rows = stage(known_before(current), "known-before")
    open_rows = rows.where(F.col(DATE) >= F.lit(split))
    past = rows.where((F.col(DATE) < F.lit(split)) & ~missing(LABEL)).select(*FEATURES, _TARGET)
    if past.isEmpty():
        scored = open_rows.withColumn("prediction", F.lit(0.0))
    else:
        stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), model_ops.tree_regressor(params, _TARGET)]
        model = model_ops.fit_pipeline(Pipeline(stages=stages), past)
        stores.save_model(model, model_path)
        scored = model.transform(open_rows)
    return scored.select(
        ENTITY, DATE, LABEL, "estimated_eps", "last_reported_eps",
        F.round(F.col("anchor") + F.col("scale") * F.col("prediction"), 2).alias("predicted_eps"))


def pre_report_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of every period since ``SPLIT`` as they could be made before its report."""
    current = earnings.current_observations(feeds.eps_history(spark, data_dir), feeds.income_statement(spark, data_dir))
    return forecast_before_report(current, SPLIT, os.path.join(scratch_dir(spark, "pre_report"), "model"))
