"""A refresh of only those companies whose feed rows arrived since the last run.

A company's panel and scores depend on its own feed rows alone.  So it is enough
to rebuild the companies that have new rows; all others keep their stored rows.
The stored panel is partitioned by a hash of the company, and only partitions
with a changed company are written again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import earnings, model as model_ops
from panelcast.operators.earnings import ENTITY
from panelcast.plans.jobs import scratch_dir
from panelcast.plans.refresh import RefreshTargets, current_outputs, run_refresh
from panelcast.sources import feeds, stores
from panelcast.sources.results import ResultTable, conform_results
from panelcast.sources.tables import VersionedTable, stage

LAST_RUN = "2026-12-25T00:00:00Z"


def _time(text: str) -> F.Column:
    return F.lit(text).cast("timestamp")


def changed_companies(eps: DataFrame, income: DataFrame, since: str) -> DataFrame:
    """Companies with a dated row in either feed that was loaded after ``since`` (ISO text)."""
    new = (F.col("loaded_at") > _time(since)) & F.col("date").isNotNull() & F.col("act_symbol").isNotNull()
    return eps.where(new).select("act_symbol").union(income.where(new).select("act_symbol")).distinct().select(
        F.col("act_symbol").alias(ENTITY))


@dataclass
class CompanyStore:
    """Stored panel, result table and quarantine that an incremental refresh keeps up to date.

    ``partitions`` should grow with the panel, so that each holds about one file's worth of rows.
    """

    spark: SparkSession
    root: str
    partitions: int = 64

    def panel(self) -> VersionedTable:
        return VersionedTable(self.spark, os.path.join(self.root, "company_panel"), stores.PANEL_SCHEMA,
                              partition_by=lambda: F.pmod(F.xxhash64(ENTITY), F.lit(self.partitions)))

    def results(self) -> ResultTable:
        return ResultTable.at(self.spark, os.path.join(self.root, "results"))

    def quarantine(self) -> VersionedTable:
        return VersionedTable(self.spark, os.path.join(self.root, "quarantine"))


def refresh_companies(eps: DataFrame, income: DataFrame, since: str, model: PipelineModel, store: CompanyStore,
                      run_id: str) -> DataFrame:
    """Rebuild and score the companies with rows loaded after ``since``; returns their scored rows.

    ``eps`` and ``income`` hold all feed rows.  Results that the result table can
    store are appended, the others go to the quarantine.  The model is only
    used.  A run that stopped can be repeated under its ``run_id``: no row is
    appended twice.  Without new feed rows nothing changes.
    """
    changed = stage(changed_companies(eps, income, since), "changed-companies")
    panel = stage(earnings.filled_panel(earnings.observations(eps, income, entities=changed)), "changed-panel")
    scored = stage(model_ops.historical_predictions(model, earnings.scoring_features(panel)), "changed-scores")
    if panel.isEmpty():
        return scored

    def replaced(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(changed, ENTITY, "left_anti").select(*new.columns).unionByName(new)

    store.panel().rewrite_partitions(panel, replaced)
    good, rejected = conform_results(scored)
    store.results().append(good, run_id=run_id)
    store.quarantine().append(rejected.withColumn("run_id", F.lit(run_id)), name=run_id)
    return scored


def incremental_refresh(spark: SparkSession, data_dir: str, since: str = LAST_RUN) -> DataFrame:
    """A full refresh over the feed rows loaded up to ``since``, then one of only the companies that changed after it."""
    eps, income = feeds.eps_history(spark, data_dir), feeds.income_statement(spark, data_dir)
    store = CompanyStore(spark, scratch_dir(spark, "incremental_refresh"))
    known = F.col("loaded_at") <= _time(since)
    targets = RefreshTargets(root=store.root)
    run_refresh(spark, eps.where(known), income.where(known), targets, run_id="full")
    panel, model = current_outputs(spark, targets)
    store.panel().append(panel, name="full")
    return refresh_companies(eps, income, since, model, store, run_id="changes")
