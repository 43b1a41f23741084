"""The daily refresh: feeds in; model, filled panel and result rows out.

One run reads both feeds with declared types, trains the GBT model on the
training share of the training features, builds and stores the filled panel,
scores every usable panel row from the *stored* panel (which also cuts the
lineage of the windows), and appends the result rows to the result table.

Each step writes into the run's own folder before anything is published, and
each step is skipped once it is recorded as finished.  The last step
publishes the run: a single commit names its panel and model as the current
ones (:func:`current_outputs`), replacing the previous run's in one step
without deleting anything.  A run that stopped
between writes is therefore finished by calling :func:`run_refresh` again
with the same ``run_id``: nothing is recomputed twice, panel, model and
results all come from the same run, and the result append is idempotent per
run, so a resumed run never duplicates rows.  Rows the result table cannot
store go to a quarantine table with their reason.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import earnings, model as model_ops
from panelcast.sources import stores
from panelcast.sources.results import RESULT_VALUE_COLUMNS, ResultTable, conform_results
from panelcast.sources.tables import VersionedTable

BATCH_SCHEMA = T.StructType([
    T.StructField("company_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("reported_eps", T.DoubleType()),
    T.StructField("estimated_eps", T.DoubleType()),
    T.StructField("net_income", T.LongType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("average_shares", T.DoubleType()),
    T.StructField("income_from_continuing_operations", T.DoubleType()),
    T.StructField("predicted_eps", T.DoubleType()),
    T.StructField("difference", T.DoubleType()),
])


@dataclass
class RefreshTargets:
    """Where a refresh writes: its run folders, the result table and the quarantine."""

    root: str
    results_root: str | None = None
    quarantine_root: str | None = None
    params: model_ops.GbtParams = field(default_factory=model_ops.GbtParams)

    def run_dir(self, run_id: str) -> str:
        return os.path.join(self.root, "runs", run_id)

    def results(self) -> str:
        return self.results_root or os.path.join(self.root, "results")

    def quarantine(self) -> str:
        return self.quarantine_root or os.path.join(self.root, "quarantine")

    def published(self) -> str:
        return os.path.join(self.root, "published")


PUBLISHED_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("panel_path", T.StringType()),
    T.StructField("model_path", T.StringType()),
])


@dataclass
class RefreshRun:
    panel_path: str
    model_path: str
    batch_path: str
    steps_done: list[str]


_STEP_SCHEMA = T.StructType([T.StructField("step", T.StringType())])


def train_share(training_rows: DataFrame, seed: int = 42) -> DataFrame:
    split = model_ops.train_test_split(training_rows, seed=seed)
    return split.where(F.col("split") == "train").drop("split")


def run_refresh(
    spark: SparkSession,
    eps: DataFrame,
    income: DataFrame,
    targets: RefreshTargets,
    run_id: str,
    stop_after: str | None = None,
) -> RefreshRun:
    """Run (or finish) one refresh.  ``stop_after`` ends the run early after that step.

    Steps: ``observations`` → ``panel`` → ``model`` → ``batch`` → ``results``.
    The joined feeds are stored first, so a resumed run works on the same rows
    even if more have arrived since.
    """
    run_dir = targets.run_dir(run_id)
    observations_path = os.path.join(run_dir, "observations")
    panel_path = os.path.join(run_dir, "panel")
    model_path = os.path.join(run_dir, "model")
    batch_path = os.path.join(run_dir, "batch")
    steps = VersionedTable(spark, os.path.join(run_dir, "steps"), _STEP_SCHEMA)
    done: list[str] = []

    def observations() -> DataFrame:
        return spark.read.schema(earnings.observations(eps, income).schema).parquet(observations_path)

    def store_observations() -> None:
        earnings.observations(eps, income).write.mode("overwrite").parquet(observations_path)

    def store_panel() -> None:
        stores.write_panel(earnings.filled_panel(observations(), stage_input=False), panel_path)

    def fit() -> None:
        rows = train_share(earnings.training_features(observations()))
        stores.save_model(model_ops.fit_model(rows, targets.params), model_path)

    def score() -> None:
        panel = stores.read_panel(spark, panel_path)
        # The panel is already a stored table: no need to stage it again.
        scored = model_ops.historical_predictions(
            stores.load_model(model_path), earnings.scoring_features(panel))
        scored.select(*RESULT_VALUE_COLUMNS).write.mode("overwrite").parquet(batch_path)

    for step, write in (("observations", store_observations), ("panel", store_panel), ("model", fit), ("batch", score)):
        # A step counts only once its write has returned; a half-written folder is written again.
        if not steps.has_run(step):
            write()
            steps.append(spark.createDataFrame([(step,)], _STEP_SCHEMA), name=step)
        done.append(step)
        if stop_after == step:
            return RefreshRun(panel_path, model_path, batch_path, done)

    batch = spark.read.schema(BATCH_SCHEMA).parquet(batch_path)
    good, rejected = conform_results(batch)
    ResultTable.at(spark, targets.results()).append(good, run_id=run_id)
    VersionedTable(spark, targets.quarantine()).append(
        rejected.withColumn("run_id", F.lit(run_id)), name=run_id
    )
    done.append("results")

    # Publish: one commit names this run's panel and model as the current
    # ones, so readers switch to both at once and never see a mix.
    published = VersionedTable(spark, targets.published(), PUBLISHED_SCHEMA)
    current = published.read().collect() if published.exists() else []
    if not current or current[0]["run_id"] != run_id:
        row = spark.createDataFrame([(run_id, panel_path, model_path)], PUBLISHED_SCHEMA)
        published.replace(row.coalesce(1))
    done.append("published")
    return RefreshRun(panel_path, model_path, batch_path, done)


def current_outputs(spark: SparkSession, targets: RefreshTargets) -> tuple[DataFrame, PipelineModel]:
    """The panel and model of the most recently published refresh."""
    row = VersionedTable(spark, targets.published(), PUBLISHED_SCHEMA).read().first()
    if row is None:
        raise FileNotFoundError(f"no refresh has been published under {targets.root}")
    return stores.read_panel(spark, row["panel_path"]), stores.load_model(row["model_path"])


def read_batch(spark: SparkSession, run: RefreshRun) -> DataFrame:
    return spark.read.schema(BATCH_SCHEMA).parquet(run.batch_path)
