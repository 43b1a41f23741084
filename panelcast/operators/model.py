"""Model layer: train/test split, company one-hot block, GBT pipeline and scoring.

The fitted model is a four-stage ``PipelineModel``: a ``StringIndexer`` over
the company symbol (most frequent first, ties alphabetical, unseen and NULL
companies share one extra index), a ``OneHotEncoder`` that keeps every slot,
a ``VectorAssembler`` that skips rows with a NULL or NaN feature, and a
``GBTRegressor`` of the label.  The feature vector is the 13 scalars of
``FEATURE_COLUMNS`` followed by the one-hot block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.boosting import fit_trees
from panelcast.operators.earnings import ENTITY, FEATURE_COLUMNS, LABEL, PANEL_COLUMNS, usable_rows
from panelcast.operators.ordering import global_position
from panelcast.sources.tables import stage

SPLIT_BUCKETS = 1 << 32
# Training rows in one partition of a fit; a row takes a few bytes for each feature slot.
ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class GbtParams:
    """Tree-ensemble settings; the defaults are those of the daily refresh."""

    max_iter: int = 50
    max_depth: int = 5
    step_size: float = 0.1
    max_bins: int = 32
    subsampling_rate: float = 1.0
    min_instances_per_node: int = 1
    min_info_gain: float = 0.0
    feature_subset_strategy: str = "all"
    seed: int = 42
    # The one-hot company block has a slot per company, and its labels live on the
    # driver.  It can be left out, leaving the 13 scalar features.
    company_block: bool = True


def split_fraction(seed: int = 42, keys: tuple[str, ...] = (ENTITY, "date")) -> F.Column:
    """A uniform number in [0, 1) from the md5 of the seed and the row's key.

    Depends only on the row and the seed, never on partitioning or order, so
    the same input always splits the same way.  Rows sharing a key (repeated
    feed rows) always land on the same side, so no copy of a training row can
    leak into the held-out share.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(SPLIT_BUCKETS))


def train_test_split(rows: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Label every row 'train' or 'test' with the given weights, by key hash."""
    threshold = weights[0] / (weights[0] + weights[1])
    return rows.withColumn(
        "split", F.when(split_fraction(seed) < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))
    )


TRAIN_TEST_SPLIT_SQL_TEMPLATE = """
WITH t AS ({training})
SELECT company_symbol, date, reported_eps, lag_eps, eps_growth, eps_surprise,
  CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '42', company_symbol, CAST(date AS VARCHAR))), 1, 8)) AS BIGINT)
            / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM t
"""


def company_index(train_rows: DataFrame) -> DataFrame:
    """Company → index as the indexer numbers them: most rows first, ties by symbol.

    Counted with a partial aggregation and numbered with a distributed global
    order, so neither step gathers the companies in one task.
    """
    counts = (
        train_rows.where(F.col(ENTITY).isNotNull())
        .groupBy(ENTITY)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    ranked = global_position(counts, [F.col("row_count").desc(), F.col(ENTITY).asc()], "company_index", start=0)
    return ranked.select(ENTITY, "row_count", F.col("company_index").cast("int").alias("company_index"))


COMPANY_INDEX_SQL_TEMPLATE = """
WITH t AS ({training}), c AS (
  SELECT company_symbol, count(*) AS row_count FROM t WHERE company_symbol IS NOT NULL GROUP BY 1
)
SELECT company_symbol, row_count,
       CAST(row_number() OVER (ORDER BY row_count DESC, company_symbol ASC) - 1 AS INTEGER) AS company_index
FROM c
"""


def company_slots(companies: DataFrame, index: DataFrame) -> DataFrame:
    """One-hot slot of each distinct company: its index, or n (the shared unseen slot)."""
    n = index.select(F.count(F.lit(1))).scalar()
    distinct = companies.select(ENTITY).distinct()
    joined = distinct.join(index.select(ENTITY, "company_index"), ENTITY, "left")
    return joined.select(
        ENTITY,
        F.coalesce(F.col("company_index"), n.cast("int")).cast("int").alias("slot"),
        (n + 1).cast("int").alias("block_size"),
    )


COMPANY_ONE_HOT_SQL_TEMPLATE = """
WITH idx AS ({index}), p AS (SELECT DISTINCT company_symbol FROM ({panel}))
SELECT p.company_symbol,
       CAST(coalesce(idx.company_index, (SELECT count(*) FROM idx)) AS INTEGER) AS slot,
       CAST((SELECT count(*) FROM idx) + 1 AS INTEGER) AS block_size
FROM p LEFT JOIN idx USING (company_symbol)
"""


def assembled_features(scoring_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Feature rows the model scores: 13 scalars in order plus the company's one-hot slot."""
    unseen = index.select(F.count(F.lit(1)).cast("int")).scalar()
    feats = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    return usable_rows(scoring_rows).join(index.select(ENTITY, "company_index"), ENTITY, "left").select(
        ENTITY, "date", F.col(LABEL).cast("double").alias(LABEL), feats.alias("features"),
        F.coalesce("company_index", unseen).alias("slot"),
    )


ASSEMBLED_FEATURES_SQL_TEMPLATE = """
WITH f AS ({features}), oh AS ({one_hot})
SELECT f.company_symbol, f.date, f.reported_eps,
       [CAST(date_ts AS DOUBLE), estimated_eps, CAST(net_income AS DOUBLE), sales, average_shares,
        income_from_continuing_operations, lag_eps, CAST(lag_netinc AS DOUBLE), eps_growth, inc_growth,
        eps_surprise, CAST(year AS DOUBLE), CAST(quarter AS DOUBLE)] AS features,
       oh.slot
FROM f JOIN oh USING (company_symbol)
WHERE {usable}
"""


def usable_sql(columns: list[str] | None = None) -> str:
    """SQL predicate: every feature present and not NaN."""
    return " AND ".join(
        f"{c} IS NOT NULL AND NOT coalesce(isnan(CAST({c} AS DOUBLE)), false)" for c in (columns or FEATURE_COLUMNS)
    )


def tree_regressor(params: GbtParams, label: str) -> GBTRegressor:
    """Boosted trees with the given settings over the column ``features``."""
    return GBTRegressor(
        labelCol=label, featuresCol="features", maxIter=params.max_iter, maxDepth=params.max_depth,
        stepSize=params.step_size, maxBins=params.max_bins, subsamplingRate=params.subsampling_rate,
        minInstancesPerNode=params.min_instances_per_node, minInfoGain=params.min_info_gain,
        featureSubsetStrategy=params.feature_subset_strategy, seed=params.seed, lossType="squared",
        impurity="variance",
    )


def _feature_stages(params: GbtParams) -> Pipeline:
    indexer = StringIndexer(inputCol=ENTITY, outputCol="company_idx", handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    # The indexer already gives unseen companies their own index n, so the
    # encoder's n + 1 categories include that shared slot.
    encoder = OneHotEncoder(inputCol="company_idx", outputCol="company_vec", dropLast=False)
    assembler = VectorAssembler(inputCols=[*FEATURE_COLUMNS, "company_vec"], outputCol="features",
                                handleInvalid="skip")
    if not params.company_block:
        assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="skip")
    return Pipeline(stages=[indexer, encoder, assembler] if params.company_block else [assembler])


def fit_model(train_rows: DataFrame, params: GbtParams = GbtParams()) -> PipelineModel:
    """Fit indexer → one-hot → assembler → GBT on the training share.

    The training rows are persisted for the duration of the fit: the indexer
    and the trees would otherwise recompute the feature windows.
    The indexer counts every training row; the assembler then drops rows with
    a missing feature (which also removes rows without a label).
    """
    rows, trees = train_rows.drop("split"), tree_regressor(params, LABEL)
    features = _feature_stages(params)
    # Trees that draw rows or features at random, or have no company block, are left to Spark's trainer.
    if not params.company_block or params.subsampling_rate < 1 or params.feature_subset_strategy != "all":
        return fit_pipeline(Pipeline(stages=[*features.getStages(), trees]), rows)
    cached = rows.persist()
    try:
        fitted = features.fit(cached)
        indexed = fitted.stages[0].transform(usable_rows(cached))
        slots = len(fitted.stages[0].labelsArray[0]) + 1
        return PipelineModel([*fitted.stages, fit_trees(trees, indexed, FEATURE_COLUMNS, "company_idx", slots)])
    finally:
        cached.unpersist()


def fit_pipeline(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit on ``rows``, which are kept in memory or on disk until the fit ends."""
    cached = rows.persist()
    try:
        # Every boosting level merges one histogram per partition, so a small input
        # gets one for each core; a large one gets as many as its rows need.
        parts = max(rows.sparkSession.sparkContext.defaultParallelism, cached.count() // ROWS_PER_PARTITION)
        return pipeline.fit(cached.coalesce(parts))
    finally:
        cached.unpersist()


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the unrounded ``prediction``; rows with a missing feature are skipped."""
    return model.transform(rows)


def tree_summary(model: PipelineModel) -> list[tuple[int, float, int, int]]:
    """(tree_index, weight, depth, node_count) of every tree, read from the model."""
    gbt = model.stages[-1]
    return [(i, float(w), int(t.depth), int(t.numNodes))
            for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))]


LABEL_FEATURES = ["eps_growth", "eps_surprise"]


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Share of each feature in the reduction of squared error over all splits of a stored tree model.

    ``nodes`` is the model's stored node table: a split's gain is its reduction
    for each row, ``rawCount`` the rows it divides.  All company slots count as one
    feature, ``company``.  Features that no split uses have 0.
    """
    place = F.col("nodeData.split.featureIndex")
    names = F.array(*[F.lit(c) for c in FEATURE_COLUMNS])
    splits = nodes.where(place >= 0).select(
        F.when(place < len(FEATURE_COLUMNS), F.get(names, place)).otherwise("company").alias("feature"),
        (F.greatest(F.col("nodeData.gain"), F.lit(0.0)) * F.col("nodeData.rawCount")).alias("gain"))
    every = nodes.sparkSession.createDataFrame([(c, 0.0) for c in (*FEATURE_COLUMNS, "company")], "feature string, gain double")
    gains = stage(splits.unionByName(every).groupBy("feature").agg(F.sum("gain").alias("gain")), "split-gains")
    total = gains.select(F.sum("gain")).scalar()
    return gains.select("feature", F.coalesce(F.try_divide("gain", total), F.lit(0.0)).alias("importance"),
                        F.col("feature").isin(LABEL_FEATURES).alias("uses_label"))


def historical_predictions(model: PipelineModel, scoring_rows: DataFrame) -> DataFrame:
    """Score every usable panel row; ``difference`` is the rounded prediction minus the label."""
    scored = score_rows(model, scoring_rows)
    predicted = F.round(F.col("prediction"), 2)
    cols = [c for c in PANEL_COLUMNS if c != "reported_eps_filled"]
    return scored.select(
        *cols,
        predicted.alias("predicted_eps"),
        F.round(predicted - F.col(LABEL), 2).alias("difference"),
    )


def holdout_evaluation(model: PipelineModel, split_rows: DataFrame) -> DataFrame:
    """RMSE on the held-out share beside the RMSE of predicting the mean training label.

    The usable rows feed three aggregates (training count and mean, the
    scored test rows), so they are staged once rather than recomputed.
    """
    usable = stage(usable_rows(split_rows).where(F.col(LABEL).isNotNull() & ~F.isnan(LABEL)), "holdout")
    train = usable.where(F.col("split") == "train")
    test = usable.where(F.col("split") == "test")
    stats = train.agg(F.count(F.lit(1)).alias("train_rows"), F.avg(LABEL).alias("__mean"))
    scored = score_rows(model, test.drop("split"))
    mean = stats.select("__mean").scalar()
    agg = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(mean - F.col(LABEL), 2))).alias("baseline_rmse"),
    )
    return agg.select(
        stats.select("train_rows").scalar().alias("train_rows"), "test_rows", "rmse", "baseline_rmse"
    )
