"""Model layer: split, company index, vector layout, fit, scoring, persistence."""


import pytest
from pyspark.sql import functions as F

from panelcast.operators import model as model_ops
from panelcast.plans import jobs
from panelcast.plans.refresh import train_share
from panelcast.sources import feeds, stores
from tests.helpers import bag


@pytest.fixture(scope="module")
def fitted(spark, tiny_dir):
    return jobs.fitted_model(spark, tiny_dir)


def test_split_is_independent_of_partitioning(spark, small_dir):
    rows = jobs.training_features(spark, small_dir)
    a = model_ops.train_test_split(rows.repartition(3))
    b = model_ops.train_test_split(rows.repartition(11).orderBy(F.rand(5)))
    cols = ["company_symbol", "date", "reported_eps", "estimated_eps", "split"]
    assert bag(a, cols) == bag(b, cols)
    total = a.count()
    assert total >= 10_000
    share = a.where(F.col("split") == "train").count() / total
    assert 0.79 <= share <= 0.81


def test_gbt_fit_has_fifty_shallow_trees(fitted):
    trees = model_ops.tree_summary(fitted)
    assert len(trees) == 50
    assert all(depth <= 5 for _, _, depth, _ in trees)
    assert trees[0][1] == 1.0 and all(w == 0.1 for _, w, _, _ in trees[1:])


def test_company_index_matches_the_fitted_indexer(spark, tiny_dir, fitted):
    index = model_ops.company_index(train_share(jobs.training_features(spark, tiny_dir)))
    ours = [r["company_symbol"] for r in index.orderBy("company_index").collect()]
    assert ours == list(fitted.stages[0].labelsArray[0])


def test_vector_width_is_companies_plus_fourteen(spark, tiny_dir, fitted):
    n = len(fitted.stages[0].labelsArray[0])
    assert fitted.stages[-1].numFeatures == n + 14
    slots = model_ops.company_slots(jobs.filled_panel(spark, tiny_dir),
                                    model_ops.company_index(train_share(jobs.training_features(spark, tiny_dir))))
    assert {r["block_size"] for r in slots.collect()} == {n + 1}


def test_unseen_company_scores_and_reload_is_identical(spark, tiny_dir, fitted, tmp_path):
    rows = jobs.scoring_features(spark, tiny_dir)
    # A made-up company symbol the model never saw.
    unseen = rows.limit(5).withColumn("company_symbol", F.lit("NEVER-SEEN"))
    both = rows.unionByName(unseen)
    path = str(tmp_path / "model")
    stores.save_model(fitted, path)
    stores.save_model(fitted, path)
    reloaded = stores.load_model(path)
    before = fitted.transform(both).select("company_symbol", "date", "prediction")
    after = reloaded.transform(both).select("company_symbol", "date", "prediction")
    assert bag(before) == bag(after)
    assert before.where(F.col("company_symbol") == "NEVER-SEEN").count() == 5


def test_historical_predictions_round_then_subtract(spark, tiny_dir, fitted):
    preds = model_ops.historical_predictions(fitted, jobs.scoring_features(spark, tiny_dir))
    assembled = jobs.assembled_features(spark, tiny_dir)
    assert preds.count() == assembled.count()
    bad = preds.where(
        F.col("reported_eps").isNotNull()
        & (F.abs(F.col("difference") - F.round(F.col("predicted_eps") - F.col("reported_eps"), 2)) > 1e-9)
    )
    assert bad.count() == 0
    assert preds.where(F.col("reported_eps").isNull() & F.col("difference").isNotNull()).count() == 0


def test_rounding_order(spark):
    row = spark.createDataFrame([(1.234, 1.226)], "prediction double, reported_eps double").select(
        F.round("prediction", 2).alias("p"),
        F.round(F.round("prediction", 2) - F.col("reported_eps"), 2).alias("diff"),
    ).first()
    assert row["p"] == 1.23 and row["diff"] == 0.0


def test_holdout_beats_the_mean(spark, tiny_dir, fitted):
    result = jobs.holdout_evaluation(spark, tiny_dir).first()
    assert result["train_rows"] > 0 and result["test_rows"] > 0
    assert result["rmse"] < result["baseline_rmse"]


def test_model_without_company_block(spark, tiny_dir):
    params = model_ops.GbtParams(max_iter=5, company_block=False)
    fitted = model_ops.fit_model(train_share(jobs.training_features(spark, tiny_dir)), params)
    assert fitted.stages[-1].numFeatures == 13
    scored = model_ops.historical_predictions(fitted, jobs.scoring_features(spark, tiny_dir))
    assert scored.count() == jobs.assembled_features(spark, tiny_dir).count()


def test_forecast_timeline_series(spark, tiny_dir, fitted):
    forecasts = jobs.what_if_forecast(spark, tiny_dir).cache()
    timeline = jobs.forecast_timeline(spark, tiny_dir)
    results = feeds.results(spark, tiny_dir)
    requests = forecasts.select("request_id", "company_symbol").distinct()
    history = requests.join(results, "company_symbol").count()
    counts = {r["series"]: r["count"] for r in timeline.groupBy("series").count().collect()}
    assert counts.get("reported", 0) == counts.get("fitted", 0) == history
    assert counts["future"] == forecasts.count()
    forecasts.unpersist()


def test_stored_model_scores_alike_in_another_session(spark, tiny_dir):
    scored = jobs.model_store(spark, tiny_dir)
    assert scored.sparkSession is not spark
    assert scored.count() > 0
    assert scored.where("not prediction_before <=> prediction_after").count() == 0


def test_checks_of_companies_and_dates_build_no_filled_panel(spark, tiny_dir):
    for job in (jobs.company_one_hot, jobs.unseen_companies, jobs.scenario_date_check):
        plan = job(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "reported_eps_filled" not in plan
