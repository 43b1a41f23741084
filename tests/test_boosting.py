"""Trees over numbers and a one-hot block equal those of Spark's trainer, whatever the partitioning."""

import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor

from panelcast.operators import boosting

# Made-up rows: few distinct numbers, so that both trainers choose among the same thresholds.
DRAW = random.Random(7)
ROWS = [(float(a := DRAW.randrange(9)), float(b := DRAW.randrange(5)), (c := float(DRAW.randrange(12))), a * 3.7 - b * b + (c == 4) * 40.0 + DRAW.random())
        for _ in range(900)] + [(0.0, 0.0, 12.0, 1.0)]


@pytest.mark.parametrize("rows_per_partition", [300_000, 120])
def test_trees_equal_those_of_the_dense_trainer(spark, monkeypatch, rows_per_partition):
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", rows_per_partition)
    rows = spark.createDataFrame(ROWS, "a double, b double, slot double, label double").coalesce(1).cache()
    regressor = GBTRegressor(maxIter=4, maxDepth=4, labelCol="label", featuresCol="features", minInstancesPerNode=3)
    features = Pipeline(stages=[OneHotEncoder(inputCol="slot", outputCol="block", dropLast=False),
                                VectorAssembler(inputCols=["a", "b", "block"], outputCol="features")]).fit(rows).transform(rows)
    dense = regressor.fit(features)
    model = boosting.fit_trees(regressor, rows, ["a", "b"], "slot", 13)
    assert model.numFeatures == dense.numFeatures == 15
    assert [t.numNodes for t in model.trees] == [t.numNodes for t in dense.trees]
    assert any(f"feature {2 + 4} " in t.toDebugString for t in model.trees)
    pairs = zip(model.transform(features).collect(), dense.transform(features).collect())
    assert all(abs(ours["prediction"] - theirs["prediction"]) < 1e-6 for ours, theirs in pairs)
    rows.unpersist()


def test_rows_of_one_partition_grow_all_trees_in_one_job(spark):
    rows = spark.createDataFrame(ROWS, "a double, b double, slot double, label double").coalesce(1)
    cuts = [boosting.thresholds([row[i] for row in ROWS], 31) for i in (0, 1)]
    blocks = boosting.as_blocks(rows.withColumn("slot", rows.slot.cast("int")).sortWithinPartitions("slot"), cuts)
    context = spark.sparkContext
    context.setJobGroup("one-block", "")
    try:
        trees = boosting.boost(blocks, boosting.Settings(5, 3, 0.1, 32, 1, 0.0))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(trees) == 5
    assert len(context.statusTracker().getJobIdsForGroup("one-block")) == 1


def test_ranked_values_come_from_the_jvm_in_one_piece(spark, monkeypatch):
    rows = spark.createDataFrame(ROWS, "a double, b double, slot double, label double").coalesce(1)
    shares = [i / boosting.RANKS for i in range(boosting.RANKS + 1)]
    expected = rows.approxQuantile(["a", "b"], shares, 1 / boosting.RANKS)
    client, calls = type(spark.sparkContext._gateway._gateway_client), []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda self, *args, **named: calls.append(1) or send(self, *args, **named))
    assert [list(values) for values in boosting.ranked_values(rows, ["a", "b"])] == expected
    boosting.fit_trees(GBTRegressor(maxIter=1, maxDepth=1, labelCol="label"), rows, ["a", "b"], "slot", 13)
    assert 0 < len(calls) < boosting.RANKS
