"""Streams end where the batch jobs end, across a stop and restart."""

import os

from pyspark.sql import functions as F

from panelcast.operators import earnings
from panelcast.plans import jobs
from panelcast.sources import current, feeds
from panelcast.sources.tables import VersionedTable
from panelcast.streaming import feeds as streams
from tests.helpers import bag


def stage(df, folder, parts, picks):
    tagged = df.withColumn("__b", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for b in picks:
        tagged.where(F.col("__b") == b).drop("__b").write.parquet(os.path.join(folder, f"arrival={b}"))


def test_eps_stream_restart_equals_batch_merge(spark, tiny_dir, tmp_path):
    eps = feeds.eps_history(spark, tiny_dir)
    src, cp, out = (str(tmp_path / p) for p in ("src", "cp", "current"))
    stage(eps, src, 3, [2])
    streams.eps_current_stream(spark, src, out, cp, files_per_batch=1).awaitTermination()
    stage(eps, src, 3, [0, 1])
    streams.eps_current_stream(spark, src, out, cp, files_per_batch=1).awaitTermination()
    streams.eps_current_stream(spark, src, out, cp).awaitTermination()  # nothing new
    got = current.CurrentTable.eps(spark, out).read()
    assert bag(got.drop("loaded_at")) == bag(current.eps_current(eps).drop("loaded_at"))


def test_observation_stream_emits_each_pair_once(spark, tiny_dir, tmp_path):
    eps, income = feeds.eps_history(spark, tiny_dir), feeds.income_statement(spark, tiny_dir)
    e_src, i_src, out, cp = (str(tmp_path / p) for p in ("e", "i", "out", "cp"))
    stage(eps, e_src, 2, [0, 1])
    stage(income, i_src, 2, [1])
    streams.observations_stream(spark, e_src, i_src, out, cp).awaitTermination()
    stage(income, i_src, 2, [0])
    streams.observations_stream(spark, e_src, i_src, out, cp).awaitTermination()
    got = spark.read.parquet(out).select(*earnings.OBSERVATION_COLUMNS)
    assert bag(got) == bag(earnings.observations(eps, income))


def test_observation_stream_keeps_its_own_number_of_state_partitions(spark, tiny_dir, tmp_path):
    eps, income = feeds.eps_history(spark, tiny_dir), feeds.income_statement(spark, tiny_dir)
    e_src, i_src, out, cp = (str(tmp_path / p) for p in ("e", "i", "out", "cp"))
    stage(eps, e_src, 1, [0])
    stage(income, i_src, 1, [0])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = streams.observations_stream(spark, e_src, i_src, out, cp, state_partitions=3)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "3"
    assert bag(spark.read.parquet(out).select(*earnings.OBSERVATION_COLUMNS)) == bag(earnings.observations(eps, income))
