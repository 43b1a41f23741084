"""Named appends, empty batches and resumed refreshes."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from panelcast.operators.model import GbtParams
from panelcast.plans.refresh import RefreshTargets, run_refresh
from panelcast.sources import feeds
from panelcast.sources.tables import VersionedTable
from panelcast.streaming.feeds import eps_current_stream


def test_run_names_are_compared_exactly_and_survive_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.append(spark.range(5), name="2024-01-15")
    table.append(spark.range(7), name="2024-01")
    assert table.read().count() == 12
    table.compact()
    table.append(spark.range(5), name="2024-01-15")
    assert table.read().count() == 12


def test_empty_batch_of_a_partitioned_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), spark.range(1).schema, partition_by=lambda: F.col("id") % 2)
    table.append(spark.range(0))
    table.append(spark.range(3))
    assert table.read().count() == 3


def test_stream_goes_on_after_a_batch_without_keys(spark, tmp_path):
    source, root, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    day, loaded = dt.date(2024, 3, 31), dt.datetime(2024, 4, 20)
    for symbol in (None, "ABC"):
        rows = spark.createDataFrame([(symbol, day, 1.0, 1.1, loaded)], feeds.EPS_HISTORY)
        rows.write.mode("append").parquet(source)
        eps_current_stream(spark, source, root, checkpoint).awaitTermination()
    assert VersionedTable(spark, root).read().count() == 1


def test_resumed_refresh_keeps_its_first_snapshot(spark, tiny_dir, tmp_path):
    eps, income = feeds.eps_history(spark, tiny_dir), feeds.income_statement(spark, tiny_dir)
    targets = RefreshTargets(str(tmp_path / uuid.uuid4().hex), params=GbtParams(max_iter=2))
    run_refresh(spark, eps, income, targets, "daily", stop_after="observations")
    for step in ("panel", "model", "batch"):
        later = eps.unionByName(eps.withColumn("act_symbol", F.concat(F.lit(step), "act_symbol")))
        run = run_refresh(spark, later, income.unionByName(income.withColumn("act_symbol", F.concat(F.lit(step), "act_symbol"))),
                          targets, "daily", stop_after=step)
    stored = spark.read.parquet(run.panel_path).select("company_symbol").distinct()
    first = eps.select(F.col("act_symbol").alias("company_symbol"))
    assert stored.join(first, "company_symbol", "left_anti").isEmpty()
