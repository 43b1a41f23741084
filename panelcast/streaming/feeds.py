"""Structured Streaming jobs over feed folders: current tables, joined pairs, scenario answers.

All jobs read a folder of Parquet files as a file stream (new files are new
arrivals), keep their progress in a checkpoint folder and can be stopped and
restarted at any point:

* :func:`current_table_stream` merges each micro-batch into a current-version
  table.  The merge keeps the greatest ``loaded_at`` per key, so rows may
  arrive in any order and a micro-batch replayed after a failure changes
  nothing.
* :func:`observations_stream` is a stream-stream inner join of the two feeds.
  Spark keeps both sides in its state store, so a pair is emitted exactly once,
  when its second member arrives, however late.  The Parquet sink commits
  through the checkpoint, so restarts neither lose nor repeat rows.  For very
  large feeds run it with the RocksDB state store provider.
* :func:`scenario_forecast_stream` groups scenario rows by request; a request
  is answered in the micro-batch in which its last row arrives, scored against
  the given or the currently published panel and model, and appended under a
  name derived from the batch id, so a replayed batch is not appended twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators import earnings, forecast
from panelcast.sources import current, feeds
from panelcast.sources.tables import VersionedTable


def read_feed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                     files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*schema.fieldNames())


def current_table_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table: current.CurrentTable,
    to_rows: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge every arriving micro-batch into ``table``; runs until the folder is drained."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The merge reads its rows several times.
        rows = to_rows(batch).persist()
        try:
            table.merge(rows)
        finally:
            rows.unpersist()

    stream = read_feed_stream(spark, source, schema, files_per_batch)
    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def eps_current_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    table = current.CurrentTable.eps(spark, table_root)
    return current_table_stream(spark, source, feeds.EPS_HISTORY, table, current.eps_current_rows,
                                checkpoint, files_per_batch)


def income_current_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    table = current.CurrentTable.income(spark, table_root)
    return current_table_stream(spark, source, feeds.INCOME_STATEMENT, table, current.income_current_rows,
                                checkpoint, files_per_batch)


def _session_with(spark: SparkSession, name: str, value: int) -> SparkSession:
    """Another session with the settings of ``spark``, but for one."""
    session = spark.newSession()
    for key, own in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, own)
    session.conf.set(name, value)
    return session


def observations_stream(spark: SparkSession, eps_source: str, income_source: str, output: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Join the two feeds as they arrive; append each matching pair once to ``output``.

    Every micro-batch opens and commits four state stores in each state partition,
    however few rows they hold.  ``state_partitions`` fits their number to the feeds;
    by default it is the session's number of shuffle partitions.  The first start
    on a checkpoint fixes it.
    """
    if state_partitions:
        spark = _session_with(spark, "spark.sql.shuffle.partitions", state_partitions)
    eps = earnings.eps_rows(read_feed_stream(spark, eps_source, feeds.EPS_HISTORY, files_per_batch))
    income = earnings.income_rows(read_feed_stream(spark, income_source, feeds.INCOME_STATEMENT, files_per_batch))
    keyed = F.col(earnings.ENTITY).isNotNull() & F.col(earnings.DATE).isNotNull()
    joined = eps.where(keyed).join(income.where(keyed), [earnings.ENTITY, earnings.DATE], "inner")
    return (joined.select(*earnings.OBSERVATION_COLUMNS).writeStream.format("parquet")
            .option("path", output).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


FORECAST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("company_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("predicted_eps", T.DoubleType()),
])


def scenario_forecast_stream(
    spark: SparkSession,
    source: str,
    panel: DataFrame | None,
    model: PipelineModel | None,
    output_root: str,
    checkpoint: str,
    rows_per_request: int = 4,
    watermark: str | None = None,
    files_per_batch: int | None = None,
    published: Callable[[], tuple[DataFrame, PipelineModel]] | None = None,
) -> StreamingQuery:
    """Answer every complete scenario request once, as soon as its last row arrives.

    Rows are grouped by (request_id, submitted_at) in Spark's state store; a
    request with all ``rows_per_request`` rows is emitted by the aggregation in
    exactly one micro-batch (update mode) and scored there.  Incomplete
    requests are never answered.  ``watermark`` (e.g. ``"7 days"`` on
    ``submitted_at``) bounds the state kept for requests that never complete.
    Requests are scored with ``panel`` and ``model``, or, with ``published``
    (e.g. ``lambda: current_outputs(spark, targets)``), with the panel and
    model current when their micro-batch runs, so a new daily refresh is
    picked up without restarting the stream.
    """
    rows = read_feed_stream(spark, source, feeds.SCENARIO_INPUTS, files_per_batch)
    if watermark:
        rows = rows.withWatermark("submitted_at", watermark)
    packed = F.struct(*[F.col(c) for c in feeds.SCENARIO_INPUTS.fieldNames()])
    grouped = rows.groupBy("request_id", "submitted_at").agg(
        F.count(F.lit(1)).alias("__n"), F.collect_list(packed).alias("__rows")
    )
    table = VersionedTable(spark, output_root, FORECAST_SCHEMA)

    def answer(batch: DataFrame, batch_id: int) -> None:
        done = batch.where(F.col("__n") == rows_per_request).select(F.explode("__rows").alias("__r"))
        inputs = done.select("__r.*").persist()
        use_panel, use_model = published() if published is not None else (panel, model)
        valid = forecast.complete_scenarios(inputs)
        scored = forecast.what_if_forecast(use_model, forecast.scenario_features(use_panel, valid))
        # A new checkpoint counts its batches from 0 again, but has a query id of its own.
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or checkpoint
        try:
            table.append(scored.select(*FORECAST_SCHEMA.fieldNames()), name=f"{query}/{batch_id}")
        finally:
            inputs.unpersist()

    return (grouped.writeStream.outputMode("update").foreachBatch(answer)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
