"""Panel and model stores, and the JDBC result sink.

The filled panel is written as Parquet sorted by (company, date) inside each
file, so a dashboard filter on one company prunes row groups through the
Parquet min/max statistics; it is not partitioned by company, which would
create one directory per company.  The model is a Spark ML ``PipelineModel``
folder.  Both are replaced as a whole by each refresh.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType([
    T.StructField("company_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("reported_eps", T.DoubleType()),
    T.StructField("estimated_eps", T.DoubleType()),
    T.StructField("net_income", T.LongType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("average_shares", T.DoubleType()),
    T.StructField("income_from_continuing_operations", T.DoubleType()),
    T.StructField("reported_eps_filled", T.DoubleType()),
])


def arranged_panel(panel: DataFrame) -> DataFrame:
    """The panel in ranges of companies and dates, one for each file.

    A read of one company then skips most files; a company with very many rows spans several.
    """
    return panel.repartitionByRange("company_symbol", "date").sortWithinPartitions("company_symbol", "date")


def write_panel(panel: DataFrame, path: str) -> None:
    """Replace the stored panel with ``panel``, arranged by company and date."""
    arranged_panel(panel).write.mode("overwrite").parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def panel_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored panel's files with their rows, bytes and range of companies."""
    rows = read_panel(spark, path).select("company_symbol", "_metadata.file_name", "_metadata.file_size")
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.first("file_size").alias("byte_size"),
        F.min("company_symbol").alias("first_company"), F.max("company_symbol").alias("last_company"))


def model_nodes(spark: SparkSession, model: PipelineModel, path: str) -> DataFrame:
    """The node table of the stored ``model``'s last stage, a tree ensemble."""
    last = len(model.stages) - 1
    return spark.read.parquet(f"{path}/stages/{last}_{model.stages[last].uid}/data")


def save_model(model: PipelineModel, path: str) -> None:
    """Replace the stored model."""
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a stored model, into the active session unless another one is given."""
    reader = PipelineModel.read()
    return (reader if spark is None else reader.session(spark)).load(path)


def write_jdbc(df: DataFrame, table: str, options: dict[str, str], mode: str = "append",
               column_types: str | None = None) -> None:
    """Write rows through JDBC; connection settings come from the caller."""
    writer = df.write.format("jdbc").options(**options).option("dbtable", table).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def read_jdbc(spark: SparkSession, table: str, options: dict[str, str], partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table through JDBC, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table).option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


# Column types for creating the result table through JDBC: a bounded symbol
# and the EPS columns at four decimals, matching the sink contract.
RESULT_TABLE_COLUMN_TYPES = (
    "company_symbol VARCHAR(20), reported_eps DECIMAL(10,4), estimated_eps DECIMAL(10,4)"
)
