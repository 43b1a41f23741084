"""Feed readers: declared types from Parquet and CSV, panel store round trip."""

from pyspark.sql import functions as F

from panelcast.operators import earnings
from panelcast.sources import feeds, stores
from tests.helpers import bag


def test_csv_feed_reads_with_declared_types(spark, tiny_dir, tmp_path):
    income = feeds.income_statement(spark, tiny_dir)
    path = str(tmp_path / "income_statement.csv")
    (income.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = feeds.read_table(spark, str(tmp_path), "income_statement", fmt="csv")
    assert back.schema == feeds.INCOME_STATEMENT
    keep = ["act_symbol", "date", "period", "net_income", "sales"]
    # CSV has no NULL-versus-empty distinction for strings; compare rows with a symbol.
    assert bag(back.where(F.col("act_symbol").isNotNull()), keep) == \
        bag(income.where(F.col("act_symbol").isNotNull()), keep)


def test_panel_store_round_trip_keeps_nan_and_null(spark, tiny_dir, tmp_path):
    panel = earnings.filled_panel(earnings.observations(feeds.eps_history(spark, tiny_dir),
                                                        feeds.income_statement(spark, tiny_dir)))
    path = str(tmp_path / "panel")
    stores.write_panel(panel, path)
    stores.write_panel(panel, path)
    back = stores.read_panel(spark.newSession(), path)
    assert back.schema == stores.PANEL_SCHEMA
    assert bag(back) == bag(panel)
