"""Backtests, incremental refreshes, CSV feeds and the forecasts and reports built on stored models.

Symbols, reports and load times are made up for the tests.
"""

import datetime as dt

import pytest
from helpers import bag
from pyspark.sql import functions as F
from panelcast.operators import earnings, model
from panelcast.operators.model import GbtParams
from panelcast.plans import incremental, jobs
from panelcast.sources import feeds, stores

SMALL = GbtParams(max_iter=2)
SINCE = "2025-06-01T00:00:00Z"


@pytest.fixture(scope="module")
def tables(spark, tiny_dir):
    return feeds.eps_history(spark, tiny_dir), feeds.income_statement(spark, tiny_dir)


@pytest.fixture(scope="module")
def fitted(spark, tables):
    return model.fit_model(earnings.training_features(earnings.observations(*tables)), SMALL)


def test_incremental_refresh_equals_a_full_rebuild(spark, tables, fitted, tmp_path):
    eps, income = tables
    known = F.col("loaded_at") <= F.lit(SINCE).cast("timestamp")
    store = incremental.CompanyStore(spark, str(tmp_path), partitions=5)
    before = earnings.filled_panel(earnings.observations(eps.where(known), income.where(known)))
    store.panel().append(before)
    for _ in range(2):
        scored = incremental.refresh_companies(eps, income, SINCE, fitted, store, "changes")
    full = earnings.filled_panel(earnings.observations(eps, income))
    assert bag(store.panel().read(), full.columns) == bag(full)
    touched = incremental.changed_companies(eps, income, SINCE)
    want = model.historical_predictions(fitted, earnings.scoring_features(full)).join(touched, "company_symbol", "left_semi")
    assert bag(scored, ["company_symbol", "date"]) == bag(want, ["company_symbol", "date"])
    # The repeated run appended nothing, and rows are in the results or in the quarantine.
    assert store.results().read().count() + store.quarantine().read().count() == scored.count()
    version = store.panel().current_version()
    assert incremental.refresh_companies(eps, income, "2100-01-01T00:00:00Z", fitted, store, "none").isEmpty()
    assert store.panel().current_version() == version


def test_csv_keeps_every_value_and_matches_columns_by_name(spark, tmp_path):
    day, loaded = dt.date(2024, 2, 29), dt.datetime(2024, 3, 1, 12, 30, 0, 123456)
    symbols = ["ABC", " abc ", "", None, 'a"b', "a,b", "a\nb", "a\\", "NaN", "null", "é\t", "#x", "'", '"', '\\"']
    rows = spark.createDataFrame([(s, day, float("nan"), 0.1 + i, loaded) for i, s in enumerate(symbols)]
                                 + [("ABC", None, None, -0.0, loaded), ("ABC", day, 1e300, None, loaded)], feeds.EPS_HISTORY)
    path = str(tmp_path / "eps_history.csv")
    feeds.write_csv(rows.repartition(3), path)
    assert bag(feeds.read_csv(spark, path, feeds.EPS_HISTORY)) == bag(rows)
    # A second delivery has other columns in another order, and no load time.
    more = rows.select("estimate", F.lit("x").alias("note"), "date", "act_symbol", "reported")
    more.write.mode("append").options(**feeds._CSV).csv(path)
    both = feeds.eps_history(spark, str(tmp_path), "csv").drop("loaded_at")
    assert bag(both) == bag(rows.union(rows).drop("loaded_at"))
    rows.drop("estimate").write.mode("append").options(**feeds._CSV).csv(path)
    with pytest.raises(ValueError, match="no column estimate"):
        feeds.eps_history(spark, str(tmp_path), "csv")


def test_feature_importance_of_two_small_trees(spark):
    # (feature, gain for each row, rows): two splits on lag_eps, one on a company slot, one leaf.
    nodes = spark.createDataFrame(
        [(6, 3.0, 10), (6, 1.0, 4), (20, 0.5, 12), (-1, -1.0, 6)], "f int, gain double, n long").selectExpr(
        "0 treeID", "struct(gain, n as rawCount, struct(f as featureIndex) as split) nodeData")
    rows = {r["feature"]: r["importance"] for r in model.feature_importance(nodes).collect()}
    assert len(rows) == 14 and rows["lag_eps"] == pytest.approx(0.85) and rows["company"] == pytest.approx(0.15)
    assert sum(rows.values()) == pytest.approx(1) and not any(
        r["importance"] for r in model.feature_importance(nodes.where("nodeData.gain < 0")).collect())


def test_files_of_the_panel_share_one_company_at_most(spark, tables, tmp_path):
    panel = earnings.filled_panel(earnings.observations(*tables))
    stores.write_panel(panel.repartition(8), str(tmp_path / "panel"))
    files = stores.panel_files(spark, str(tmp_path / "panel")).orderBy("first_company", "last_company").collect()
    assert sum(f["row_count"] for f in files) == panel.count() and len({f["file_name"] for f in files}) == len(files)
    assert all(a["last_company"] <= b["first_company"] for a, b in zip(files, files[1:]))


def test_a_changed_feed_gets_a_new_model_and_refreshes_append(spark, tables, tmp_path, monkeypatch):
    fits = []

    def quick(rows, params=None):
        fits.append(1)
        return fit(rows, SMALL)

    fit = model.fit_model
    monkeypatch.setattr(jobs.model_ops, "fit_model", quick)
    for name, feed in zip(("eps_history", "income_statement"), tables):
        feed.where("date < '2024-01-01'").coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    data = str(tmp_path)
    first = jobs.historical_predictions(spark, data).count()
    assert jobs.historical_predictions(spark, data).count() == first and len(fits) == 1
    tables[0].where("date >= '2024-01-01'").write.mode("append").parquet(str(tmp_path / "eps_history.parquet"))
    jobs.historical_predictions(spark, data)
    assert len(fits) == 2
    scored = [jobs.eps_refresh(spark, data).count() for _ in range(2)]
    root = jobs.stored_place(spark, "refresh", data)
    kept = incremental.CompanyStore(spark, root)
    assert kept.results().read().count() + kept.quarantine().read().count() == sum(scored) > 0
