"""Stored tables: atomic versions, result-table writes, the sink contract, current-table merges."""

import datetime as dt
import random


from panelcast.sources import current, feeds
from panelcast.sources.results import ResultTable, conform_results
from panelcast.sources.tables import VersionedTable
from tests.helpers import bag, d

RESULT_ROW = "company_symbol string, date date, reported_eps double, estimated_eps double, net_income bigint, " \
             "sales double, average_shares double, income_from_continuing_operations double, " \
             "predicted_eps double, difference double"


def batch(spark, rows):
    return spark.createDataFrame(
        [(s, d(t), r, e, 1, 1.0, 1.0, 1.0, p, None if r is None else round(p - r, 2)) for s, t, r, e, p in rows],
        RESULT_ROW,
    )


def test_versioned_table_append_replace_and_named_append(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    assert not t.exists()
    df = spark.range(5)
    t.append(df)
    t.append(df, name="run1")
    t.append(df, name="run1")  # already committed: no-op
    assert t.read().count() == 10
    t.replace(t.read().where("id < 2"))
    assert t.read().count() == 4
    assert t.current_version()[0] == 3


def test_result_table_append_overwrite_upsert(spark, tmp_path):
    table = ResultTable.at(spark, str(tmp_path / "results"))
    first, _ = conform_results(batch(spark, [("A", "2024-03-31", 1.0, 1.1, 1.2), ("B", "2024-03-31", 2.0, 2.1, 2.2)]))
    table.append(first)
    table.append(first)
    rows = table.read().collect()
    assert len(rows) == 4 and len({r["id"] for r in rows}) == 4
    old_ids = {r["id"] for r in rows}
    second, _ = conform_results(batch(spark, [("A", "2024-03-31", 1.0, 1.1, 9.9), ("C", "2024-06-30", 3.0, 3.1, 3.3)]))
    table.upsert(second)
    after = table.read().collect()
    keys = sorted((r["company_symbol"], r["predicted_eps"]) for r in after)
    assert keys == [("A", 9.9), ("B", 2.2), ("B", 2.2), ("C", 3.3)]
    # Untouched keys keep their ids; new rows get ids above every earlier id.
    assert {r["id"] for r in after if r["company_symbol"] == "B"} <= old_ids
    assert min(r["id"] for r in after if r["company_symbol"] != "B") > max(old_ids)
    table.overwrite(second)
    table.overwrite(second)
    assert sorted(r["company_symbol"] for r in table.read().collect()) == ["A", "C"]


def test_conform_sets_aside_rows_the_sink_cannot_store(spark):
    rows = batch(spark, [
        ("A", "2024-03-31", 1.23456, 1.00005, 1.0),   # rounds to 4 decimals
        ("B" * 21, "2024-03-31", 1.0, 1.0, 1.0),      # symbol too long
        ("C", "2024-03-31", float("nan"), 1.0, 1.0),
        ("D", "2024-03-31", 999999.99996, 1.0, 1.0),  # rounds to 1,000,000
        ("E", "2024-03-31", None, -2.5, 1.0),
    ]).union(spark.createDataFrame([(None, None, 1.0, 1.0, 1, 1.0, 1.0, 1.0, 1.0, 0.0)], RESULT_ROW))
    good, bad = conform_results(rows)
    kept = {r["company_symbol"]: (r["reported_eps"], r["estimated_eps"]) for r in good.collect()}
    assert set(kept) == {"A", "E"}
    assert str(kept["A"][0]) == "1.2346" and str(kept["A"][1]) == "1.0001"
    assert kept["E"][0] is None
    reasons = sorted(r["reason"] for r in bad.collect())
    assert reasons == ["null_symbol", "reported_eps_out_of_range", "reported_eps_out_of_range", "symbol_too_long"]


def feed_rows(seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        sym = rng.choice(["A", "B", "C", None])
        date = rng.choice([d("2020-03-31"), d("2020-06-30"), None])
        loaded = dt.datetime(2021, 1, 1) + dt.timedelta(hours=rng.randrange(0, 50))
        rows.append((sym, date, rng.choice([1.0, 2.0, None, float("nan")]), rng.choice([0.5, None]), loaded))
    return rows


def test_current_table_merge_laws(spark, tmp_path):
    rows = feed_rows(11)
    expected = current.eps_current(spark.createDataFrame(rows, feeds.EPS_HISTORY))
    # Any order and any batching gives the same table; merging again changes nothing.
    rng = random.Random(2)
    shuffled = rows[:]
    rng.shuffle(shuffled)
    table = current.CurrentTable.eps(spark, str(tmp_path / "cur"))
    for start in range(0, len(shuffled), 70):
        part = spark.createDataFrame(shuffled[start:start + 70], feeds.EPS_HISTORY)
        table.merge(current.eps_current_rows(part))
    assert bag(table.read()) == bag(expected)
    table.merge(current.eps_current_rows(spark.createDataFrame(rows[:50], feeds.EPS_HISTORY)))
    assert bag(table.read()) == bag(expected)
    # An older row never replaces a newer one.
    old = [("A", d("2020-03-31"), -99.0, None, dt.datetime(1990, 1, 1))]
    table.merge(current.eps_current_rows(spark.createDataFrame(old, feeds.EPS_HISTORY)))
    assert bag(table.read()) == bag(expected)


def test_feed_as_of_never_loses_a_key(spark, tiny_dir):
    eps = feeds.eps_history(spark, tiny_dir)
    early = current.feed_as_of(eps, "2005-01-01T00:00:00Z").select("company_symbol", "date")
    late = current.feed_as_of(eps, "2015-01-01T00:00:00Z").select("company_symbol", "date")
    assert early.exceptAll(late).count() == 0
    assert bag(current.feed_as_of(eps, "2100-01-01T00:00:00Z").drop("loaded_at")) == \
        bag(current.eps_current(eps).drop("loaded_at"))
    assert early.count() > 0


def test_merge_rewrites_only_touched_years(spark, tmp_path):
    table = current.CurrentTable.eps(spark, str(tmp_path / "cur"))
    first = [("A", d("2019-03-31"), 1.0, 1.0, dt.datetime(2019, 5, 1)),
             ("A", d("2020-03-31"), 2.0, 2.0, dt.datetime(2020, 5, 1))]
    table.merge(current.eps_current_rows(spark.createDataFrame(first, feeds.EPS_HISTORY)))
    _, before = table.table.current_version()
    restated = [("A", d("2020-03-31"), 2.5, 2.0, dt.datetime(2020, 9, 1))]
    table.merge(current.eps_current_rows(spark.createDataFrame(restated, feeds.EPS_HISTORY)))
    _, after = table.table.current_version()
    assert [f for f in before if f.endswith("=2019")] == [f for f in after if f.endswith("=2019")]
    assert [f for f in before if f.endswith("=2020")] != [f for f in after if f.endswith("=2020")]
    got = sorted((r["date"].year, r["reported_eps"]) for r in table.read().collect())
    assert got == [(2019, 1.0), (2020, 2.5)]


def test_compact_keeps_content(spark, tmp_path):
    table = ResultTable.at(spark, str(tmp_path / "results"))
    rows, _ = conform_results(batch(spark, [("A", "2023-03-31", 1.0, 1.1, 1.2), ("B", "2024-03-31", 2.0, 2.1, 2.2)]))
    table.append(rows)
    table.append(rows)
    before = bag(table.read())
    folders_before = len(table.table.current_version()[1])
    table.table.compact()
    assert bag(table.read()) == before
    assert len(table.table.current_version()[1]) < folders_before


def test_refresh_publishes_panel_and_model_together(spark, tiny_dir, tmp_path):
    from panelcast.operators import model as model_ops
    from panelcast.plans.refresh import RefreshTargets, current_outputs, run_refresh
    eps, income = feeds.eps_history(spark, tiny_dir), feeds.income_statement(spark, tiny_dir)
    targets = RefreshTargets(root=str(tmp_path / "out"), params=model_ops.GbtParams(max_iter=3))
    first = run_refresh(spark, eps, income, targets, run_id="day1", stop_after="batch")
    assert first.steps_done == ["observations", "panel", "model", "batch"]
    run_refresh(spark, eps, income, targets, run_id="day1")
    panel, model = current_outputs(spark, targets)
    assert panel.count() > 0 and model.stages[-1].getNumTrees == 3
    rows = ResultTable.at(spark, targets.results()).read().count()
    run_refresh(spark, eps, income, targets, run_id="day1")          # resumed again: nothing added
    assert ResultTable.at(spark, targets.results()).read().count() == rows
    run_refresh(spark, eps, income, targets, run_id="day2")          # a new run appends the history again
    assert ResultTable.at(spark, targets.results()).read().count() == 2 * rows
    panel2, _ = current_outputs(spark, targets)
    assert "day2" in panel2.inputFiles()[0]
