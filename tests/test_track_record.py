"""Company records, forecasts before a report and the choice of the model in service.

Symbols, reports and statements are made up for the tests.
"""

import datetime as dt
import statistics

import pytest
from helpers import bag, d, obs_rows
from pyspark.sql import functions as F

from panelcast.functions import missing
from panelcast.operators import earnings, track_record
from panelcast.operators.model import GbtParams
from panelcast.plans import pre_report
from panelcast.sources import feeds, stores

SMALL = GbtParams(max_iter=5)
NAN = float("nan")
QUARTER_ENDS = ["03-31", "06-30", "09-30", "12-31"]


def test_equal_years_do_not_grow_and_gaps_have_no_total(spark):
    rows = [("A", f"{y}-{q}", i + 0.5, 1.0, -10 * i) for y in (2021, 2022) for i, q in enumerate(QUARTER_ENDS)]
    rows += [("A", "2022-12-30", 99.0, 1.0, 99)]  # not the quarter's last row
    rows += [("B", f"2022-{q}", NAN if q == "06-30" else 1.0, 1.0, 1) for q in QUARTER_ENDS]
    rows += [("C", f"2022-{q}", 1.0, 1.0, 1) for q in QUARTER_ENDS if q != "06-30"] + [("C", "2023-03-31", 1.0, 1.0, 1)]
    out = {(r["company_symbol"], r["quarter_label"]): r for r in track_record.trailing_year_results(obs_rows(spark, rows)).collect()}
    assert len(out) == 8 + 4 + 4
    last = out["A", "2022Q4"]
    assert (last["eps_year"], last["net_income_year"], last["eps_growth"], last["net_income_growth"]) == (8.0, -60, 0.0, 0.0)
    assert out["A", "2021Q4"]["eps_growth"] is None and out["A", "2021Q3"]["eps_year"] is None
    assert out["B", "2022Q4"]["eps_year"] is None and out["B", "2022Q4"]["net_income_year"] == 4
    assert out["C", "2022Q4"]["eps_year"] is None and out["C", "2023Q1"]["eps_year"] is None


def test_runs_pass_over_reports_without_both_numbers(spark):
    days = ["2020-03-31", "2020-06-30", "2020-09-30", "2020-12-31", "2021-03-31", "2021-06-30"]
    pairs = {"A": [(2.0, 1.0), (2.0, 1.0), (0.0, 1.0), (3.0, 1.0), (None, 1.0), (1.5, 1.0)],
             "B": [(1.0, 1.0), (NAN, 1.0), (0.0, 0.0), (1.0, None), (None, None), (0.5, 0.5)],
             "C": [(None, 1.0)] * 6}
    rows = [(c, day, r, e, 1) for c, values in pairs.items() for day, (r, e) in zip(days, values)]
    assert bag(track_record.surprise_record(obs_rows(spark, rows))) == [
        ("A", 5, 4, 1, "beat", 2, d("2020-12-31"), 2), ("B", 3, 0, 0, "met", 3, d("2020-03-31"), 0)]


def test_only_a_single_missing_quarter_is_derived(spark):
    def statement(company, date, period, income, sales):
        return company, d(date), period, sales, income, 7.0, sales

    rows = [statement(c, f"2022-{q}", "Quarter", 10, NAN if c == "N" else 1.25)
            for c, missed in (("A", ["09-30"]), ("N", ["12-31"]), ("FULL", []), ("TWO", ["03-31", "06-30"]), ("SILENT", ["03-31"]))
            for q in QUARTER_ENDS if q not in missed]
    rows += [statement(c, "2022-12-31", "Year", 25, 5.0) for c in ("A", "N", "FULL", "TWO", "SILENT")]
    statements = spark.createDataFrame(
        rows, "company_symbol string, date date, period string, sales double, net_income long, average_shares double, "
              "income_from_continuing_operations double")
    reports = obs_rows(spark, [(c, f"2022-{q}", 1.0, None, 0) for c in ("A", "N", "FULL", "TWO") for q in QUARTER_ENDS]
                       + [("A", "2022-09-01", 5.0, 5.0, 0)])
    assert bag(track_record.quarters_from_annual(reports, statements)) == [
        ("A", d("2022-09-30"), d("2022-12-31"), 1.0, None, -5, 1.25, 7.0, 1.25),
        ("N", d("2022-12-31"), d("2022-12-31"), 1.0, None, -5, None, 7.0, None)]


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return feeds.eps_history(spark, small_dir), feeds.income_statement(spark, small_dir)


def test_a_forecast_ignores_its_own_report_and_later_ones(spark, tables, tmp_path):
    current = earnings.current_observations(*tables)
    split, changed_from = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    late = F.col("date") >= F.lit(changed_from)
    changed = current.withColumn("reported_eps", F.when(late, F.col("reported_eps") * 5 - 3).otherwise(F.col("reported_eps"))) \
        .withColumn("sales", F.when(late, F.lit(1.0)).otherwise(F.col("sales")))
    a, b = (pre_report.forecast_before_report(rows, split, str(tmp_path / name), SMALL)
            for name, rows in (("a", current), ("b", changed)))
    first = F.col("date") <= F.lit(changed_from)
    assert bag(a.where(first), ["company_symbol", "date", "predicted_eps"]) == bag(
        b.where(first), ["company_symbol", "date", "predicted_eps"])
    rows = a.collect()
    assert len(rows) == current.where(F.col("date") >= F.lit(split)).count()
    assert all(r["predicted_eps"] is not None and r["predicted_eps"] == r["predicted_eps"] for r in rows)
    known = a.where(~(missing("reported_eps") | missing("estimated_eps") | missing("last_reported_eps"))).collect()
    error = {c: statistics.median(abs(r[c] - r["reported_eps"]) for r in known) for c in ("predicted_eps", "last_reported_eps")}
    assert error["predicted_eps"] < error["last_reported_eps"]
    assert stores.load_model(str(tmp_path / "a")).stages[-1].getNumTrees == SMALL.max_iter


def test_companies_without_any_past_get_a_forecast(spark, tmp_path):
    rows = obs_rows(spark, [("NEW", "2024-03-31", 2.0, None, 1), ("NEW", "2024-06-30", None, NAN, 1), ("EST", "2024-03-31", 2.0, 1.5, 1)])
    out = pre_report.forecast_before_report(rows, dt.date(2024, 1, 1), str(tmp_path / "none"), SMALL)
    assert bag(out, ["company_symbol", "date", "predicted_eps"]) == [
        ("EST", d("2024-03-31"), 1.5), ("NEW", d("2024-03-31"), 0.0), ("NEW", d("2024-06-30"), 2.0)]
