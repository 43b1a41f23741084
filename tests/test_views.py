"""Dashboard views and feed audits on small hand-built tables."""

import datetime as dt

from panelcast.operators import audit, views
from panelcast.sources import feeds
from tests.helpers import d


def results_rows(spark, rows):
    return spark.createDataFrame(
        [(i, s, d(t), None, None, ni, 1.0, sh, ci, p, diff) for i, s, t, ni, sh, ci, p, diff in rows], feeds.RESULTS
    )


def test_compare_keeps_order_repeats_and_unknowns(spark):
    results = results_rows(spark, [
        (1, "A", "2024-03-31", 50, 1.0, 1.0, 1.0, 0.1),
        (2, "A", "2024-06-30", 100, None, 2.0, 1.0, 0.2),
        (3, "B", "2024-06-30", 7, 3.0, 3.0, 1.0, None),
    ])
    requests = spark.createDataFrame(
        [(1, 1, "A", "net_income", None), (1, 2, "UNKNOWN", "net_income", None), (1, 3, "A", "net_income", None),
         (2, 1, None, "average_shares", None), (2, 2, "A", "average_shares", None)],
        feeds.COMPARE_REQUESTS,
    )
    got = sorted((r["request_id"], r["position"], r["value"])
                 for r in views.compare_companies(requests, results).collect())
    assert got == [(1, 1, 100.0), (1, 2, 0.0), (1, 3, 100.0), (2, 1, 0.0), (2, 2, None)]


def test_latest_rows_break_date_ties_by_latest_append(spark):
    results = results_rows(spark, [
        (1, "A", "2024-06-30", 1, 1.0, 1.0, 1.0, 0.5),
        (9, "A", "2024-06-30", None, 2.0, 2.0, 1.0, -0.25),
        (5, "A", "2024-03-31", 3, 3.0, 3.0, 1.0, 1.0),
    ])
    latest = views.latest_metric_value(results).first()
    assert latest["net_income"] is None and latest["average_shares"] == 2.0
    summary = views.company_error_summary(results).first()
    assert (summary["periods"], summary["scored"], summary["max_abs_error"]) == (2, 2, 1.0)
    assert abs(summary["mean_abs_error"] - 0.625) < 1e-12
    copies = {r["date"].isoformat(): (r["copies"], r["distinct_predictions"])
              for r in views.results_copy_counts(results).collect()}
    assert copies == {"2024-06-30": (2, 1), "2024-03-31": (1, 1)}


def test_quantiles_are_within_rank_tolerance(spark):
    rows = [(i, "Q", (dt.date(2000, 1, 1) + dt.timedelta(days=i)).isoformat(), 1, 1.0, 1.0, 1.0, (i % 97) / 10.0)
            for i in range(1, 2001)]
    got = views.approx_error_quantiles(results_rows(spark, rows)).first()
    errors = sorted(abs((i % 97) / 10.0) for i in range(1, 2001))
    n = len(errors)
    for q, value in ((0.5, got["p50"]), (0.9, got["p90"])):
        target = -(-q * n // 1)
        ranks = [i + 1 for i, e in enumerate(errors) if e == value]
        assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)
    assert got["scored"] == n


def test_active_companies_estimate_is_close(spark, small_dir):
    from pyspark.sql import functions as F
    eps = feeds.eps_history(spark, small_dir)
    exact = {r["y"]: r["n"] for r in eps.where("act_symbol is not null and date is not null")
             .groupBy(F.year("date").alias("y")).agg(F.countDistinct("act_symbol").alias("n")).collect()}
    for r in audit.active_companies_by_year(eps).collect():
        assert abs(r["companies"] - exact[r["year"]]) <= 0.05 * exact[r["year"]]


def test_quarantine_reasons_in_order(spark):
    # Made-up feed rows covering each check.
    rows = [(None, d("2020-03-31"), 1.0, 1.0, None), ("AB", None, 1.0, 1.0, None),
            (" ab", d("2020-03-31"), 1.0, 1.0, None), ("X" * 21, d("2020-03-31"), 1.0, 1.0, None),
            ("GOOD", d("2020-03-31"), 1.0, 1.0, None)]
    eps = spark.createDataFrame(rows, feeds.EPS_HISTORY)
    good, bad = audit.split_feed_rows(eps)
    assert [r["act_symbol"] for r in good.collect()] == ["GOOD"]
    assert sorted(r["reason"] for r in bad.collect()) == \
        ["null_date", "null_symbol", "symbol_not_canonical", "symbol_too_long"]


def test_key_audit_counts_versions_with_nan_equal(spark):
    nan = float("nan")
    rows = [("A", d("2020-03-31"), nan, None, dt.datetime(2020, 1, 1)),
            ("A", d("2020-03-31"), nan, None, dt.datetime(2020, 2, 1)),
            ("A", d("2020-03-31"), 1.0, None, dt.datetime(2020, 3, 1)),
            ("B", d("2020-03-31"), 1.0, None, dt.datetime(2020, 3, 1))]
    got = audit.key_audit(spark.createDataFrame(rows, feeds.EPS_HISTORY), "eps_history").collect()
    assert [(r["company_symbol"], r["row_count"], r["version_count"]) for r in got] == [("A", 3, 2)]


def test_key_audit_deals_out_large_feeds(spark, monkeypatch):
    rows = [(f"C{i % 30}", d("2020-03-31"), float(i % 4), None, dt.datetime(2020, 1, 1 + i % 7)) for i in range(200)]
    feed = spark.createDataFrame(rows, feeds.EPS_HISTORY).coalesce(1)
    whole = sorted(map(str, audit.key_audit(feed, "eps_history").collect()))
    assert audit.in_small_parts(feed).rdd.getNumPartitions() == 1
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 200 // (spark.sparkContext.defaultParallelism + 2))
    sizes = audit.in_small_parts(feed).rdd.glom().map(len).collect()
    assert len(sizes) > spark.sparkContext.defaultParallelism and max(sizes) < 100
    assert sorted(map(str, audit.key_audit(feed, "eps_history").collect())) == whole


def test_restatement_log_segmented_equals_plain(spark, odd_dir):
    from tests.helpers import bag, partitions
    eps = feeds.eps_history(spark, odd_dir)
    with partitions(spark, 1):
        whole = bag(audit.restatement_log(eps))
    with partitions(spark, 24):
        split = bag(audit.restatement_log(eps))
    assert whole and split == whole
