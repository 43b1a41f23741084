"""Feature rules on hand-worked inputs, checked under ANSI on and off and a non-UTC zone."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators import earnings
from tests.helpers import approx, d, obs_rows

# Company A: a gap (2024-06-30), a NULL estimate, zero and negative values.
COMPANY_A = [
    ("A", "2023-03-31", 1.00, 0.80, 100),
    ("A", "2023-06-30", 1.50, None, 150),
    ("A", "2023-09-30", 0.00, 0.50, 50),
    ("A", "2023-12-31", 2.00, 2.00, 200),
    ("A", "2024-03-31", -1.00, 0.00, -100),
    ("A", "2024-09-30", 1.00, 0.50, 100),
]


@pytest.fixture(params=[("true", "UTC"), ("false", "America/New_York")], ids=["ansi-utc", "legacy-newyork"])
def session(spark, request):
    ansi, zone = request.param
    old = (spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old[0])
    spark.conf.set("spark.sql.session.timeZone", old[1])


def by_date(df):
    return {r["date"].isoformat(): r for r in df.collect()}


def test_training_features_company_a(session):
    rows = by_date(earnings.training_features(obs_rows(session, COMPANY_A)))
    assert sorted(rows) == ["2023-06-30", "2023-09-30", "2024-03-31", "2024-09-30"]
    expected = {
        "2023-06-30": (1.00, 0.5, 0.5, None),
        "2023-09-30": (1.50, -1.0, -0.6667, -1.0),
        "2024-03-31": (2.00, -1.5, -1.5, None),
        "2024-09-30": (-1.00, -2.0, -2.0, 1.0),
    }
    for date, (lag, g, ig, s) in expected.items():
        r = rows[date]
        assert approx(r["lag_eps"], lag) and approx(r["eps_growth"], g)
        assert approx(r["inc_growth"], ig) and approx(r["eps_surprise"], s)
    # Midnight UTC whatever the session zone.
    assert rows["2023-06-30"]["date_ts"] == 1688083200.0
    assert (rows["2023-06-30"]["year"], rows["2023-06-30"]["quarter"]) == (2023, 2)


def test_training_row_drops_account_for_every_observation(session):
    obs = obs_rows(session, COMPANY_A)
    drops = {r["date"].isoformat(): r["reason"] for r in earnings.training_row_drops(obs).collect()}
    assert drops == {"2023-03-31": "first_row", "2023-12-31": "zero_lag"}
    assert earnings.training_features(obs).count() + len(drops) == obs.count()


def test_scoring_features_company_a(session):
    panel = earnings.filled_panel(obs_rows(session, COMPANY_A))
    rows = by_date(earnings.scoring_features(panel))
    expected = {
        "2023-03-31": (1.00, 0.80, 1.00, 0.0, 0.0, 0.25),
        "2023-06-30": (1.50, 0.80, 1.00, 0.5, 0.5, 0.875),
        "2023-09-30": (0.00, 0.50, 1.50, -1.0, -0.6667, -1.0),
        "2023-12-31": (2.00, 2.00, 0.00, 0.0, 3.0, 0.0),
        "2024-03-31": (-1.00, 0.00, 2.00, -1.5, -1.5, 0.0),
        "2024-06-30": (-1.00, 0.00, -1.00, 0.0, 0.0, 0.0),
        "2024-09-30": (1.00, 0.50, -1.00, -2.0, -2.0, 1.0),
    }
    assert sorted(rows) == sorted(expected)
    for date, (ref, est, lag, g, ig, s) in expected.items():
        r = rows[date]
        assert approx(r["reported_eps_filled"], ref) and approx(r["estimated_eps"], est)
        assert approx(r["lag_eps"], lag) and approx(r["eps_growth"], g)
        assert approx(r["inc_growth"], ig) and approx(r["eps_surprise"], s)
    gap = rows["2024-06-30"]
    assert gap["reported_eps"] is None and gap["net_income"] == -100


def test_leap_day_skeleton(spark):
    obs = obs_rows(spark, [("L", "2023-02-28", 1.0, 1.0, 1), ("L", "2024-02-29", 1.0, 1.0, 1),
                           ("L", "2025-02-28", 1.0, 1.0, 1)])
    dates = sorted(r["date"].isoformat() for r in earnings.calendar_skeleton(obs).collect())
    assert dates == ["2023-02-28", "2024-02-28", "2024-02-29", "2025-02-28"]


def test_one_feed_only_gives_nothing(spark):
    from panelcast.sources import feeds
    eps = spark.createDataFrame([("X", d("2020-03-31"), 1.0, 1.0, None)], feeds.EPS_HISTORY)
    income = spark.createDataFrame([("Y", d("2020-03-31"), "Quarter", 1.0, 1, 1.0, 1.0, None)],
                                   feeds.INCOME_STATEMENT)
    assert earnings.observations(eps, income).count() == 0


def test_duplicate_key_multiplies(spark):
    from panelcast.sources import feeds
    eps = spark.createDataFrame([("X", d("2020-03-31"), 1.0, 1.0, None)] * 2, feeds.EPS_HISTORY)
    income = spark.createDataFrame(
        [("X", d("2020-03-31"), "Quarter", 1.0, 1, 1.0, 1.0, None),
         ("X", d("2020-03-31"), "Year", 4.0, 4, 1.0, 1.0, None),
         (None, d("2020-03-31"), "Quarter", 1.0, 1, 1.0, 1.0, None)],
        feeds.INCOME_STATEMENT,
    )
    assert earnings.observations(eps, income).count() == 4
    assert earnings.observations(eps, income, quarterly_only=True).count() == 2


def test_nan_sales_followed_by_gap(spark):
    # The 09-30 pair gives a 2020-09-30 gap right after the NaN row.
    obs = obs_rows(spark, [("N", "2020-03-31", 1.0, 1.0, 1, 5.0), ("N", "2020-06-30", 1.0, 1.0, 1, float("nan")),
                           ("N", "2021-09-30", 1.0, 1.0, 1, 6.0)])
    panel = earnings.filled_panel(obs)
    rows = by_date(panel)
    assert math.isnan(rows["2020-06-30"]["sales"]) and math.isnan(rows["2020-09-30"]["sales"])
    kept = by_date(earnings.usable_rows(earnings.scoring_features(panel)))
    assert "2020-06-30" not in kept and "2020-09-30" not in kept and "2021-09-30" in kept


def test_leading_null_measure_is_not_scored(spark):
    obs = obs_rows(spark, [("P", "2020-03-31", 1.0, 1.0, 1, None), ("P", "2020-06-30", 1.0, 1.0, 1, 6.0)])
    panel = earnings.filled_panel(obs)
    assert panel.count() == 2
    assert earnings.usable_rows(earnings.scoring_features(panel)).count() == 1


def test_filling_is_idempotent_and_keeps_label(tiny_dir, spark):
    from panelcast.plans import jobs
    from tests.helpers import bag
    obs = jobs.observations(spark, tiny_dir)
    panel = earnings.filled_panel(obs)
    again = earnings.filled_panel(panel.select(*earnings.OBSERVATION_COLUMNS))
    assert bag(again) == bag(panel)
    # The label is never altered: panel labels are exactly the observations' labels.
    assert bag(panel.where(F.col("reported_eps").isNotNull()), ["company_symbol", "date", "reported_eps"]) == \
        bag(obs.where(F.col("reported_eps").isNotNull()), ["company_symbol", "date", "reported_eps"])
    # Every observation date is in the skeleton.
    skeleton = earnings.calendar_skeleton(obs)
    assert obs.select("company_symbol", "date").join(skeleton, ["company_symbol", "date"], "left_anti").count() == 0
