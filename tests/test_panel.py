"""Generic panel operators: the scan over segments equals plain windows exactly."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.ordering import global_position
from panelcast.operators.panel import _sorted_segments, calendar_skeleton, entity_scan, place_on_skeleton
from tests.helpers import bag, partitions

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()),
    T.StructField("t", T.DateType()),
    T.StructField("a", T.DoubleType()),
    T.StructField("b", T.LongType()),
])


def random_rows(seed, n=600):
    rng = random.Random(seed)
    rows = []
    base = dt.date(2000, 1, 1)
    for _ in range(n):
        # One hot entity with most rows; a NULL entity; repeated dates (ties).
        k = rng.choice(["HOT"] * 6 + ["a", "b", None])
        t = base + dt.timedelta(days=rng.randrange(0, 400))
        a = rng.choice([None, None, 0.0, float("nan"), -1.5, 2.25, rng.uniform(-5, 5)])
        b = rng.choice([None, 0, 7, -3, rng.randrange(-100, 100)])
        rows.append((k, t, a, b))
    rows.append(("HOT", None, 1.0, 1))
    return rows


@pytest.mark.parametrize("seed,segments", [(1, 200), (2, 37), (3, 8), (4, 1)])
def test_scan_equals_plain_windows(spark, seed, segments):
    df = spark.createDataFrame(random_rows(seed), SCHEMA)
    with partitions(spark, segments):
        got = entity_scan(df, "k", "t", tiebreak=["a", "b"], fill={"fa": "a", "fb": "b"}, lag={"la": "a", "lb": "b"},
                          lag_filled={"lfa": "fa"}, first_flag="first")
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in ("t", "a", "b")])
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select(
        "*", F.last("a", ignorenulls=True).over(so_far).alias("fa"), F.last("b", ignorenulls=True).over(so_far).alias("fb"),
        F.lag("a").over(w).alias("la"), F.lag("b").over(w).alias("lb"), (F.row_number().over(w) == 1).alias("first"),
    ).withColumn("lfa", F.lag("fa").over(w))
    assert bag(got, expected.columns) == bag(expected)


@pytest.mark.parametrize("value", [None, 1.5])
def test_one_entity_on_one_date_is_split(spark, value):
    # The rows are made up: every row is the same, or they differ in one measure only.
    df = spark.range(4000).select(
        F.lit("HOT").alias("k"), F.lit(dt.date(2020, 3, 31)).alias("t"),
        F.lit(value).cast("double").alias("a") if value else F.col("id").cast("double").alias("a"),
        F.lit(1).cast("long").alias("b"))
    with partitions(spark, 8):
        rows = _sorted_segments(df, ["k", "t", "a", "b"])
        sizes = [r["count"] for r in rows.groupBy("__segment").count().collect()]
        got = entity_scan(df, "k", "t", tiebreak=["a", "b"], lag={"la": "a"}, first_flag="first")
    assert len(sizes) > 4 and max(sizes) < 2000
    assert got.where("first").count() == 1 and got.where("la is null").count() == 1
    assert got.count() == 4000


def test_scan_of_an_empty_table(spark):
    got = entity_scan(spark.createDataFrame([], SCHEMA), "k", "t", fill={"fa": "a"}, lag={"lb": "b"}, first_flag="first")
    assert got.columns == ["k", "t", "a", "b", "fa", "lb", "first"] and got.count() == 0


def test_skeleton_is_years_times_reported_days(spark):
    rng = random.Random(3)
    rows = []
    for k in ["x", "y"]:
        while sum(1 for r in rows if r[0] == k) < 12:
            try:
                t = dt.date(rng.randrange(2001, 2006), rng.randrange(1, 13), rng.choice([1, 15, 28, 29, 30, 31]))
            except ValueError:
                continue
            rows.append((k, t, 1.0, 1))
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["k"], r["t"]) for r in calendar_skeleton(df, "k", "t").collect())
    expected = set()
    for k in ["x", "y"]:
        mine = [t for kk, t, _, _ in rows if kk == k]
        lo, hi = min(mine), max(mine)
        for y in range(lo.year, hi.year + 1):
            for m, d in {(t.month, t.day) for t in mine}:
                try:
                    cand = dt.date(y, m, d)
                except ValueError:
                    continue
                if lo <= cand <= hi:
                    expected.add((k, cand))
    assert got == sorted(expected)


def test_place_on_skeleton_equals_left_join(spark):
    rows = spark.createDataFrame(random_rows(5, 150), SCHEMA).where(F.col("k").isNotNull() & F.col("t").isNotNull())
    skeleton = calendar_skeleton(rows, "k", "t")
    got = place_on_skeleton(skeleton, rows, "k", "t")
    expected = skeleton.join(rows, ["k", "t"], "left")
    assert bag(got, ["k", "t", "a", "b"]) == bag(expected, ["k", "t", "a", "b"])


def test_global_position_is_contiguous_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v")).repartition(13)
    numbered = global_position(df, [F.col("v").desc()], "pos", start=1).collect()
    pairs = sorted((r["pos"], r["v"]) for r in numbered)
    assert [p for p, _ in pairs] == list(range(1, 5001))
    assert [v for _, v in pairs] == sorted((v for _, v in pairs), reverse=True)


def test_features_do_not_depend_on_the_segments(spark, tiny_dir):
    from panelcast.operators import earnings
    from panelcast.plans import jobs
    obs = jobs.observations(spark, tiny_dir)
    panel = earnings.filled_panel(obs)

    def results():
        return [bag(earnings.training_features(obs)), bag(earnings.panel_features(obs)), bag(earnings.scoring_features(panel))]

    with partitions(spark, 1):
        whole = results()
    with partitions(spark, 24):
        assert results() == whole


def test_wrappers_match_the_scan(spark):
    from panelcast.operators.panel import forward_fill, lag_values
    df = spark.createDataFrame(random_rows(9, 120), SCHEMA)
    filled = forward_fill(df, "k", "t", ["a"], tiebreak=["a", "b"])
    direct = entity_scan(df, "k", "t", tiebreak=["a", "b"], fill={"fa": "a"})
    assert bag(filled, ["k", "t", "a", "b"]) == bag(direct.select("k", "t", F.col("fa").alias("a"), "b"))
    lagged = lag_values(df, "k", "t", ["b"], tiebreak=["a", "b"])
    assert "b_lag" in lagged.columns and lagged.count() == df.count()


def test_outputs_do_not_depend_on_partitioning(spark, tiny_dir):
    from panelcast.plans import jobs
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [bag(getattr(jobs, n)(spark, tiny_dir)) for n in ("training_features", "scoring_features", "company_index")]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = [bag(getattr(jobs, n)(spark, tiny_dir)) for n in ("training_features", "scoring_features", "company_index")]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
