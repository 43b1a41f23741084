"""Physical plans: JVM-only expressions, partitioned windows, pushed filters, pruned columns."""

import contextlib
import io
import re

import pytest

from panelcast.operators import earnings, views
from panelcast.plans import jobs
from panelcast.sources import feeds

WINDOWED = {"training_features", "filled_panel", "scoring_features", "scenario_features", "restatement_log"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JOBS = ["observations", "current_observations", "training_features", "filled_panel", "scoring_features",
        "scenario_features", "feed_key_audit", "unmatched_feed_keys", "compare_companies",
        "company_error_summary", "results_latest_run", "restatement_log"]


def top_level_lists(args: str) -> int:
    """Number of top-level [...] groups: a partitioned Window prints three, an unpartitioned one two."""
    depth, groups = 0, 0
    for ch in args:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_unpartitioned_window(spark, tiny_dir, name):
    if name == "filled_panel":
        # The job returns the stored panel; the plan of interest is the one that builds it.
        text = plan_text(earnings.filled_panel(jobs.observations(spark, tiny_dir)))
    else:
        text = plan_text(getattr(jobs, name)(spark, tiny_dir))
    assert not any(node in text for node in PYTHON_NODES)
    # A window without a partition spec would send every row to one task.
    windows = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)\n", text)
    if name in WINDOWED:
        assert windows
    for args in windows:
        assert top_level_lists(args) == 3, args


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    text = plan_text(spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id"))))
    args = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)\n", text)
    assert args and top_level_lists(args[0]) == 2


def test_company_filter_reaches_the_scan(spark, tiny_dir):
    df = views.accuracy_series(feeds.results(spark, tiny_dir), ["KRVN"])
    text = plan_text(df)
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert pushed and "company_symbol" in pushed[0]


def test_projection_prunes_scan_columns(spark, tiny_dir):
    text = plan_text(views.quarterly_metrics(feeds.results(spark, tiny_dir)))
    schema = re.findall(r"ReadSchema: struct<(.*)>", text)[0]
    assert "reported_eps" not in schema and "predicted_eps" not in schema
