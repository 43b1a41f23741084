"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.tables import stage


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its smallest node.

    Each pass gives every node the smallest label among its neighbours and
    then follows that label to the label it has itself, so chains shorten by
    half.  Passes write their labels to the shared folder, which keeps the
    lineage short; nothing but the number of changed labels reaches the driver.
    """
    both = stage(
        edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "component-edges"
    )
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("component"))
    changed = True
    while changed:
        labels = stage(labels, "component-labels")
        seen = (
            both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("m"))
        )
        lower = labels.join(seen, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "m").alias("label"))
        roots = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        labels = stage(
            lower.join(roots, "label", "left").select("node", "before", F.least("label", "root").alias("component")),
            "component-pass",
        )
        changed = not labels.where("component <> before").isEmpty()
        labels = labels.drop("before")
    return labels
