"""Global ordering helpers that never funnel all rows into one task."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.tables import workspace_root


def global_position(df: DataFrame, order: Sequence[Column], name: str, start: int = 1,
                    folder: str | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in a global order.

    ``row_number()`` over an unpartitioned window would move every row into a
    single task.  Instead the rows are range-partitioned by ``orderBy`` and
    written once, each with its ``monotonically_increasing_id`` (partition
    number in the upper bits, place within the sorted partition in the lower
    33 bits).  Numbering then reads that stored copy: a per-partition count
    (one row per partition) gives each partition its offset, and that small
    table is broadcast back.  Reading a stored copy matters: two evaluations
    of a sort may cut partitions differently, a written table cannot.

    The copy goes to ``folder`` or a fresh folder under the shared checkpoint
    folder.  ``order`` must be a total order for the numbering to be
    reproducible.
    """
    spark = df.sparkSession
    path = folder or os.path.join(workspace_root(spark), "panelcast", "positions", uuid.uuid4().hex)
    df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    ranked = stored.withColumn("__part", F.shiftright("__mid", 33)).withColumn(
        "__local", F.col("__mid") - F.shiftleft(F.col("__part"), 33)
    )
    sizes = ranked.groupBy("__part").agg((F.max("__local") + 1).alias("__n"))
    # One row per partition: bounded by the partition count, never by the data.
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    out = ranked.join(F.broadcast(offsets), "__part")
    position = (F.col("__off") + F.col("__local") + F.lit(start)).alias(name)
    return out.select(*[c for c in df.columns], position)
