"""Multi-index search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm.neighbours import cells_by_distance, nearest

SCHEMA = "vec_id long, embedding array<float>"


def test_cells_come_in_order_of_summed_distance():
    left, right = np.random.default_rng(0).random((2, 9))
    cells = list(cells_by_distance(left, right))
    sums = [left[c // 9] + right[c % 9] for c in cells]
    assert sorted(cells) == list(range(81)) and sums == sorted(sums)


def test_search_finds_the_true_neighbours(spark):
    make = np.random.default_rng(1)
    rows = (make.standard_normal((20, 16))[make.integers(0, 20, 1500)] + make.standard_normal((1500, 16)) / 4).astype("float32")
    rows[:300] = rows[0]  # one very common vector
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0] * 3), (2004, [None] * 16)]
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, SCHEMA)
    found = nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0)).toPandas()
    exact, hits = rows.astype(float), 0
    assert found["query_id"].nunique() == 30
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.array_equal(own["score"], distance[own["vec_id"]])
        hits += len(set(order) & set(own["vec_id"]))
    assert hits >= 0.9 * 300


def test_no_usable_vectors(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).isEmpty()
