"""Vector search against a brute-force search, over odd and repeated vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tracelens.llm import vector_search
from tracelens.llm.vector_search import best_matches

SCHEMA = "vec_id long, embedding array<float>, rank string, cell int"


def brute_force(rows, asked, k):
    kept = {}
    for key, vector, *_ in rows:
        if key is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[key] = max(kept.get(key, []), [math.floor(1024 * x) for x in vector])
    found = []
    for query in filter(asked, kept):
        scores = sorted((-sum(a * b for a, b in zip(kept[query], v)), i) for i, v in kept.items() if i != query)
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def made_up_vectors(n):
    rng = random.Random(3)
    centres = [[rng.uniform(-4, 4) for _ in range(6)] for _ in range(5)]
    # Multiples of 1/64 are exact as floats, and make many scores equal.
    return [[round(64 * (x + rng.gauss(0, 0.05))) / 64 for x in rng.choice(centres)] for _ in range(n)]


@pytest.mark.parametrize("few_queries", [2, 1000])
def test_matches_equal_brute_force(spark, monkeypatch, few_queries):
    monkeypatch.setattr(vector_search, "MOST_QUERIES", 16 if few_queries == 2 else 1000)
    vectors = made_up_vectors(300)
    vectors += [vectors[0]] * 200 + [[], [1.0], [0.0] * 6, None, [1.0, None], [float("nan")] * 6, [float("inf")], [float("-inf")]]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    rows += [(None, vectors[1], "x", 1), rows[5], (5, vectors[6], "x", 1), (-5, vectors[5], None, None)]
    found = best_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, few_queries=few_queries)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 5 == 0, 10)


def test_far_cells_get_few_vectors(spark):
    vectors = [[x * 8.0, 8.0 - x * 8.0] for x in (0, 1) for _ in range(50)]
    cells = vector_search.Cells(vector_search.np.array([[0, 8192], [8192, 0]]))
    frame = spark.createDataFrame([(v,) for v in vectors], "v array<double>").select(vector_search.whole_numbers(F.col("v")).alias("v"))
    cells.reached = vector_search._reached_scores(frame, cells, 2, 11)
    needed = frame.select("v", vector_search._needed_in(cells, spark, 2).alias("cells")).distinct().collect()
    assert sorted((r.v, r.cells) for r in needed) == [([0, 8192], [0]), ([8192, 0], [1])]


def test_few_or_no_candidates(spark):
    rows = [(0, [1.0], "", 0), (10, [3.0], "", 0), (3, [2.0], "", 0)]
    found = best_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    m = 1024 * 1024
    assert sorted(map(tuple, found)) == [(0, 1, 10, 3 * m), (0, 2, 3, 2 * m), (10, 1, 3, 6 * m), (10, 2, 0, 3 * m)]
    assert best_matches(spark.createDataFrame(rows[:1], SCHEMA), F.lit(True)).count() == 0
    assert best_matches(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_large_numbers_stay_exact(spark):
    rows = [(0, [2.0**18 + 1, 1.0], "", 0), (1, [2.0**18 + 3, 1.0], "", 0)]
    found = best_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).first()
    assert found.score == 2**20 * ((2**18 + 1) * (2**18 + 3) + 1)
