"""Exact best matches of many query vectors by inner product, found cell by cell.

Pivots, taken from the queries, divide them into Voronoi cells. A cell's summary
is its pivot p and its radius r, the largest distance of a query from p. For any
query of the cell, the score of a vector x lies within r * |x| of p * x. So the
vectors with the best lower bounds give a score that each query surely reaches,
and only vectors whose upper bound reaches it are sent to the cell. There they
stream past its queries, which keep their best.

How many vectors are left out depends on how clustered they are; the result does not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.storage import read_table, stored

#: Queries for which another cell is worth sending vectors twice, and cells made for that reason.
FEW_QUERIES, FEW_CELLS = 256, 4
#: Most queries that one task holds; larger cells are divided.
MOST_QUERIES = 32_768
#: Numbers in a block of scores, which bounds the memory of a task.
SCORES = 4_000_000
#: Vectors are scaled by this and rounded down, so that scores are exact whole numbers.
SCALE = 1024


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def whole_numbers(vector: Column) -> Column:
    """Each component times ``SCALE``, rounded down; NULL for vectors with a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


class Cells:
    """Pivots with the radius of each cell and the score that each of its queries surely reaches."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots.astype(np.float64)
        self.radius = np.zeros(len(pivots))
        self.reached = np.full(len(pivots), -np.inf)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and the distance from its pivot."""
        vectors = vectors.astype(np.float64)
        cell = ((self.pivots**2).sum(1) - 2 * vectors @ self.pivots.T).argmin(1)
        return cell, np.linalg.norm(vectors - self.pivots[cell], axis=1)

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of each vector with any query of each cell, a little widened against rounding."""
        vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        middle = vectors @ self.pivots.T
        reach = np.outer(norms, self.radius) + 1 + 1e-9 * np.outer(norms, np.linalg.norm(self.pivots, axis=1) + self.radius)
        return middle - reach, middle + reach


def _with_cell(queries: DataFrame, cells: Cells, size: int) -> DataFrame:
    shared = queries.sparkSession.sparkContext.broadcast(cells)

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            cell, distance = shared.value.nearest(_matrix(vectors, size))
            yield pa.StructArray.from_arrays([pa.array(cell.astype(np.int32)), pa.array(distance)], ["cell", "distance"])

    return queries.withColumn("found", F.arrow_udf(find, "cell int, distance double")("v")).select("*", "found.*").drop("found")


def _reached_scores(vectors: DataFrame, cells: Cells, size: int, k: int) -> np.ndarray:
    """Per cell, a score that ``k`` vectors reach with every query of the cell."""
    shared = vectors.sparkSession.sparkContext.broadcast(cells)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((0, len(shared.value.pivots)), -np.inf)
        for batch in batches:
            low = shared.value.bounds(_matrix(batch.column(0), size))[0]
            top = -np.sort(-np.concatenate((top, low)), axis=0)[:k]
        cell = np.tile(np.arange(top.shape[1], dtype=np.int32), len(top))
        yield pa.record_batch({"cell": cell, "low": top.ravel()})

    lows = vectors.select("v").mapInArrow(best, "cell int, low double")
    place = F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("low")))
    reached = np.full(len(cells.pivots), -np.inf)
    for row in lows.withColumn("place", place).where(F.col("place") == k).collect():
        reached[row.cell] = row.low
    return reached


def _needed_in(cells: Cells, spark: SparkSession, size: int) -> Column:
    """The cells in which a vector may be among the best of some query."""
    shared = spark.sparkContext.broadcast(cells)

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            row, cell = np.nonzero(shared.value.bounds(_matrix(vectors, size))[1] >= shared.value.reached)
            ends = np.searchsorted(row, np.arange(len(vectors) + 1)).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, cell.astype(np.int32))

    return F.arrow_udf(find, "array<int>")("v")


class _Best:
    """The ``k`` best vectors so far for each query of one block; vectors come in the order of their ids."""

    def __init__(self, k: int):
        self.k, self.ids, self.queries, self.top = k, [], [], None

    def ask(self, ids: np.ndarray, queries: np.ndarray) -> None:
        self.ids.append(ids)
        self.queries.append(queries)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        if self.top is None:
            self.asked, self.matrix = np.concatenate(self.ids), np.concatenate(self.queries)
            self.longest = np.linalg.norm(self.matrix.astype(np.float64), axis=1).max()
            self.top = np.full((len(self.asked), self.k), np.iinfo(np.int64).min)
            self.found = np.full((len(self.asked), self.k), -1, np.int64)
        step = max(1, SCORES // len(self.asked))
        for start in range(0, len(ids), step):
            self._add(ids[start : start + step], vectors[start : start + step])

    def _add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # Sums below 2 ** 53 are exact as floating-point numbers, which are multiplied much faster.
        small = self.longest * np.linalg.norm(vectors.astype(np.float64), axis=1).max() < 2**52
        kind = np.float64 if small else np.int64
        scores = (self.matrix.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
        better = scores > self.top[:, -1:]
        for row in np.flatnonzero(better.any(1)):
            new = np.flatnonzero(better[row])
            all_scores = np.concatenate((self.top[row], scores[row, new]))
            # A stable sort leaves the smaller id first among equal scores.
            order = np.argsort(~all_scores, kind="stable")[: self.k]
            self.top[row] = all_scores[order]
            self.found[row] = np.concatenate((self.found[row], ids[new]))[order]

    def result(self) -> pa.RecordBatch:
        if self.top is None:
            none = np.zeros(0, np.int64)
            return pa.record_batch({"head": none, "match": none, "score": none})
        full = self.top.ravel() > np.iinfo(np.int64).min
        return pa.record_batch(
            {"head": np.repeat(self.asked, self.k)[full], "match": self.found.ravel()[full], "score": self.top.ravel()[full]}
        )


def _search(size: int, k: int):
    """Streams blocks of rows, the queries of a block before its vectors, and returns each query's best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, _Best(k)
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            asked, ids = batch.column(3).to_numpy(zero_copy_only=False), batch.column(4).to_numpy()
            vectors = _matrix(batch.column(5), size)
            changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0) | (asked[1:] != asked[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(ids)]):
                if start == end:
                    continue
                here = tuple(keys[:, start])
                if here != block:
                    yield best.result()
                    block, best = here, _Best(k)
                (best.ask if asked[start] else best.offer)(ids[start:end], vectors[start:end])
        yield best.result()

    return run


def best_matches(
    vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", few_queries: int = FEW_QUERIES
) -> DataFrame:
    """For each query, the ``k`` other vectors with the greatest inner product.

    ``is_query`` marks the rows of ``vectors`` to search for; all rows are
    candidates, except a query's own. Components are scaled and rounded to whole
    numbers first. Columns are ``query_id``, ``rank`` from 1, ``match_id`` and
    ``score``; of equal scores the smaller id comes first, and a query with fewer
    candidates has fewer rows. Keys are integers and scores must fit 64 bits.

    Rows without a key, and vectors that are NULL or hold a NULL or non-finite
    component, take no part. Rows with the same key count once, with the greatest
    of their vectors. Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{key}`").cast("bigint").alias("id"), whole_numbers(F.col(f"`{vector}`")).alias("v"), is_query.alias("asked"))
    rows = rows.where("id IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(F.max("v").alias("v"), F.max("asked").alias("asked"))
    rows = stored(rows, "whole-vectors")
    size = max(1, rows.agg(F.max(F.size("v"))).first()[0] or 0)
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(size) - F.size("v")))
    rows = rows.withColumn("v", filled)

    # Of equal vectors, only the first few can be among anyone's best, and equal queries are asked once.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    some = stored(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "v"), "distinct-vectors")
    asked = rows.where("asked").select("id", "v")
    heads = stored(asked.groupBy("v").agg(F.min("id").alias("head")), "distinct-queries")
    n_heads, n_some = heads.count(), some.count()

    n_cells = max(min(FEW_CELLS, math.ceil(n_heads / few_queries)), math.ceil(n_heads / MOST_QUERIES), 1)
    pivots = [r.v for r in heads.orderBy(F.xxhash64("v"), "head").limit(n_cells).collect()]
    cells = Cells(np.array(pivots or [[0] * size]))
    placed = _with_cell(heads, cells, size)
    parts = [1] * n_cells
    for row in placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect():
        cells.radius[row.cell], parts[row.cell] = row.radius, math.ceil(row.n / MOST_QUERIES)
    cells.reached = _reached_scores(some, cells, size, k + 1)

    # Both the rows of a task and the partial results grow with the square root of the input only.
    slices = math.ceil(math.sqrt(n_some) / 32) or 1
    n_parts = F.array(*map(F.lit, parts))[F.col("cell")]
    each_slice, each_part = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))), F.explode(F.sequence(F.lit(0), n_parts - 1))
    questions = placed.select("cell", F.pmod(F.xxhash64("head"), n_parts).cast("int").alias("part"), each_slice.alias("slice"), F.lit(True).alias("asked"), F.col("head").alias("id"), "v")
    sent = some.select("id", "v", F.explode(_needed_in(cells, spark, size)).alias("cell"))
    sent = sent.select("cell", each_part.alias("part"), F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"), F.lit(False).alias("asked"), "id", "v")
    blocks = questions.unionByName(sent).repartition("cell", "part", "slice").sortWithinPartitions("cell", "part", "slice", F.desc("asked"), "id")
    best = blocks.mapInArrow(_search(size, k + 1), "head bigint, match bigint, score bigint")

    def first(frame: DataFrame, query: str, n: int) -> DataFrame:
        return frame.withColumn("rank", F.row_number().over(Window.partitionBy(query).orderBy(F.desc("score"), "match"))).where(F.col("rank") <= n)

    found = asked.join(heads, "v").select("id", "head").join(first(best, "head", k + 1).drop("rank"), "head").where("match != id")
    return first(found, "id", k).select(F.col("id").alias("query_id"), "rank", F.col("match").alias("match_id"), "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    found = best_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("match_id", "vec_id")
