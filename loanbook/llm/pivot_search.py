"""The vectors with the highest inner product with each query, exactly, by eliminating candidates with pivots.

Some far-apart vectors serve as pivots, and a table holds every vector's distance
to each of them. By the triangle inequality, a query and a candidate are at
least as far apart as their distances to any pivot differ; the largest such
difference bounds their inner product from above. Candidates are evaluated in
the order of this bound until it falls below the worst score that still counts,
so nothing is missed and no index has to be trusted.

Vectors lie in blocks of similar ones. A query starts with the threshold that
its own block gives and skips blocks whose bound lies below it. Queries are
taken in slices of bounded size, each broadcast to all blocks; no pair of a
query and a candidate is ever a row, unless it may be among the best.

Components are compared as whole numbers, ``floor(scale * x)``, so scores are
exact and equal on all machines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.lineage import materialise_table
from loanbook.sources.tables import read_table

LOWEST = np.iinfo(np.int64).min

BLOCK_TYPE = ("ids array<long>, vectors binary, distances binary, query_ids array<long>, query_vectors binary, "
              "query_floors array<long>")


@dataclass(frozen=True)
class PivotOptions:
    """``pivots`` are chosen among ``sample_rows`` vectors. A block holds about ``block_rows`` vectors.

    ``slice_rows`` queries are broadcast at once: about a kilobyte each for 100 components.
    """

    scale: int = 1024
    pivots: int = 32
    sample_rows: int = 2048
    block_rows: int = 1024
    slice_rows: int = 8192


def _whole(vectors, scale: int) -> np.ndarray:
    """The vectors as a matrix of whole numbers."""
    return np.floor(scale * np.array(list(vectors), np.float64)).astype(np.int32)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers: in floating point (fast) where that is exact."""
    largest = max((int(np.abs(m.astype(np.int64)).max(initial=0)) for m in (a, b)), default=0)
    if a.shape[1] * largest * largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _squares(a: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a.astype(np.int64), a.astype(np.int64))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between rows; 32 bits suffice, as bounds allow for their error."""
    squares = _squares(a)[:, None].astype(np.float64) + _squares(b) - 2.0 * _products(a, b)
    return np.sqrt(np.maximum(squares, 0)).astype(np.float32)


def choose_pivots(sample: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` different rows far from each other: the longest one, then always the farthest."""
    chosen = [int(np.argmax(_squares(sample)))]
    nearest = _distances(sample, sample[chosen])[:, 0]
    while len(chosen) < number and nearest.max() > 0:
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class SliceSearch:
    """The best candidates of some queries among the blocks that one task sees.

    ``floors`` are scores that at least ``k`` candidates of each query are known to reach.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, floors: np.ndarray, k: int):
        self.ids, self.vectors, self.distances, self.floors, self.k = ids, vectors, distances, floors.copy(), k
        self.squares = _squares(vectors).astype(np.float64)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def _bounds(self, query, squares: np.ndarray, apart: np.ndarray, reach: float) -> np.ndarray:
        """Highest possible inner products of candidates at least ``apart`` away, rounding errors included."""
        apart = np.maximum(apart - 3e-7 * reach, 0).astype(np.float64)
        both = self.squares[query] + squares
        return (both - apart * apart) / 2 + 1 + 1e-12 * both

    def see(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        """Search one block."""
        squares = _squares(vectors).astype(np.float64)
        reach = float(max(distances.max(), self.distances.max()))
        outside = np.maximum(distances.min(axis=0) - self.distances, self.distances - distances.max(axis=0))
        bounds = self._bounds(slice(None), squares.max(), outside.max(axis=1), reach)
        for query in np.flatnonzero(bounds >= self.floors):
            apart = np.abs(distances - self.distances[query]).max(axis=1)
            bounds = self._bounds(query, squares, apart, reach)
            left = np.flatnonzero((bounds >= self.floors[query]) & (ids != self.ids[query]))
            left = left[np.argsort(-bounds[left])]
            step = 64
            while len(left) and bounds[left[0]] >= self.floors[query]:
                self._evaluate(query, ids[left[:step]], vectors[left[:step]])
                left, step = left[step:], 2 * step

    def _evaluate(self, query: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = _products(vectors, self.vectors[query:query + 1])[:, 0]
        counts = scores >= self.floors[query]
        if counts.any():
            scores = np.append(self.best[query][0], scores[counts])
            ids = np.append(self.best[query][1], ids[counts])
            first = np.lexsort((ids, -scores))[:self.k]
            self.best[query] = scores[first], ids[first]
            if len(first) == self.k:
                self.floors[query] = max(self.floors[query], scores[first[-1]])

    def found(self) -> pd.DataFrame:
        sizes = [len(scores) for scores, _ in self.best]
        return pd.DataFrame({"query_id": np.repeat(self.ids, sizes),
                             "vec_id": np.concatenate([ids for _, ids in self.best]),
                             "score": np.concatenate([scores for scores, _ in self.best])})


def _usable(vector: Column, dimension: int, scale: int) -> Column:
    """Whether a vector can take part: finite, complete, and with scores that fit in 64 bits."""
    limit = min(math.isqrt((1 << 63) // dimension), 1 << 31) - 2
    return ((F.size(vector) == dimension) & (F.size(F.array_compact(vector)) == dimension)
            & (F.array_max(vector).cast("double") * scale < limit)
            & (F.array_min(vector).cast("double") * scale > -limit))


def _blocks(rows: DataFrame, pivots: np.ndarray, k: int, options: PivotOptions) -> DataFrame:
    """Blocks of vectors with one nearest pivot, each with its part of the pivot table and its queries.

    A pivot with many vectors gets many blocks, also if the vectors are equal.
    """
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    @F.pandas_udf("int")
    def cell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series(_distances(_whole(vectors, options.scale), shared.value).argmin(axis=1)
                            if len(vectors) else np.empty(0, np.int64))

    placed = rows.withColumn("cell", cell("vector"))
    sizes = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    parts = [math.ceil(sizes.get(i, 1) / options.block_rows) for i in range(len(pivots))]
    part = F.pmod(F.xxhash64("id"), F.element_at(F.array(*map(F.lit, parts)), F.col("cell") + 1))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        vectors = _whole(group["vector"], options.scale)
        table = np.column_stack((group["id"], vectors))
        first = np.sort(np.unique(table, axis=0, return_index=True)[1])  # a repeated row counts once
        ids, vectors = group["id"].to_numpy()[first], vectors[first]
        asking = np.flatnonzero(group["is_query"].to_numpy(bool)[first])
        scores = _products(vectors[asking], vectors)
        scores[ids[asking][:, None] == ids] = LOWEST
        floors = np.sort(scores, axis=1)[:, -k] if len(ids) > k else np.full(len(asking), LOWEST)
        return pd.DataFrame({"ids": [ids], "vectors": [vectors.tobytes()],
                             "distances": [_distances(vectors, shared.value).tobytes()],
                             "query_ids": [ids[asking]], "query_vectors": [vectors[asking].tobytes()],
                             "query_floors": [floors]})

    dealt = placed.withColumn("part", part).repartition(math.ceil(sum(parts) / 4), "cell", "part")
    return materialise_table(dealt.groupBy("cell", "part").applyInPandas(build, BLOCK_TYPE))


def _search_slice(blocks: DataFrame, asked: list, pivots: np.ndarray, k: int) -> DataFrame:
    """query_id, vec_id and score of what may be among the best of the queries in ``asked``."""
    width = pivots.shape[1]
    matrix = lambda data, kind, columns: np.frombuffer(data, kind).reshape(-1, columns)
    ids = np.concatenate([r["query_ids"] for r in asked]).astype(np.int64)
    vectors = matrix(b"".join(r["query_vectors"] for r in asked), np.int32, width)
    floors = np.concatenate([r["query_floors"] for r in asked]).astype(np.int64)
    shared = blocks.sparkSession.sparkContext.broadcast((ids, vectors, _distances(vectors, pivots), floors))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = SliceSearch(*shared.value, k)
        for batch in batches:
            for ids, vectors, distances in zip(batch["ids"], batch["vectors"], batch["distances"]):
                task.see(np.asarray(ids), matrix(vectors, np.int32, width), matrix(distances, np.float32, len(pivots)))
        yield task.found()

    found = materialise_table(blocks.select("ids", "vectors", "distances")
                              .mapInPandas(search, "query_id long, vec_id long, score long"))
    shared.destroy()
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, options: PivotOptions = PivotOptions(),
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest scores of every query row: query_id, rank (from 1), vec_id and score.

    Candidates are all rows but those with the query's own id; with fewer than
    ``k``, all are returned. Ties go to the smaller id. Rows take no part if their
    id or vector is null, if a component is null or not finite, if they have
    another number of components than most, or if components are so large that
    scores leave 64 bits. A row repeated in full counts once; different vectors
    under one id stay different candidates, and as queries they share one answer.
    An empty table, or one without queries, gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(F.col("id").isNotNull())
    sizes = F.size("vector")
    dimension = rows.where(sizes > 0).agg(F.mode(sizes, True)).first()[0]
    schema = "query_id long, rank int, vec_id long, score long"
    if dimension is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(_usable(F.col("vector"), dimension, options.scale))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(options.sample_rows).select("vector").toPandas()
    if sample.empty:
        return spark.createDataFrame([], schema)
    pivots = choose_pivots(_whole(sample["vector"], options.scale), options.pivots)
    blocks = _blocks(rows, pivots, k, options)
    asked = blocks.where(F.size("query_ids") > 0).select("query_ids", "query_vectors", "query_floors")
    slices = math.ceil((asked.agg(F.sum(F.size("query_ids"))).first()[0] or 0) / options.slice_rows)
    if not slices:
        return spark.createDataFrame([], schema)
    number = F.pmod(F.xxhash64("query_ids"), F.lit(slices))
    found = reduce(DataFrame.union, (_search_slice(blocks, part, pivots, k) for i in range(slices)
                                     if (part := asked.where(number == i).collect())))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of the ``embeddings`` table."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
