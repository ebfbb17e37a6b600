"""Near-duplicate vectors through a robust-pruned flat neighbour graph.

1. Equal vectors are one class, led by the smallest id, so popular vectors cost
   one row.
2. Vectors are indexed in overlapping shards: in the nearest centroid's and in
   those nearly as near. In a shard that is too large the indexed vectors are dealt out in
   parts and those looked up in blocks, so that no task's group grows with the table.
3. In each part every vector gets a short list of neighbours by robust pruning:
   near ones, but none that another neighbour already leads to. A vector's lists
   from all its shards are united.
4. Every vector is looked up in its own shard: a greedy search from the nearest of
   the part's medoids walks towards it; from there, and from the vector's own place in the
   graph, the search spreads to all neighbours within a wider range.
5. What it finds is verified by cosine in double precision. Each part reports
   how many links a vector has and how its vectors hang together, never pairs.

A bounded sample is also compared with all vectors outright; the share of its
links that the graph found is the audited recall. If it is too low, a wider search follows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.components import Links, connected_components
from loanbook.llm.lineage import materialise
from loanbook.sources.tables import read_table


@dataclass(frozen=True)
class GraphSettings:
    """``link``: the least cosine of a link; ``spread``: of the vectors a search passes through.

    ``shard_size``: vectors in a shard, on average before overlap; ``part_size``: indexed in one
    group; ``block_size``: looked up in one group; ``max_centroids`` and ``audit`` bound the
    samples that are drawn; ``margin``: how much less
    near than the nearest a centroid may be for a vector to be indexed there as well;
    ``near``, ``far``: candidates for neighbours, by nearness and at random; ``degree``: neighbours
    kept; ``alpha``: how much nearer a neighbour must lead; ``beam``: width of the greedy search;
    ``entries``: medoids that it may start from; ``recall``: the least share of links to be found.
    """

    link: float = 0.95
    spread: float = 0.88
    shard_size: int = 500
    part_size: int = 4000
    block_size: int = 20_000
    max_centroids: int = 4096
    margin: float = 0.12
    near: int = 48
    far: int = 16
    degree: int = 24
    alpha: float = 1.2
    beam: int = 16
    entries: int = 64
    audit: int = 200
    recall: float = 0.9

    def wider(self) -> GraphSettings:
        """Settings that find more, for more work."""
        return replace(self, spread=self.spread - 0.08, margin=2 * self.margin, near=2 * self.near,
                       degree=2 * self.degree, beam=2 * self.beam)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def robust_prune(units: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """For each vector the positions of its neighbours; unused places hold its own."""
    n = len(units)
    if n < 2:
        return np.zeros((n, 1), np.int64)
    distance = 1 - (units @ units.T)
    np.fill_diagonal(distance, np.inf)
    near = min(settings.near, n - 1)
    candidates = np.concatenate([np.argpartition(distance, near - 1, axis=1)[:, :near],
                                 np.random.default_rng(n).integers(0, n, (n, settings.far))], axis=1)
    rows = np.arange(n)[:, None]
    candidates = np.take_along_axis(candidates, np.argsort(distance[rows, candidates], axis=1), axis=1)
    away = distance[rows, candidates]
    alive, kept = np.isfinite(away), np.repeat(rows, settings.degree, axis=1)
    for place in range(settings.degree):
        some = alive.any(axis=1)
        if not some.any():
            break
        chosen = candidates[rows[:, 0], alive.argmax(axis=1)]
        kept[some, place] = chosen[some]
        covered = distance[chosen[:, None], candidates]
        covered[candidates == chosen[:, None]] = 0
        alive &= settings.alpha * covered > away
    return kept


def medoids(units: np.ndarray, count: int) -> np.ndarray:
    """Positions of the most central vector of each of up to ``count`` neighbourhoods of random vectors."""
    pivots = units[np.random.default_rng(0).permutation(len(units))[:count]]
    home = np.argmax(units @ pivots.T, axis=1)
    found = []
    for neighbourhood in np.unique(home):
        members = np.flatnonzero(home == neighbourhood)
        found.append(members[np.argmax(units[members] @ units[members].sum(axis=0))])
    return np.array(found)


def search(units: np.ndarray, graph: np.ndarray, queries: np.ndarray, own: np.ndarray,
           settings: GraphSettings) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions of all pairs found within ``settings.spread``.

    ``graph`` lists neighbours of each vector; ``own`` is a query's own position, or -1.
    """
    n, q = len(units), len(queries)
    seen = np.zeros((q, n), bool)
    rows = np.arange(q)
    starts = medoids(units, settings.entries)
    near_starts = queries @ units[starts].T
    best = np.argsort(-near_starts, axis=1)[:, :settings.beam]
    beam = np.repeat(starts[:1], settings.beam)[None].repeat(q, axis=0)
    nearness = np.full((q, settings.beam), -np.inf, np.float32)
    beam[:, :best.shape[1]] = starts[best]
    nearness[:, :best.shape[1]] = np.take_along_axis(near_starts, best, axis=1)
    seen[:, starts] = True
    walked = nearness == -np.inf
    while not walked.all():
        at = np.where(walked, -np.inf, nearness).argmax(axis=1)
        ready = ~walked[rows, at]
        walked[rows, at] = True
        active = rows[ready]
        steps = graph[beam[active, at[ready]]]
        new = ~seen[active[:, None], steps]
        seen[active[:, None], steps] = True
        found = np.einsum("qd,qrd->qr", queries[active], units[steps])
        found[~new] = -np.inf
        everything = np.concatenate([nearness[active], found], axis=1)
        best = np.argpartition(-everything, settings.beam - 1, axis=1)[:, :settings.beam]
        beam[active] = np.take_along_axis(np.concatenate([beam[active], steps], axis=1), best, axis=1)
        nearness[active] = np.take_along_axis(everything, best, axis=1)
        done = np.concatenate([walked[active], found == -np.inf], axis=1)
        walked[active] = np.take_along_axis(done, best, axis=1)

    inside = nearness >= settings.spread
    present = own >= 0
    keys = np.unique(np.concatenate([(rows[:, None] * n + beam)[inside], rows[present] * n + own[present]]))
    # To spread, edges are followed both ways: some vectors are nobody's nearest neighbour.
    tails, heads = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    edges = np.unique(np.concatenate([tails * n + heads, heads * n + tails]))
    first, heads = np.searchsorted(edges, np.arange(n + 1) * n), edges % n
    degree = np.diff(first)
    seen[:] = False
    pairs = []
    while len(keys):
        seen.ravel()[keys] = True
        pairs.append(keys)
        at, many = keys % n, degree[keys % n]
        offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        steps = np.repeat(keys // n * n, many) + heads[np.repeat(first[at], many) + offset]
        keys = np.unique(steps[~seen.ravel()[steps]])
        keys = keys[np.einsum("pd,pd->p", queries[keys // n], units[keys % n]) >= settings.spread]
    keys = np.concatenate(pairs) if pairs else np.empty(0, np.int64)
    return keys // n, keys % n


def _usable() -> Column:
    """Whether a vector can link: finite numbers, not all zero."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall("embedding", good) & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _well_apart(units: Iterable[np.ndarray], wanted: int, nearest: float) -> np.ndarray:
    """Up to ``wanted`` of the vectors, no two of them with a cosine of ``nearest`` or more."""
    found: list[np.ndarray] = []
    for vector in units:
        if len(found) < wanted and (not found or max(np.dot(found, vector)) < nearest):
            found.append(vector)
    return np.array(found)


def _spread_centroids(leaders: DataFrame, count: int, settings: GraphSettings) -> dict[int, np.ndarray]:
    """For each vector length, vectors of a sample that lie well apart."""
    wanted = min(settings.max_centroids, max(1, count // settings.shard_size))
    drawn = leaders.select("embedding").orderBy(F.xxhash64("leader")).limit(2 * wanted).toPandas()["embedding"]
    return {length: _well_apart((unit(np.asarray(v, float)[None])[0] for v in same), wanted, 0.7)
            for length, same in drawn.groupby(drawn.map(len))}


def _nearest(centroids: np.ndarray, vector: np.ndarray, margin: float) -> list[int]:
    """The position of the nearest centroid, then of those that are nearly as near."""
    nearness = centroids @ vector
    order = np.argsort(-nearness, kind="stable")
    return order[nearness[order] >= nearness.max() - margin].tolist()


def _shards(leaders: DataFrame, centroids: dict[int, np.ndarray], margin: float) -> DataFrame:
    """``leader``, ``copies`` and ``vector`` once for each ``shard`` it is indexed in; ``own``: the nearest one."""
    shared = leaders.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [unit(np.asarray(v, float)[None])[0] for v in batch["embedding"]]
            shards = [[i * 100_000 + len(v) for i in
                       (_nearest(shared.value[len(v)], v, margin) if len(v) in shared.value else [0])] for v in vectors]
            yield pd.DataFrame({"leader": batch["leader"], "copies": batch["copies"],
                                "vector": [v.tobytes() for v in vectors], "shards": shards})

    placed = leaders.mapInPandas(assign, "leader long, copies long, vector binary, shards array<long>")
    return (placed.select("leader", "copies", "vector", F.posexplode("shards").alias("place", "shard"))
            .withColumn("own", F.col("place") == 0).drop("place"))


def _deal(placed: DataFrame, settings: GraphSettings) -> DataFrame:
    """``placed`` with its shard's number of ``parts`` and ``blocks``, and the row's own ``part`` and ``block``."""
    dealt = placed.groupBy("shard").agg(
        F.ceil(F.count(F.lit(1)) / settings.part_size).alias("parts"),
        F.greatest(F.lit(1), F.ceil(F.count_if("own") / settings.block_size)).alias("blocks"))
    return (placed.join(dealt, "shard").withColumn("part", F.pmod(F.xxhash64("leader"), "parts"))
            .withColumn("block", F.pmod(F.xxhash64("leader", F.lit(3)), "blocks")))


def _lookup_groups(dealt: DataFrame, lists: DataFrame) -> DataFrame:
    """Every part of a shard's index beside every block of the vectors to look up there."""
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = ["shard", "part", "block", "leader", "copies", "vector", "neighbours", "is_query"]
    index = dealt.join(lists, "leader").withColumn("block", every("blocks")).withColumn("is_query", F.lit(False))
    asked = (dealt.where("own").withColumn("part", every("parts"))
             .withColumn("neighbours", F.lit(None).cast("array<long>")).withColumn("is_query", F.lit(True)))
    return index.select(columns).union(asked.select(columns))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), float).reshape(len(column), -1)


def _linked_classes(leaders: DataFrame, settings: GraphSettings) -> DataFrame:
    """``embedding``, ``leader``, ``n_links`` and ``component_id`` of each class of equal vectors."""
    placed = materialise(_shards(leaders, _spread_centroids(leaders, leaders.count(), settings), settings.margin))
    dealt = materialise(_deal(placed, settings))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["leader"].to_numpy()
        graph = robust_prune(_matrix(part["vector"]).astype(np.float32), settings)
        return pd.DataFrame({"leader": ids, "neighbours": list(ids[graph])})

    lists = (dealt.groupBy("shard", "part").applyInPandas(build, "leader long, neighbours array<long>")
             .groupBy("leader").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))

    def look_up(part: pd.DataFrame) -> pd.DataFrame:
        index, asked = part[~part["is_query"]], part[part["is_query"]]
        if not len(index) or not len(asked):
            return pd.DataFrame({"leader": [], "n_links": [], "a": [], "b": []})
        ids = index["leader"].to_numpy()
        place = pd.Series(np.arange(len(ids)), ids)
        known = [place.reindex(n).dropna().to_numpy(np.int64) for n in index["neighbours"]]
        graph = np.repeat(np.arange(len(ids))[:, None], max(1, max(map(len, known))), axis=1)
        for row, near in zip(graph, known):
            row[:len(near)] = near
        exact, wanted = _matrix(index["vector"]), _matrix(asked["vector"])
        units, copies = exact.astype(np.float32), index["copies"].to_numpy()
        names, own = asked["leader"].to_numpy(), place.reindex(asked["leader"]).fillna(-1).to_numpy(np.int64)
        links, counts = Links(len(ids) + len(names)), np.zeros(len(names), np.int64)
        for first in range(0, len(names), 256):
            some = slice(first, first + 256)
            q, v = search(units, graph, wanted[some].astype(np.float32), own[some], settings)
            q += first
            near = (np.einsum("pd,pd->p", wanted[q], exact[v]) >= settings.link) & (names[q] != ids[v])
            q, v = q[near], v[near]
            np.add.at(counts, q, copies[v])
            for i, j in zip(v.tolist(), (q + len(ids)).tolist()):
                links.join(i, j)
        edges = links.edges(np.concatenate([ids, names]))
        return pd.concat([pd.DataFrame({"leader": names, "n_links": counts}), pd.DataFrame(edges, columns=["a", "b"])])

    found = materialise(_lookup_groups(dealt, lists).groupBy("shard", "part", "block")
                        .applyInPandas(look_up, "leader long, n_links long, a long, b long"))
    own_place = found.where(F.col("a").isNotNull()).select("a", "b")
    components = connected_components(own_place).withColumnRenamed("node", "leader")
    counts = found.where(F.col("leader").isNotNull()).groupBy("leader").agg(F.sum("n_links").alias("found"))
    return materialise(leaders.join(counts, "leader", "left").join(components, "leader", "left")
                       .select("embedding", "leader", (F.col("found") + F.col("copies") - 1).alias("n_links"),
                               F.coalesce("component", "leader").alias("component_id")))


def similar_vectors(vectors: DataFrame, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """Links and components of every row of ``vectors`` (``vec_id``, ``embedding``).

    Columns: ``vec_id``, ``n_links`` (other vectors of cosine ``settings.link`` or more),
    ``component_id`` (the smallest id reachable by links, itself included), ``kept`` (whether it is
    that one) and ``audited_recall`` (the same in every row; null without a link to find).
    Vectors that are null, empty, zero or hold null or non-finite numbers link with
    nothing, nor do vectors of different lengths. Repeated rows link with each other. An empty
    table gives an empty result. If two wider searches still find less than ``settings.recall``
    of the audited links, an error is raised.
    """
    vectors = vectors.select("vec_id", "embedding")
    leaders = materialise(vectors.where(_usable()).groupBy("embedding")
                          .agg(F.min("vec_id").alias("leader"), F.count(F.lit(1)).alias("copies")))
    for search_settings in (settings, settings.wider(), settings.wider().wider()):
        classes = _linked_classes(leaders, search_settings)
        recall = audit_recall(leaders, classes, search_settings)
        if recall is None or recall >= settings.recall:
            break
    else:
        raise RuntimeError(f"only {recall:.2f} of the audited links were found; raise margin, beam and degree")
    linked = vectors.where(_usable()).join(classes.drop("leader"), "embedding").select("vec_id", "n_links", "component_id")
    others = vectors.where(~_usable())
    return (linked.union(others.select("vec_id", F.lit(0).cast("long"), "vec_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id"))
            .withColumn("audited_recall", F.lit(recall).cast("double")))


def audit_recall(leaders: DataFrame, classes: DataFrame, settings: GraphSettings) -> float | None:
    """The share of links found, of a sample of vectors compared with all."""
    sample = classes.orderBy(F.xxhash64("leader", F.lit(1))).limit(settings.audit).toPandas()
    shared = leaders.sparkSession.sparkContext.broadcast(
        [(leader, unit(np.asarray(v, float)[None])[0]) for leader, v in zip(sample["leader"], sample["embedding"])])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for length, same in batch.groupby(batch["embedding"].map(len)):
                units = unit(np.stack(same["embedding"]).astype(float))
                copies = same["copies"].to_numpy()
                for leader, vector in shared.value:
                    if len(vector) == length:
                        total += int(copies[units @ vector >= settings.link].sum())
        yield pd.DataFrame({"links": [total]})

    links = leaders.mapInPandas(compare, "links long").agg(F.sum("links")).first()[0] or 0
    links -= len(sample)
    return float(sample["n_links"].sum() / links) if links > 0 else None


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, components and the vector that stays of each component, over all embeddings."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
