"""Nearest neighbours through a hierarchical navigable small-world graph for each shard.

Vectors are dealt to shards of bounded size. Each shard's graph is built in one task and
stored as flat arrays. Every query walks all shards' graphs, from the sparse upper layers
down to the full one, and the shards' best results are merged.
"""

from __future__ import annotations

import pickle
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from drivelens.llm.vectors import comparable, matrix
from drivelens.session import ensure_checkpoint_dir


class ShardGraph:
    """A layered neighbour graph over distinct vectors.

    ``neighbours`` holds, for each node from ``first[node]``, 2 * ``width`` places for the
    lowest layer and ``width`` for each higher one; free places are -1. Equal vectors are
    one node, whose row ids are ``ids[members[node]:members[node + 1]]`` in ascending order.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, width: int = 16, breadth: int = 64, seed: int = 5):
        self.width, self.breadth = width, breadth
        self.vectors, node = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, node))
        self.ids, self.members = ids[order], np.searchsorted(node[order], np.arange(len(self.vectors) + 1))
        n, random = len(self.vectors), np.random.default_rng(seed)
        self.levels = np.floor(random.exponential(1 / np.log(width), n)).astype(np.int64)
        sizes = width * (2 + self.levels)
        self.first, self.neighbours = np.cumsum(sizes) - sizes, np.full(sizes.sum(), -1, np.int32)
        self._ready()
        order = random.permutation(n)
        self.entry = int(order[0])
        for i in order[1:].tolist():
            self._insert(i)

    def _ready(self) -> None:
        self.norms = (self.vectors ** 2).sum(axis=1)
        self.seen, self.visit = np.zeros(len(self.vectors), np.int64), 0

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k not in ("norms", "seen", "visit")}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._ready()

    def _places(self, node: int, level: int) -> np.ndarray:
        start = self.first[node] + (level + 1) * self.width * (level > 0)
        return self.neighbours[start:start + self.width * (1 + (level == 0))]

    def _walk(self, query: np.ndarray, start: int, level: int, breadth: int) -> list[tuple[float, int]]:
        """The ``breadth`` nearest nodes met on the way from ``start``, nearest first.

        Distances are squared and lack the query's own norm, which changes no order.
        """
        self.visit += 1
        self.seen[start] = self.visit
        near = float(self.norms[start] - 2 * (self.vectors[start] @ query))
        ahead, best = [(near, start)], [(-near, start)]
        while ahead:
            near, node = heappop(ahead)
            if near > -best[0][0] and len(best) == breadth:
                break
            around = self._places(node, level)
            around = around[around >= 0]
            around = around[self.seen[around] != self.visit]
            self.seen[around] = self.visit
            far = self.norms[around] - 2 * (self.vectors[around] @ query)
            for d, i in zip(far.tolist(), around.tolist()):
                if len(best) < breadth:
                    heappush(best, (-d, i))
                elif d < -best[0][0]:
                    heapreplace(best, (-d, i))
                else:
                    continue
                heappush(ahead, (d, i))
        return sorted((-d, i) for d, i in best)

    def _spread(self, node: int, around: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of the nodes ``around``: nearest first, but none nearer to a chosen one than to ``node``."""
        points = self.vectors[around]
        far = self.norms[around] - 2 * (points @ self.vectors[node]) + self.norms[node]
        order = np.argsort(far, kind="stable")
        around, points, far = around[order], points[order], far[order]
        between = self.norms[around][:, None] + self.norms[around] - 2 * (points @ points.T)
        shadowed, chosen = np.zeros(len(around), bool), []
        for i in range(len(around)):
            if not shadowed[i]:
                chosen.append(i)
                if len(chosen) == most:
                    return around[chosen]
                shadowed |= between[i] < far
        left = np.ones(len(around), bool)
        left[chosen] = False
        return around[[*chosen, *np.flatnonzero(left)[:most - len(chosen)].tolist()]]

    def _insert(self, node: int) -> None:
        query, top, level = self.vectors[node], int(self.levels[self.entry]), int(self.levels[node])
        at = self.entry
        for layer in range(top, level, -1):
            at = self._walk(query, at, layer, 1)[0][1]
        for layer in range(min(top, level), -1, -1):
            found = self._walk(query, at, layer, self.breadth)
            at = found[0][1]
            chosen = self._spread(node, np.array([i for _, i in found], np.int32), self.width)
            self._places(node, layer)[:len(chosen)] = chosen
            for other in chosen.tolist():
                places = self._places(other, layer)
                if places[-1] < 0:
                    places[np.argmax(places < 0)] = node
                else:
                    places[:] = self._spread(other, np.append(places, np.int32(node)), len(places))
        if level > top:
            self.entry = node

    def nearest(self, query: np.ndarray, own: object, count: int, breadth: int) -> list[tuple[float, object]]:
        """(distance, id) of the nearest rows found, but for the query's ``own``; ties by id."""
        at = self.entry
        for layer in range(int(self.levels[at]), 0, -1):
            at = self._walk(query, at, layer, 1)[0][1]
        nodes = [i for _, i in self._walk(query, at, 0, max(breadth, count + 1))]
        exact = np.sqrt(((self.vectors[nodes] - query) ** 2).sum(axis=1)).tolist()
        rows = [(d, i) for d, node in zip(exact, nodes)
                for i in self.ids[self.members[node]:min(self.members[node] + count + 1, self.members[node + 1])].tolist() if i != own]
        return sorted(rows)[:count]


def _build(table: pa.Table) -> pa.Table:
    graph = ShardGraph(table["id"].to_numpy(), matrix(table["vector"]))
    return pa.table({"shard": table["shard"][:1], "graph": pa.array([pickle.dumps(graph)], pa.binary())})


def build_index(vectors: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """(shard, graph): the stored graph of each shard of ``vectors`` (id, vector), all of one length."""
    shards = max(1, -(-vectors.count() // shard_rows))
    return (vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(_build, "shard int, graph binary"))


def _search(kind: pa.DataType, count: int, breadth: int):
    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(stored):
            graph = pickle.loads(stored["graph"][0].as_py())
            for own, vector in zip(queries["id"].to_pylist(), matrix(queries["vector"])):
                found += [(own, i, d) for d, i in graph.nearest(vector, own, count, breadth)]
        query, ids, far = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, kind), "id": pa.array(ids, kind), "score": pa.array(far, pa.float64())})

    return run


def nearest_neighbours(table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 10,
                       breadth: int = 80, shard_rows: int = 4096, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): the ``count`` rows nearest to each query row, by Euclidean distance.

    Queries are the rows where ``is_query`` holds; every other row is a candidate. The
    search is approximate: it keeps ``breadth`` open nodes per shard, which finds more than
    nine tenths of the true neighbours. Scores are exact; ties go to the smaller id.

    Vectors that are null or zero, or hold null or non-finite components, take no part, nor
    do rows without an id. Vectors are only compared with those of the same length. Equal
    vectors are one node of a graph and all found. Extra columns are ignored. An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(table.sparkSession)
    usable = table.filter(comparable(F.col(vector_col)) & F.col(id_col).isNotNull())
    rows = usable.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    kind = rows.schema["id"].dataType
    results = None
    for (length,) in rows.select(F.size("vector")).distinct().collect():  # one length, but for faulty data
        alike = rows.filter(F.size("vector") == length)
        graphs = build_index(alike.select("id", "vector"), shard_rows).checkpoint()
        blocks = max(1, -(-alike.filter("asks").count() // block_rows))
        shards = F.sequence(F.lit(0), F.lit(graphs.agg(F.max("shard")).first()[0]))
        asked = alike.filter("asks").select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                                            F.explode(shards).alias("shard"))
        stored = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        # A group is one block of queries and one graph, however many there are of either.
        found = asked.groupBy("shard", "block").cogroup(stored.groupBy("shard", "block")).applyInArrow(
            _search(to_arrow_type(kind), count, breadth), f"query_id {kind.simpleString()}, id {kind.simpleString()}, score double")
        results = found if results is None else results.union(found)
    if results is None:
        results = rows.select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")).limit(0)
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (results.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
