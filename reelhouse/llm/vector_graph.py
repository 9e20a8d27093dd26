"""Nearest neighbours by inner product on robust-pruned directed graphs.

Vectors are dealt to shards of bounded size, and each shard gets a graph. A greedy beam search
for a vector proposes its neighbours. Pruning keeps the nearest, then drops those that a kept
neighbour is ``RELAX`` times nearer to, so that edges lead in all directions. A query runs a beam
search in every shard, and the best of all shards are its result.

A graph finds near vectors by distance. For inner products, every vector gets one more
coordinate that brings all to the same length; then the nearest has the largest product.

Equal vectors are one node, so a vector that very many rows share takes no room in a graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.llm.storage import stored

SHARD = 8_192  # nodes in a graph, on average
DEGREE = 32  # most edges from a node
BEAM = 64  # nodes that a search for neighbours keeps
QUERY_BEAM = 96
RELAX = 1.2
WIDTH = 4  # nodes of the beam expanded at once
BATCH = 512  # searches side by side
VISIT = 4_096  # queries that a task takes to a graph, on average


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nodes with the largest products found for each query, best first, and the
    products. Missing ones are -1."""
    rows = np.arange(len(queries))[:, None]
    met = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for no node
    met[:, [start, -1]] = True
    nodes = np.full((len(queries), beam), -1)
    values = np.full((len(queries), beam), -np.inf, np.float32)
    nodes[:, 0], values[:, 0] = start, queries @ vectors[start]
    done = nodes < 0
    while not done.all():
        order = np.argsort(done, axis=1, kind="stable")[:, :WIDTH]  # the best that aren't expanded yet
        ahead = np.where(done[rows, order], -1, nodes[rows, order])
        done[rows, order] = True
        found = np.where(ahead[:, :, None] >= 0, edges[ahead], -1).reshape(len(queries), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[met[rows, found]] = -1
        met[rows, found] = True
        products = np.where(found >= 0, np.einsum("qnd,qd->qn", vectors[found], queries), -np.inf)
        values = np.concatenate([values, products], axis=1)
        best = np.argsort(-values, axis=1, kind="stable")[:, :beam]
        nodes = np.concatenate([nodes, found], axis=1)[rows, best]
        done = np.concatenate([done, found < 0], axis=1)[rows, best]
        values = values[rows, best]
    return nodes, values


def robust_prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, relax: float) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each of ``own`` among its row of candidates (-1: none)."""
    rows = np.arange(len(own))
    candidates = np.sort(candidates, axis=1)
    barred = (candidates < 0) | (candidates == own[:, None])
    barred[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    near = vectors[candidates]
    squares = np.square(near).sum(axis=2)
    distance = squares + np.square(vectors[own]).sum(axis=1)[:, None] - 2 * np.einsum("qnd,qd->qn", near, vectors[own])
    between = squares[:, :, None] + squares[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    distance[barred] = np.inf
    out = np.full((len(own), DEGREE), -1, np.int32)
    left = distance.copy()
    for k in range(DEGREE):
        pick = left.argmin(axis=1)
        some = np.isfinite(left[rows, pick])
        if not some.any():
            break
        out[some, k] = candidates[rows, pick][some]
        left[relax**2 * between[rows, pick] <= distance] = np.inf
        left[rows, pick] = np.inf
    return out


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """The edges (node, DEGREE) over vectors of equal length, and where searches start."""
    n, random = len(vectors), np.random.default_rng(3)
    edges = random.integers(0, n, (n, DEGREE)).astype(np.int32)
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    for relax in (1.0, RELAX):
        order = random.permutation(n)
        for at in range(0, n, BATCH):
            own = order[at:at + BATCH]
            found, _ = beam_search(vectors, edges, start, vectors[own], BEAM)
            edges[own] = robust_prune(vectors, own, np.concatenate([found, edges[own]], axis=1), relax)
            # Every edge is offered the other way too.
            source, target = np.repeat(own, DEGREE), edges[own].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(nodes), min(int(count.max(initial=0)), 2 * DEGREE)), -1)
            place = np.arange(len(target)) - np.repeat(first, count)
            fits = place < back.shape[1]
            back[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = source[fits]
            for low in range(0, len(nodes), BATCH):
                some = nodes[low:low + BATCH]
                edges[some] = robust_prune(vectors, some, np.concatenate([edges[some], back[low:low + BATCH]], axis=1), relax)
    return edges, start


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared; see :func:`nearest_neighbours`."""
    v = F.col("embedding")
    huge = F.lit(float("inf"))
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < huge)) & F.exists(v, lambda x: x != 0)
    sound = embeddings.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & v.isNotNull() & whole)
    common = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    sound = sound.where(F.size("embedding") == (common["size"] if common else 0))
    return sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(vectors: DataFrame) -> DataFrame:
    """A row per shard for ``vectors(node, embedding)``: ``shard, nodes, vectors, edges, start``."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    shards = max(1, round(n / SHARD))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.stack(rows["embedding"]).astype(np.float32)
        room = np.sqrt(np.maximum(0, longest**2 - np.square(own.astype(float)).sum(axis=1)))
        edges, start = build_graph(np.column_stack([own, room]).astype(np.float32) / np.float32(longest))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "nodes": [rows["node"].to_numpy(np.int64).tobytes()], "vectors": [own.tobytes()],
                             "edges": [edges.tobytes()], "start": [start]})

    return vectors.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(
        build, "shard int, nodes binary, vectors binary, edges binary, start int")


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, node, score`` of the ``k`` best nodes found in each shard for every row of
    ``queries(vec_id, embedding)``.

    Each task holds one graph and the queries of one part, some ``VISIT``. Both are shuffled to it:
    the queries times the shards are too many rows for a broadcast, which the driver would hold."""
    parts = max(1, round(queries.count() / VISIT))
    shards = index.agg(F.max("shard")).first()[0]
    visits = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).select(
        "vec_id", "embedding", "part", F.explode(F.sequence(F.lit(0), F.lit(shards or 0))).alias("shard"))
    graphs = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(wanted: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "node": [], "score": []})]
        for row in graph.itertuples():
            nodes = np.frombuffer(row.nodes, np.int64)
            vectors = np.frombuffer(row.vectors, np.float32).reshape(len(nodes), -1)
            edges = np.frombuffer(row.edges, np.int32).reshape(len(nodes), -1)
            for at in range(0, len(wanted), BATCH):
                some = wanted.iloc[at:at + BATCH]
                ids, sought = some["vec_id"].to_numpy(), np.stack(some["embedding"]).astype(np.float32)
                near = beam_search(vectors, edges, row.start, sought, QUERY_BEAM)[0][:, :k]
                scores = np.einsum("qnd,qd->qn", vectors[near].astype(float), sought.astype(float))
                real = near >= 0
                found.append(pd.DataFrame({"query_id": np.repeat(ids, real.sum(axis=1)), "node": nodes[near[real]], "score": scores[real]}))
        return pd.concat(found[1:] or found)

    return visits.groupBy("shard", "part").cogroup(graphs.groupBy("shard", "part")).applyInPandas(
        search, "query_id long, node long, score double")


def nearest_neighbours(embeddings: DataFrame, every: int, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each vector whose id ``every`` divides.

    Reads ``embeddings(vec_id, embedding)`` and returns ``query_id, rank, vec_id, score``: the largest inner
    products first, ties by smaller id. All other vectors are candidates; with fewer than ``k``, all come back.

    Left out are rows with a NULL id, and vectors that are NULL, zero, hold NULL, NaN or infinite
    components, or have another length than most. Of an id's several vectors the first in order counts.
    """
    vectors = stored(usable(embeddings), "vectors")
    # Equal vectors are one node, named by its smallest id; no result needs more than its k + 1 smallest ids.
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = stored(vectors.withColumn("order", order).where(F.col("order") <= k + 1), "vectors")
    first = few.where("order = 1").select(F.col("vec_id").alias("node"), "embedding")
    members = stored(few.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("vec_ids")).drop("embedding"), "members")
    index = stored(build_index(first), "graphs")
    found = search_index(index, vectors.where(F.col("vec_id") % every == 0), k + 1)
    of_query = Window.partitionBy("query_id")
    best = found.withColumn("rank", F.rank().over(of_query.orderBy(F.desc("score")))).where(F.col("rank") <= k + 1).drop("rank")
    named = best.join(members.hint("merge"), "node").select("query_id", F.explode("vec_ids").alias("vec_id"), "score").where("vec_id <> query_id")
    rank = F.row_number().over(of_query.orderBy(F.desc("score"), "vec_id"))
    return named.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
