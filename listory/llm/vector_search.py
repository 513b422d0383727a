"""Approximate nearest neighbours over learned partitions.

On a bounded sample, a neighbour graph is cut into partitions of equal size
with few cut edges, and a small neural classifier learns which partitions hold
a vector's neighbours.  Every vector is indexed under its most probable
partition; a query visits as many of its most probable ones as the sample needs
for the wanted recall, and is compared there with all original vectors.

Large partitions are dealt into blocks, and so are their queries, so a task
compares at most one block of each whatever the skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listory.session import checkpoint_dir

BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Each vector's ``k`` neighbours by inner product, itself left out."""
    out = []
    for at in range(0, len(vectors), 512):
        scores = vectors[at:at + 512] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        out.append(np.argpartition(-scores, k - 1, axis=1)[:, :k].copy())   # a view would keep the whole block
    return np.concatenate(out)


def balanced_partition(vectors: np.ndarray, graph: np.ndarray, parts: int, passes: int = 10) -> np.ndarray:
    """Cut the graph into ``parts`` of nearly equal size.

    Starts from halving along main directions; then vertices move to the part
    of most of their neighbours while it has room.
    """
    part = np.zeros(len(vectors), np.int64)
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = vectors[group] - vectors[group].mean(axis=0)
        order = group[np.argsort(centred @ np.linalg.svd(centred, full_matrices=False)[2][0])]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for i, group in enumerate(groups):
        part[group] = i
    room = int(np.ceil(1.1 * len(vectors) / parts))
    sizes = np.bincount(part, minlength=parts)
    for _ in range(passes):
        moved = 0
        for v in range(len(vectors)):
            votes = np.bincount(part[graph[v]], minlength=parts)
            votes[(sizes >= room) & (np.arange(parts) != part[v])] = -1
            if votes[to := int(votes.argmax())] > votes[part[v]]:
                sizes[part[v]] -= 1
                sizes[to] += 1
                part[v] = to
                moved += 1
        if not moved:
            break
    return part


class Router:
    """One hidden layer from a vector to the probabilities of its neighbours' partitions."""

    def __init__(self, vectors: np.ndarray, targets: np.ndarray, hidden: int = 128, epochs: int = 30, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.scale = 1 / max(float(np.sqrt((vectors**2).mean())), 1e-30)
        shapes = [(vectors.shape[1], hidden), (hidden,), (hidden, targets.shape[1]), (targets.shape[1],)]
        self.weights = [rng.normal(0, s[0] ** -0.5, s) if len(s) == 2 else np.zeros(s) for s in shapes]
        means, squares = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 128)):
                step += 1
                x = vectors[rows] * self.scale
                layer, logits = self._forward(x)
                chances = np.exp(logits - logits.max(axis=1, keepdims=True))
                error = (chances / chances.sum(axis=1, keepdims=True) - targets[rows]) / len(rows)
                back = (error @ self.weights[2].T) * (layer > 0)
                for i, g in enumerate((x.T @ back, back.sum(axis=0), layer.T @ error, error.sum(axis=0))):
                    means[i] += 0.1 * (g - means[i])
                    squares[i] += 0.01 * (g**2 - squares[i])
                    self.weights[i] -= 0.003 * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        layer = np.maximum(x @ self.weights[0] + self.weights[1], 0)
        return layer, layer @ self.weights[2] + self.weights[3]

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-self._forward(vectors * self.scale)[1], axis=1, kind="stable")


def fit_router(sample: np.ndarray, parts: int, k: int, recall: float) -> tuple[Router, int]:
    """Train a router and find how many partitions a query must visit for ``recall`` within the sample."""
    graph = neighbour_graph(sample, min(k, len(sample) - 1))
    part = balanced_partition(sample, graph, parts)
    targets = np.stack([np.bincount(part[g], minlength=parts) for g in graph]) / graph.shape[1]
    held = np.arange(len(sample)) % 8 == 0
    router = Router(sample[~held], targets[~held])
    ranked = router.ranked(sample)
    visits = np.argsort(ranked[held], axis=1)[np.arange(held.sum())[:, None], ranked[graph[held], 0]]
    found = [(visits < n).mean() for n in range(1, parts + 1)]
    return router, int(np.argmax(np.array(found) >= recall)) + 1


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _route(router: Router, visits: int):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(a, 4096) for a in range(0, batch.num_rows, 4096)):
                ranked = router.ranked(_matrix(part.column("vector")))[:, :visits]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ranked.tolist(), pa.list_(pa.int32()))], ["id", "vector", "parts"])
    return route


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, names = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
        if not len(ids) or not len(names):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        stored, asked = _matrix(vectors.column("vector")), _matrix(queries.column("vector"))
        lengths = np.linalg.norm(stored, axis=1).max() * np.linalg.norm(asked, axis=1)
        out = []
        for at in range(0, len(asked), 128):
            rough = asked[at:at + 128] @ stored.T
            rough[names[at:at + 128, None] == ids] = -np.inf
            for i, scores in enumerate(rough, at):
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                near = np.flatnonzero((scores >= least - 1e-12 * lengths[i]) & (scores > -np.inf))
                exact = (stored[near] * asked[i]).sum(axis=1)      # equal vectors get equal scores
                best = near[order := np.lexsort((ids[near], -exact))[:k]]
                out.append((np.full(len(best), names[i]), ids[best], exact[order]))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, parts: int = 32, sample_rows: int = 8192,
                       recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query row, by largest inner product.

    ``is_query`` picks the queries among the rows; every row but those of the
    query's own id is a candidate.  The router is fitted on at most
    ``sample_rows`` rows, chosen by a hash of the id, and visits enough
    partitions for ``recall`` on them, or all where those hold fewer than ``k``
    vectors.  Returns ``query_id, rank, id, score``,
    ties to the smaller id.  Rows with a null id, and vectors that are null,
    zero, hold null or non-finite components or have another length than most,
    take no part.  Of the other rows that repeat an id the smallest vector
    counts.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    vector = F.col("vector")
    usable = (F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("id").isNotNull() & usable))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    if length is None:
        return empty
    rows = (rows.filter(F.size("vector") == length.n).groupBy("id")
            .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()])
    if len(sample) < 2:
        return empty
    router, visits = fit_router(sample, min(parts, max(1, len(sample) // 16)), k, recall)

    parts = len(router.weights[3])
    routed = rows.select("id", "vector").mapInArrow(_route(router, 1), "id long, vector array<double>, parts array<int>")
    stored = routed.select("id", "vector", F.col("parts")[0].alias("part")).checkpoint()
    asked = (rows.filter("asks").select("id", "vector").mapInArrow(_route(router, visits), "id long, vector array<double>, parts array<int>")
             .select("id", "vector", F.explode("parts").alias("part")).checkpoint())
    found = _compare(stored, asked, k).checkpoint()
    full = found.groupBy("query_id").count().filter(F.col("count") >= min(k, stored.count() - 1)).select("query_id")
    short = rows.filter("asks").select("id", "vector").join(full.toDF("id"), "id", "left_anti").checkpoint()
    if not short.isEmpty():                     # the partitions visited hold too few vectors: visit all
        every = short.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        found = found.join(full, "query_id", "left_semi").union(_compare(stored, every, k))
    return found


def _compare(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query among the vectors of the partitions that it visits."""
    blocks = (stored.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
              .join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("asked_blocks")), "part"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    stored = stored.join(blocks, "part").select("id", "vector", "part", own("blocks").alias("block"), every("asked_blocks").alias("asked_block"))
    asked = asked.join(blocks, "part").select("id", "vector", "part", every("blocks").alias("block"), own("asked_blocks").alias("asked_block"))
    key = ["part", "block", "asked_block"]
    found = asked.groupBy(*key).cogroup(stored.groupBy(*key)).applyInArrow(
        lambda queries, base: _search(k)(queries, base), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
