"""Approximate nearest neighbours over a graph built by NN-descent.

Each distinct vector is a vertex linked to the nearest vertices known so far. A neighbour of a
neighbour is likely a neighbour too, so in each round every vertex introduces its neighbours
to one another and all keep the nearest they have met. The first links come from small cells
of vectors around random pivots. Rounds end when they hardly change the graph.

A query walks the graph greedily: from the best vertices found so far to their neighbours,
until none of the best is left to visit.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.shared import keep

#: Most pivots of one set of first links; their list is sent to all tasks.
PIVOTS = 512
#: Vectors of a cell compared with one another; larger cells are split at random.
CELL = 8192


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1 if len(column) else 1)


def _nearest(vectors: np.ndarray, k: int, rows: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
    """Of the vectors in ``rows``, the k nearest others' places and squared distances, in no order."""
    size = (vectors ** 2).sum(-1)
    far = size[..., rows, None] + size[..., None, :] - 2 * vectors[..., rows, :] @ np.swapaxes(vectors, -1, -2)
    at = np.arange(vectors.shape[-2])[rows]
    far[..., np.arange(len(at)), at] = np.inf
    near = np.argpartition(far, k - 1, -1)[..., :k]
    return near, np.take_along_axis(far, near, -1)


def vertices(table: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, DataFrame]:
    """Usable vectors as (id, vertex), and the distinct ones as (vertex, vector).

    Left out are null ids, vectors that are null, zero or hold a null or a number that isn't
    finite, and those of fewer dimensions than the largest. Of rows that repeat an id, the
    one with the smallest vector counts. A vertex has the smallest id of its copies.
    """
    x = F.col("vector")
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                      & F.exists(x, lambda v: v != 0)).groupBy("id").agg(F.min("vector").alias("vector"))
    rows = keep(rows, "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.where(F.size("vector") == size)
    distinct = keep(rows.groupBy("vector").agg(F.min("id").alias("vertex")), "vertices")
    return keep(rows.join(distinct, "vector").select("id", "vertex"), "copies"), distinct


def _first_links(vectors: DataFrame, k: int, seed: int, count: int) -> DataFrame:
    """Links (a, b, far) within cells around ``count`` random pivots."""
    pivots = np.array([r.vector for r in vectors.orderBy(F.xxhash64("vertex", F.lit(seed))).limit(count).collect()])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 2048):
                rows = batch.slice(lo, 2048)
                cell = ((pivots ** 2).sum(1) - 2 * _matrix(rows.column("vector")) @ pivots.T).argmin(1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cell)], ["vertex", "vector", "cell"])

    def within(part: pa.Table) -> pa.Table:
        number, vector = part["vertex"].to_numpy(), _matrix(part["vector"]).astype(np.float32)
        most, out = min(k, len(number) - 1), []
        for lo in range(0, len(number) if most else 0, 512):
            near, far = _nearest(vector, most, slice(lo, lo + 512))
            out.append(pa.table({"a": np.repeat(number[lo:lo + 512], most), "b": number[near].ravel(),
                                 "far": np.maximum(far, 0).ravel().astype(np.float64)}))
        return pa.concat_tables(out) if out else pa.table({"a": number[:0], "b": number[:0], "far": np.zeros(0)})

    dealt = keep(vectors.select("vertex", "vector").mapInArrow(cells, "vertex bigint, vector array<double>, cell bigint"), "cells")
    parts = dealt.groupBy("cell").agg(F.ceil(F.count("*") / CELL).alias("parts"))
    return (dealt.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vertex"), "parts"))
            .groupBy("cell", "part").applyInArrow(within, "a bigint, b bigint, far double"))


def _closest(links: DataFrame, k: int) -> DataFrame:
    """The k nearest b of each a."""
    order = Window.partitionBy("a").orderBy("far", "b")
    return (links.groupBy("a", "b").agg(F.min("far").alias("far")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).drop("rank"))


def _introduce(k: int):
    """Of rows sorted by ``a``, link the neighbours b of each a with the nearest of one another."""
    def meet(rows: pa.Table) -> pa.RecordBatch:
        owner, number = rows["a"].to_numpy(), rows["b"].to_numpy()
        vector = _matrix(rows["vector"]).astype(np.float32)
        edges = np.append(np.flatnonzero(np.append(True, owner[1:] != owner[:-1])), len(owner))
        size, out = np.diff(edges), []
        for n in np.unique(size[size > 1]).tolist():
            own = edges[:-1][size == n][:, None] + np.arange(n)
            for lo in range(0, len(own), 256):
                near, far = _nearest(vector[own[lo:lo + 256]], min(k, n - 1))
                met = np.take_along_axis(number[own[lo:lo + 256]][:, None, :].repeat(n, 1), near, -1)
                out.append((np.repeat(number[own[lo:lo + 256]].ravel(), near.shape[-1]), met.ravel(), far.ravel()))
        a, b, far = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        # Of what this task found, each vertex needs its nearest alone.
        order = np.lexsort((far, b, a))
        order = order[np.append(True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1]))[:len(a)]]
        return pa.RecordBatch.from_arrays([pa.array(a[order]), pa.array(b[order]),
                                           pa.array(np.maximum(far[order], 0).astype(np.float64))], ["a", "b", "far"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            owner = rows["a"].to_numpy()
            cut = int(np.searchsorted(owner, owner[-1])) if len(owner) else 0
            if cut:
                yield meet(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None and rest.num_rows:
            yield meet(rest)

    return run


def build(vectors: DataFrame, k: int = 16, starts: int = 8, max_rounds: int = 3, least_change: float = 0.05) -> DataFrame:
    """The neighbour graph: links (a, b, far) from each vertex to about k near ones.

    Each round a vertex introduces its k neighbours and the k nearest that have it as theirs.
    """
    pivots = min(PIVOTS, vectors.count() * 5 // (4 * CELL) + 1)
    first = [_first_links(vectors, k, seed, pivots) for seed in range(starts)]
    graph = keep(_closest(functools.reduce(DataFrame.union, first), k), "graph")
    links = graph.count()
    for _ in range(max_rounds):
        back = _closest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "far"), k)
        known = (graph.union(back).select("a", "b").distinct()
                 .join(vectors.select(F.col("vertex").alias("b"), F.col("vector").cast("array<float>").alias("vector")), "b"))
        met = (known.select("a", "b", "vector").repartition("a").sortWithinPartitions("a")
               .mapInArrow(_introduce(4), "a bigint, b bigint, far double"))
        new = keep(_closest(graph.union(met), k), "graph")
        same = new.join(graph, ["a", "b"], "left_semi").count()
        graph = new
        if links - same <= least_change * links:
            break
    return graph


def _distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        far = np.sqrt(((_matrix(batch.column("q")) - _matrix(batch.column("vector"))) ** 2).sum(1)) if len(batch) else []
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(far, pa.float64())], ["query", "vertex", "far"])


def search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, beam: int = 32, max_steps: int = 12) -> DataFrame:
    """The nearest vertices found from each query, as (query, vertex, far) with true distances.

    ``queries`` has a column query, which is a vertex; the walk starts there. It goes on while
    one of a query's ``beam`` best vertices hasn't been visited.
    """
    ways = keep(graph.select("a", "b").union(_closest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "far"), 16)
                                             .select("a", "b")).distinct(), "ways")
    targets = queries.join(vectors, F.col("query") == F.col("vertex")).select("query", F.col("vector").alias("q"))
    found = queries.select("query", F.col("query").alias("vertex"), F.lit(0.0).alias("far"), F.lit(False).alias("visited"))
    best = Window.partitionBy("query").orderBy("far", "vertex")
    for _ in range(max_steps):
        ahead = found.where("NOT visited").select("query", "vertex")
        new = (ahead.join(ways, F.col("vertex") == F.col("a")).select("query", F.col("b").alias("vertex")).distinct()
               .join(found, ["query", "vertex"], "left_anti").join(vectors, "vertex").join(targets, "query")
               .select("query", "vertex", "q", "vector").mapInArrow(_distance, "query bigint, vertex bigint, far double"))
        found = keep(found.withColumn("visited", F.lit(True)).union(new.withColumn("visited", F.lit(False)))
                     .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= beam).drop("rank"), "found")
        if found.where("NOT visited").isEmpty():
            break
    return found.drop("visited")


def nearest(table: DataFrame, every: int = 100, k: int = 10, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The k nearest others of each row whose id is divisible by ``every``.

    Columns: ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the Euclidean
    distance in double precision; ties go to the smaller id.
    """
    copies, vectors = vertices(table, id_column, vector_column)
    asked = copies.where(F.col("id") % every == 0)
    found = search(asked.select(F.col("vertex").alias("query")).distinct(), build(vectors), vectors)
    # No query needs more than the first k + 1 copies of a vector: one may be its own.
    first = copies.withColumn("nr", F.row_number().over(Window.partitionBy("vertex").orderBy("id"))).where(F.col("nr") <= k + 1)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (asked.select(F.col("id").alias("query_id"), F.col("vertex").alias("query")).join(found, "query")
            .join(first, "vertex").where("id <> query_id").select("query_id", "id", F.col("far").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
