"""Exact search for the highest inner products with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it.  Sorted by that key, the
vectors around a pivot form annuli.  A query first searches the annulus it lies in; the
scores found there and the triangle inequality then rule out every annulus that can't hold
a better one, and only the others are opened.  Nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Pivots, and the vectors they are fitted on: a random sample of this size at most.
PIVOTS, SAMPLE = 32, 4096
#: Annuli in the whole index, about, and vectors that one task compares at a time.
ANNULI, BLOCK_ROWS = 2048, 4096
_KEYED = "id long, vector binary, pivot int, distance double, norm double"
_FOUND = "query_id long, id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component has no finite value."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(x, np.int64) for x in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for line, row in zip(out, rows, strict=True):
        line[: len(row)] = row
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every sum is below 2**53, else in whole numbers."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors, width = vectors.astype(float), max(vectors.shape[1], pivots.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, pivots))
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def fit_pivots(vectors: np.ndarray) -> np.ndarray:
    """Centres of the sampled vectors after a few rounds of k-means."""
    pivots = np.unique(vectors, axis=0)[:: max(1, len(vectors) // PIVOTS)][:PIVOTS].astype(float)
    for _ in range(8 if len(pivots) else 0):
        nearest = _distances(vectors, pivots).argmin(1)
        pivots = np.stack([vectors[nearest == i].mean(0) if (nearest == i).any() else p for i, p in enumerate(pivots)])
    return pivots


def _key(pivots: np.ndarray):
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(x, np.int64).tobytes() for x in batch.column("vector").to_pylist()]
            vectors = _matrix(packed)
            distances = _distances(vectors, pivots)
            nearest = distances.argmin(1)
            columns = [
                batch.column("id"),
                pa.array(packed, pa.binary()),
                pa.array(nearest.astype(np.int32)),
                pa.array(distances[np.arange(len(nearest)), nearest]),
                pa.array(np.sqrt((vectors.astype(float) ** 2).sum(1))),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _KEYED.split(", ")])

    return each


def build_index(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Index ``vectors`` (``id``, and ``vector`` as an array of whole numbers); also returns the pivots.

    Each row of the index has its annulus and, where an annulus holds many vectors or many
    copies of one, a part of it of about :data:`BLOCK_ROWS` rows.  The index is written to
    the checkpoint folder.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    pivots = fit_pivots(_matrix([np.array(x, np.int64).tobytes() for x in sample]))
    keyed = vectors.select("id", "vector").mapInArrow(_key(pivots), _KEYED)
    # Distances are counted in fine steps; neighbouring steps join up until an annulus has its share of rows.
    widest = keyed.agg(F.max("distance"), F.count("*")).first()
    step = F.floor(F.col("distance") * (4 * ANNULI / max(widest[0] or 0, 1e-9))).cast("int")
    counts = keyed.groupBy("pivot", step.alias("step")).agg(F.count("*").alias("rows"))
    inner = Window.partitionBy("pivot").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    share = max(BLOCK_ROWS // 2, widest[1] // ANNULI)
    ring = F.floor(F.coalesce(F.sum("rows").over(inner), F.lit(0)) / share).cast("int")
    ringed = counts.withColumn("ring", ring)
    parts = F.ceil(F.sum("rows").over(Window.partitionBy("pivot", "ring")) / BLOCK_ROWS).cast("int")
    placed = keyed.withColumn("step", step).join(ringed.withColumn("parts", parts), ["pivot", "step"])
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return placed.select("id", "vector", "pivot", "distance", "norm", "ring", "parts", part.alias("part")).checkpoint(), pivots


def _search(k: int):
    """Compare the queries of each block with its vectors, which come first in the block."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors = None, np.zeros(0, np.int64), np.zeros((0, 0), np.int64)
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("pivot", "ring", "part", "asks")], 1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *edges], [*edges, len(keys)], strict=True):
                if a == b:
                    continue
                new_ids, new = batch.column("id").to_numpy()[a:b], _matrix(batch.column("vector").slice(a, b - a).to_pylist())
                if tuple(keys[a, :3]) != block:
                    block, ids, vectors = tuple(keys[a, :3]), ids[:0], vectors[:0]
                if not keys[a, 3]:
                    width = max(vectors.shape[1], new.shape[1])
                    vectors = np.concatenate([np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, new)])
                    ids = np.concatenate([ids, new_ids])
                elif len(ids):
                    yield _best(new_ids, _products(new, vectors), ids, k)

    return each


def _best(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")  # so that ties go to the smaller id
    ids, rows = ids[order], []
    for query, line in zip(queries, scores[:, order], strict=True):
        at = np.flatnonzero(ids != query)
        if len(at) > k:
            least = np.partition(line[at], len(at) - k)[len(at) - k]
            at = at[line[at] >= least]
        at = at[np.argsort(-line[at], kind="stable")][:k]
        rows.append((np.full(len(at), query), ids[at], line[at]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)], ["query_id", "id", "score"])


def _open(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    block = ["pivot", "ring", "part"]
    rows = index.select(*block, F.lit(0).alias("asks"), "id", "vector")
    rows = rows.union(asked.select(*block, F.lit(1).alias("asks"), "id", "vector"))
    return rows.repartition(*block).sortWithinPartitions(*block, "asks").mapInArrow(_search(k), _FOUND)


def _reach(rings: np.ndarray, pivots: np.ndarray):
    """Send each query to the annuli that can hold a score of ``least`` or more, its own excepted.

    With ``d`` the distance from query to pivot, a vector of an annulus is at least
    ``max(near - d, d - far)`` away, and a distance and two lengths give the inner product.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, ring, parts, near, far, norm = rings.T
        for batch in batches:
            vectors = _matrix(batch.column("vector").to_pylist())
            to_pivot = _distances(vectors, pivots)
            own = zip(*(batch.column(c).to_pylist() for c in ("id", "vector", "pivot", "ring", "part", "least", "norm")), strict=True)
            for distances, (query, vector, p, r, part, least, length) in zip(to_pivot, own, strict=True):
                d = distances[pivot.astype(int)]
                gap = np.maximum(np.maximum(near - d, d - far) - 1e-6 * (1 + d), 0)
                most = np.minimum((length**2 + norm**2 - gap**2) / 2, length * norm) * (1 + 1e-9) + 1
                at = np.flatnonzero((most >= least) if least is not None else np.full(len(most), True))
                blocks = [(int(pivot[i]), int(ring[i]), j) for i in at for j in range(int(parts[i]))]
                blocks = [x for x in blocks if x != (p, r, part)]
                if blocks:
                    a, b, c = (pa.array(x, pa.int32()) for x in zip(*blocks, strict=True))
                    n = len(blocks)
                    yield pa.RecordBatch.from_arrays([a, b, c, pa.array([query] * n), pa.array([vector] * n, pa.binary())], ["pivot", "ring", "part", "id", "vector"])

    return each


def nearest(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of every vector for which ``asks`` holds.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; rows with a null in
    either take no part, and a repeated row counts once.  Candidates are all vectors with
    another id.  Vectors of different lengths are compared as if the shorter ended in zeros.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id.
    """
    index, pivots = build_index(vectors.select("id", "vector").filter("id IS NOT NULL AND vector IS NOT NULL").distinct())
    rings = index.groupBy("pivot", "ring").agg(F.max("parts"), F.min("distance"), F.max("distance"), F.max("norm"))
    rings = np.array(rings.collect(), float).reshape(-1, 6)
    queries = index.filter(asks)
    first = _open(index, queries, k).checkpoint()
    known = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).filter(F.col("n") >= k)
    bounded = queries.join(known, F.col("id") == F.col("query_id"), "left")
    further = bounded.mapInArrow(_reach(rings, pivots), "pivot int, ring int, part int, id long, vector binary")
    found = first.union(_open(index, further, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every 50th vector, components in 256ths."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 256).alias("vector"))
    found = nearest(vectors, F.col("id") % 50 == 0, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
