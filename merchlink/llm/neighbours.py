"""Nearest neighbours by inner product: inverted lists scanned with early abandonment.

Vectors are lifted by one coordinate to equal length, so the largest inner product is the
smallest distance, and turned by a random rotation, so any block of columns is a fair
sample of a distance.  Inside each probed list, distances grow column block by column
block; a candidate is given up as soon as its partial distance, scaled to all columns, is
significantly above the distance that is still good enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlink.llm.samples import bounded_sample
from merchlink.session import ensure_checkpoint_dir
from merchlink.llm.sharing import share

BLOCK = 4096  # vectors, and queries, that meet in one task at a time


@dataclass(frozen=True)
class IndexSettings:
    """``max_sample`` bounds the vectors that the lists' centres are fitted on; all are indexed.

    ``probe_share`` is set for vectors without clusters, the hardest case, where it finds over nine in ten of
    the true neighbours; clustered vectors need a fraction of it.
    """

    max_sample: int = 50_000
    max_lists: int = 4096
    vectors_per_list: int = 4000
    probe_share: float = 0.65
    least_probes: int = 8
    columns: int = 16
    significance: float = 2.1


@dataclass(frozen=True)
class Index:
    dimension: int
    length: float  # of the longest of all vectors
    rotation: np.ndarray
    centres: np.ndarray

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0)
        return (np.column_stack([vectors, np.sqrt(rest)]) @ self.rotation).astype(np.float32)

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (np.column_stack([vectors, np.zeros(len(vectors))]) @ self.rotation).astype(np.float32)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that can be compared.

    Left out are null ids, null and zero vectors, those with a null or non-finite
    component, and those whose length is not the most common one.
    """
    sized = vectors.select("vec_id", "embedding").where(
        """vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    )
    common = sized.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return sized.where(F.size("embedding") == (common["n"] if common else 0))


def _matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _centres(points: np.ndarray, n_lists: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spread starting points; an empty list moves to a far point."""
    centres = points[np.linspace(0, len(points) - 1, n_lists).astype(int)].copy()
    for _ in range(rounds):
        nearest, gaps = _nearest(points, centres, 1)
        counts = np.bincount(nearest[:, 0], minlength=n_lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest[:, 0], points)
        filled = counts > 0
        centres[filled] = sums[filled] / counts[filled, None]
        centres[~filled] = points[np.argsort(-gaps[:, 0], kind="stable")[: (~filled).sum()]]
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    found, gaps = [], []
    for at in range(0, len(points), 4096):
        part = points[at : at + 4096]
        d = (centres**2).sum(axis=1) - 2 * part @ centres.T
        order = np.argsort(d, axis=1, kind="stable")[:, :n] if n > 1 else d.argmin(axis=1)[:, None]
        found.append(order)
        gaps.append(np.take_along_axis(d, order, axis=1) + (part**2).sum(axis=1)[:, None])
    return np.concatenate(found), np.concatenate(gaps)


def fit_index(vectors: DataFrame, settings: IndexSettings = IndexSettings()) -> Index | None:
    """Fit the centres of the lists on a bounded sample, and take the greatest length of all; None without vectors."""
    ids = bounded_sample(vectors.select("vec_id"), "vec_id", settings.max_sample)
    sample = vectors.join(ids.distinct(), "vec_id").orderBy(F.xxhash64("vec_id"), "embedding").limit(settings.max_sample)
    table = sample.select("embedding").toArrow()
    if not table.num_rows:
        return None
    dimension = len(table["embedding"][0])
    points = _matrix(table["embedding"], dimension)
    rotation, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((dimension + 1, dimension + 1)))
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n_vectors, longest = vectors.agg(F.count("*"), F.max(squared)).first()
    index = Index(dimension, float(np.sqrt(longest)), rotation, np.zeros((0, 0)))
    n_lists = int(min(np.ceil(n_vectors / settings.vectors_per_list), settings.max_lists, len(points)))
    return Index(dimension, index.length, rotation, _centres(index.lift(points), n_lists))


def scan(index: Index, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, s: IndexSettings):
    """The k best candidates of one block for each query: query ids, vector ids and inner products."""
    lifted, turned = index.lift(vectors), index.lift_queries(queries)
    found = [_scan_some(lifted, vectors, ids, turned[at], queries[at], query_ids[at], k, s) for at in _runs(len(queries), 256)]
    return [np.concatenate(x) for x in zip(*found)]


def _runs(n: int, length: int) -> list[slice]:
    return [slice(at, at + length) for at in range(0, n, length)]


def _scan_some(lifted, vectors, ids, turned, queries, query_ids, k: int, s: IndexSettings):
    width = lifted.shape[1]
    partial = np.zeros((len(turned), len(lifted)), np.float32)
    alive = ids[None, :] != query_ids[:, None]
    enough = np.full(len(turned), np.inf, np.float32)
    for columns in _runs(width, s.columns):
        seen = min(columns.stop, width)
        a, b = turned[:, columns], lifted[:, columns]
        if alive.mean() > 0.1:
            partial += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
        else:  # few are left: only they get further columns
            q, v = np.nonzero(alive)
            partial[q, v] += ((a[q] - b[v]) ** 2).sum(axis=1)
        if len(lifted) > k + 1:
            # the full distances of the k that look best so far bound what is still good enough
            best = np.argpartition(np.where(alive, partial, np.inf), k - 1, axis=1)[:, :k]
            full = ((lifted[best] - turned[:, None]) ** 2).sum(axis=2)
            full[~np.take_along_axis(alive, best, axis=1)] = np.inf
            enough = np.minimum(enough, full.max(axis=1) * (1 + 1e-5) + 1e-5)
            slack = (1 + s.significance / np.sqrt(seen)) ** 2 if seen < width else 1.0
            alive &= partial <= (enough * (seen / width) * slack)[:, None]
    q, v = np.nonzero(alive)
    scores = (vectors[v] * queries[q]).sum(axis=1)
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[place < k]], ids[v[place < k]], scores[place < k]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, settings: IndexSettings = IndexSettings()) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` and ``queries`` have vec_id and embedding; a query's own id is no candidate.
    ``score`` is the inner product of the original vectors in double precision, ties go to the smaller
    vec_id.  If an id repeats, its best score counts.  Every vector is in exactly one list; a query
    probes the nearest lists, and more of them until they hold k candidates.  Lists and
    queries are cut into blocks, so one of any length is spread over many tasks.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = usable_vectors(vectors)
    index = fit_index(vectors, settings)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = share(spark, index)  # at most max_lists centres

    @F.arrow_udf("int")
    def own_list(column: pa.Array) -> pa.Array:
        i = shared()
        return pa.array(_nearest(i.lift(_matrix(column, i.dimension)), i.centres, 1)[0][:, 0].astype(np.int32))

    listed = vectors.withColumn("list", own_list("embedding")).checkpoint()
    sizes = {r["list"]: r["count"] for r in listed.groupBy("list").count().collect()}  # one row per list
    held = np.array([sizes.get(i, 0) for i in range(len(index.centres))])
    probes = max(settings.least_probes, int(np.ceil(settings.probe_share * len(held))))

    @F.arrow_udf("array<int>")
    def probed_lists(column: pa.Array) -> pa.Array:
        i = shared()
        order, _ = _nearest(i.lift_queries(_matrix(column, i.dimension)), i.centres, max(len(i.centres), 2))
        needed = (np.cumsum(held[order], axis=1) <= k).sum(axis=1) + 1
        return pa.array([row[: max(probes, n)].astype(np.int32) for row, n in zip(order, needed)], pa.list_(pa.int32()))

    wanted = usable_vectors(queries).where(F.size("embedding") == index.dimension)
    asked = wanted.withColumn("list", F.explode(probed_lists("embedding"))).checkpoint()
    asking = asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks"))
    blocks = F.broadcast(
        asking.join(listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("vector_blocks")), "list")
    )
    part = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = listed.join(blocks, "list").select("list", part("vector_blocks").alias("v"), every("query_blocks").alias("q"), "vec_id", "embedding")
    right = asked.join(blocks, "list").select("list", every("vector_blocks").alias("v"), part("query_blocks").alias("q"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))

    def compare(candidates: pa.Table, probing: pa.Table) -> pa.Table:
        i = shared()
        if candidates.num_rows and probing.num_rows:
            columns = scan(
                i,
                _matrix(candidates["embedding"], i.dimension), candidates["vec_id"].to_numpy(),
                _matrix(probing["query"], i.dimension), probing["query_id"].to_numpy(),
                k, settings,
            )
        else:
            columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = (
        left.groupBy("list", "v", "q")
        .cogroup(right.groupBy("list", "v", "q"))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
