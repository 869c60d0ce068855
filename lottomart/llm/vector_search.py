"""Exact nearest vectors by inner product, over a pivot-distance index.

Every vector belongs to its nearest pivot and to an annulus of distances
around it. By the triangle inequality |d(q, p) - d(x, p)| <= d(q, x), so an
annulus bounds the inner product of all its vectors with a query. Each query
first visits its most promising annuli; the k-th best score found there then
rules out most of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottomart.sources.workspace import materialize

SCALE = 64
NARROW = 2**31 / SCALE  # smaller components fit an int once scaled
MOST_SCORE = 2**63 - 1
PIVOTS, RINGS = 64, 32
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 512
FIRST_RINGS = 4


def _matrix(vectors: pa.Array | list[bytes], size: int) -> np.ndarray:
    """One row per vector, stored as ints or, where some component is too large, as doubles with whole values."""
    vectors = vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors
    kind = np.float64 if vectors and len(vectors[0]) == 8 * size else np.int32
    return np.frombuffer(b"".join(vectors), kind).reshape(-1, size)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond a long become the nearest long."""
    most = float(np.abs(vectors.astype(np.float64)).max()) * float(np.abs(queries.astype(np.float64)).max()) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    if most < 2**62:
        return queries.astype(np.int64) @ vectors.astype(np.int64).T
    whole = [np.array([[int(x) for x in row] for row in rows.tolist()], object) for rows in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, -MOST_SCORE, MOST_SCORE).astype(np.int64)


def _quantise(size: int, kind: type):
    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for vector in batch.column("vector"):
                whole = np.zeros(size, kind)
                values = np.floor(SCALE * np.asarray(vector.values, np.float64))
                whole[: len(values)] = values
                vectors.append(whole.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(vectors, pa.binary())], ["id", "vector"])
    return quantise


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors, pivots = vectors.astype(np.float64), pivots.astype(np.float64)
    return np.sqrt(np.maximum(0, (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T))


def _assign(pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"), pivots.shape[1])
                distance = _distances(vectors, pivots)
                nearest = distance.argmin(1)
                norm = np.linalg.norm(vectors.astype(np.float64), axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(distance[np.arange(len(nearest)), nearest]), pa.array(norm)],
                                                 ["id", "vector", "pivot", "distance", "norm"])
    return assign


class Directory:
    """All annuli: pivot, least and greatest distance, greatest norm and number of vectors; at most PIVOTS * RINGS."""

    def __init__(self, pivots: np.ndarray, rings: pd.DataFrame):
        self.pivots, self.rings = pivots, rings

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bounds of the inner products of queries (rows) with the vectors of annuli (columns)."""
        away = _distances(queries, self.pivots)[:, self.rings["pivot"]]
        gap = np.maximum(0, np.maximum(away - self.rings["far"].to_numpy(), self.rings["near"].to_numpy() - away))
        squares = (queries.astype(np.float64) ** 2).sum(1)[:, None]
        norm = self.rings["norm"].to_numpy()
        rounding = 1e-7 * (squares + norm**2) + 1e-3  # distances of large vectors are inexact
        return np.minimum((squares + norm**2 - gap**2) / 2, np.sqrt(squares) * norm) + rounding

    def visits(self, first: bool):
        """(ring, id, vector, floor) rows: the annuli each query must visit."""
        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                bounds = self.bounds(_matrix(batch.column("vector"), self.pivots.shape[1]))
                order = np.argsort(-bounds, axis=1, kind="stable")
                early = np.zeros(bounds.shape, bool)
                np.put_along_axis(early, order[:, :FIRST_RINGS], True, 1)
                floor = np.asarray(batch.column("floor"))
                row, ring = np.nonzero(early if first else ~early & (bounds >= floor[:, None]))
                for at in range(0, len(row), 10_000):
                    some = pa.array(row[at : at + 10_000])
                    yield pa.RecordBatch.from_arrays([pa.array(ring[at : at + 10_000]), *(batch.column(c).take(some) for c in ("id", "vector", "floor"))],
                                                     ["ring", "query_id", "query", "floor"])
        return visit


def _best(size: int, k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, asked = batch.column("block")[i].values, batch.column("asked")[i].values
                vectors, queries = _matrix(block.field("vector"), size), _matrix(asked.field("query"), size)
                ids, query_ids = np.asarray(block.field("id")), np.asarray(asked.field("query_id"))
                scores = _products(queries, vectors)
                usable = ids != query_ids[:, None]
                least = np.where(usable, scores, -(2**63))
                if len(ids) > k:
                    usable &= scores >= np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k, None]
                row, column = np.nonzero(usable & (scores >= np.asarray(asked.field("floor"))[:, None]))
                score = scores[row, column]
                order = np.lexsort((ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                keep = np.arange(len(row)) - np.searchsorted(row, row) < k
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[row[keep]]), pa.array(ids[column[keep]]), pa.array(score[keep])], ["query_id", "vec_id", "score"])
    return best


def nearest_vectors(vectors: DataFrame, queries: DataFrame, *, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k greatest inner products of each query(id) with all other vectors(id, vector).

    Components count as floor(64 * x) at any size; a score beyond a long becomes
    the nearest long. Vectors that are null, empty or hold a null or non-finite
    component take no part; shorter ones are filled up with zeros. Ties go to
    the smaller id. Equal rows count once. The results of different vectors with
    one id are ranked together, and they are no candidates of each other.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    sound = sound.dropDuplicates(["id", "vector"])
    size, total, largest = sound.agg(F.max(F.size("vector")), F.count("*"), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    answer = "query_id long, vec_id long, score long"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    whole = sound.mapInArrow(_quantise(size, np.int32 if largest < NARROW - 1 else np.float64), "id long, vector binary")
    n_pivots = int(np.clip(total**0.5 / 16, 1, PIVOTS))
    sample = whole.orderBy(F.xxhash64("id"), "id", "vector").limit(n_pivots).collect()
    pivots = _matrix([bytes(row["vector"]) for row in sample], size)
    placed = materialize(whole.mapInArrow(_assign(pivots), "id long, vector binary, pivot long, distance double, norm double"))
    n_rings = int(np.clip(total / n_pivots / 1024, 1, RINGS))
    steps = [i / n_rings for i in range(1, n_rings)] or [1.0]
    cuts = {row["pivot"]: row["cuts"] for row in placed.groupBy("pivot").agg(F.percentile_approx("distance", steps).alias("cuts")).collect()}
    edges = F.broadcast(vectors.sparkSession.createDataFrame(list(cuts.items()), "pivot long, cuts array<double>"))
    ringed = placed.join(edges, "pivot").withColumn("place", F.size(F.filter("cuts", lambda cut: cut < F.col("distance"))))
    rings = (ringed.groupBy("pivot", "place").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("norm").alias("norm"), F.count("*").alias("n"))
             .orderBy("pivot", "place").toPandas())
    directory = Directory(pivots, rings)
    numbers = F.broadcast(vectors.sparkSession.createDataFrame(rings.reset_index()[["pivot", "place", "index", "n"]].rename(columns={"index": "ring"})))
    blocks = materialize(ringed.join(numbers, ["pivot", "place"])
                         .groupBy("ring", F.expr(f"pmod(xxhash64(id), ceil(n / {BLOCK_VECTORS}))").alias("part"))
                         .agg(F.collect_list(F.struct("id", "vector")).alias("block")).drop("part"))
    asked = placed.join(queries.select("id").distinct(), "id", "left_semi").select("id", "vector", F.lit(-(2**63)).cast("long").alias("floor"))

    def search(asking: DataFrame, first: bool) -> DataFrame:
        visits = asking.mapInArrow(directory.visits(first), "ring long, query_id long, query binary, floor long")
        parts = int(max(1, total // (BLOCK_QUERIES * 20)))
        packed = visits.groupBy("ring", F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part")).agg(F.collect_list(F.struct("query_id", "query", "floor")).alias("asked"))
        return materialize(blocks.join(packed.drop("part"), "ring").select("block", "asked").repartition(F.xxhash64("block.id", "asked.query_id")).mapInArrow(_best(size, k), answer))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    early = search(asked, True)
    floors = (early.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("kth")))
    late = search(asked.join(floors, "id", "left").select("id", "vector", F.coalesce("kth", "floor").alias("floor")), False)
    return early.union(late).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("id") % 20 == 0))
