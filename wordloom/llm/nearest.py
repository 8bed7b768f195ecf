"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are turned by fast pseudo-rotations (sign flips and Hadamard transforms) and hashed to the
nearest signed axis. Several tables with rotations of their own hold every vector once; a query looks
into the buckets of its nearest axes in each table. What it finds is ranked by exact inner products on
the original vectors. Buckets are searched in blocks of bounded size, whatever number of vectors or
queries they hold, so nothing is capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import materialize

# With 128 axes (64 dimensions) this finds over nine tenths of the true neighbours even among nearly random vectors.
TABLES, PROBES = 4, 32

# Vectors, and queries, that one task compares at a time.
BLOCK = 8192


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """A pseudo-random rotation, padded with zeros to a power of two: three rounds of sign flips and Hadamard transforms."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out *= flips
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= size**0.5
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The signed axes nearest to each vector, nearest first."""
    turned = rotate(vectors, table)
    turned = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-turned, axis=1, kind="stable")[:, :count]


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query the ``k`` largest inner products, ties to smaller ids. A matrix product finds the
    rows in question; their scores are summed in one order, so equal vectors have equal scores."""
    found = []
    for start in range(0, len(queries), 256):
        products = queries[start : start + 256] @ vectors.T
        products[query_ids[start : start + 256, None] == ids] = -np.inf
        for query, own, row in zip(query_ids[start : start + 256], queries[start : start + 256], products):
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            at = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            scores = (vectors[at] * own).sum(axis=1)
            at, scores = (x[np.lexsort((ids[at], -scores))[:k]] for x in (at, scores))
            found.append((np.full(len(at), query), ids[at], scores))
    return found


def _search(points: DataFrame, looks: DataFrame, k: int) -> DataFrame:
    """Compare ``looks`` (bucket, id, vector) with the ``points`` of the same bucket, block by block."""
    sizes = points.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("point_blocks")).join(
        looks.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("look_blocks")), "bucket")
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    # One row a bucket: there are as many buckets as signed axes and tables.
    sizes = F.broadcast(sizes)
    blocks = points.join(sizes, "bucket").select("bucket", part("point_blocks").alias("a"), every("look_blocks").alias("b"), "id", "vector", F.lit(False).alias("look"))
    blocks = blocks.unionByName(looks.join(sizes, "bucket").select("bucket", every("point_blocks").alias("a"), part("look_blocks").alias("b"), "id", "vector", F.lit(True).alias("look")))

    def compared(group: pa.Table) -> pa.Table:
        look = group["look"].to_numpy()
        ids = group["id"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(float)
        found = _best(vectors[look], ids[look], vectors[~look], ids[~look], k) if look.any() and not look.all() else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return blocks.groupBy("bucket", "a", "b").applyInArrow(compared, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector: str = "embedding",
    tables: int = TABLES, probes: int = PROBES,
) -> DataFrame:
    """For each query its ``k`` nearest rows of ``vectors`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The row with the query's own id is no candidate. Ties go to the smaller id. Rows with a null id, and
    vectors that are null, zero, of another length than most, or hold null or non-finite numbers take no
    part; an id that is repeated counts with its best score. Queries that find fewer than ``k`` rows in
    their buckets are compared with all rows instead.
    """
    def usable(rows: DataFrame) -> DataFrame:
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
        return rows.where(F.col(id_col).isNotNull() & fine).select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"))

    points, asked = usable(vectors), usable(queries)
    length = points.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length["n"] if length else 0
    points, asked = (x.where(F.size("vector") == length) for x in (points, asked))

    def hashed(count: int):
        def buckets(batches):
            for batch in batches:
                if not len(batch):
                    continue
                rows = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                for table in range(tables):
                    axes = nearest_axes(rows, table, count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((table * 4 * length + axes).ravel()), *(c.take(pa.array(np.repeat(np.arange(len(batch)), axes.shape[1]))) for c in batch.columns)],
                        ["bucket", "id", "vector"])

        return buckets

    shape = f"bucket long, id long, vector {points.schema['vector'].dataType.simpleString()}"
    found = _search(points.mapInArrow(hashed(1), shape), asked.mapInArrow(hashed(probes), shape), k)
    found = materialize(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = asked.join(enough, F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        whole = lambda x: x.select(F.lit(0).cast("long").alias("bucket"), "id", "vector")
        found = found.unionByName(_search(whole(points), whole(short), k)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, tables: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id, searched among all rows."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
