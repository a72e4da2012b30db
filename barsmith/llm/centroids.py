"""Exact k-means on whole numbers with a progressive nearest-centroid search.

The Walsh-Hadamard transform keeps squared distances up to the factor
``size``, so distances can be summed coefficient by coefficient, coarse ones
first. A centroid whose partial sum already exceeds the full distance to
another one can't be nearest and is dropped; the others are summed to the last
coefficient. All numbers are integers, so nothing depends on the order of sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import map_batches
from barsmith.session import run_folder

STEP = 8  # coefficients added between two eliminations
INT64_SAFE = 2**24  # larger components could pass 64 bits in sums of squared coefficients


def _butterflies(rows: np.ndarray) -> np.ndarray:
    n, size = rows.shape
    width = 1
    while width < size:
        pairs = rows.reshape(n, size // (2 * width), 2, width)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([left + right, left - right], axis=2).reshape(n, size)
        width *= 2
    return rows


def transform(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of every row, those with few sign
    changes first. The number of columns is a power of two."""
    waves = _butterflies(np.eye(rows.shape[1], dtype=np.int64))
    return _butterflies(rows)[:, np.argsort((np.diff(waves, axis=0) != 0).sum(axis=0), kind="stable")]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and the squared distance to it;
    of equally near ones the first."""
    if max(np.abs(vectors).max(), np.abs(centroids).max()) >= INT64_SAFE:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    size, x, c = vectors.shape[1], transform(vectors), transform(centroids)
    partial = sum((x[:, None, i] - c[None, :, i]) ** 2 for i in range(min(STEP, size)))
    bound = ((x - c[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    rows, cols = np.nonzero(partial <= bound[:, None])
    partial = partial[rows, cols]
    for start in range(STEP, size, STEP):
        partial = partial + ((x[rows, start: start + STEP] - c[cols, start: start + STEP]) ** 2).sum(axis=1)
        alive = partial <= bound[rows]
        rows, cols, partial = rows[alive], cols[alive], partial[alive]
    # Pairs are still ordered by vector and centroid, and each vector has one.
    least = np.minimum.reduceat(partial, np.flatnonzero(np.diff(rows, prepend=-1)))
    ties = np.flatnonzero(partial == least[rows])
    return cols[ties[np.unique(rows[ties], return_index=True)[1]]], least // size


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> list:
    """Members and component sums of every cluster: at most one row for each
    component of a centroid, summed inside the tasks before they are shuffled."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        members, totals = np.zeros(len(own), np.int64), np.zeros(own.shape, object)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0), own.shape[1])
                cluster, _ = nearest(rows, own)
                members += np.bincount(cluster, minlength=len(own))
                for number in np.unique(cluster):
                    totals[number] += rows[cluster == number].sum(axis=0)
        number, place = np.nonzero(np.repeat(members[:, None], own.shape[1], axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number, pa.int32()), pa.array(place, pa.int32()), pa.array(members[number], pa.int64()),
             pa.array([Decimal(int(t)) for t in totals[number, place]], pa.decimal128(38, 0))], names=["cluster", "place", "members", "total"])

    schema = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("place", T.IntegerType()),
                           T.StructField("members", T.LongType()), T.StructField("total", T.DecimalType(38, 0))])
    parts = map_batches(vectors.select("vector"), add, schema)
    return parts.groupBy("cluster", "place").agg(F.sum("members").alias("members"), F.sum("total").alias("total")).collect()


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id, cluster, distance`` of every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)
    schema = T.StructType([vectors.schema["id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch.column(1), shared.value.shape[1]), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=schema.names)

    return map_batches(vectors.select("id", "vector"), assign, schema)


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, seed: str = "2", size: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Group vectors by k-means: ``id_col, cluster, distance, cluster_inertia,
    inertia, centroid_sha256``.

    Components become whole numbers, ``floor(256 * x)``. The first centroids are
    the vectors with the smallest hashes of ``seed:id``, so a run can be
    repeated. In each round every vector goes to its nearest centroid, and
    centroids move to the floored means of their vectors.

    Null vectors, those of another length than ``size`` (a power of two) and
    those with a null or non-finite component are left out. Of equally near
    centroids the first wins; repeated vectors count each time. A centroid
    without vectors stays where it is. With fewer vectors than ``clusters``
    each starts a cluster, and an empty table gives an empty result. Other
    columns are ignored. A squared distance beyond 64 bits is an error.

    What reaches the driver is bounded by ``clusters * size`` numbers a round.
    """
    spark, folder = embeddings.sparkSession, run_folder(embeddings.sparkSession, "centroids")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256))
    kept = embeddings.where((F.size(vector_col) == size) & finite)
    kept.select(F.col(id_col).alias("id"), whole.alias("vector")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "id", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        moved = centroids.copy()
        for r in _sums(vectors, centroids):
            moved[r["cluster"], r["place"]] = int(r["total"]) // r["members"]
        centroids = moved

    if first:
        _assigned(vectors, centroids).write.parquet(f"{folder}/assigned")
        assigned = spark.read.parquet(f"{folder}/assigned")
    else:
        assigned = vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
    inertia = {r["cluster"]: int(r["s"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    facts = [(n, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[n].tolist())).encode()).hexdigest())
             for n, own in inertia.items()]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
