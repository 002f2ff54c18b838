"""K-means over whole-number vectors with an incremental distance matrix.

Next to every vector stand its exact dot products with all centroids. When a
centroid moves, only its changed components matter: their products with the
vector's components are added, and the nearest centroid follows from

    |x - c|^2 = |x|^2 - 2 x.c + |c|^2

without multiplying whole vectors again. Everything is in integers, so results
depend neither on the order of rows nor on how they are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudframe.llm.arrow import lists
from fraudframe.session import materialize

ROUNDS_TO_CUT = 10  # rounds after which products are written out, so that a lost one is not replayed from the start
LARGEST = 1 << 28  # a component above this could overflow 64-bit sums


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _add_changes(products: DataFrame, changes: np.ndarray) -> DataFrame:
    """``products`` after the centroids moved by ``changes``, one row each."""
    changed = np.flatnonzero(changes.any(axis=0))
    k, width = changes.shape

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, dots = _matrix(batch.column("values"), width), _matrix(batch.column("dots"), k).copy()
            for c in changed:
                moved = np.flatnonzero(changes[:, c])
                dots[:, moved] += vectors[:, c, None] * changes[moved, c]
            at = batch.schema.get_field_index("dots")
            yield batch.set_column(at, "dots", lists(list(dots), pa.int64()))

    return products.mapInArrow(update, products.schema)


def _nearest(batch: pa.RecordBatch, norms: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, nearest centroid (the first of equals) and squared distance to it."""
    vectors = _matrix(batch.column("values"), width)
    apart = norms - 2 * _matrix(batch.column("dots"), len(norms))
    nearest = apart.argmin(axis=1)
    return vectors, nearest, apart[np.arange(len(nearest)), nearest] + (vectors * vectors).sum(axis=1)


def _means(products: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's whole-number mean of the vectors nearest to it; an empty one stays."""
    k, width = centroids.shape
    norms = (centroids * centroids).sum(axis=1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), dtype=np.int64)
        for batch in batches:
            vectors, nearest, _ = _nearest(batch, norms, width)
            for c in np.unique(nearest):
                sums[c] += np.append(vectors[nearest == c].sum(axis=0), (nearest == c).sum())
        cluster, component = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(component), pa.array(sums[cluster, component])], names=["cluster", "component", "part"])

    parts = products.mapInArrow(add_up, "cluster bigint, component bigint, part bigint")
    sums = np.zeros((k, width + 1), dtype=np.int64)
    for row in parts.groupBy("cluster", "component").agg(F.sum("part").alias("total")).collect():
        sums[row["cluster"], row["component"]] = row["total"]
    counts = sums[:, width:]
    return np.where(counts > 0, sums[:, :width] // np.maximum(counts, 1), centroids)


def centroid_hash(centroid: np.ndarray) -> str:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, width: int, scale: int = 1024, seed: int = 0) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of k-means.

    ``vectors`` has id and embedding; each component x becomes floor(scale * x).
    The k vectors of smallest SHA-256 of "seed:id" are the first centroids, in
    that order; of rows that share an id, those of smaller components. Ties go to
    the centroid of smaller number. A vector that is null, of another ``width`` or
    holds a null or non-finite component takes no part; all others do, repeated
    rows and null ids included. With fewer than k vectors, each is a centroid.

    Returns id, ``cluster``, squared ``distance``, ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``.
    """
    good = f"size(embedding) = {width} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = materialize(vectors.filter(good).select("id", whole.alias("values")))
    most = rows.agg(F.max(F.greatest(F.array_max("values"), -F.array_min("values")))).first()[0] or 0
    if most > LARGEST:
        raise ValueError(f"components may reach {LARGEST} in size after scaling, and one has {most}")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = [r["values"] for r in rows.orderBy(draw.asc_nulls_last(), "values").limit(k).collect()]
    kind = rows.schema["id"].dataType.simpleString()
    if not starts:
        return rows.sparkSession.createDataFrame([], f"id {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = np.array(starts, dtype=np.int64)
    k = len(centroids)

    # Dot products with nothing are zero; the first change is the centroids themselves.
    products = rows.withColumn("dots", F.array_repeat(F.lit(0).cast("bigint"), k))
    changes, kept = centroids, None
    for done in range(rounds + 1):
        products = _add_changes(products, changes)
        if done and done % ROUNDS_TO_CUT == 0:
            products = materialize(products)
        if done == rounds:
            break
        products = products.persist(StorageLevel.MEMORY_AND_DISK)
        moved = _means(products, centroids)
        changes, centroids = moved - centroids, moved
        if kept is not None:
            kept.unpersist()
        kept = products

    norms = (centroids * centroids).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distance = _nearest(batch, norms, width)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nearest), pa.array(distance)], names=["id", "cluster", "distance"])

    found = materialize(products.mapInArrow(assign, f"id {kind}, cluster bigint, distance bigint"))
    if kept is not None:
        kept.unpersist()
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    table = [(c, inertia.get(c, 0), sum(inertia.values()), centroid_hash(x)) for c, x in enumerate(centroids)]
    facts = found.sparkSession.createDataFrame(table, "cluster bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
