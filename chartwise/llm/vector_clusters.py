"""Clusters of vectors around centroids (k-means) in exact integer arithmetic.

Vectors are stored once as codes: neighbouring components form pairs, and each
batch of vectors keeps the distinct values of every pair in a dictionary.  A
round computes the distances from the centroids once per dictionary entry, and
the distance of a vector is the sum over the codes of its pairs.  What travels
between machines is one sum per task and centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.scratch import written

#: Components become integers: the floor of this many times their value.
SCALE = 64

#: Integers beyond it are cut to it, so that a squared distance fits in 64 bits.
LARGEST = 1 << 27

PAIRS = "array<struct<values: binary, codes: binary>>"
ARROW_PAIRS = pa.list_(pa.struct([("values", pa.binary()), ("codes", pa.binary())]))
ASSIGNED = "cluster int, distance long"


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Vectors with exactly ``dimensions`` components, all of them numbers."""
    numbers = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & numbers)


def as_integers(components: np.ndarray) -> np.ndarray:
    scaled = np.floor(SCALE * components.astype(np.float64))
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int32)


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch: its ids, and per pair of components the distinct values and each vector's code."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ids, vectors = batch.columns
        whole = as_integers(vectors.flatten().to_numpy(zero_copy_only=False)).reshape(len(ids), -1)
        if whole.shape[1] % 2:
            whole = np.pad(whole, ((0, 0), (0, 1)))
        pairs = []
        for column in np.ascontiguousarray(whole).view(np.int64).T:
            values, codes = np.unique(column, return_inverse=True)
            pairs.append({"values": values.tobytes(), "codes": codes.astype(np.uint32).tobytes()})
        lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        yield pa.RecordBatch.from_arrays([lists, pa.array([pairs], ARROW_PAIRS)], ["ids", "pairs"])


def nearest(pairs: list[dict], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and squared distance of each vector of a batch; of equally near centroids the first."""
    total = 0
    for k, pair in enumerate(pairs):
        values = np.frombuffer(pair["values"], np.int32).reshape(-1, 1, 2).astype(np.int64)
        apart = ((values - centroids[None, :, 2 * k : 2 * k + 2]) ** 2).sum(axis=2)
        total = total + apart[np.frombuffer(pair["codes"], np.uint32)]
    clusters = total.argmin(axis=1)
    return clusters, total[np.arange(len(total)), clusters]


def cluster_sums(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per centroid with vectors: their number ``n`` and the sum of each component."""
    n_clusters, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((n_clusters, width), np.int64), np.zeros(n_clusters, np.int64)
        for batch in batches:
            for row in batch.column("pairs"):
                pairs = row.as_py()
                clusters, _ = nearest(pairs, centroids)
                counts += np.bincount(clusters, minlength=n_clusters)
                for k, pair in enumerate(pairs):
                    # How often each cluster has each dictionary entry.
                    values = np.frombuffer(pair["values"], np.int32).reshape(-1, 2).astype(np.int64)
                    places = np.frombuffer(pair["codes"], np.uint32) * np.int64(n_clusters) + clusters
                    often = np.bincount(places, minlength=len(values) * n_clusters).reshape(-1, n_clusters)
                    sums[:, 2 * k : 2 * k + 2] += often.T @ values
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(n_clusters), pa.int32()), "n": counts, "sums": sums.tolist()})

    found = encoded.select("pairs").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"sum_{k}") for k in range(width)]
    return found.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums")).where("n > 0")


def assigned(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector with its cluster and squared distance."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, row in zip(batch.column("ids"), batch.column("pairs")):
                clusters, distances = nearest(row.as_py(), centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(clusters.astype(np.int32)), pa.array(distances)], ["vec_id", "cluster", "distance"])

    id_type = encoded.schema["ids"].dataType.elementType.simpleString()
    return encoded.mapInArrow(assign, f"vec_id {id_type}, {ASSIGNED}")


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances added up over the cluster and over all vectors, null
    above the range of a long) and ``centroid`` (the final one, as integers).

    The first centroids are the vectors with the smallest hashes of ``seed`` and id.
    A new centroid is the floor of the mean; one without vectors stays.  Vectors that
    are null, of another length, or contain a null, NaN or infinity are left out.
    Repeated rows count and are returned each.  With fewer vectors than ``clusters``
    each is a centroid; without vectors there are no rows.
    """
    whole = whole_vectors(vectors, dimensions).select("vec_id", "embedding")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    starts = [row["embedding"] for row in whole.orderBy(first, "embedding").select("embedding").limit(clusters).collect()]
    centroids = as_integers(np.array(starts).reshape(len(starts), dimensions)).astype(np.int64)
    centroids = np.pad(centroids, ((0, 0), (0, dimensions % 2)))

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    encoded = written(whole.mapInArrow(encode, f"ids array<{id_type}>, pairs {PAIRS}"), "encoded-vectors")
    for _ in range(rounds if starts else 0):
        for row in cluster_sums(encoded, centroids).collect():
            centroids[row["cluster"]] = [int(total) // row["n"] for total in row["sums"]]

    found = written(assigned(encoded, centroids), "assigned-vectors")
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    inertia = found.agg(F.try_sum("distance").alias("inertia"))
    finals = [(k, [int(x) for x in centroid[:dimensions]]) for k, centroid in enumerate(centroids)]
    known = vectors.sparkSession.createDataFrame(finals, "cluster int, centroid array<long>")
    # One row per cluster, at most ``clusters``.
    about = sums.join(known, "cluster").join(inertia)
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
