"""Vector clusters against the same rounds in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from chartwise.llm.vector_clusters import LARGEST, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, ids string, pairs string"


def vectors(spark, rows):
    """Vectors with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "c", "i", "p") for row in rows], SCHEMA)


def plain(rows, dimensions, clusters, rounds):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    whole.sort(key=lambda row: hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest())
    centroids = [v for _, v in whole[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in whole:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, found in members.items():
            centroids[k] = [sum(column) // len(found) for column in zip(*found)]
    found = [(i, *reversed(nearest(v))) for i, v in whole]
    inertia = sum(d for _, _, d in found)
    return [(i, k, d, sum(e for _, j, e in found if j == k), inertia, centroids[k]) for i, k, d in found]


def order(row):
    return row[0] is None, row[0] or 0, row[1:]


def check(spark, rows, dimensions, clusters):
    table = vectors(spark, rows).repartition(3)
    got = [tuple(row) for row in cluster_vectors(table, dimensions, clusters).collect()]
    assert sorted(got, key=order) == sorted(plain(rows, dimensions, clusters, 3), key=order)
    return got


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(5)
    # Values in eighths are exact as floats and give equal distances.
    rows = [(k, [rng.randrange(-9, 9) / 8 for _ in range(5)]) for k in range(400)]
    odd = [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [math.nan] * 5), (905, [math.inf] * 5), (906, [-math.inf] * 5)]
    hot = [(1000 + k, [0.5] * 5) for k in range(300)]
    assert len(check(spark, rows + odd + hot + rows[:3] + [(None, [0.25] * 5)], 5, 7)) == 704


def test_few_and_no_vectors(spark):
    assert len(check(spark, [(1, [0.1, 0.2]), (2, [0.3, -0.4]), (3, [0.3, -0.4])], 2, 16)) == 3
    found = cluster_vectors(vectors(spark, [(1, None)]))
    assert found.count() == 0 and found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]


def test_huge_components_are_cut(spark):
    rows = cluster_vectors(vectors(spark, [(1, [3e38, -3e38]), (2, [0.0, 0.0])]), 2, 1).orderBy("vec_id").collect()
    assert {x for row in rows for x in row["centroid"]} <= {0, LARGEST, -LARGEST, LARGEST // 2, -LARGEST // 2}
    assert all(row["distance"] > 0 for row in rows)


def test_query_gives_digests_of_centroids(spark, sf0001):
    from chartwise.llm.queries import embedding_clusters

    found = embedding_clusters(spark, sf0001)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = [(row["vec_id"], row["embedding"]) for row in table.select("vec_id", F.col("embedding")).collect()]
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    expected = [(*row[:5], digest(row[5])) for row in plain(rows, 64, 16, 3)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
