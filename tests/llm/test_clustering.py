"""Clusters compared with a plain k-means over all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.llm import clustering


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 20), st.integers(1, 6), st.integers(1, 30), st.integers(0, 2**31))
def test_nearest_equals_a_full_search(clusters, dimensions, spread, seed):
    rng = np.random.default_rng(seed)
    vectors, centroids = rng.integers(-spread, spread, (50, dimensions)), rng.integers(-spread, spread, (clusters, dimensions))
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    found, distance = clustering.nearest(vectors, centroids)
    assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()    # argmin: ties go to the smaller number


def plain_clusters(rows, clusters, rounds, dimensions):
    """The same clusters with all distances, one row at a time."""
    usable = [(i, [math.floor(64 * x) for x in e]) for i, e in rows
              if e is not None and len(e) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in e)]
    usable.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in usable[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in usable]
    for _ in range(rounds):
        chosen = [n for _, n in assign()]
        for n in set(chosen):
            own = [v for (_, v), c in zip(usable, chosen) if c == n]
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return sorted(((i, n, d) for (i, _), (d, n) in zip(usable, assign())), key=str), centroids


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).round(2).tolist()) for i in range(200)]
    rows += [(3, rows[3][1]), (None, [0.5] * 4), (300, None), (301, [1.0] * 3), (302, [1.0, None, 1.0, 1.0]), (303, []),
             (304, [math.nan] * 4), (305, [math.inf] * 4), (306, [1e300] * 4), (307, [-0.001] * 4)]
    table = spark.createDataFrame([(i, e, "x") for i, e in rows], "vec_id long, embedding array<double>, cluster string")
    members, centroids = clustering.cluster_vectors(table, clusters=7, dimensions=4)
    want, means = plain_clusters(rows, 7, 3, 4)
    assert sorted(map(tuple, members.collect()), key=str) == want and centroids.tolist() == means
    few, centroids = clustering.cluster_vectors(table.where("vec_id < 3"), clusters=7, dimensions=4)
    assert len(centroids) == 3 and {r.distance for r in few.collect()} == {0}
    none, centroids = clustering.cluster_vectors(table.limit(0))
    assert none.count() == 0 and len(centroids) == 0


def test_job_reports_whole_table(spark, odd):
    rows = clustering.run_cluster_embeddings(spark, odd)
    assert [(f.name, f.dataType.simpleString()) for f in rows.schema] == [
        ("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"),
        ("centroid_sha256", "string")]
    rows = rows.collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for cluster in {r.cluster for r in rows}:
        own = [r for r in rows if r.cluster == cluster]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)} and len({r.centroid_sha256 for r in own}) == 1
