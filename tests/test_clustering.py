"""Density clustering against exact small cases and a brute-force version."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivelens.operators import clustering
from drivelens.operators.clustering import dbscan, single_link_clusters, standardize
from drivelens.operators.topics import topic_mixtures

POINTS = [0.0, 0.4, 0.8, 5.0, 5.4, 9.0]


def _points(spark, values, group="g"):
    rows = [(group, i, [float(v)]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "grp string, pid_key long, vec array<double>")


def _labels(df):
    return [r["cluster"] for r in sorted(df.collect(), key=lambda r: r["pid_key"])]


def test_single_link_matches_fixture(spark):
    out = single_link_clusters(_points(spark, POINTS), "grp", "vec", 1, 0.5, ["pid_key"])
    assert _labels(out) == [0, 0, 0, 1, 1, 2]


def test_dbscan_min_samples_three(spark):
    out = dbscan(_points(spark, POINTS), "grp", "vec", 1, 0.5, 3, ["pid_key"])
    assert _labels(out) == [0, 0, 0, -1, -1, -1]


def _brute_dbscan(values, eps, min_samples):
    n = len(values)
    nbrs = [[j for j in range(n) if abs(values[i] - values[j]) <= eps] for i in range(n)]
    core = [len(nbrs[i]) >= min_samples for i in range(n)]
    comp = list(range(n))

    def find(x):
        while comp[x] != x:
            comp[x] = comp[comp[x]]
            x = comp[x]
        return x

    for i in range(n):
        if core[i]:
            for j in nbrs[i]:
                if core[j]:
                    a, b = find(i), find(j)
                    comp[max(a, b)] = min(a, b)
    roots = sorted({find(i) for i in range(n) if core[i]}, key=lambda r: min(i for i in range(n) if core[i] and find(i) == r))
    number = {r: k for k, r in enumerate(roots)}
    labels = []
    for i in range(n):
        if core[i]:
            labels.append(number[find(i)])
        else:
            adj = [number[find(j)] for j in nbrs[i] if core[j]]
            labels.append(min(adj) if adj else -1)
    return labels


@pytest.mark.parametrize("seed", [1, 2])
def test_dbscan_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    # Made-up 1-D points with repeats, for the check only.
    values = [round(rng.uniform(0, 6), 1) for _ in range(30)]
    out = dbscan(_points(spark, values), "grp", "vec", 1, 0.5, 3, ["pid_key"])
    assert _labels(out) == _brute_dbscan(values, 0.5, 3)


def _pairwise_clusters(points, eps):
    """Clusters of chained neighbours, numbered by first member."""
    near = ((points[:, None] - points[None]) ** 2).sum(axis=2) <= eps * eps
    label = np.arange(len(points))
    while (better := np.where(near, label, len(points)).min(axis=1)).tolist() != label.tolist():
        label = better
    return np.unique(label, return_inverse=True)[1].tolist()


@pytest.mark.parametrize("listed", [1024, 2])
def test_dense_cells_in_four_dimensions_equal_brute_force(spark, monkeypatch, listed):
    """With few listed pairs, boxes are halved again and again."""
    monkeypatch.setattr(clustering, "LISTED_PAIRS", listed)
    random_points = np.random.default_rng(3)
    spots = random_points.uniform(-4, 4, size=(14, 4))
    points = np.vstack([spots.repeat(12, axis=0) + random_points.normal(size=(168, 4)) * 0.25, spots[:2].repeat(5, axis=0)])
    table = spark.createDataFrame([("g", i, p.tolist()) for i, p in enumerate(points)], "grp string, pid_key long, vec array<double>")
    found = _labels(single_link_clusters(table, "grp", "vec", 4, 0.7, ["pid_key"]))
    expected = _pairwise_clusters(points, 0.7)
    assert found == expected and len(set(expected)) > 5


def test_standardized_vectors_have_mean_0_and_deviation_1(spark):
    # Worked out by hand: 1, 3, 5 have the mean 3 and the population deviation sqrt(8 / 3); a constant gives 0.
    rows = spark.createDataFrame([("a", [1.0, 7.0]), ("a", [3.0, 7.0]), ("a", [5.0, 7.0]), ("b", [2.0, 1.0])], "channel string, vec array<double>")
    got = sorted((r.channel, round(r.zvec[0], 12), r.zvec[1]) for r in standardize(rows, "channel", "vec", 2).collect())
    edge = round(2 / (8 / 3) ** 0.5, 12)
    assert got == [("a", -edge, 0.0), ("a", 0.0, 0.0), ("a", edge, 0.0), ("b", 0.0, 0.0)]


def test_topic_fit_reads_its_rows_once(spark):
    """Made-up counts; computing them may be costly, and each step of the fit reads all rows."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.range(20).select("id", F.array(F.col("id") % 3, F.col("id") % 2).alias("counts")).mapInArrow(counted, "id bigint, counts array<bigint>")
    rows = topic_mixtures(docs, "counts", 2).select("id", "topics").collect()
    assert len(rows) == 20 and all(abs(sum(r.topics) - 1) < 1e-9 for r in rows)
    assert read.value == 20
