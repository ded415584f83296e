"""Agreement of clusters with known groups, also where few counties are complete."""

from __future__ import annotations

import os

import pytest

from almanac.operators.ml import assemble, kmeans_clusters
from almanac.plans.agreement import cluster_agreement


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_share_never_exceeds_purity(spark, data_dir, scale):
    rows = cluster_agreement(spark, os.path.join(data_dir, scale)).collect()
    assert {(r.study, r.k) for r in rows} <= {("counties", 2), ("counties", 4), ("months", 2)}
    assert rows and all(0 <= r.share <= r.purity <= 1 and r.clustered > 0 for r in rows)


@pytest.mark.parametrize("points", [[], [1.0], [1.0, 1.0], [1.0, 2.0, 2.0]])
def test_fewer_points_than_clusters(spark, points):
    df = assemble(spark.createDataFrame([(p,) for p in points], "x double"), ["x"])
    found = kmeans_clusters(df, 4, 1, 10).select("x", "cluster").distinct().collect()
    assert len(found) == len({r.x for r in found}) == len({r.cluster for r in found}) == len(set(points))
