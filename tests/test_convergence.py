"""A k-means fit that hasn't settled is refused."""

import pytest

from larder.operators import kmeans


def test_unfinished_fit_raises(spark):
    points = spark.range(200).selectExpr("array(double(id % 17), double(id % 13)) AS features")
    with pytest.raises(RuntimeError, match="did not converge"):
        kmeans.fit(points, k=6, max_iter=1)
    assert len(kmeans.fit(points, k=6).clusterCenters()) == 6


def test_fits_side_by_side_equal_single_fits(spark):
    points = spark.range(400).selectExpr("array(double(id % 17), double(id % 13) - 6) AS features").repartition(3).persist()
    for k, found in zip((2, 3, 5), kmeans.fit_many(points, (2, 3, 5))):
        alone = kmeans.fit(points, k)
        assert sorted(found.sizes) == sorted(alone.summary.clusterSizes)
        assert found.cost == pytest.approx(alone.summary.trainingCost)
    points.unpersist()
