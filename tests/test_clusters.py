"""Point clusters equal the components of the brute-force link graph."""

import math
import random

import pytest

from pinpost.functions.geo import EARTH_RADIUS_M
from pinpost.operators.clusters import point_clusters


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


def brute(points, radius):
    parent = list(range(len(points)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(points)):
        for j in range(i + 1, len(points)):
            if haversine(points[i], points[j]) <= radius:
                parent[find(i)] = find(j)
    groups = {}
    for i, p in enumerate(points):
        groups.setdefault(find(i), []).append(p)
    return {p: (min(g)[0], min(g)[1], len(g)) for g in groups.values() for p in g}


def sample_points():
    rng = random.Random(11)
    metre = 1 / 111_195.0
    pts = [(51.0 + rng.gauss(0, 30) * metre, 0.5 + rng.gauss(0, 30) * metre) for _ in range(150)]  # dense blob
    pts += [(52.0 + i * 95 * metre, 1.0) for i in range(12)]  # chain just under the radius
    pts += [(53.0, 1.0), (53.0 + 100.5 * metre, 1.0), (53.0 + 99.5 * metre * 2, 1.0)]
    pts += [(89.9995, 0.0), (89.9995, 180.0), (0.0, 179.9999), (0.0, -179.9999), (-90.0, 0.0)]
    return list(dict.fromkeys(pts))


@pytest.mark.parametrize("budget", [0, 20_000_000])
def test_clusters_match_brute_force(spark, budget):
    pts = sample_points()
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    got = {(r.latitude, r.longitude): (r.cluster_lat, r.cluster_lon, r.cluster_size)
           for r in point_clusters(df, 100.0, max_point_pairs=budget).collect()}
    want = brute(pts, 100.0)
    assert got == want


def test_unmatched_clusters_on_landed_points(spark, sf001):
    import numpy as np
    from pyspark.sql import functions as F

    from pinpost.functions.coordinates import in_range
    from pinpost.plans.enrichment import coordinate_postcode_cache, unmatched_point_clusters

    nodes = [(r.latitude, r.longitude) for r in coordinate_postcode_cache(spark, sf001)
             .where(F.col("postcode").isNull() & in_range("latitude", "longitude")).collect()]
    lat, lon = np.radians([p[0] for p in nodes]), np.radians([p[1] for p in nodes])
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(nodes)):
        h = (np.sin((lat[i + 1:] - lat[i]) / 2) ** 2
             + np.cos(lat[i]) * np.cos(lat[i + 1:]) * np.sin((lon[i + 1:] - lon[i]) / 2) ** 2)
        for j in np.nonzero(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(1, h))) <= 100)[0]:
            parent[find(i)] = find(i + 1 + int(j))
    groups = {}
    for i, p in enumerate(nodes):
        groups.setdefault(find(i), []).append(p)
    want = {p: (min(g)[0], min(g)[1], len(g)) for g in groups.values() for p in g}
    got = {(r.latitude, r.longitude): (r.cluster_lat, r.cluster_lon, r.cluster_size)
           for r in unmatched_point_clusters(spark, sf001).collect()}
    assert got == want


def test_a_long_chain_is_one_cluster(spark):
    metre = 1 / 111_195.0
    # A road that runs south and back north: the smallest cube lies in its middle.
    road = [(51.0 + abs(i - 100) * 90 * metre, 0.5 + i * 20 * metre) for i in range(199)]
    clusters = point_clusters(spark.createDataFrame(road, "latitude double, longitude double")).collect()
    assert {(r.cluster_lat, r.cluster_size) for r in clusters} == {(51.0, 199)}


def test_a_radius_too_small_for_unique_cubes_is_refused(spark):
    with pytest.raises(ValueError):
        point_clusters(spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double"), 5.0)


def test_clusters_at_the_equator_where_cubes_stack_up(spark):
    rng = random.Random(5)
    metre = 1 / 111_195.0
    pts = list({(rng.uniform(-900, 900) * metre, 90.0 * turn + rng.uniform(-150, 150) * metre) for turn in (0, 1) for _ in range(120)})
    got = {(r.latitude, r.longitude): (r.cluster_lat, r.cluster_lon, r.cluster_size)
           for r in point_clusters(spark.createDataFrame(pts, "latitude double, longitude double")).collect()}
    assert got == brute(pts, 100.0)
