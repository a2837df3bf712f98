"""Nearest-postcode search: edge cases, brute-force agreement and plans."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pinpost.functions.geo import EARTH_RADIUS_M
from pinpost.operators import spatial

GAZETTEER = [("A", 0.0, 0.0), ("B", 0.0, 0.0012), ("T2", 10.0, 10.0), ("T1", 10.0, 10.0),
             ("W", 0.0, 179.9998), ("N", 89.9998, 0.0), ("X", None, None), ("Y", 95.0, 0.0)]

CASES = [  # latitude, longitude, postcode, distance in metres
    (0.0, 0.0, "A", 0.0),
    (0.0, 0.0007, "B", 55.60),
    (0.0, -0.0008, "A", 88.96),
    (0.0, -0.0009, None, None),
    (10.0, 10.0, "T1", 0.0),
    (0.0, -179.9997, "W", 55.60),
    (89.9997, 180.0, "N", 55.60),
    (0.0, 360.0, None, None),
    (95.0, 0.0, None, None),
]


def gazetteer(spark, rows=GAZETTEER):
    return spark.createDataFrame(
        [(p, la, lo, f"c-{p}", f"d-{p}", None) for p, la, lo in rows],
        "postcode string, latitude double, longitude double, country string, admin_district string, nhs_ha string")


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


def brute_force(points, gaz, radius):
    out = []
    for lat, lon in points:
        best = None
        if -90 <= lat <= 90 and -180 <= lon <= 180:
            for p, la, lo in gaz:
                if la is None or not (-90 <= la <= 90 and -180 <= lo <= 180):
                    continue
                d = haversine(lat, lon, la, lo)
                if d <= radius and (best is None or (d, p) < best):
                    best = (d, p)
        out.append((lat, lon, best[1] if best else None, best[0] if best else None))
    return out


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "auto"])
def test_edge_cases(spark, strategy):
    pts = spark.createDataFrame([(c[0], c[1]) for c in CASES] + [(0.0, 0.0)], "latitude double, longitude double")
    rows = spatial.reverse_geocode(pts, gazetteer(spark), 100.0, strategy=strategy).collect()
    assert len(rows) == len(CASES) + 1
    got = sorted(((r.latitude, r.longitude, r.postcode, None if r.distance is None else round(r.distance, 2))
                  for r in rows), key=repr)
    want = sorted(CASES + [(0.0, 0.0, "A", 0.0)], key=repr)
    assert got == want
    a = [r for r in rows if r.postcode == "A"][0]
    assert (a.country, a.admin_district, a.nhs_ha) == ("c-A", "d-A", None)


def test_matches_brute_force_around_poles_and_antimeridian(spark):
    rng = random.Random(7)
    gaz = [(f"P{i:04d}", rng.uniform(-1, 1) * 0.003 + c_lat, rng.uniform(-1, 1) * 0.003 + c_lon)
           for i, (c_lat, c_lon) in enumerate([(89.999, 0), (-89.999, 90), (0.0, 179.999), (0.0, -179.999),
                                                (51.5, 0.0)] * 60)]
    gaz = [(p, max(-90.0, min(90.0, la)), lo if -180 <= lo <= 180 else math.copysign(180.0, lo)) for p, la, lo in gaz]
    pts = [(max(-90.0, min(90.0, la + rng.uniform(-1, 1) * 0.002)), lo + rng.uniform(-1, 1) * 0.002)
           for _, la, lo in gaz]
    pts = [(la, lo) for la, lo in pts if -180 <= lo <= 180] + [(0.0, -0.0)]
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    got = spatial.reverse_geocode(df, gazetteer(spark, gaz), 150.0, strategy="shuffle").collect()
    want = brute_force(pts, gaz, 150.0)
    got_map = sorted(((r.latitude, r.longitude, r.postcode) for r in got), key=repr)
    want_map = sorted(((la, lo, p) for la, lo, p, _ in want), key=repr)
    assert got_map == want_map
    dist = {(r.latitude, r.longitude): r.distance for r in got}
    for la, lo, p, d in want:
        if d is not None:
            assert abs(dist[(la, lo)] - d) < 1e-6


def test_candidates_ranked_and_limited(spark):
    gaz = [(f"Q{i}", 0.0, i * 0.0001) for i in range(15)] + [("Q0b", 0.0, 0.0)]
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (40.0, 40.0)], "latitude double, longitude double")
    rows = spatial.candidate_postcodes(pts, gazetteer(spark, gaz), 100.0, k=10).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert [r["postcode"] for r in rows][:3] == ["Q0", "Q0b", "Q1"]
    assert all(r["distance"] <= 100 for r in rows)


def test_widening_radius(spark):
    gaz = [("NEAR", 0.0, 0.0005), ("FAR", 10.0, 10.01), ("OUT", 20.0, 20.1), ("P150", 0.0, 5.00135), ("P700", 0.0, 6.0063)]
    pts = spark.createDataFrame([(0.0, 0.0), (10.0, 10.0), (20.0, 20.0), (95.0, 0.0), (0.0, 5.0), (0.0, 6.0)],
                                "latitude double, longitude double")
    got = {(r.latitude, r.longitude): (r.postcode, r.radius_m)
           for r in spatial.widening_nearest(pts, gazetteer(spark, gaz)).collect()}
    assert got[(0.0, 0.0)] == ("NEAR", 100)
    assert got[(10.0, 10.0)] == ("FAR", 1600)
    assert got[(0.0, 5.0)] == ("P150", 200)
    assert got[(0.0, 6.0)] == ("P700", 800)
    assert got[(20.0, 20.0)] == (None, None)
    assert got[(95.0, 0.0)] == (None, None)


def test_plan_has_no_nested_loop_or_python(spark, sf001):
    from pinpost.plans.enrichment import reverse_geocode_points

    for strategy in ("broadcast", "shuffle"):
        df = spatial.reverse_geocode(spark.read.parquet(f"{sf001}/geocoded_points.parquet").select(
            "latitude", "longitude"), spark.read.parquet(f"{sf001}/postcode_centroids.parquet"), strategy=strategy)
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython"):
            assert bad not in plan
        # The cell join is broadcast or shuffled as asked; the small attribute
        # lookup by postcode may be broadcast either way.
        assert ("ShuffledHashJoin" in plan) == (strategy == "shuffle")
        assert "BroadcastHashJoin" in plan
    plan = reverse_geocode_points(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert all(part.startswith("struct<postcode:string,latitude:double,longitude:double") or part.startswith("struct<lat:string,lon:string")
               for part in plan.split("ReadSchema: ")[1:])


def test_row_count_and_radius_laws(spark, sf001):
    from pinpost.plans.enrichment import reverse_geocode_points, validate_points

    out = reverse_geocode_points(spark, sf001)
    assert out.count() == validate_points(spark.read.parquet(f"{sf001}/point_rows.parquet")).count()
    assert out.where(F.col("distance") > 100).count() == 0


def test_hot_cell_spreads_over_partitions(spark, sf0001):
    # A made-up feed where one coordinate holds a third of the rows (distinct
    # rows, as validation leaves them).
    n = 30_000
    pts = spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(51.471248)).otherwise(50.0 + (F.col("id") % 1000) * 0.005).alias("latitude"),
        F.when(F.col("id") % 3 == 0, F.lit(-0.013434)).otherwise(-1.0 + (F.col("id") % 997) * 0.004).alias("longitude"))
    gaz = spark.read.parquet(f"{sf0001}/postcode_centroids.parquet")
    joined = spatial.attach_nearest_postcode(pts, gaz, strategy="shuffle", attributes=[])
    # Keep the shuffle's own partitions visible (no merging of small ones).
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == n
    assert max(sizes) < n / 3
    hot = joined.where(F.col("id") % 3 == 0).select("postcode", "distance").distinct().collect()
    assert len(hot) == 1 and hot[0].postcode == "QA1 0AA" and hot[0].distance < 1e-6
    broadcast = spatial.attach_nearest_postcode(pts, gaz, strategy="broadcast", attributes=[])
    assert joined.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(joined).count() == 0
