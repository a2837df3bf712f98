"""Queries over a few made-up rows, with results worked out by hand."""

import datetime as dt
import tempfile

import numpy as np
import pytest

from pinpost.operators.gazetteer import convex_hull, district_density, polygon_area
from pinpost.operators.lookup import uncached_points
from pinpost.operators.spatial import repair_enriched
from pinpost.plans import enrichment, gazetteer, jobs, points, uploads
from pinpost.schemas import ENRICHED


def day(n: int) -> dt.date:
    return dt.date(2026, 1, n)


def at(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n, 10, tzinfo=dt.timezone.utc)


POINTS = "lat string, lon string, source string, device_id string, recorded_at timestamp, received_at timestamp, note string"
ROWS = [("51.0", "0.0", "app", "d1", at(1), at(1), None),
        ("51.0", "0.0", "app", "d1", at(1), at(1), None),      # repeated exactly
        ("51.0", "-0", "web", "d1", at(1), at(1), None),       # by another channel
        ("51.0", "0.0", "app", "d1", at(1), at(5), None),      # delivered again
        ("51.00", "0.0005", "app", "d1", at(2), at(2), None),
        ("52", "1", "app", None, at(1), at(3), None),          # late
        ("10", "10", "app", "d1", at(1), at(1), None),         # far from any postcode
        ("abc", "1", "app", "d1", at(1), at(1), None)]
POSTCODES = [("AA1 1AA", 51.0, 0.0, "England", "D1", "H1"), ("AA1 1AB", 51.0, 0.0005, "England", "D1", "H1"),
             ("BB1 1AA", 52.0, 1.0, None, "D2", None), ("CC1 1AA", None, None, "Wales", "D3", None),
             ("CC1 1AB", 52.0, 1.0, "England", "D2", None)]


@pytest.fixture(scope="module")
def folder(spark) -> str:
    out = tempfile.mkdtemp(prefix="pinpost-small-")
    spark.createDataFrame(ROWS, POINTS).write.parquet(f"{out}/point_rows.parquet")
    spark.createDataFrame(POSTCODES, "postcode string, latitude double, longitude double, country string, admin_district string, "
                          "nhs_ha string").write.parquet(f"{out}/postcode_centroids.parquet")
    return out


EXPECTED = {
    points.duplicate_point_report: [(8, 1, 6, 1, 4)],
    points.daily_point_volume: [(day(1), "app", 4, 2), (day(1), "web", 1, 1), (day(2), "app", 1, 1), (day(3), "app", 1, 1),
                                (day(5), "app", 1, 1)],
    enrichment.device_match_rates: [("d1", 5, 4, 80.0), (None, 1, 1, 100.0)],
    enrichment.district_frequency: [("England", "D1", 4, 2), (None, "D2", 1, 1)],
    enrichment.top_postcodes_per_district: [("D1", 1, "AA1 1AA", 3), ("D1", 2, "AA1 1AB", 1), ("D2", 1, "BB1 1AA", 1)],
    enrichment.distance_histogram: [(0, 5)],
    enrichment.postcode_daily_counts: [(day(1), "AA1 1AA", 3), (day(1), "BB1 1AA", 1), (day(2), "AA1 1AB", 1)],
    enrichment.unused_postcodes: [("CC1 1AB", 52.0, 1.0)],
    enrichment.unmatched_hotspots: [(1000, 1000, 1)],
    enrichment.district_postcode_usage: [("England", "D1", 2, 2, 100.0), ("England", "D2", 1, 0, 0.0), (None, "D2", 1, 1, 100.0)],
    enrichment.enrichment_drift: [
        (day(1), "app", 2, 1, 50.0, None, None), (day(1), "web", 1, 1, 100.0, None, None), (day(2), "app", 1, 1, 100.0, day(1), 50.0),
        (day(3), "app", 1, 1, 100.0, day(2), 0.0), (day(5), "app", 1, 1, 100.0, day(3), 0.0)],
    points.feed_skew_report: [
        ("cell", "25500,0", 4, 1.0, 4.0), ("cell", "26000,500", 1, 1.0, 1.0), ("cell", "5000,5000", 1, 1.0, 1.0),
        ("channel", "app", 5, 3.0, 5 / 3), ("channel", "web", 1, 3.0, 1 / 3), ("device", "d1", 5, 3.0, 5 / 3), ("device", None, 1, 3.0, 1 / 3)],
    gazetteer.gazetteer_validation: [("CC1 1AA", None, None, "no_coordinates")],
    gazetteer.colocated_postcodes: [(52.0, 1.0, 2, ["BB1 1AA", "CC1 1AB"])],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_hand_worked_results(spark, folder, query):
    assert sorted(map(tuple, query(spark, folder).collect()), key=repr) == sorted(EXPECTED[query], key=repr)


def test_late_and_redelivered_rows(spark, folder):
    assert sorted(r.delay_hours for r in points.late_arriving_rows(spark, folder).collect()) == [48.0, 96.0]
    again = points.redelivered_point_rows(spark, folder).selectExpr("date(received_at)", "date(first_received_at)").collect()
    assert [tuple(r) for r in again] == [(day(5), day(1))]


def test_daily_runs_replace_their_days_only(spark, folder, scratch):
    raw, codes = spark.read.parquet(f"{folder}/point_rows.parquet"), spark.read.parquet(f"{folder}/postcode_centroids.parquet")

    def stored(*args):
        rows = jobs.run_daily_enrichment(*args).groupBy("day").count().collect()
        return {r.day.day: r["count"] for r in rows}

    path = f"{scratch}/daily"
    assert stored(raw, codes, path, [day(2)]) == {2: 1}
    assert stored(raw, codes, path) == stored(raw, codes, path, [day(1)]) == {1: 3, 2: 1, 3: 1, 5: 1}
    # The first day without its matched rows, and the second with nothing valid.
    fewer = raw.where("lat in ('10', 'abc')")
    assert stored(fewer, codes, path, [day(1), day(2)]) == {1: 1, 3: 1, 5: 1}


def test_upload_run_loads_equal_files_once(spark, folder, scratch):
    files = {7: ["lat,lon", "51.0,0.0", "10,10", "10,10"], 3: ["lat,lon", "51.0,0.0", "10,10"], 5: ["lat,lon", "51.0,0.0", "10,10"],
             4: ["latitude,longitude", "51.0,0.0"], 9: ["lat,lon"]}
    lines = [(u, f"{u}.csv", i, t) for u, own in files.items() for i, t in enumerate(own)]
    spark.createDataFrame(lines, "upload_id long, file_name string, line_no int, text string").write.parquet(f"{scratch}/upload_lines.parquet")
    spark.read.parquet(f"{folder}/postcode_centroids.parquet").write.parquet(f"{scratch}/postcode_centroids.parquet")
    found = sorted(map(tuple, uploads.run_upload_enrichment_job(spark, scratch, f"{scratch}/out", "small_uploads").collect()))
    assert found == [(3, "loaded", None, 2, 1), (4, "unusable", None, 0, 0), (5, "repeat", 3, 0, 0), (7, "loaded", None, 2, 1),
                     (9, "loaded", None, 0, 0)]
    assert spark.table("small_uploads").count() == 4
    assert [r.upload_id for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [4]


def test_repair_twice_changes_nothing_more(spark, folder):
    codes = spark.read.parquet(f"{folder}/postcode_centroids.parquet")
    rows = [(51.0, 0.0, None, "old", None, None, None), (10.0, 10.0, None, "kept", None, None, None), (None, None, None, None, None, None, None),
            (1.0, 1.0, "CC1 1AA", None, "mine", None, 7.0), (1.0, 1.0, "ZZ9 9ZZ", None, None, None, None)]
    once = repair_enriched(spark.createDataFrame(rows, ENRICHED), codes)
    want = [(51.0, 0.0, "AA1 1AA", "England", "D1", "H1", 0.0), rows[1], rows[2], (1.0, 1.0, "CC1 1AA", "Wales", "mine", None, 7.0), rows[4]]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, repair_enriched(once, codes).collect()), key=repr) == sorted(want, key=repr)


def test_uncached_points_are_asked_once(spark):
    found = uncached_points(spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, 0.0)], "latitude double, longitude double"),
                            spark.createDataFrame([(3.0, -0.0)], "latitude double, longitude double"))
    assert [tuple(r) for r in found.collect()] == [(1.0, 2.0)]


def test_density_of_known_extents(spark):
    rng = np.random.default_rng(3)
    inner = [(f"I{i}", float(a), float(b), None, "square") for i, (a, b) in enumerate(rng.uniform(0.01, 0.09, (200, 2)))]
    corners = [(f"C{i}", a, b, None, "square") for i, (a, b) in enumerate([(0.0, 0.0), (0.0, 0.1), (0.1, 0.0), (0.1, 0.1)])]
    line = [(f"L{i}", 50.0, i / 100, "X", "line") for i in range(20)]
    codes = spark.createDataFrame(inner + corners + line, "postcode string, latitude double, longitude double, country string, admin_district string")
    found = {r.admin_district: r for r in district_density(codes).collect()}
    area = 6371.0088 ** 2 * np.radians(0.1) * np.sin(np.radians(0.1))
    assert found["square"].postcodes == 204 and found["square"].area_km2 == pytest.approx(area, rel=1e-9)
    assert found["square"].postcodes_per_km2 == pytest.approx(204 / area)
    assert (found["line"].area_km2, found["line"].postcodes_per_km2, found["line"].postcodes) == (0.0, None, 20)
    assert polygon_area(convex_hull(np.array([0, 2, 2, 0, 1.0]), np.array([0, 0, 2, 2, 1.0]))) == 4
