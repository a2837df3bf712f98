"""Stays, smoothed postcodes and as-of joins against plain versions of their rules, with
slices so small that most stretches and paths cross a border."""

import datetime as dt
import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pinpost.operators.asof import latest_before
from pinpost.operators.paths import impossible_moves, in_slices, smooth_postcodes, stay_points

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def metres(a, b) -> float:
    p, q = math.radians(a[0]), math.radians(b[0])
    x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(x))


def walk(seed: int, devices: int, points: int, stride: float, jumps: float) -> list[tuple]:
    """Made-up paths; the first device stays in one place and has a third of all points."""
    rng, rows = random.Random(seed), []
    for device in range(devices):
        lat, lon = 51.0, 0.0
        for i in range(points * (devices // 2) if device == 0 else points):
            step = stride / 10 if device == 0 else stride
            lat, lon = lat + rng.gauss(0, step), lon + rng.gauss(0, step)
            if device == 0 and i % 7 == 0:
                lat, lon = 51.0, 0.0
            if device and rng.random() < jumps:
                lat, lon = 51.0 + rng.random() / 100, rng.random() / 100
            rows.append((f"d{device}", START + dt.timedelta(minutes=i // 2), lat, lon))
    return rows


SCHEMA = "device_id string, recorded_at timestamp, latitude double, longitude double"
ODD = [(None, START, 51.0, 0.0), ("d1", None, 51.0, 0.0), ("d1", START, None, 0.0), ("d1", START, 95.0, 0.0), ("d1", START, math.nan, 0.0)]


def plain_stays(rows: list[tuple]) -> list[tuple]:
    out, current = [], None
    for device, at, lat, lon in sorted(set(rows)):
        if current and current[0] == device and metres(current[2:4], (lat, lon)) <= 200:
            current[4:] = [at, current[5] + 1]
        else:
            out.append(current := [device, at, lat, lon, at, 1])
    return sorted((d, a, e, lat, lon, n) for d, a, lat, lon, e, n in out if n > 1)


@pytest.mark.parametrize("stride, jumps", [(0.0005, 0.05), (0.0001, 0.0), (0.003, 0.5)])
def test_stays_do_not_depend_on_slices(spark, stride, jumps):
    rows = walk(1, 8, 60, stride, jumps)
    df = spark.createDataFrame(rows + rows[:50] + ODD, SCHEMA).repartition(5)
    for rows_per_slice in (25, 10_000):
        got = stay_points(df, rows_per_slice=rows_per_slice).collect()
        utc = lambda t: t.astimezone(dt.timezone.utc)
        assert sorted((r.device_id, utc(r.started_at), utc(r.ended_at), r.latitude, r.longitude, r.points) for r in got) == plain_stays(rows)
    assert stay_points(df.limit(0)).count() == 0


def plain_least_total(rows: list[tuple], places: dict[str, tuple], switch: float) -> float:
    """The least sum of distances and changes over all devices."""
    paths = defaultdict(list)
    for device, _, lat, lon in sorted(set(rows)):
        options = {p: d for p, at in places.items() if (d := metres(at, (lat, lon))) <= 100}
        if options:
            paths[device].append(options)
    total = 0.0
    for steps in paths.values():
        costs = steps[0]
        for options in steps[1:]:
            costs = {p: d + min(c + (switch if q != p else 0) for q, c in costs.items()) for p, d in options.items()}
        total += min(costs.values())
    return total


@pytest.mark.parametrize("stride, jumps", [(0.0002, 0.0), (0.0004, 0.2)])
def test_smoothed_postcodes_have_the_least_total(spark, stride, jumps):
    rows = walk(2, 6, 50, stride, jumps)
    rng = random.Random(3)
    places = {f"AA{i}": (51.0 + rng.gauss(0, 0.002), rng.gauss(0, 0.003)) for i in range(150)}
    twins = [("ZZ9", *places["AA0"]), ("AA00", None, None)]
    gazetteer = spark.createDataFrame([(p, *at) for p, at in places.items()] + twins, "postcode string, latitude double, longitude double")
    df = spark.createDataFrame(rows + rows[:50] + ODD, SCHEMA).repartition(5)
    for rows_per_slice in (15, 10_000):
        got = sorted(tuple(r) for r in smooth_postcodes(df, gazetteer, rows_per_slice=rows_per_slice).collect())
        assert len({r[:4] for r in got}) == len(got) == sum(any(metres(p, r[2:]) <= 100 for p in places.values()) for r in set(rows))
        assert all(abs(metres(places[r[4]], r[2:4]) - r[5]) < 1e-6 for r in got)
        changes = sum(a[0] == b[0] and a[4] != b[4] for a, b in zip(got, got[1:]))
        assert sum(r[5] for r in got) + 50 * changes == pytest.approx(plain_least_total(rows, places, 50), abs=1e-6)
    assert smooth_postcodes(df.limit(0), gazetteer).count() == 0
    free = smooth_postcodes(df, gazetteer, switch_m=0.0).collect()
    assert all(r.distance == pytest.approx(min(metres(p, (r.latitude, r.longitude)) for p in places.values()), abs=1e-6) for r in free)


def test_work_on_a_slice_gets_all_its_rows_at_once(spark):
    def work(table):
        n = table.column("n").to_pylist()
        return pa.table({"slice": table.column("slice")[:1], "first": [min(n)], "last": [max(n)], "rows": [len(n)]})

    rows = spark.range(20_000).select(F.col("id").alias("n")).repartition(7)
    found = sorted(in_slices(rows, ["n"], 6_000, work, "slice int, first long, last long, rows long").collect())
    assert len(found) == 4 and found[0].first == 0 and found[-1].last == 19_999
    assert all(r.rows == r.last - r.first + 1 for r in found) and all(a.last + 1 == b.first for a, b in zip(found, found[1:]))
    assert in_slices(rows.limit(0), ["n"], 6_000, work, "slice int, first long, last long, rows long").count() == 0


@pytest.mark.parametrize("rows_per_section", [40, 10_000])
def test_latest_before_equals_a_search_for_each_row(spark, rows_per_section):
    rng = random.Random(4)
    time = lambda: START + dt.timedelta(seconds=rng.randrange(200))
    key = lambda: rng.choice([1, 1, 1, 2, 3, None])
    rows = [(i, key(), rng.choice([time(), time(), None])) for i in range(300)]
    values = [(key(), time(), i) for i in range(200)]
    got = latest_before(spark.createDataFrame(rows, "id long, k int, at timestamp"),
                        spark.createDataFrame(values, "k int, seen timestamp, n long").selectExpr("k", "seen", "struct(seen, n) as v"),
                        ["k"], "at", "seen", "v", rows_per_section)
    want = {i: max(((s, n) for q, s, n in values if q == k and k is not None and at and s < at), default=(None, None))[1] for i, k, at in rows}
    assert {r.id: r.v and r.v.n for r in got.collect()} == want


def test_impossible_moves_equal_a_plain_walk(spark):
    # Made-up points: each device jumps between a few towns at random times, some of them equal.
    draw = random.Random(4)
    towns = [(51.5, 0.0), (51.5, 0.001), (48.9, 2.4), (40.7, -74.0)]
    rows = [(draw.choice(["a", "a", "a", "b", "c"]), START + dt.timedelta(minutes=draw.randrange(20_000)), *draw.choice(towns)) for _ in range(400)]
    rows += rows[:30] + [("a", START, *towns[0]), ("a", START, *towns[2]), (None, START, 1.0, 1.0), ("b", None, 1.0, 1.0), ("b", START, 95.0, 1.0)]
    points = spark.createDataFrame(rows, "device_id string, recorded_at timestamp, latitude double, longitude double")
    path = sorted({r for r in rows if None not in r and abs(r[2]) <= 90})
    want = []
    for a, b in zip(path, path[1:]):
        distance = metres(a[2:], b[2:])
        if a[0] == b[0] and distance > 1_000 + 350 * (b[1] - a[1]).total_seconds():
            want.append((a[0], a[1].timestamp(), b[1].timestamp(), *a[2:], *b[2:], round(distance, 3)))
    for size in (37, 10_000):
        found = impossible_moves(points, rows_per_slice=size).collect()
        assert sorted((r[0], r[1].timestamp(), r[2].timestamp(), *r[3:7], round(r[7], 3)) for r in found) == want
    assert want
