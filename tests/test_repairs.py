"""Coordinate repairs, outlines, outages and records over several lines against plain versions
of their rules, on made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pinpost.operators import outages
from pinpost.operators.gazetteer import convex_hull
from pinpost.operators.outlines import holding_outlines
from pinpost.operators.repair import repair_coordinates
from pinpost.sources.uploads import load_records


def test_only_unambiguous_repairs_are_made(spark):
    places = [("AA1", 51.0, -1.5), ("AA2", 2.0, 51.0), ("AA3", 40.0, 30.0), ("AA4", 30.0, 40.0), ("AA5", -7.0, 7.0), ("AA6", 7.0, -7.0),
              ("AA7", 51.0, 2.0)]
    rows = [("-1.5", "51", 1), ("-1.5", "51", 1), ("51,0", "-1,5", 2), ("51.O", "-1.5", 3), ("51", "1.5", 4), ("51", "-1.5", 5),
            ("2", "-51", 6), ("7", "7", 7), ("40", "30", 8), (None, "51", 9), ("", "abc", 10), ("51,O", "-1.5", 11), ("-51", "2", 12)]
    raw = spark.createDataFrame(rows, "lat string, lon string, postcode int")
    gazetteer = spark.createDataFrame(places, "postcode string, latitude double, longitude double")
    got = sorted(tuple(r) for r in repair_coordinates(raw.withColumnRenamed("postcode", "n"), gazetteer).collect())
    assert got == sorted([("-1.5", "51", 1, "swap", 51.0, -1.5, "AA1")] * 2 + [
        ("51,0", "-1,5", 2, "comma", 51.0, -1.5, "AA1"), ("51.O", "-1.5", 3, "letter", 51.0, -1.5, "AA1"),
        ("51", "1.5", 4, "lon_sign", 51.0, -1.5, "AA1"), ("2", "-51", 6, "lon_sign", 2.0, 51.0, "AA2"),
        ("-51", "2", 12, "lat_sign", 51.0, 2.0, "AA7")])
    assert repair_coordinates(raw, gazetteer).columns == ["lat", "lon", "repair", "latitude", "longitude", "postcode"]


def test_points_are_held_by_the_outlines_around_them(spark):
    rng = np.random.default_rng(1)
    outlines = [convex_hull(*(rng.random(2)[:, None] * 100 + rng.random((2, 12)) * size)) for size in (0.5, 5, 40, 100, 3, 3)]
    outlines += [np.array([[0.0, 0], [10, 0], [10, 10], [0, 10]]), np.array([[10.0, 0], [20, 0], [20, 10], [10, 10]])]
    points = [*(rng.random((800, 2)) * 140).tolist(), *outlines[0].mean(0, keepdims=True).tolist(), [10.0, 5.0], [0.0, 10.0], [-1e-3, 5.0], [None, 1.0]]

    def holds(corners, at) -> bool:
        ahead = np.roll(corners, -1, axis=0) - corners
        side = ahead[:, 0] * (at[1] - corners[:, 1]) - ahead[:, 1] * (at[0] - corners[:, 0])
        return bool((side >= -1e-9).all() or (side <= 1e-9).all())

    table = spark.createDataFrame([(i, [(float(x), float(y)) for x, y in o]) for i, o in enumerate(outlines)],
                                  "outline int, corners array<struct<x: double, y: double>>")
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, x double, y double")
    got = {r.id: sorted(r.held_by) for r in holding_outlines(df, table, F.col("x"), F.col("y")).collect()}
    assert got == {i: [n for n, o in enumerate(outlines) if p[0] is not None and holds(o, p)] for i, p in enumerate(points)}
    assert len(got[801]) >= 2
    assert holding_outlines(df, table.limit(0), F.col("x"), F.col("y")).where("size(held_by) = 0").count() == len(points)


def plain_outages(rows: list[tuple]) -> list[tuple]:
    out, score, current = [], 0, None
    for at, _, _, failed in sorted(rows):
        before, score = score, max(0, score + (1 if failed else -1))
        if not before and score:
            current = {"from": at, "top": 0, "n": 0, "f": 0}
            out.append(current)
        if score:
            current["n"], current["f"] = current["n"] + 1, current["f"] + failed
            if score > current["top"]:
                current |= {"top": score, "to": at, "row": (current["n"], current["f"])}
    return sorted((e["from"], e["to"], *e["row"]) for e in out if e["top"] >= 5)


@pytest.mark.parametrize("seed, rows_per_slice", [(1, 7), (2, 50), (3, 10_000)])
def test_outages_do_not_depend_on_slices(spark, seed, rows_per_slice):
    rng, start = random.Random(seed), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(seconds=i // 2), i, 1, rng.random() < (0.9 if i // 60 % 3 == 0 else 0.2)) for i in range(600)]
    log = [(i, n, at, 503 if failed else 200, None, 5, '{"result": [{}]}') for at, i, n, failed in rows]
    attempts = spark.createDataFrame(log + log[:40], "batch_id long, attempt int, attempted_at timestamp, status int, error string, elapsed_ms int, body string")
    batches = spark.createDataFrame([(i, 1, '{"geolocations": [{}]}') for i in range(600)], "batch_id long, run_id long, request string")
    got = outages.service_outages(batches, attempts.repartition(4), rows_per_slice=rows_per_slice).collect()
    utc = lambda t: t.astimezone(dt.timezone.utc)
    want = plain_outages(rows)
    assert sorted((utc(r.started_at), utc(r.ended_at), r.attempts, r.failed) for r in got) == want and want
    assert outages.service_outages(batches, attempts.limit(0)).count() == 0


def plain_records(text: str) -> list[tuple]:
    """(first line, last line, fields) of a CSV text, character by character."""
    records, fields, field, line, first = [], [], "", 0, 0
    quoted = start = True
    quoted, i = False, 0
    while i <= len(text):
        c = text[i] if i < len(text) else None
        if quoted and c is not None:
            if c == '"' and text[i + 1:i + 2] == '"':
                field, i = field + '"', i + 1
            elif c == '"':
                quoted = False
            else:
                field, line = field + c, line + (c == "\n")
        elif c == '"' and start:
            quoted, start = True, False
        elif c is None or c in ",\n":
            fields, field, start = [*fields, field or None], "", True
            if c != ",":
                if fields != [None] or text[i - 1:i] == '"':
                    records.append((first, line, fields))
                fields, line = [], line + 1
                first = line
        else:
            field, start = field + c, False
        i += 1
    return records


@pytest.mark.parametrize("lines_per_section", [3, 100_000])
def test_records_over_several_lines(spark, lines_per_section):
    rng, rows, want = random.Random(5), [], {}
    pieces = ['"a', 'b"', '""', '"', "x", ",", ",", "\n", "\n", ' "y', '"c\nd"', '"1,2"']
    for upload in range(60):
        body = "".join(rng.choice(pieces) for _ in range(rng.randrange(60)))
        want |= {(upload, first + 1, last + 1): (f + [None, None])[:2] for first, last, f in plain_records(body)}
        rows += [(upload, "f", i, t) for i, t in enumerate(["lat,lon", *body.split("\n")])]
    rows += [(99, "g", 0, "latitude,lon"), (99, "g", 1, "1,2")]
    lines = spark.createDataFrame(rows, "upload_id long, file_name string, line_no int, text string").repartition(3)
    got = load_records(lines, lines_per_section).collect()
    assert {(r.upload_id, r.first_line, r.last_line): [r.lat, r.lon] for r in got} == want and len(got) == len(want)
