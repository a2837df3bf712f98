"""Runs with an answer cache, against a made-up service, and CSV input that lacks a header."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pinpost.plans.jobs import run_cached_lookup
from pinpost.sources.files import scan_points_csv


def service(log: str, down: bool = False):
    """Notes each point it is asked for in the folder ``log``; answers those west of Greenwich with a postcode."""
    def post(request: str, timeout: float):
        import json as js
        import uuid

        points = js.loads(request)["geolocations"]
        with open(f"{log}/{uuid.uuid4().hex}", "w") as out:
            js.dump([[p["latitude"], p["longitude"]] for p in points], out)
        if down:
            return 503, None
        found = lambda p: [{"postcode": f"AA{p['latitude']}", "distance": 5.0}] if p["longitude"] < 0 else []
        return 200, js.dumps({"result": [{"query": p, "result": found(p)} for p in points]})

    return post


def asked(log: Path) -> list[tuple]:
    return sorted(tuple(p) for f in log.iterdir() for p in json.loads(f.read_text()))


def no_wait():
    return lambda seconds: None


def test_second_run_asks_nothing_and_changes_nothing(spark, scratch):
    at = lambda day: dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)
    rows = [("51.5", "-1", at(1)), ("51.50", "-1.0", at(1)), ("51.5", "-1", at(2)), ("52", "1", at(2)), ("0", "-0", at(2)), ("-0.0", "0", at(3)),
            ("abc", "1", at(3))] + [(str(40 + i / 8), "-2", at(3)) for i in range(150)]
    points = spark.createDataFrame(rows, "lat string, lon string, received_at timestamp")
    logs = [Path(scratch, f"log{i}") for i in range(4)]
    for log in logs:
        log.mkdir()
    out = f"{scratch}/run"
    run = lambda df, log, **kw: sorted(tuple(r)[1:] for r in run_cached_lookup(df, service(str(log), **kw), out, sleep=no_wait()).collect())
    stored = lambda: sorted(map(repr, spark.read.parquet(f"{out}/table").collect()))

    assert run(points.where("day(received_at) < 3"), logs[0]) == [(1, 1, 1, 0, 1), (3, 1, 3, 1, 2)]
    assert asked(logs[0]) == [(0.0, 0.0), (51.5, -1.0), (52.0, 1.0)]
    before = stored()
    assert run(points.where("day(received_at) < 3"), logs[1]) == [(1, 1, 1, 1, 0), (3, 1, 3, 3, 0)]
    assert asked(logs[1]) == [] and stored() == before
    # While the service is down, points are kept without a postcode and asked for again later.
    assert run(points.where("day(received_at) = 3"), logs[2], down=True) == [(151, 0, 151, 1, 150)]
    assert run(points.where("day(received_at) = 3"), logs[3]) == [(151, 150, 151, 1, 150)]
    assert len(asked(logs[2])) == 5 * 150 and len(asked(logs[3])) == 150
    assert [r for r in stored() if "1, 3)" not in r] == before


def test_daily_figures_come_from_the_stored_rows_of_these_days(spark, scratch):
    Path(scratch, "log").mkdir()
    rows = [("51.5", "-1", f"2026-01-0{day}", note) for day in (1, 2) for note in "aab"] + [("52", "1", None, "c"), ("0", "-0", "2026-01-02", "c")]
    points = spark.createDataFrame(rows, "lat string, lon string, received_at string, note string").withColumn("received_at", F.to_timestamp("received_at"))
    run = lambda df: run_cached_lookup(df, service(f"{scratch}/log"), f"{scratch}/run", sleep=no_wait())
    figures = lambda df: sorted((r.day.day, *tuple(r)[1:]) for r in df.collect())

    assert figures(run(points.where("day(received_at) = 1"))) == [(1, 2, 2, 1, 0, 1)]
    second = run(points.where("received_at is null or day(received_at) = 2"))
    assert figures(second) == [(2, 3, 2, 2, 1, 1)]
    assert not any("cached-run-points" in f for f in second.inputFiles())
    assert "PartitionFilters: [isnotnull(day" in second._jdf.queryExecution().executedPlan().toString()
    assert figures(run(points.limit(0))) == []


def test_an_empty_file_beside_good_ones_is_an_error(spark, scratch):
    Path(scratch, "in").mkdir()
    Path(scratch, "in", "a.csv").write_text("lat,lon\n1,2\n")
    assert scan_points_csv(spark, f"{scratch}/in", multi_line=False).count() == 1
    Path(scratch, "in", "b.csv").write_text("")
    with pytest.raises(ValueError, match="b.csv"):
        scan_points_csv(spark, f"{scratch}/in")
