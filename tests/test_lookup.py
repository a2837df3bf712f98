"""Lookup batching, sending with retries, and processing of the logs."""

import itertools
import json

import pytest
from pyspark.sql import functions as F

from pinpost.operators import lookup

# Responses below are made up for the tests.
RESPONSE = {"result": [
    {"query": {"longitude": 0.1, "latitude": 51.1}, "result": [
        {"postcode": "A", "country": "X", "admin_district": "D", "nhs_ha": "H", "distance": 12.5},
        {"postcode": "B", "distance": 3.0}]},
    {"query": {"longitude": 0.2, "latitude": 51.2}, "result": [{"postcode": "C"}]},
    {"query": {"longitude": 0.3, "latitude": 51.3}, "result": None},
    {"query": {"longitude": 0.4, "latitude": 51.4}, "result": []},
    {"query": {"longitude": 0.5, "latitude": 51.5}, "result": [None, {"postcode": "Z"}]},
    {"query": {"longitude": 0.6, "latitude": 51.6}, "result": [{}]},
    {"result": None},
]}


def attempts_frame(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, attempt int, attempted_at timestamp, status int, "
                                       "error string, elapsed_ms int, body string")


def batches_frame(spark, rows):
    return spark.createDataFrame(
        [(b, 1, None, json.dumps({"geolocations": [{"longitude": lo, "latitude": la} for la, lo in pts]}))
         for b, pts in rows], "batch_id long, run_id long, created_at timestamp, request string")


def test_first_candidate_by_position(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    att = attempts_frame(spark, [(1, 1, t, 200, None, 10, json.dumps(RESPONSE))])
    rows = sorted(lookup.first_candidates(att).collect(), key=lambda r: r.position)
    assert len(rows) == 7
    assert (rows[0].postcode, rows[0].distance, rows[0].country) == ("A", 12.5, "X")
    assert (rows[1].postcode, rows[1].country) == ("C", None)
    assert all(r.postcode is None for r in rows[2:])
    flat = sorted(lookup.flatten_responses(att).collect(), key=lambda r: r.position)
    assert [r.n_candidates for r in flat] == [2, 1, None, 0, 2, 1, None]
    assert flat[-1].latitude is None and flat[0].latitude == 51.1


@pytest.mark.parametrize("n,sizes", [(0, []), (100, [100]), (101, [100, 1]), (250, [100, 100, 50])])
def test_batch_sizes(spark, n, sizes):
    pts = spark.createDataFrame([(float(i % 7), float(i)) for i in range(n)], "latitude double, longitude double")
    req = lookup.batch_requests(pts, buckets=1).collect()
    assert sorted(r.n_points for r in req) == sorted(sizes)
    sent = [(g["latitude"], g["longitude"]) for r in req for g in json.loads(r.request)["geolocations"]]
    assert sorted(sent) == sorted((float(i % 7), float(i)) for i in range(n))


class Script:
    """A made-up service answering from a fixed script of outcomes."""

    def __init__(self, outcomes):
        self.outcomes = list(outcomes)

    def __call__(self, request, timeout):
        outcome = self.outcomes.pop(0) if self.outcomes else ("fail", None)
        n = len(json.loads(request)["geolocations"])
        if outcome[0] == "raise":
            raise TimeoutError("timed out")
        if outcome[0] == "status":
            return outcome[1], None
        if outcome[0] == "body":
            return 200, outcome[1]
        items = [{"query": g, "result": [{"postcode": "P", "distance": 1.0}]}
                 for g in json.loads(request)["geolocations"]][:n]
        return 200, json.dumps({"status": 200, "result": items})


def run(spark, outcomes, waits):
    req = batches_frame(spark, [(7, [(51.0, 0.1), (51.0, 0.2)])])
    return lookup.send_batches(req, Script(outcomes), sleep=waits.append, seed=1).collect()


def test_retry_then_success(spark):
    waits = []
    log = run(spark, [("status", 500), ("raise",), ("ok",)], waits)
    assert [r.attempt for r in log] == [1, 2, 3]
    assert [r.status for r in log] == [500, None, 200]
    assert log[1].error.startswith("TimeoutError")
    # waits happen inside the task; the recorded list is the worker's copy


def test_unacceptable_body_is_a_failed_attempt(spark):
    waits = []
    short = json.dumps({"result": [{"query": {}}]})
    log = run(spark, [("body", "{}"), ("body", short), ("body", '{"result": [null, {}]}'), ("ok",)], waits)
    assert [r.attempt for r in log] == [1, 2, 3, 4]


def test_exhausted_batch_is_padded(spark):
    log = run(spark, [("status", 503)] * 5, [])
    assert [r.attempt for r in log] == [1, 2, 3, 4, 5]
    batches = batches_frame(spark, [(7, [(51.0, 0.1), (51.0, 0.2)])])
    attempts = spark.createDataFrame(log, lookup.LOOKUP_ATTEMPTS)
    rows = lookup.enrich_from_log(batches, attempts).collect()
    assert sorted((r.position, r.latitude, r.longitude, r.postcode, r.ok) for r in rows) == [
        (0, 51.0, 0.1, None, False), (1, 51.0, 0.2, None, False)]
    assert lookup.pending_batches(batches, attempts).count() == 0


def test_backoff_waits(spark):
    from pinpost.operators.lookup import _post_with_retries
    import random

    waits = []
    log = _post_with_retries(1, json.dumps({"geolocations": [{"longitude": 0, "latitude": 0}]}), 1, 1,
                             Script([("status", 500)] * 5), 5, 10.0, waits.append, random.Random(3))
    assert len(log) == 5 and len(waits) == 4
    assert waits[0] == 1.0 and 2.0 <= waits[1] <= 3.0 and waits[2] >= 4.0


def test_states_and_resume(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    good = json.dumps({"result": [{"query": {"latitude": 1.0, "longitude": 2.0}, "result": []}]})
    batches = batches_frame(spark, [(1, [(1.0, 2.0)]), (2, [(3.0, 4.0)]), (3, [(5.0, 6.0)]), (4, [(7.0, 8.0)])])
    attempts = attempts_frame(spark, [
        (1, 1, t, 500, None, 5, None), (1, 2, t, 200, None, 5, good), (1, 2, t, 200, None, 5, good),
        *[(2, a, t, None, "timeout", None, None) for a in range(1, 6)],
        (3, 1, t, 200, None, 5, "{cut"), (3, 1, t, 200, None, 5, "{cut"),
    ])
    summary = {r.batch_id: (r.attempts, r.accepted_attempt, r.state) for r in lookup.attempt_summary(batches, attempts).collect()}
    assert summary == {1: (2, 2, "done"), 2: (5, None, "exhausted"), 3: (1, None, "pending"), 4: (0, None, "pending")}
    resume = {r.batch_id: (r.attempts_done, r.next_attempt) for r in lookup.pending_batches(batches, attempts).collect()}
    assert resume == {3: (1, 2), 4: (0, 1)}
    reasons = [(r.batch_id, r.reason) for r in lookup.invalid_responses(batches, attempts).collect()]
    assert reasons == [(3, "not_json")]
    hourly = lookup.failure_hourly(batches, attempts).first()
    assert (hourly.attempts, hourly.accepted, hourly.http_errors, hourly.no_response, hourly.bad_200) == (8, 1, 1, 5, 1)
    rows = lookup.enrich_from_log(batches, attempts).where(F.col("ok")).collect()
    assert [(r.batch_id, r.latitude, r.postcode) for r in rows] == [(1, 1.0, None)]


def test_resume_sends_only_unfinished_batches(spark, scratch):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    batches = batches_frame(spark, [(1, [(1.0, 2.0)]), (2, [(3.0, 4.0)]), (3, [(5.0, 6.0)])])
    good = json.dumps({"result": [{"query": {"latitude": 1.0, "longitude": 2.0}, "result": []}]})
    attempts_frame(spark, [(1, 1, t, 200, None, 5, good), (2, 1, t, 500, None, 5, None),
                           (2, 2, t, None, "timeout", None, None)]).write.parquet(f"{scratch}/log")
    log = lookup.send_logged(batches, f"{scratch}/log", Script([("ok",), ("ok",)]), sleep=lambda s: None)
    new = sorted((r.batch_id, r.attempt) for r in log.collect() if r.attempted_at != t)
    assert new == [(2, 3), (3, 1)]
    assert lookup.pending_batches(batches, log).count() == 0


def test_request_packing_laws_on_landed_points(spark, sf001):
    from collections import Counter

    from pinpost.plans.lookup_log import build_lookup_requests
    from pinpost.plans.points import validate_point_rows

    requests = build_lookup_requests(spark, sf001).collect()
    assert len({r.batch_no for r in requests}) == len(requests)
    assert all(1 <= r.n_points <= 100 for r in requests)
    sent = Counter((g["longitude"], g["latitude"]) for r in requests for g in json.loads(r.request)["geolocations"])
    assert all(len(json.loads(r.request)["geolocations"]) == r.n_points for r in requests)
    want = Counter((r.longitude, r.latitude) for r in validate_point_rows(spark, sf001).collect())
    assert sent == want


def test_a_stopped_run_keeps_its_waves(spark, scratch):
    batches = batches_frame(spark, [(i, [(float(i), 2.0)]) for i in range(12)])

    def answer(request, timeout):
        points = json.loads(request)["geolocations"]
        return 200, json.dumps({"result": [{"query": p, "result": []} for p in points]})

    def stop(seconds):
        raise KeyboardInterrupt("stopped")

    def fail_late(request, timeout):
        if '"latitude":7.0' in request.replace(" ", "") or '"latitude":7' in request.replace(" ", ""):
            return 500, None
        return answer(request, timeout)

    with pytest.raises(Exception):
        lookup.send_logged(batches, f"{scratch}/log", fail_late, wave_size=2, sleep=stop)
    kept = {r.batch_id: r.attempted_at for r in spark.read.parquet(f"{scratch}/log").collect()}
    log = lookup.send_logged(batches, f"{scratch}/log", answer, wave_size=2, sleep=lambda s: None).collect()
    assert 0 < len(kept) < 12 and len(log) == 12
    assert all(r.attempted_at == kept[r.batch_id] for r in log if r.batch_id in kept)


def test_unpacked_points_are_never_broadcast(spark, scratch):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    batches_frame(spark, [(1, [(1.0, 2.0)]), (2, [(3.0, 4.0)])]).withColumn("created_at", F.lit(t)).write.parquet(f"{scratch}/batches")
    attempts_frame(spark, [(1, 1, t, 500, None, 5, None)]).write.parquet(f"{scratch}/attempts")
    logs = [spark.read.parquet(f"{scratch}/{n}") for n in ("batches", "attempts")]
    for found in (lookup.answers_known(*logs), lookup.echo_mismatches(*logs)):
        plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
        for i, join in enumerate(plan):
            if "BroadcastHashJoin" in join:
                at = join.index("BroadcastHashJoin")  # where the lines of its two sides begin
                below = list(itertools.takewhile(lambda line: line[at:at + 1] in (":", "+", " "), plan[i + 1:]))
                left = list(itertools.takewhile(lambda line: line[at] == ":", below))
                assert not any("posexplode" in line for line in (left if "BuildLeft" in join else below[len(left):]))


def test_each_wave_reads_its_own_requests_only(spark, scratch, monkeypatch):
    batches, plans, send = batches_frame(spark, [(i, [(float(i), 2.0)]) for i in range(12)]), [], lookup.send_batches

    def noted(part, *args, **options):
        plans.append(part._jdf.queryExecution().executedPlan().toString())
        return send(part, *args, **options)

    monkeypatch.setattr(lookup, "send_batches", noted)
    log = lookup.send_logged(batches, f"{scratch}/log", Script([("ok",)] * 12), wave_size=4, sleep=lambda s: None)
    assert sorted(r.batch_id for r in log.collect()) == list(range(12))
    assert len(plans) == 3 and all("PartitionFilters: [isnotnull(wave" in p for p in plans)
