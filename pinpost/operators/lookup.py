"""Batched reverse geocoding through a lookup service, and the processing of
its request and attempt logs.

The job packs points into request documents of at most 100 points, posts
each with retries, and logs every attempt (``batch_id, attempt,
attempted_at, status, error, elapsed_ms, body``).  The log is the source of
truth: enrichment, padding of failed batches, health reports and resuming a
stopped run are all derived from it with ordinary DataFrame operations.

An attempt is *acceptable* when its status is 200 and its body is a JSON
object whose ``result`` is an array of exactly as many JSON objects as the
request has points.  Anything else counts as a failed attempt, so a short or
malformed answer never silently loses or duplicates points.  A batch is
*done* once it has an acceptable attempt, *exhausted* after five attempt
numbers without one, and *pending* otherwise.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinpost.functions import responses as R
from pinpost.functions.calendar import utc_hour
from pinpost.functions.coordinates import zero_signless
from pinpost.operators.asof import latest_before
from pinpost.schemas import LOOKUP_ATTEMPTS
from pinpost.session import materialize, path_exists, scratch_path, ship_package

MAX_ATTEMPTS = 5
BATCH_SIZE = 100
NULL_ATTRIBUTES = {"postcode": "string", "country": "string", "admin_district": "string",
                   "nhs_ha": "string", "distance": "double"}


# ---------------------------------------------------------------- requests

def request_points(batches: DataFrame, columns: tuple[str, ...] = ("batch_id", "run_id")) -> DataFrame:
    """One row per point of every request: the ``columns`` of its batch, ``position,
    latitude, longitude`` (position is the 0-based index in the request)."""
    exploded = batches.select(*columns, F.posexplode(R.request_geolocations("request")).alias("position", "g"))
    return exploded.select(
        *columns, F.col("position").cast("int").alias("position"),
        R.field("g", "$.latitude", "double").alias("latitude"),
        R.field("g", "$.longitude", "double").alias("longitude"))


def batch_sizes(batches: DataFrame) -> DataFrame:
    """``batch_id, run_id, n_points`` of every request."""
    return batches.select("batch_id", "run_id",
                          F.coalesce(F.size(R.request_geolocations("request")), F.lit(0)).cast("int").alias("n_points"))


# ---------------------------------------------------------------- attempts

_LOG_COLUMNS = ["batch_id", "attempt", "attempted_at", "status", "error", "elapsed_ms"]


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """The attempt log with exactly repeated rows counted once.

    Rows are compared on every column, the response body through its SHA-256
    digest, so the shuffle moves 32 bytes per body rather than the body."""
    keyed = attempts.withColumn("_body_key", F.sha2(F.col("body"), 256))
    return keyed.dropDuplicates([*_LOG_COLUMNS, "_body_key"]).drop("_body_key")


def _row(item, i, *attributes) -> Column:
    """One enriched row, as a struct: ``position``, coordinates and attributes."""
    return F.struct(i.cast("int").alias("position"), *item, *attributes)


def request_rows(request) -> Column:
    """The points of a request as an array of enriched rows with null attributes."""
    return F.transform(R.request_geolocations(request), lambda g, i: _row(
        [R.field(g, f"$.{c}", "double").alias(c) for c in ("latitude", "longitude")], i, *_null_attributes()))


def _judged(body) -> Column:
    """What a response body holds: ``fault`` (``not_json``, ``no_result`` or
    ``non_object_item``), the number of ``items``, and the enriched rows of its ``answer``.

    Document and items are bound to names of their own, so each body is parsed once."""
    def judge(doc: Column, items: Column) -> Column:
        sound = F.forall(items, R.is_object)
        fault = (F.when(~R.is_object(doc), F.lit("not_json")).when(items.isNull(), F.lit("no_result"))
                 .when(~sound, F.lit("non_object_item")))
        answer = F.transform(items, lambda item, i: _row(
            [R.field(item, f"$.query.{c}", "double").alias(c) for c in ("latitude", "longitude")], i, *R.first_candidate(item)))
        return F.struct(fault.alias("fault"), F.size(items).alias("items"), F.when(fault.isNull(), answer).alias("answer"))

    return F.get(F.transform(F.array(R.parse(body)), lambda doc: F.get(F.transform(
        F.array(R.array_at(doc, "$.result")), lambda items: judge(doc, items)), F.lit(0))), F.lit(0))


def classify_attempts(attempts: DataFrame, batches: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Each distinct logged attempt (``batch_id, attempt, attempted_at,
    status, error, elapsed_ms``) with ``n_points`` of its batch,
    ``acceptable``, the first ``invalid_reason`` of a rejected 200 response
    (``not_json``, ``no_result``, ``item_count`` or ``non_object_item``), and
    ``answer``, the enriched rows of an acceptable attempt.

    Each body is parsed once, where the log row is read, and goes no further.  Repeated
    rows are then dropped on the log columns and the body digest, unless ``drop_repeats``
    is false because the caller counts attempt numbers only once anyway."""
    is_200 = F.coalesce(F.col("status") == 200, F.lit(False))
    read = attempts.select(*_LOG_COLUMNS, F.when(is_200, _judged("body")).alias("read"),
                           *([F.sha2(F.col("body"), 256).alias("_body_key")] if drop_repeats else []))
    fault = F.col("read.fault")
    reason = (F.when(fault.isin("not_json", "no_result"), fault)
              .when(F.coalesce(F.col("read.items") != F.col("n_points"), F.lit(True)), F.lit("item_count"))
              .otherwise(fault))
    rows = (read.join(batch_sizes(batches).select("batch_id", "n_points"), "batch_id", "left")
            .withColumn("invalid_reason", F.when(is_200, reason))
            .withColumn("acceptable", is_200 & F.col("invalid_reason").isNull())
            .withColumn("answer", F.when(F.col("acceptable"), F.col("read.answer"))).drop("read"))
    return rows.dropDuplicates([*_LOG_COLUMNS, "_body_key"]).drop("_body_key") if drop_repeats else rows


def batch_progress(classified: DataFrame) -> DataFrame:
    """Per batch with logged attempts: ``attempts`` (distinct numbers),
    ``accepted_attempt``, ``accepted`` (the chosen attempt's number, time and
    answer), first and last attempt time, and the highest attempt number.

    ``accepted`` is the lowest-numbered acceptable attempt, taken with a
    mergeable ``min`` so each task pre-aggregates before the shuffle."""
    chosen = F.struct("attempt", "attempted_at", "answer")
    return classified.groupBy("batch_id").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.min(F.when(F.col("acceptable"), F.col("attempt"))).alias("accepted_attempt"),
        F.min(F.when(F.col("acceptable"), chosen)).alias("accepted"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.max("attempt").alias("last_attempt"),
    )


def batch_state(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per batch of the request log with its progress and ``state``."""
    progress = batch_progress(classify_attempts(attempts, batches))
    joined = batch_sizes(batches).join(progress, "batch_id", "left")
    tried = F.coalesce(F.col("attempts"), F.lit(0))
    state = (F.when(F.col("accepted_attempt").isNotNull(), F.lit("done"))
             .when(tried >= MAX_ATTEMPTS, F.lit("exhausted"))
             .otherwise(F.lit("pending")))
    return joined.withColumn("attempts", tried).withColumn("state", state)


def attempt_summary(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per batch: attempts made, the accepted attempt and the state."""
    return batch_state(batches, attempts).select(
        "batch_id", "run_id", "n_points", "attempts", "accepted_attempt", "state",
        "first_attempt_at", "last_attempt_at")


def invalid_responses(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Logged 200 responses that cannot be trusted, with the first reason."""
    return (classify_attempts(attempts, batches).drop("answer").where(F.col("invalid_reason").isNotNull())
            .select("batch_id", "attempt", F.col("invalid_reason").alias("reason")))


def pending_batches(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Batches a restarted run must still send, with the attempt number each
    resumes with; finished batches never appear, so no batch is sent twice."""
    state = batch_state(batches, attempts).where(F.col("state") == "pending")
    return state.select("batch_id", "run_id", F.col("attempts").alias("attempts_done"),
                        (F.coalesce(F.col("last_attempt"), F.lit(0)) + 1).cast("int").alias("next_attempt"))


# ---------------------------------------------------------------- responses

def response_items(attempts: DataFrame) -> DataFrame:
    """One row per element of the ``result`` array of every 200 response that
    is a JSON object: ``batch_id, attempt, position, latitude, longitude``
    (echoed by the service), ``n_candidates`` and the ``item`` itself."""
    doc = R.parse("body")
    answered = (distinct_attempts(attempts).where(F.col("status") == 200)
                .select("batch_id", "attempt", F.when(R.is_object(doc), R.array_at(doc, "$.result")).alias("items"))
                .where(F.col("items").isNotNull()))
    exploded = answered.select("batch_id", "attempt", F.posexplode("items").alias("position", "item"))
    candidates = R.array_at("item", "$.result")
    return exploded.select(
        "batch_id", "attempt", F.col("position").cast("int").alias("position"),
        R.field("item", "$.query.latitude", "double").alias("latitude"),
        R.field("item", "$.query.longitude", "double").alias("longitude"),
        F.when(candidates.isNotNull(), F.size(candidates)).cast("int").alias("n_candidates"),
        "item")


def flatten_responses(attempts: DataFrame) -> DataFrame:
    """``response_items`` without the raw item."""
    return response_items(attempts).drop("item")


def first_candidates(attempts: DataFrame) -> DataFrame:
    """The first listed candidate of every answered item (position decides,
    not distance)."""
    items = response_items(attempts)
    return items.select("batch_id", "attempt", "position", *R.first_candidate("item"))


def _null_attributes() -> list:
    return [F.lit(None).cast(t).alias(n) for n, t in NULL_ATTRIBUTES.items()]


def _finished_rows(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per point of every finished batch: ``batch_id, created_at, known_at`` (when the accepted
    answer came), ``row`` (the enriched row), ``asked`` (the request's row at its place) and ``ok``.

    The logs are read three times in all: the attempts, the sizes of the requests and their points."""
    progress = (classify_attempts(attempts, batches, drop_repeats=False)
                .groupBy("batch_id").agg(F.count_distinct("attempt").alias("tried"),
                                         F.min(F.when(F.col("acceptable"), F.struct("attempt", "attempted_at", "answer"))).alias("accepted")))
    ok = F.col("accepted").isNotNull()
    rows = F.when(ok, F.col("accepted.answer")).when(F.col("tried") >= MAX_ATTEMPTS, F.col("points"))
    asked = batches.select("batch_id", *[c for c in ("created_at",) if c in batches.columns], request_rows("request").alias("points"))
    return (asked.join(progress, "batch_id").select("*", ok.alias("ok"), F.explode(rows).alias("row"))
            .select(*[c for c in asked.columns if c != "points"], F.col("accepted.attempted_at").alias("known_at"), "row",
                    F.get("points", F.col("row.position")).alias("asked"), "ok"))


def pad_failed_batches(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Points of batches that failed every attempt, kept with null attributes."""
    return enrich_from_log(batches, attempts).where(~F.col("ok")).drop("ok")


def enrich_from_log(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Enriched rows of a logged run: for each done batch, one row per item of
    its lowest acceptable response (coordinates echoed by the service, first
    candidate's attributes, ``ok`` true); for each exhausted batch, its request
    points with null attributes and ``ok`` false.  Pending batches give nothing."""
    return _finished_rows(batches, attempts).select("batch_id", "row.*", "ok")


def echoed_answers(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """The answers that echo the coordinates requested at their place, misses included:
    the enriched row with ``batch_id``, ``created_at`` of its batch and ``known_at``, when it came."""
    same = [F.col(f"row.{c}") == F.col(f"asked.{c}") for c in ("latitude", "longitude")]
    return _finished_rows(batches, attempts).where(F.col("ok") & same[0] & same[1]).select("batch_id", "created_at", "known_at", "row.*")


def answer_cache(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """One answer for every coordinate pair that the logged runs got answered: the
    five attributes of the newest one, nulls included, its ``batch_id``, and how many
    ``answers`` the pair has.

    An answer counts if it echoes the coordinates requested at its place.  Appending
    the log of a new run to ``batches`` and ``attempts`` adds its answers."""
    attributes = list(NULL_ATTRIBUTES)
    newest = F.max_by(F.struct(*attributes, "batch_id"), F.struct("created_at", "batch_id", "position"))
    return (echoed_answers(batches, attempts).groupBy("latitude", "longitude")
            .agg(newest.alias("newest"), F.count(F.lit(1)).alias("answers"))
            .select("latitude", "longitude", *[f"newest.{c}" for c in [*attributes, "batch_id"]], "answers"))


def answers_known(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every requested point with the newest answer for its coordinates that had come before its own
    batch was made, from any run: ``known_at``, ``answer_batch_id``, ``postcode`` and ``distance``, null for a miss.
    All four are null if there was none or a coordinate is missing.  One row per requested point."""
    pair = ["latitude", "longitude"]
    asked = request_points(batches, ("batch_id", "created_at")).select(
        "batch_id", "position", *[zero_signless(c).alias(c) for c in pair], "created_at")
    answers = echoed_answers(batches, attempts).select(
        *[zero_signless(c).alias(c) for c in pair], "known_at", F.struct("known_at", "batch_id", "position", "postcode", "distance").alias("answer"))
    found = latest_before(asked, answers, pair, "created_at", "known_at", "answer")
    return found.select("batch_id", "position", *pair, "answer.known_at", F.col("answer.batch_id").alias("answer_batch_id"),
                        "answer.postcode", "answer.distance")


def uncached_points(points: DataFrame, cache: DataFrame) -> DataFrame:
    """The coordinates of ``points`` that ``cache`` has no answer for, each once: what a
    new run still has to request."""
    return (points.select("latitude", "longitude").dropDuplicates()
            .join(cache.select("latitude", "longitude"), ["latitude", "longitude"], "left_anti"))


# ---------------------------------------------------------------- health

def failure_hourly(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per UTC hour of attempt: attempts, accepted, HTTP errors, missing
    responses and rejected 200 bodies."""
    c = classify_attempts(attempts, batches).drop("answer")
    status = F.col("status")
    return c.groupBy(utc_hour("attempted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("acceptable")).alias("accepted"),
        F.count_if(status.isNotNull() & (status != 200)).alias("http_errors"),
        F.count_if(status.isNull()).alias("no_response"),
        F.count_if((status == 200) & ~F.col("acceptable")).alias("bad_200"))


def latency_by_run(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per run: batches, logged attempts, attempts without response, and mean
    and maximum round trip."""
    runs = batches.groupBy("run_id").agg(F.count(F.lit(1)).alias("batches"))
    logged = distinct_attempts(attempts).join(batches.select("batch_id", "run_id"), "batch_id", "inner")
    timing = logged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status").isNull()).alias("no_response"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"))
    return (runs.join(timing, "run_id", "left")
            .select("run_id", "batches",
                    F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
                    F.coalesce(F.col("no_response"), F.lit(0)).alias("no_response"),
                    "mean_elapsed_ms", "max_elapsed_ms"))


def retry_waits(attempts: DataFrame) -> DataFrame:
    """Per retried attempt: the time waited since the previous attempt's
    answer (less this attempt's own round trip) against the doubling backoff's
    minimum of ``2 ** (attempt - 2)`` seconds.  Ranking runs per batch, which
    holds at most a handful of attempts."""
    logged = distinct_attempts(attempts).groupBy("batch_id", "attempt").agg(
        F.min("attempted_at").alias("attempted_at"), F.max("elapsed_ms").alias("elapsed_ms"))
    w = Window.partitionBy("batch_id").orderBy("attempt")
    prev_at = F.lag("attempted_at").over(w)
    prev_attempt = F.lag("attempt").over(w)
    waited = ((F.unix_micros("attempted_at") - F.unix_micros(prev_at)) / 1e6
              - F.coalesce(F.col("elapsed_ms"), F.lit(0)) / 1000.0)
    expected = F.pow(F.lit(2.0), F.col("attempt") - 2)
    return (logged.withColumn("previous_attempt", prev_attempt).withColumn("waited_s", waited)
            .where(F.col("previous_attempt").isNotNull())
            .select("batch_id", "attempt", "waited_s", expected.alias("expected_min_s"),
                    (F.col("waited_s") < expected).alias("too_fast")))


def echo_mismatches(batches: DataFrame, attempts: DataFrame) -> DataFrame:
    """Answered items whose echoed coordinates are missing or differ from the
    point requested at the same position, or that have no such point."""
    items = flatten_responses(attempts).alias("i")
    asked = request_points(batches).select(
        "batch_id", "position", F.col("latitude").alias("requested_latitude"),
        F.col("longitude").alias("requested_longitude"), F.lit(True).alias("_asked"))
    # Unpacked points outgrow what Spark estimates from the packed requests, so they are never broadcast.
    joined = items.join(asked.hint("merge"), ["batch_id", "position"], "left")
    differs = (F.col("latitude").isNull() | F.col("longitude").isNull() | F.col("_asked").isNull()
               | ~F.coalesce(F.col("latitude") == F.col("requested_latitude"), F.lit(False))
               | ~F.coalesce(F.col("longitude") == F.col("requested_longitude"), F.lit(False)))
    return joined.where(differs).select("batch_id", "attempt", "position", "latitude", "longitude",
                                        "requested_latitude", "requested_longitude")


# ---------------------------------------------------------------- sending

def send_logged(batches: DataFrame, attempt_log_path: str, transport: Callable[[str, float], tuple[int, str]],
                wave_size: int = 5_000, **send_options) -> DataFrame:
    """Send the batches that the attempt log at ``attempt_log_path`` doesn't show as
    finished, each from its next attempt number, and return the whole log.

    Batches go out in waves of about ``wave_size``.  The attempts of a wave are
    appended to the log before the next wave starts, so a stopped run loses one
    wave at most, and running this again sends no logged batch twice.  Unless ``concurrency``
    is given, as many tasks send as the session has cores."""
    spark = batches.sparkSession
    logged = (spark.read.schema(LOOKUP_ATTEMPTS).parquet(attempt_log_path) if path_exists(spark, attempt_log_path)
              else spark.createDataFrame([], LOOKUP_ATTEMPTS))
    pending = materialize(pending_batches(batches, logged).select("batch_id", "attempts_done", "next_attempt"))
    waves = max(1, -(-pending.count() // wave_size))
    # Each wave has a folder of its own, so that it reads its own requests only.
    todo = (pending.join(batches.select("batch_id", "request"), "batch_id")
            .withColumn("wave", F.pmod(F.xxhash64("batch_id"), F.lit(waves)).cast("int")))
    path = scratch_path(spark, "waves")
    todo.repartition("wave").write.partitionBy("wave").parquet(path)
    stored = spark.read.schema(todo.schema).parquet(path)
    send_options["concurrency"] = send_options.get("concurrency") or spark.sparkContext.defaultParallelism
    for wave in range(waves):
        part = stored.where(F.col("wave") == wave).drop("wave")
        send_batches(part, transport, **send_options).write.mode("append").parquet(attempt_log_path)
    return spark.read.schema(LOOKUP_ATTEMPTS).parquet(attempt_log_path)


def batch_requests(points: DataFrame, batch_size: int = BATCH_SIZE, rows_per_bucket: int = 1_000_000,
                   buckets: int | None = None, total: int | None = None) -> DataFrame:
    """Pack the ``(longitude, latitude)`` of every row of ``points`` into
    request documents of at most ``batch_size`` points: ``batch_no,
    n_points, request``.

    Rows are spread over hash buckets of about ``rows_per_bucket`` rows by all
    their columns (``total`` is the number of rows if known, else they are counted);
    inside a bucket a deterministic row number cuts consecutive batches, so a retried task rebuilds exactly the same requests
    and no global ordering is needed.  Pass distinct rows (validated rows
    are): then a coordinate repeated millions of times, differing in its other
    columns, spreads over all buckets instead of loading one task."""
    if buckets is None:
        total = points.count() if total is None else total
        buckets = max(1, -(-total // rows_per_bucket))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in points.columns]), F.lit(buckets))
    order = [F.col(c).asc_nulls_first() for c in points.columns]
    numbered = (points.withColumn("_bucket", bucket)
                .withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1))
    keyed = numbered.withColumn("batch_no", F.col("_bucket") * F.lit(1 << 32) + F.floor(F.col("_rn") / batch_size))
    grouped = keyed.groupBy("batch_no").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "longitude", "latitude"))).alias("pts"))
    geolocations = F.transform("pts", lambda p: F.struct(p["longitude"].alias("longitude"), p["latitude"].alias("latitude")))
    return grouped.select(
        F.col("batch_no").cast("long").alias("batch_no"),
        F.size("pts").cast("int").alias("n_points"),
        F.to_json(F.struct(geolocations.alias("geolocations"))).alias("request"))


def _acceptable_body(body: str | None, n_points: int) -> bool:
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return False
    if not isinstance(doc, dict):
        return False
    items = doc.get("result")
    return isinstance(items, list) and len(items) == n_points and all(isinstance(i, dict) for i in items)


def _post_with_retries(batch_id: int, request: str, n_points: int, first_attempt: int,
                       transport: Callable, last_attempt: int, timeout_s: float,
                       sleep: Callable[[float], None], rng: random.Random) -> list[dict]:
    log = []
    delay = 1.0
    for attempt in range(first_attempt, last_attempt + 1):
        started = time.time()
        status = error = body = None
        try:
            status, body = transport(request, timeout_s)
        except Exception as exc:  # any transport failure is one failed attempt
            error = f"{type(exc).__name__}: {exc}"
        elapsed = int(round((time.time() - started) * 1000))
        log.append({"batch_id": batch_id, "attempt": attempt,
                    "attempted_at": pd.Timestamp.now(tz="UTC"), "status": status, "error": error,
                    "elapsed_ms": elapsed, "body": body})
        if status == 200 and _acceptable_body(body, n_points):
            break
        if attempt < last_attempt:
            sleep(delay)
            delay = delay * 2 + rng.uniform(0, 1)
    return log


def send_batches(requests: DataFrame, transport: Callable[[str, float], tuple[int, str]],
                 attempts: int = MAX_ATTEMPTS, timeout_s: float = 10.0, concurrency: int | None = None,
                 sleep: Callable[[float], None] = time.sleep, seed: int | None = None) -> DataFrame:
    """Post every request (``batch_id, request`` and optionally
    ``next_attempt`` and ``attempts_done``) through ``transport(request_json, timeout_s) ->
    (status, body)`` and return the attempt log.

    An exception, a non-200 status or an unacceptable 200 body is a failed
    attempt; waits start at 1 s and double plus up to 1 s of jitter, with no
    wait after the last attempt.  ``concurrency`` tasks send in parallel, one
    request at a time each.  Write the log out before using it: a recomputed
    task would post again."""
    if concurrency:  # first of all, so that as many tasks unpack the requests
        requests = requests.repartition(concurrency)
    first = F.col("next_attempt") if "next_attempt" in requests.columns else F.lit(1)
    left = attempts - (F.col("attempts_done") if "attempts_done" in requests.columns else first - 1)
    rows = requests.select(
        F.col("batch_id").cast("long").alias("batch_id"), "request",
        F.coalesce(F.size(R.request_geolocations("request")), F.lit(0)).cast("int").alias("n_points"),
        first.cast("int").alias("first_attempt"), (first + left - 1).cast("int").alias("last_attempt"))
    ship_package(requests.sparkSession)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = random.Random(seed)
        columns = [f.name for f in LOOKUP_ATTEMPTS.fields]
        for pdf in batches:
            log = []
            for r in pdf.itertuples(index=False):
                log.extend(_post_with_retries(int(r.batch_id), r.request, int(r.n_points), int(r.first_attempt),
                                              transport, int(r.last_attempt), timeout_s, sleep, rng))
            out = pd.DataFrame(log, columns=columns)
            yield out.astype({"batch_id": "int64", "attempt": "int32", "status": "Int32", "elapsed_ms": "Int32"})

    return rows.mapInPandas(post, LOOKUP_ATTEMPTS)
