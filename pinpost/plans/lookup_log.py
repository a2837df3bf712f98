"""Queries over the request and attempt logs of lookup runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpost.operators import lookup, spatial
from pinpost.operators.reports import quality_stats
from pinpost.operators.validate import validate_points
from pinpost.sources.tables import (LOOKUP_ATTEMPTS, LOOKUP_BATCHES, POINT_ROWS, POSTCODE_CENTROIDS,
                                    read_table)


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LOOKUP_BATCHES), read_table(spark, data_dir, LOOKUP_ATTEMPTS)


def lookup_request_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of every logged request, in request order."""
    return lookup.request_points(read_table(spark, data_dir, LOOKUP_BATCHES))


def flatten_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every logged 200 response."""
    return lookup.flatten_responses(read_table(spark, data_dir, LOOKUP_ATTEMPTS))


def first_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first listed candidate of every answered item."""
    return lookup.first_candidates(read_table(spark, data_dir, LOOKUP_ATTEMPTS))


def pad_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of exhausted batches with null attributes."""
    return lookup.pad_failed_batches(*_logs(spark, data_dir))


def lookup_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: attempts, accepted attempt and state."""
    return lookup.attempt_summary(*_logs(spark, data_dir))


def invalid_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged 200 responses that count as failed attempts, with the reason."""
    return lookup.invalid_responses(*_logs(spark, data_dir))


def enrich_from_lookup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows of the logged lookup runs."""
    return lookup.enrich_from_log(*_logs(spark, data_dir))


def resume_lookup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches still to send after a stop, with their next attempt number."""
    return lookup.pending_batches(*_logs(spark, data_dir))


def lookup_failure_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly health of the lookup service."""
    return lookup.failure_hourly(*_logs(spark, data_dir))


def lookup_quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality figures over the enriched rows of the logged runs."""
    return quality_stats(lookup.enrich_from_log(*_logs(spark, data_dir)))


def lookup_latency_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, missing responses and round trips per run."""
    return lookup.latency_by_run(*_logs(spark, data_dir))


def echo_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered items whose echoed point differs from the requested one."""
    return lookup.echo_mismatches(*_logs(spark, data_dir))


def lookup_vs_join_agreement(spark: SparkSession, data_dir: str, radius_m: float = 100.0) -> DataFrame:
    """How often the service's first candidate equals the nearest gazetteer
    postcode found by the grid join for the same coordinates."""
    rows = (lookup.enrich_from_log(*_logs(spark, data_dir))
            .where(F.col("ok") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("latitude", "longitude", F.col("postcode").alias("service_postcode")))
    joined = spatial.attach_nearest_postcode(rows, read_table(spark, data_dir, POSTCODE_CENTROIDS), radius_m,
                                             attributes=[])
    s, j = F.col("service_postcode"), F.col("postcode")
    return joined.agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(s.isNotNull() & j.isNotNull() & (s == j)).alias("same_postcode"),
        F.count_if(s.isNotNull() & j.isNotNull() & (s != j)).alias("different_postcode"),
        F.count_if(s.isNotNull() & j.isNull()).alias("service_only"),
        F.count_if(s.isNull() & j.isNotNull()).alias("join_only"),
        F.count_if(s.isNull() & j.isNull()).alias("both_null"))


def build_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated points packed into request documents of at most 100 points."""
    return lookup.batch_requests(validate_points(read_table(spark, data_dir, POINT_ROWS)))


def lookup_retry_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits between logged attempts against the doubling backoff."""
    return lookup.retry_waits(read_table(spark, data_dir, LOOKUP_ATTEMPTS))


def lookup_answer_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest logged answer for every coordinate pair."""
    return lookup.answer_cache(*_logs(spark, data_dir))


def answers_known_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested point the newest answer for its coordinates that was known before,
    to show what a cache of answers would have saved."""
    return lookup.answers_known(*_logs(spark, data_dir))
