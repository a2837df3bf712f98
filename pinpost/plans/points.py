"""Queries over the landed point rows: validation and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from pinpost.operators import feed, validate
from pinpost.sources.tables import POINT_ROWS, read_table


def validate_point_rows(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Landed rows with numeric coordinates, parsed to doubles, repeats
    dropped.  The raw row count is taken during the scan and reported to
    ``observation`` (a new one named ``point_rows_load`` when not given,
    visible to query listeners and the event log)."""
    observation = observation or Observation("point_rows_load")
    return validate.validate_points(read_table(spark, data_dir, POINT_ROWS), observation)


def keep_numeric_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose two coordinates are numbers, parsed; repeats kept."""
    return validate.keep_numeric_coordinates(read_table(spark, data_dir, POINT_ROWS))


def drop_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows where both coordinate texts are present."""
    return validate.drop_missing_coordinates(read_table(spark, data_dir, POINT_ROWS))


def drop_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with exact repeats (as stored) removed."""
    return validate.drop_duplicate_rows(read_table(spark, data_dir, POINT_ROWS))


def validation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows validation drops for their coordinates, with the reason."""
    return validate.coordinate_rejects(read_table(spark, data_dir, POINT_ROWS))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of validation counts for the load log."""
    return validate.validation_summary(read_table(spark, data_dir, POINT_ROWS))


def duplicate_point_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row measuring repetition in the landed rows."""
    return feed.duplicate_point_report(read_table(spark, data_dir, POINT_ROWS))


def daily_point_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed and valid rows per arrival day and channel."""
    return feed.daily_point_volume(read_table(spark, data_dir, POINT_ROWS))


def late_arriving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that arrived more than a day after they were recorded."""
    return feed.late_arriving_rows(read_table(spark, data_dir, POINT_ROWS))


def redelivered_point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows delivered again later."""
    return feed.redelivered_point_rows(read_table(spark, data_dir, POINT_ROWS))


def feed_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per device, channel and grid cell against the median."""
    return feed.key_skew(validate_point_rows(spark, data_dir))
