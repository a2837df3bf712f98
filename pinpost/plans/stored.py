"""Reports over the stored enriched table ``geocoded_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinpost.operators import dependencies, reports
from pinpost.schemas import ENRICHED_COLUMNS
from pinpost.sources.tables import GEOCODED_POINTS, read_table


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GEOCODED_POINTS)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored enriched table."""
    return reports.row_count(_stored(spark, data_dir))


def postcode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per postcode of the stored enriched table."""
    return reports.postcode_frequency(_stored(spark, data_dir))


def top_postcodes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` postcodes with the most stored rows."""
    return reports.top_postcodes(_stored(spark, data_dir), k)


def quality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row quality report of the stored enriched table."""
    return reports.quality_stats(_stored(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of postcode, country, latitude and longitude."""
    return reports.null_counts(_stored(spark, data_dir))


def null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null shares (percent, 2 decimals) of the key columns."""
    return reports.null_percentages(_stored(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded null shares, distinct postcodes and mean distance."""
    return reports.coverage_summary(_stored(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored rows ordered by every column, nulls last."""
    return reports.preview_rows(_stored(spark, data_dir), ENRICHED_COLUMNS, n)


def quality_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report as one row per metric."""
    return reports.quality_stats_long(reports.quality_stats(_stored(spark, data_dir)))


def quality_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charted pairs of the quality report."""
    return reports.quality_series(reports.quality_stats(_stored(spark, data_dir)))


def approx_distinct_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct postcodes of the stored table."""
    return reports.approx_distinct_postcodes(_stored(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of match distance."""
    return reports.approx_distance_quantiles(_stored(spark, data_dir))


def approx_top_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes with at least 0.15% of the stored postcode rows."""
    return reports.heavy_hitter_postcodes(_stored(spark, data_dir))


def attribute_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the stored enriched table determine others, with at most 1% of exceptions."""
    return dependencies.attribute_dependencies(_stored(spark, data_dir).select(*ENRICHED_COLUMNS))
