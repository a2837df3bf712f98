"""Queries over the postcode gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinpost.operators import gazetteer
from pinpost.sources.tables import POSTCODE_CENTROIDS, read_table


def gazetteer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer rows that can never match or repeat a postcode."""
    return gazetteer.gazetteer_problems(read_table(spark, data_dir, POSTCODE_CENTROIDS))


def colocated_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates shared by several postcodes."""
    return gazetteer.colocated_postcodes(read_table(spark, data_dir, POSTCODE_CENTROIDS))


def postcode_density_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes per square kilometre of each district, to size search radii."""
    return gazetteer.district_density(read_table(spark, data_dir, POSTCODE_CENTROIDS))
