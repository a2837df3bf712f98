"""Queries that follow each device's points in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinpost.operators import paths
from pinpost.operators.validate import keep_numeric_coordinates
from pinpost.sources.tables import POINT_ROWS, POSTCODE_CENTROIDS, read_table


def device_stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each device stayed within 200 metres of a point."""
    return paths.stay_points(keep_numeric_coordinates(read_table(spark, data_dir, POINT_ROWS)))


def smoothed_device_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A postcode for each point that fits the device's whole path."""
    return paths.smooth_postcodes(keep_numeric_coordinates(read_table(spark, data_dir, POINT_ROWS)),
                                  read_table(spark, data_dir, POSTCODE_CENTROIDS))


def device_travel_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of a device too fast for any vehicle, to find shared or forged device ids."""
    return paths.impossible_moves(keep_numeric_coordinates(read_table(spark, data_dir, POINT_ROWS)))
