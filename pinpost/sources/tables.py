"""Reading the input tables of a data folder.

Each table is one parquet file or folder named ``<table>.parquet`` inside a
data folder.  Reading goes through ``spark.read.parquet`` so that filters and
column selections of the calling query reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POINT_ROWS = "point_rows"
UPLOAD_LINES = "upload_lines"
POSTCODE_CENTROIDS = "postcode_centroids"
LOOKUP_BATCHES = "lookup_batches"
LOOKUP_ATTEMPTS = "lookup_attempts"
GEOCODED_POINTS = "geocoded_points"

TABLES = (POINT_ROWS, UPLOAD_LINES, POSTCODE_CENTROIDS, LOOKUP_BATCHES, LOOKUP_ATTEMPTS, GEOCODED_POINTS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
