"""Streaming sources over table folders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pinpost.sources.tables import table_path


def _exact_glob(path: str) -> str:
    """A glob matching exactly ``path``: the file source takes a folder or a
    glob, so a table stored as one file is read through a one-name glob."""
    escaped = re.sub(r"([\[\]*?{}])", r"\\\1", path)
    return escaped[:-1] + f"[{escaped[-1]}]"


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of one table of ``data_dir`` as they arrive.
    The schema is taken from the files present when the stream starts."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_exact_glob(path))


def read_folder_stream(spark: SparkSession, folder: str, schema,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` to finish, raising the
    failure of any of them."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
