"""CSV folders and stored tables.

CSV is written with a header, double quotes escaped by doubling, edge spaces
kept, nulls as empty fields and empty strings as ``""``, so text with commas,
quotes, non-ASCII letters or edge spaces, nulls and doubles all read back
unchanged.  Reading binds columns by name against a schema and fails on a
header that does not match, instead of silently swapping columns.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pinpost.operators.validate import normalize_headers, require_coordinates

_FILES_AT_ONCE = 16
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, replace: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header.  An existing folder is
    replaced only with ``replace=True``; otherwise the write fails rather
    than remove anything.  ``single_file`` gathers the rows into one part
    file (small reports only)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite" if replace else "errorifexists").options(**_CSV_OPTIONS).csv(path)


# Reading compares every parsed value with ``nullValue``.  An unquoted empty
# field is reported as this sentinel (and so read as null), while a quoted
# empty field stays the empty string.
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a known schema; the
    header must name the schema's columns.  Nulls and empty strings stay
    distinct.  With ``multi_line``, text may hold line breaks, and each file of
    the folder is read by one task."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS).option("nullValue", _READ_NULL)
            .option("enforceSchema", "false").option("multiLine", str(multi_line).lower()).csv(path))


def _first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of each file at ``path``.  One small job per file stops after its first row, so
    the files aren't read through.  Raises ``ValueError`` for a file without any line."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(_FILES_AT_ONCE) as pool:
        lines = list(pool.map(lambda f: spark.read.text(f).first(), files))
    empty = [f for f, line in zip(files, lines) if line is None]
    if empty or not files:
        raise ValueError(f"no header in {empty or path}")
    return {f: line[0] for f, line in zip(files, lines)}


def scan_points_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read landed points from a CSV file or folder: every column as text, names
    trimmed and lower-cased.

    The files may differ in their columns and in the order of these; each value
    belongs to the column that its own file's header names, and a column that a
    file lacks is null there.  Raises ``ValueError`` if a file is empty, or its header
    lacks ``lat`` or ``lon`` or has names that collide.  Values are not
    parsed here; the validation step decides what is numeric.

    With ``multi_line``, fields may hold line breaks, and each file is read by one task.  Without
    it, large files are read by many tasks."""
    by_header: dict[str, list[str]] = {}
    for file, header in sorted(_first_lines(spark, path).items()):
        by_header.setdefault(header, []).append(file)
    parts = []
    for header, files in sorted(by_header.items()):
        names = next(csv.reader([header.lstrip("\ufeff")]), [])
        empty = normalize_headers(spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in names])))
        require_coordinates(empty)
        parts.append(spark.read.schema(empty.schema).options(**_CSV_OPTIONS).option("nullValue", _READ_NULL)
                     .option("multiLine", str(multi_line).lower()).csv(files))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def replace_table(df: DataFrame, table: str, path: str | None = None, jdbc_url: str | None = None,
                  jdbc_properties: dict | None = None) -> DataFrame:
    """Drop and recreate ``table`` with the rows of ``df`` and return it read
    back.  Nothing is appended or merged; a failed write raises, and the old
    table is already gone, so no report can describe an older run.

    With ``jdbc_url`` the table lives in that database instead, written with
    Spark's JDBC writer in overwrite mode (drop and create)."""
    spark = df.sparkSession
    if jdbc_url:
        df.write.jdbc(jdbc_url, table, mode="overwrite", properties=jdbc_properties or {})
        return scan_table(spark, table, jdbc_url, jdbc_properties)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def scan_table(spark: SparkSession, table: str, jdbc_url: str | None = None,
               jdbc_properties: dict | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a stored table: a Spark table, or a JDBC table read in
    ``num_partitions`` parallel slices of ``partition_column`` when given."""
    if not jdbc_url:
        return spark.table(table)
    if partition_column:
        return spark.read.jdbc(jdbc_url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=jdbc_properties or {})
    return spark.read.jdbc(jdbc_url, table, properties=jdbc_properties or {})
