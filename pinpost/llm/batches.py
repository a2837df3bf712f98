"""Helpers shared by the operators that run Python on Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pinpost.session import scratch_path, ship_package

# Text bytes handled at once by a Python worker, beside the Arrow batch itself.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps,
    and tasks repeated after a lost executor, don't compute it again."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about SLICE_BYTES in each; a longer
    single text stays whole."""
    for batch in batches:
        sizes = batch.column(column).nbytes
        step = max(1, batch.num_rows * SLICE_BYTES // max(1, sizes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def in_sections(df: DataFrame, key: str, count: int, name: str) -> DataFrame:
    """``df`` with an integer column ``name`` that cuts the order by ``key`` (double)
    into at most ``count`` sections of about equal numbers of rows."""
    ends = df.approxQuantile(key, [i / count for i in range(1, count)], 0.1 / count) if count > 1 else []
    if not ends:
        return df.withColumn(name, F.lit(0))
    cut = Bucketizer(splits=[-math.inf, *sorted(set(ends)), math.inf], inputCol=key, outputCol=name)
    return cut.transform(df).withColumn(name, F.col(name).cast("int"))


def append_columns(df: DataFrame, text: str, fields: list[StructField],
                   compute: Callable[[list[str]], list[Iterable]]) -> DataFrame:
    """``df`` with new columns computed from the column ``text``.

    ``compute`` gets a list of texts (null: empty) and returns one sequence for
    each field.  A column of ``df`` that has a new column's name, in any case,
    is replaced.  Rows are neither moved nor dropped."""
    ship_package(df.sparkSession)
    taken = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken or f.name == text]
    names = [f.name for f in kept if f.name.lower() not in taken]
    schema = StructType([f for f in kept if f.name in names] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            new = compute([t or "" for t in part.column(text).to_pylist()])
            arrays = [part.column(n) for n in names]
            arrays += [pa.array(v, type=_arrow_type(f)) for v, f in zip(new, fields, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])

    return df.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, schema)


def keep_rows(df: DataFrame, text: str, keep: Callable[[list[str]], Iterable[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``keep``, given a list of texts (null: empty),
    is true.  Rows aren't moved, and columns are unchanged."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            wanted = keep([t or "" for t in part.column(text).to_pylist()])
            yield part.filter(pa.array([bool(w) for w in wanted], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def _arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)
