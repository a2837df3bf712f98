"""Enrichment from a growing attempt log.

Attempts are classified and parsed in Spark as they arrive (the request log
is a static side).  A small per-batch state -- the attempt numbers seen and
whether the batch was emitted -- decides when a batch is finished: at its
first acceptable attempt, or after five distinct attempt numbers.  The batch
is then emitted once, with the answered items of its lowest acceptable
attempt in the micro-batch, or with its request points padded with nulls.
The state is kept in the checkpoint, so a restart never emits a batch twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pinpost.operators.lookup import MAX_ATTEMPTS, classify_attempts, request_rows
from pinpost.session import scratch_path, ship_package
from pinpost.sources.tables import LOOKUP_ATTEMPTS, LOOKUP_BATCHES, read_table
from pinpost.streaming.sources import read_table_stream, run_until_caught_up

OUTPUT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("admin_district", T.StringType()),
    T.StructField("nhs_ha", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("ok", T.BooleanType()),
])
STATE = T.StructType([
    T.StructField("emitted", T.BooleanType()),
    T.StructField("attempts", T.StringType()),
])
_ROW_FIELDS = [f.name for f in OUTPUT.fields if f.name not in ("batch_id", "ok")]


def attempt_events(attempts: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per arriving attempt: its number, whether it is acceptable,
    the enriched rows it would give (``answer``) and the request points of
    its batch (``padding``), both as arrays of row structs."""
    # Attempt numbers are kept as a set, so repeated log rows need no state of their own.
    c = classify_attempts(attempts, batches, drop_repeats=False)
    requests = batches.select("batch_id", request_rows("request").alias("padding"))
    return c.select("batch_id", "attempt", "acceptable", "answer").join(requests, "batch_id", "left")


def _finish_batches(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    emitted, seen = (state.get if state.exists else (False, ""))
    if emitted:
        for _ in events:
            pass
        return
    attempts = {int(a) for a in seen.split(",") if a}
    chosen = None
    padding = None
    for pdf in events:
        attempts.update(int(a) for a in pdf["attempt"].dropna())
        ok = pdf[pdf["acceptable"].fillna(False)]
        if len(ok):
            best = ok.sort_values("attempt").iloc[0]
            if chosen is None or best["attempt"] < chosen["attempt"]:
                chosen = best
        if padding is None and len(pdf):
            padding = pdf["padding"].iloc[0]
    rows, flag = None, None
    if chosen is not None:
        rows, flag = chosen["answer"], True
    elif len(attempts) >= MAX_ATTEMPTS:
        rows, flag = padding, False
    if flag is None:
        state.update((False, ",".join(str(a) for a in sorted(attempts))))
        return
    state.update((True, ""))
    records = [dict(zip(_ROW_FIELDS, (r[f] for f in _ROW_FIELDS))) for r in (rows if rows is not None else [])]
    out = pd.DataFrame(records, columns=_ROW_FIELDS)
    out.insert(0, "batch_id", key[0])
    out["ok"] = flag
    yield out.astype({"batch_id": "int64", "position": "int32"})


def finished_batch_rows(attempts: DataFrame, batches: DataFrame) -> DataFrame:
    """Enriched rows of each batch, emitted once when the batch finishes."""
    ship_package(attempts.sparkSession)
    events = attempt_events(attempts, batches)
    return events.groupBy("batch_id").applyInPandasWithState(
        _finish_batches, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)


def start_lookup_log_enrichment(attempts: DataFrame, batches: DataFrame, table_path: str, checkpoint_path: str,
                                available_now: bool = False) -> StreamingQuery:
    """Append the rows of finished batches to ``table_path`` (file sink,
    exactly once)."""
    writer = (finished_batch_rows(attempts, batches).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def stream_lookup_log_enrichment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the attempt log of ``data_dir`` into enriched rows until caught
    up and return them."""
    out_dir = (out_dir or scratch_path(spark, "stream_lookup")).rstrip("/")
    attempts = read_table_stream(spark, data_dir, LOOKUP_ATTEMPTS)
    batches = read_table(spark, data_dir, LOOKUP_BATCHES)
    run_until_caught_up(start_lookup_log_enrichment(attempts, batches, f"{out_dir}/rows", f"{out_dir}/checkpoint",
                                                    available_now=True))
    return spark.read.schema(OUTPUT).parquet(f"{out_dir}/rows")
