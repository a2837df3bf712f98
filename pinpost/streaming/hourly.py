"""Hourly postcode counts over the landed-row stream.

Counts are additive, so each micro-batch writes the counts of its own rows and
readers add them up.  No watermark closes a window: a row counts by its own
times alone, and neither the order of arrival nor a device with a wrong clock can
drop another row.

Final counts come from a second, small table per micro-batch: the counts of the windows
that are still open.  A batch reads that of the batch before and never the whole history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinpost.operators import spatial
from pinpost.operators.validate import keep_numeric_coordinates
from pinpost.session import path_exists, scratch_path
from pinpost.sources.tables import POINT_ROWS, POSTCODE_CENTROIDS, read_table
from pinpost.streaming.enrich import dedup_stream
from pinpost.streaming.sources import read_table_stream, run_until_caught_up


MAX_LATENESS_HOURS = 48


def on_time_matches(points: DataFrame, gazetteer: DataFrame, radius_m: float = 100.0,
                    max_lateness_hours: int = MAX_LATENESS_HOURS) -> DataFrame:
    """Matched points that landed at most ``max_lateness_hours`` after they were
    recorded: ``recorded_at``, ``received_at`` and ``postcode``.  Rows equal to one
    seen before in the stream are dropped; their keys are the checkpointed state."""
    on_time = points.where(
        F.col("recorded_at").isNotNull()
        & (F.unix_micros("received_at") - F.unix_micros("recorded_at") <= max_lateness_hours * 3_600_000_000))
    valid = dedup_stream(keep_numeric_coordinates(on_time))
    matched = spatial.attach_nearest_postcode(valid, gazetteer, radius_m, attributes=[])
    return matched.where(F.col("postcode").isNotNull()).select("recorded_at", "received_at", "postcode")


def start_hourly_counts(matches: DataFrame, out_path: str, checkpoint_path: str, available_now: bool = False,
                        final_path: str | None = None) -> StreamingQuery:
    """Count each micro-batch of ``on_time_matches`` per UTC hour and postcode into
    its own ``epoch=N`` folder, which a replayed batch replaces.

    With ``final_path``, the counts of every window that has closed since the batch before are written there,
    once.  That needs rows to be streamed in the order in which they landed; one that comes after its window was
    closed is still in ``hourly_counts``."""
    def write(batch: DataFrame, epoch: int) -> None:
        (batch.groupBy(F.window("recorded_at", "1 hour"), "postcode")
         .agg(F.count(F.lit(1)).alias("points"), F.max("received_at").alias("received_at"))
         .select("window", "postcode", "points", "received_at")
         .write.mode("overwrite").parquet(f"{out_path}/epoch={epoch}"))
        if final_path:
            close_windows(batch.sparkSession, out_path, final_path, epoch)

    writer = matches.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


COUNTS = "window struct<start: timestamp, end: timestamp>, postcode string, points long, received_at timestamp"


def _written(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(f"{COUNTS}, epoch long").parquet(out_path)


def close_windows(spark: SparkSession, out_path: str, final_path: str, epoch: int,
                  max_lateness_hours: int = MAX_LATENESS_HOURS) -> None:
    """Write the final counts of the windows that batch ``epoch`` closed, and the counts of those still open.

    A window closes ``max_lateness_hours`` before the latest landing time so far.  The row that landed last
    is at most that late itself, so its window is open and carries this time on to the next batch.  The first batch
    to find no table of open windows begins with all counts written before."""
    opened = f"{out_path}-open"
    if epoch and path_exists(spark, f"{opened}/epoch={epoch - 1}/_SUCCESS"):
        earlier = spark.read.schema(COUNTS).parquet(f"{opened}/epoch={epoch - 1}")
    else:
        earlier = _written(spark, out_path).where(F.col("epoch") < epoch).drop("epoch")
    new = spark.read.schema(COUNTS).parquet(f"{out_path}/epoch={epoch}")
    late = F.lit(max_lateness_hours * 3_600_000_000)
    before, latest = (df.agg(F.unix_micros(F.max("received_at")) - late).first()[0] for df in (earlier, new))
    now = max((t for t in (before, latest) if t is not None), default=None)
    end = F.unix_micros("window.end")
    counts = earlier.unionByName(new)
    if before is not None:  # rows of windows that were closed before come too late
        counts = counts.where(end > before)
    merged = counts.groupBy("window", "postcode").agg(F.sum("points").alias("points"), F.max("received_at").alias("received_at"))
    closed = end <= F.lit(now).cast("long")
    merged.where(~closed).write.mode("overwrite").parquet(f"{opened}/epoch={epoch}")
    _summed(merged.where(closed)).write.mode("overwrite").parquet(f"{final_path}/epoch={epoch}")


def hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The count of every (window, postcode) so far."""
    return _summed(_written(spark, out_path))


def _summed(written: DataFrame) -> DataFrame:
    return (written.groupBy("window", "postcode").agg(F.sum("points").alias("points"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "postcode", "points"))


def final_hourly_counts(spark: SparkSession, out_path: str, landed_until: datetime,
                        max_lateness_hours: int = MAX_LATENESS_HOURS) -> DataFrame:
    """The counts that no further row can change, once every row received up to
    ``landed_until`` has been streamed: those of windows that ended more than
    ``max_lateness_hours`` before."""
    closed = F.lit(landed_until) - F.make_dt_interval(hours=F.lit(max_lateness_hours))
    return hourly_counts(spark, out_path).where(F.col("window_end") <= closed)


def stream_postcode_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  radius_m: float = 100.0) -> DataFrame:
    """Run the hourly counts over the landed rows of ``data_dir`` until caught
    up and return the current counts.  Final counts go to ``<out_dir>/final`` as windows close."""
    out_dir = (out_dir or scratch_path(spark, "stream_hourly")).rstrip("/")
    counts = on_time_matches(read_table_stream(spark, data_dir, POINT_ROWS),
                             read_table(spark, data_dir, POSTCODE_CENTROIDS), radius_m)
    run_until_caught_up(start_hourly_counts(counts, f"{out_dir}/counts", f"{out_dir}/checkpoint", True, f"{out_dir}/final"))
    return hourly_counts(spark, f"{out_dir}/counts")
