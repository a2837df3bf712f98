"""Continuous enrichment of landed points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinpost.functions.coordinates import zero_signless
from pinpost.operators import spatial
from pinpost.operators.validate import coordinate_rejects, keep_numeric_coordinates
from pinpost.schemas import ENRICHED_COLUMNS
from pinpost.session import scratch_path
from pinpost.sources.tables import POINT_ROWS, POSTCODE_CENTROIDS, read_table
from pinpost.streaming.sources import read_table_stream, run_until_caught_up


def dedup_stream(rows: DataFrame, text_columns: tuple[str, ...] = ("note",)) -> DataFrame:
    """Drop rows equal in every column to one seen before in the stream.

    Long free-text columns enter the deduplication key as SHA-256 digests,
    so the state keeps 32 bytes for them however long the text is.  Coordinates
    of -0 become 0, which streaming deduplication would tell apart."""
    digests = {f"_{c}_key": F.sha2(F.col(c), 256) for c in text_columns if c in rows.columns}
    keys = [c for c in rows.columns if c not in text_columns] + list(digests)
    signless = {c: zero_signless(c) for c in ("latitude", "longitude") if c in rows.columns}
    return rows.withColumns(signless | digests).dropDuplicates(keys).drop(*digests)


def enriched_point_stream(points: DataFrame, gazetteer: DataFrame, radius_m: float = 100.0,
                          keep_columns: bool = False) -> DataFrame:
    """Validate and enrich a stream of landed rows.

    Rows equal in every column to one already seen are dropped (the
    deduplication state lives in the checkpoint); the gazetteer is a static
    side, joined by grid cell as in the batch job."""
    valid = dedup_stream(keep_numeric_coordinates(points))
    enriched = spatial.attach_nearest_postcode(valid, gazetteer, radius_m)
    return enriched if keep_columns else enriched.select(*ENRICHED_COLUMNS)


def start_point_enrichment(points: DataFrame, gazetteer: DataFrame, table_path: str, quarantine_path: str,
                           checkpoint_path: str, radius_m: float = 100.0,
                           available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two queries on the landed-row stream: enriched rows appended to
    ``table_path`` and rows dropped for their coordinates (with the reason)
    appended to ``quarantine_path``.  Both use the file sink, whose commit log
    in the checkpoint makes every row land exactly once across restarts."""
    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_path}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(path)

    enriched = start(enriched_point_stream(points, gazetteer, radius_m), table_path, "enriched")
    rejected = start(coordinate_rejects(points), quarantine_path, "quarantine")
    return enriched, rejected


def stream_enrich_points(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         radius_m: float = 100.0) -> DataFrame:
    """Stream the landed rows of ``data_dir`` through validation and
    enrichment until caught up, and return the enriched table written."""
    out_dir = (out_dir or scratch_path(spark, "stream_enrich")).rstrip("/")
    points = read_table_stream(spark, data_dir, POINT_ROWS)
    queries = start_point_enrichment(points, read_table(spark, data_dir, POSTCODE_CENTROIDS),
                                     f"{out_dir}/enriched", f"{out_dir}/quarantine", f"{out_dir}/checkpoint",
                                     radius_m, available_now=True)
    run_until_caught_up(*queries)
    return spark.read.parquet(f"{out_dir}/enriched").select(*[F.col(c) for c in ENRICHED_COLUMNS])
