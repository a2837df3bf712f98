"""Queries over uploaded CSV files: header checks, parsing, validation,
enrichment and the per-file load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpost.operators import spatial
from pinpost.functions.coordinates import parse_coordinate
from pinpost.operators.validate import keep_numeric_coordinates, reject_reason
from pinpost.plans.jobs import write_reports
from pinpost.session import scratch_path, write_and_read
from pinpost.sources.files import replace_table
from pinpost.sources.tables import POSTCODE_CENTROIDS, UPLOAD_LINES, read_table
from pinpost.sources.uploads import load_uploads, upload_headers

_VALID_KEYS = ["upload_id", "latitude", "longitude", "source", "device_id", "recorded_at", "note"]


def check_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload's normalized header, whether it is usable, and why not."""
    return upload_headers(read_table(spark, data_dir, UPLOAD_LINES))


def load_upload_files(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Rows of text fields of every usable uploaded file.

    The load writes its log first: unusable files with their reason to
    ``<log_dir>/quarantine`` and data lines per file to ``<log_dir>/line_counts``
    (a fresh folder under the checkpoint folder when ``log_dir`` is not given)."""
    loaded = load_uploads(read_table(spark, data_dir, UPLOAD_LINES))
    log_dir = (log_dir or scratch_path(spark, "upload_load")).rstrip("/")
    loaded.rejected_files.write.parquet(f"{log_dir}/quarantine")
    loaded.line_counts.write.parquet(f"{log_dir}/line_counts")
    return loaded.rows


def validate_uploaded_rows(rows: DataFrame) -> DataFrame:
    """Numeric coordinates parsed; rows repeated within one upload dropped."""
    parsed = keep_numeric_coordinates(rows.drop("line_no"))
    return parsed.select(*_VALID_KEYS).dropDuplicates()


def validate_upload_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated points of the uploaded files, one per distinct row per upload."""
    return validate_uploaded_rows(load_upload_files(spark, data_dir))


def enrich_upload_points(spark: SparkSession, data_dir: str, radius_m: float = 100.0,
                         log_dir: str | None = None) -> DataFrame:
    """Validated upload points with their nearest postcode, keeping the upload;
    unusable files are quarantined as ``load_upload_files`` does."""
    points = validate_uploaded_rows(load_upload_files(spark, data_dir, log_dir))
    enriched = spatial.attach_nearest_postcode(points.select("upload_id", "latitude", "longitude"),
                                               read_table(spark, data_dir, POSTCODE_CENTROIDS), radius_m)
    return enriched.select("upload_id", "latitude", "longitude", "postcode", *spatial.ATTRIBUTES, "distance")


def upload_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: usable or not, data lines, and the lines kept or dropped
    (missing coordinate, not numeric, duplicate).

    One pass over the parsed rows: they are grouped by upload, reason and
    parsed values (rejected rows by upload and reason only), so valid rows
    are the numeric groups and duplicates the surplus inside them."""
    lines = read_table(spark, data_dir, UPLOAD_LINES)
    loaded = load_uploads(lines)
    reason = reject_reason()
    lat, lon = parse_coordinate("lat"), parse_coordinate("lon")
    others = ["source", "device_id", "recorded_at", "note"]
    keyed = loaded.rows.select(
        "upload_id", reason.alias("reason"), lat.alias("latitude"), lon.alias("longitude"),
        *[F.when(reason.isNull(), F.col(c)).alias(c) for c in others])
    groups = keyed.groupBy("upload_id", "reason", "latitude", "longitude", *others).agg(F.count(F.lit(1)).alias("n"))
    valid = F.col("reason").isNull()
    per_upload = groups.groupBy("upload_id").agg(
        F.count_if(valid).alias("valid_rows"),
        F.sum(F.when(F.col("reason") == "missing", F.col("n")).otherwise(0)).alias("dropped_missing"),
        F.sum(F.when(F.col("reason") == "not_numeric", F.col("n")).otherwise(0)).alias("dropped_non_numeric"),
        F.sum(F.when(valid, F.col("n") - 1).otherwise(0)).alias("dropped_duplicate"))
    heads = upload_headers(lines).select("upload_id", "file_name", "usable")
    out = heads.join(loaded.line_counts, "upload_id", "left").join(per_upload, "upload_id", "left")

    def count(c: str):
        return F.when(F.col("usable"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c)

    return out.select("upload_id", "file_name", "usable",
                      F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
                      count("valid_rows"), count("dropped_missing"), count("dropped_non_numeric"),
                      count("dropped_duplicate"))


def upload_status(lines: DataFrame) -> DataFrame:
    """Per upload its ``status`` and ``repeat_of``: ``unusable`` by its header, ``repeat``
    if an upload with a smaller id has exactly the same lines, else ``loaded``.

    Files are compared by their number of lines and two sums of line hashes, so no
    file is gathered, and the order of lines in the table doesn't matter."""
    line = [F.col("line_no"), F.col("text"), F.col("text").isNull()]
    digest = [F.sum(F.xxhash64(*own).cast("decimal(38,0)")).alias(name) for name, own in
              (("_a", line), ("_b", [F.lit("line"), *reversed(line)]))]
    files = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n"), *digest)
    usable = upload_headers(lines).groupBy("upload_id").agg(F.bool_and("usable").alias("usable"))
    files = write_and_read(files.join(usable, "upload_id", "left"), "upload-digests")
    firsts = files.groupBy("_n", "_a", "_b").agg(F.min("upload_id").alias("first_id"))
    usable, repeat = F.coalesce("usable", F.lit(False)), F.col("first_id") < F.col("upload_id")
    return files.join(firsts, ["_n", "_a", "_b"]).select(
        "upload_id", F.when(~usable, "unusable").when(repeat, "repeat").otherwise("loaded").alias("status"),
        F.when(usable & repeat, F.col("first_id")).alias("repeat_of"))


def run_upload_enrichment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              table: str = "enriched_uploads", radius_m: float = 100.0) -> DataFrame:
    """The whole run over uploaded files: quarantine unusable ones, skip those uploaded
    before, enrich the rest, replace ``table`` with their rows and write both reports
    from it.  Returns one row per upload with its status and its stored and matched rows."""
    out_dir = (out_dir or scratch_path(spark, "upload_run")).rstrip("/")
    lines = read_table(spark, data_dir, UPLOAD_LINES)
    status = write_and_read(upload_status(lines), "upload-status")
    new = status.where("status = 'loaded'").select("upload_id")
    upload_headers(lines).where("not usable").select("upload_id", "file_name", "reason") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    points = validate_uploaded_rows(load_uploads(lines.join(new, "upload_id", "left_semi")).rows)
    enriched = spatial.attach_nearest_postcode(points.select("upload_id", "latitude", "longitude"),
                                               read_table(spark, data_dir, POSTCODE_CENTROIDS), radius_m)
    stored = replace_table(enriched.select("upload_id", "latitude", "longitude", "postcode", *spatial.ATTRIBUTES, "distance"),
                           table, f"{out_dir}/table")
    write_reports(stored, out_dir, replace=True)
    counts = stored.groupBy("upload_id").agg(F.count(F.lit(1)).alias("stored"), F.count("postcode").alias("matched"))
    return status.join(counts, "upload_id", "left").select(
        "upload_id", "status", "repeat_of", F.coalesce("stored", F.lit(0)).alias("stored_rows"),
        F.coalesce("matched", F.lit(0)).alias("matched_rows"))
