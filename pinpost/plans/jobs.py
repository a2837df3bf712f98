"""Batch jobs that store results: the CSV export, the enriched table, the
two reports, and the whole enrichment runs.

Every job takes its output locations as arguments.  When none is given the
outputs go to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinpost.functions.calendar import utc_date
from pinpost.functions.coordinates import zero_signless
from pinpost.operators import lookup, reports, spatial
from pinpost.operators.skew import lookup as lookup_rows
from pinpost.operators.validate import keep_numeric_coordinates, validate_points
from pinpost.schemas import ENRICHED, ENRICHED_COLUMNS, QUALITY_STATS, TOP_POSTCODES
from pinpost.session import path_exists, scratch_path, write_and_read
from pinpost.sources.files import read_csv, replace_table, scan_points_csv, write_csv
from pinpost.sources.tables import GEOCODED_POINTS, POINT_ROWS, POSTCODE_CENTROIDS, read_table

log = logging.getLogger("pinpost")

ENRICHED_TABLE = "enriched_postcodes"
TOP_REPORT = "top_postcodes.csv"
QUALITY_REPORT = "quality_stats.csv"
ENRICHED_EXPORT = "enriched_postcodes.csv"


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENRICHED.fields])


def export_enriched_csv(spark: SparkSession, data_dir: str, out_path: str | None = None,
                        radius_m: float = 100.0, replace: bool = True) -> DataFrame:
    """Write the enriched points as a CSV folder with a header and return it
    read back with the seven typed columns.  Earlier contents of ``out_path`` are
    replaced unless ``replace`` is false; without a path a fresh folder is used."""
    from pinpost.plans.enrichment import reverse_geocode_points

    out_path = out_path or scratch_path(spark, ENRICHED_EXPORT)
    write_csv(_typed(reverse_geocode_points(spark, data_dir, radius_m)), out_path, replace=replace)
    return read_csv(spark, out_path, ENRICHED)


def replace_geocoded_table(spark: SparkSession, data_dir: str, table: str = ENRICHED_TABLE,
                           path: str | None = None, radius_m: float = 100.0) -> DataFrame:
    """Store the enriched points as ``table``, replacing whatever it held,
    and return the table read back."""
    from pinpost.plans.enrichment import reverse_geocode_points

    path = path or scratch_path(spark, table)
    return replace_table(_typed(reverse_geocode_points(spark, data_dir, radius_m)), table, path)


def write_reports(stored: DataFrame, out_dir: str, k: int = 10, replace: bool = False) -> tuple[str, str]:
    """Write the top-``k`` postcodes and the quality figures of a stored
    enriched table, each as a one-file CSV report; returns both paths."""
    top_path, quality_path = f"{out_dir.rstrip('/')}/{TOP_REPORT}", f"{out_dir.rstrip('/')}/{QUALITY_REPORT}"
    write_csv(reports.top_postcodes(stored, k), top_path, single_file=True, replace=replace)
    write_csv(reports.quality_stats(stored), quality_path, single_file=True, replace=replace)
    return top_path, quality_path


def generate_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     table: str | None = None, replace: bool = False) -> DataFrame:
    """Report on the stored enriched table (``table`` if named, else
    ``geocoded_points`` of ``data_dir``): write both reports and return the
    top-postcodes report."""
    stored = spark.table(table) if table else read_table(spark, data_dir, GEOCODED_POINTS)
    top_path, _ = write_reports(stored, out_dir or scratch_path(spark, "reports"), replace=replace)
    return read_csv(spark, top_path, TOP_POSTCODES)


def reload_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate both reports, then read them back as typed tables, as the
    analysis notebook does; returns the top-postcodes report."""
    out_dir = out_dir or scratch_path(spark, "reports")
    generate_reports(spark, data_dir, out_dir)
    top = read_csv(spark, f"{out_dir}/{TOP_REPORT}", TOP_POSTCODES)
    quality = read_csv(spark, f"{out_dir}/{QUALITY_REPORT}", QUALITY_STATS)
    if quality.count() != 1:
        raise RuntimeError("the quality report must hold exactly one row")
    return top


def _check_outputs(spark: SparkSession, out_dir: str, replace: bool) -> None:
    """Fail before anything is replaced if a run would stop half-way at an output
    of an earlier one, leaving a new table beside old reports."""
    found = [n for n in (ENRICHED_EXPORT, TOP_REPORT, QUALITY_REPORT) if path_exists(spark, f"{out_dir}/{n}")]
    if found and not replace:
        raise FileExistsError(f"{out_dir} already holds {found}; pass replace=True to replace them")


def run_enrichment(points_raw: DataFrame, gazetteer: DataFrame, out_dir: str, table: str = ENRICHED_TABLE,
                   radius_m: float = 100.0, table_path: str | None = None, replace: bool = False) -> DataFrame:
    """The whole batch run over landed rows (``lat``, ``lon`` text and
    other columns).

    Validates the rows (counting raw rows at load), attaches the nearest
    postcode within ``radius_m``, replaces ``table`` with the enriched rows,
    exports them as a CSV folder and writes both reports from the stored table.
    The enrichment runs once: the table write materializes it and every other
    output reads the table.  A failed table write raises before any report is
    written.  Outputs already in ``out_dir`` are replaced only with
    ``replace=True``.  Returns the quality figures as written."""
    spark = points_raw.sparkSession
    out_dir = out_dir.rstrip("/")
    _check_outputs(spark, out_dir, replace)
    loaded = Observation("load")
    enriched = _typed(spatial.reverse_geocode(validate_points(points_raw, loaded), gazetteer, radius_m))
    stored = replace_table(enriched, table, table_path or f"{out_dir}/table")
    log.info("loaded %s raw rows", loaded.get.get("raw_rows"))
    write_csv(stored, f"{out_dir}/{ENRICHED_EXPORT}", replace=replace)
    _, quality_path = write_reports(stored, out_dir, replace=replace)
    return read_csv(spark, quality_path, QUALITY_STATS)


def run_enrichment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       table: str = ENRICHED_TABLE, radius_m: float = 100.0, replace: bool = True) -> DataFrame:
    """``run_enrichment`` over the landed rows and gazetteer of ``data_dir``.  A
    repeated run replaces table, CSV and reports alike."""
    return run_enrichment(read_table(spark, data_dir, POINT_ROWS), read_table(spark, data_dir, POSTCODE_CENTROIDS),
                          out_dir or scratch_path(spark, "run"), table, radius_m, replace=replace)


def run_csv_enrichment(spark: SparkSession, csv_path: str, gazetteer_path: str, out_dir: str,
                       table: str = ENRICHED_TABLE, radius_m: float = 100.0, replace: bool = True,
                       multi_line: bool = True) -> DataFrame:
    """``run_enrichment`` over a CSV file or folder of landed points (any
    header case and padding; ``lat`` and ``lon`` required) and a parquet
    gazetteer.  A repeated run replaces table, CSV and reports alike.  Turn ``multi_line`` off
    for large files without line breaks in their fields: then many tasks read each file."""
    return run_enrichment(scan_points_csv(spark, csv_path, multi_line), spark.read.parquet(gazetteer_path), out_dir, table,
                          radius_m, replace=replace)


def run_lookup_enrichment(points_raw: DataFrame, transport: Callable[[str, float], tuple[int, str]],
                          out_dir: str, table: str = ENRICHED_TABLE, run_id: int = 1,
                          concurrency: int | None = None, sleep: Callable[[float], None] | None = None,
                          replace: bool = False) -> DataFrame:
    """The batch run with a lookup service instead of the gazetteer join.

    Validated points are packed into requests of at most 100 points and
    written; every request is posted with retries, in waves whose attempts are
    appended to the attempt log as each ends; the log is read back and turned into enriched rows
    (accepted answers, or request points padded with nulls when a batch failed
    five times); the table is replaced and both reports are written from it.
    Each run keeps its requests and attempts in a folder of its own below
    ``out_dir``, so no earlier answer can enter.  Returns the quality figures as
    written."""
    spark = points_raw.sparkSession
    out_dir = out_dir.rstrip("/")
    _check_outputs(spark, out_dir, replace)
    run_dir = f"{out_dir}/lookup-{uuid.uuid4().hex[:12]}"
    requests = (lookup.batch_requests(validate_points(points_raw))
                .select(F.col("batch_no").alias("batch_id"), F.lit(run_id).cast("long").alias("run_id"),
                        F.current_timestamp().alias("created_at"), "request"))
    requests.write.parquet(f"{run_dir}/requests")
    batches = spark.read.parquet(f"{run_dir}/requests")
    kwargs = {"sleep": sleep} if sleep else {}
    logged = lookup.send_logged(batches, f"{run_dir}/attempts", transport, concurrency=concurrency, **kwargs)
    enriched = _typed(lookup.enrich_from_log(batches, logged).select(*ENRICHED_COLUMNS))
    stored = replace_table(enriched, table, f"{out_dir}/table")
    write_csv(stored, f"{out_dir}/{ENRICHED_EXPORT}", replace=replace)
    _, quality_path = write_reports(stored, out_dir, replace=replace)
    return read_csv(spark, quality_path, QUALITY_STATS)


def run_cached_lookup(points_raw: DataFrame, transport: Callable[[str, float], tuple[int, str]], out_dir: str,
                      concurrency: int | None = None, sleep: Callable[[float], None] | None = None) -> DataFrame:
    """The daily run with a lookup service that is never asked the same thing twice.

    Validates the landed rows of one arrival day or several, requests the coordinates that the cache in ``out_dir``
    lacks, each once, and adds their answers to it, misses included.  The points of a request that failed
    five times are stored with null attributes and not cached, so the next run asks for them again.
    Each row is stored under its ``day`` in ``out_dir/table``, where these days' rows are replaced and all others stay, and both
    reports are written from the stored table.

    Returns per day the ``stored_rows``, the ``matched_rows`` among them, the distinct ``coordinates``, how
    many of these were ``cached``, by an earlier day or run, and how many this run ``requested``."""
    spark = points_raw.sparkSession
    out_dir = out_dir.rstrip("/")
    run_dir, cache_path = f"{out_dir}/runs/{uuid.uuid4().hex[:12]}", f"{out_dir}/cache"
    pair, attributes = ["latitude", "longitude"], list(lookup.NULL_ATTRIBUTES)
    count = F.count(F.lit(1)).alias("rows")
    landed, added = Observation("points"), Observation("coordinates")
    points = write_and_read(validate_points(points_raw.withColumn("day", utc_date("received_at"))).select(
        *[zero_signless(c).alias(c) for c in pair], "day").observe(landed, count, F.collect_set("day").alias("days")), "cached-run-points")

    def cached() -> DataFrame:
        return spark.read.schema(", ".join(f"{c} double" for c in pair) + ", " + ", ".join(
            f"{n} {t}" for n, t in lookup.NULL_ATTRIBUTES.items())).parquet(cache_path)

    coordinates = points.groupBy(*pair).agg(F.min("day").alias("day"))
    new = coordinates.join(cached(), pair, "left_anti") if path_exists(spark, cache_path) else coordinates
    new.observe(added, count).write.parquet(f"{run_dir}/coordinates")
    new = spark.read.parquet(f"{run_dir}/coordinates")
    (lookup.batch_requests(new.select(*pair), total=added.get["rows"])
     .select(F.col("batch_no").alias("batch_id"), F.lit(1).cast("long").alias("run_id"), F.current_timestamp().alias("created_at"), "request")
     .write.parquet(f"{run_dir}/requests"))
    batches = spark.read.parquet(f"{run_dir}/requests")
    kwargs = {"sleep": sleep} if sleep else {}
    log_rows = lookup.send_logged(batches, f"{run_dir}/attempts", transport, concurrency=concurrency, **kwargs)
    lookup.answer_cache(batches, log_rows).select(*pair, *attributes).write.mode("append").parquet(cache_path)

    key = F.struct(*pair).alias("at")
    answers = cached().select(key, F.struct(*attributes).alias("answer"))
    enriched = (lookup_rows(points.select(key, "day"), answers, "at", landed.get["rows"])
                .select("at.*", *[f"answer.{a}" for a in attributes], "day").select(*ENRICHED_COLUMNS, "day"))
    (enriched.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{out_dir}/table"))
    stored = spark.read.schema(enriched.schema).parquet(f"{out_dir}/table")
    write_reports(stored, out_dir, replace=True)

    asked = new.groupBy("day").agg(F.count(F.lit(1)).alias("requested"))
    # Each row of a day is stored, so one pass over the parts of these days gives all the other figures.
    days = stored.where(F.col("day").isin(landed.get["days"])).groupBy("day").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.count("postcode").alias("matched_rows"), F.count_distinct(*pair).alias("coordinates"))
    requested = F.coalesce("requested", F.lit(0))
    return (days.join(asked, "day", "left")
            .select("day", "stored_rows", "matched_rows", "coordinates", (F.col("coordinates") - requested).alias("cached"),
                    requested.alias("requested")))


def run_daily_enrichment(points_raw: DataFrame, gazetteer: DataFrame, table_path: str,
                         days: list[dt.date] | None = None, radius_m: float = 100.0) -> DataFrame:
    """Enrich the landed rows of the given arrival ``days`` (UTC; all that occur if not
    given) into the table at ``table_path``, which has one partition for each day.

    The rows of these days are replaced and all other days stay, so a run can be
    repeated, and days can come in any order.  New partitions take the place of old
    ones when the whole write has succeeded.  Returns the stored table, with ``day``."""
    spark = points_raw.sparkSession
    dated = points_raw.withColumn("day", utc_date("received_at"))
    if days is None:
        days = [r[0] for r in dated.select("day").distinct().collect()]
    dated = dated.where(F.col("day").isin(days))
    enriched = spatial.attach_nearest_postcode(validate_points(dated), gazetteer, radius_m).select(*ENRICHED_COLUMNS, "day")
    # Partitions are replaced only by new rows, so days left without any are emptied by themselves.
    filled = {r[0] for r in keep_numeric_coordinates(dated).select("day").distinct().collect()}
    # Adaptive execution gives a large day as many write tasks as its size needs.
    (enriched.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path))
    for day in set(days) - filled:
        part = f"{table_path.rstrip('/')}/day={day}"
        if path_exists(spark, part):
            enriched.drop("day").limit(0).write.mode("overwrite").parquet(part)
    return spark.read.schema(enriched.schema).parquet(table_path)


def run_daily_enrichment_job(spark: SparkSession, data_dir: str, table_path: str | None = None,
                             days: list[dt.date] | None = None) -> DataFrame:
    """``run_daily_enrichment`` over the landed rows of ``data_dir``; returns the quality
    figures of every stored day."""
    stored = run_daily_enrichment(read_table(spark, data_dir, POINT_ROWS), read_table(spark, data_dir, POSTCODE_CENTROIDS),
                                  table_path or scratch_path(spark, "daily"), days)
    return reports.quality_stats(stored, by=["day"])


def repair_enriched_table(spark: SparkSession, data_dir: str, table: str = "repaired_postcodes",
                          path: str | None = None, source: str | None = None) -> DataFrame:
    """Repair the stored enriched rows (the table ``source`` if named, else
    ``geocoded_points`` of ``data_dir``) and make ``table`` hold the result.

    The repaired rows are written to a new folder first (``path``, which must not
    exist yet), so a failed run leaves the table as it was, also when ``table`` and
    ``source`` are the same."""
    stored = spark.table(source) if source else read_table(spark, data_dir, GEOCODED_POINTS)
    path = path or scratch_path(spark, table)
    repaired = _typed(spatial.repair_enriched(stored, read_table(spark, data_dir, POSTCODE_CENTROIDS)))
    repaired.write.parquet(path)
    return _point_table_to(spark, table, path)


def _point_table_to(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Let ``table`` hold the rows written to ``path``.  It is never gone: it has the old rows or the new ones."""
    if not spark.catalog.tableExists(table):
        return spark.catalog.createTable(table, path, "parquet")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def finish_lookup(batches: DataFrame, attempt_log_path: str, transport: Callable[[str, float], tuple[int, str]], out_dir: str,
                  table: str = "finished_lookups", concurrency: int | None = None,
                  sleep: Callable[[float], None] | None = None) -> DataFrame:
    """Finish stopped lookup runs: send every batch that the log leaves unfinished, from its next attempt on, append
    the attempts to the log, replace ``table`` with the enriched rows of all batches, and write both reports from it.

    Batches that were finished before are not sent again, so running this twice sends nothing the second time.
    Returns the stored rows with their ``batch_id``, ``position`` and ``ok``."""
    spark = batches.sparkSession
    kwargs = {"sleep": sleep} if sleep else {}
    attempts = lookup.send_logged(batches, attempt_log_path, transport, concurrency=concurrency, **kwargs)
    path = f"{out_dir.rstrip('/')}/rows-{uuid.uuid4().hex[:12]}"
    lookup.enrich_from_log(batches, attempts).write.parquet(path)
    stored = _point_table_to(spark, table, path)
    write_reports(stored, out_dir, replace=True)
    return stored


def update_gazetteer(table: str, old: DataFrame, new: DataFrame, out_dir: str, radius_m: float = 100.0) -> DataFrame:
    """Bring the matches of the enriched ``table`` from one gazetteer edition to the next.

    Only rows whose nearest postcode was added, moved or withdrawn change, area attributes included.  The updated rows
    are written to a new folder before the table is pointed to it.  Returns the changed coordinates with the
    postcode and distance of either edition."""
    spark = old.sparkSession
    rows = spark.table(table)
    changes = write_and_read(spatial.changed_matches(rows, old, new, radius_m), "gazetteer-changes")
    pair = F.struct(*[zero_signless(c).alias(c) for c in ("latitude", "longitude")])
    answers = changes.select(pair.alias("_at"), F.struct(F.col("new_postcode").alias("postcode"), *spatial.ATTRIBUTES,
                                                         F.col("new_distance").alias("distance")).alias("_new"))
    joined = lookup_rows(rows.withColumn("_at", pair), answers, "_at")
    new_value = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
    path = f"{out_dir.rstrip('/')}/rows-{uuid.uuid4().hex[:12]}"
    joined.select(*[new_value(c) if c in lookup.NULL_ATTRIBUTES else c for c in rows.columns]).write.parquet(path)
    _point_table_to(spark, table, path)
    return changes.select("latitude", "longitude", "old_postcode", "old_distance", "new_postcode", "new_distance")
