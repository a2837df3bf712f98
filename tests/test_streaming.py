"""Streaming jobs over files arriving in parts, with a stop and restart
between parts, end with the same rows as the batch queries."""

import datetime as dt
import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pinpost.operators import lookup, reports, spatial, validate
from pinpost.plans.reference_sql import by_query
from pinpost.streaming import enrich, hourly, quality
from pinpost.streaming import lookup_log as lookup_stream
from pinpost.streaming.sources import read_folder_stream, run_until_caught_up
from tests.frames import assert_same_rows, duck, rows_of_duck, rows_of_spark


def split_files(table_path: str, folder: str, parts: int, order_by: str | None = None, seed: int = 3):
    """Write the rows of a parquet table as ``parts`` files, shuffled (or in
    ``order_by`` order), and return the file names in arrival order."""
    table = pq.read_table(table_path)
    pdf = table.to_pandas()
    pdf = pdf.sort_values(order_by, kind="stable") if order_by else pdf.sample(frac=1.0, random_state=seed)
    os.makedirs(folder, exist_ok=True)
    chunks = [pdf.iloc[i::parts] if not order_by else pdf.iloc[i * len(pdf) // parts:(i + 1) * len(pdf) // parts]
              for i in range(parts)]
    staged = []
    for i, chunk in enumerate(chunks):
        name = f"part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False),
                       os.path.join(folder, f".{name}"))
        staged.append(name)
    return staged


def arrive(folder: str, names):
    for name in names:
        os.rename(os.path.join(folder, f".{name}"), os.path.join(folder, name))


def test_enrichment_survives_restart(spark, sf001, scratch):
    source = f"{scratch}/in"
    names = split_files(f"{sf001}/point_rows.parquet", source, 6)
    schema = spark.read.parquet(f"{sf001}/point_rows.parquet").schema
    gaz = spark.read.parquet(f"{sf001}/postcode_centroids.parquet")
    for batch in (names[:2], names[2:]):
        arrive(source, batch)
        stream = read_folder_stream(spark, source, schema, max_files_per_trigger=1)
        run_until_caught_up(*enrich.start_point_enrichment(
            stream, gaz, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ck", available_now=True))
    raw = spark.read.parquet(f"{sf001}/point_rows.parquet")
    want = spatial.reverse_geocode(validate.validate_points(raw), gaz)
    got = spark.read.parquet(f"{scratch}/table")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    assert spark.read.parquet(f"{scratch}/quarantine").count() == validate.coordinate_rejects(raw).count()


def test_quality_figures_survive_restart(spark, sf001, scratch):
    source = f"{scratch}/in"
    names = split_files(f"{sf001}/geocoded_points.parquet", source, 5)
    schema = spark.read.parquet(f"{sf001}/geocoded_points.parquet").schema
    for batch in (names[:3], names[3:]):
        arrive(source, batch)
        stream = read_folder_stream(spark, source, schema, max_files_per_trigger=2)
        run_until_caught_up(quality.start_quality_stats(stream, f"{scratch}/state", f"{scratch}/ck", True))
    got = quality.current_quality_stats(spark, f"{scratch}/state")
    want = reports.quality_stats(spark.read.parquet(f"{sf001}/geocoded_points.parquet"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_lookup_log_stream_emits_each_batch_once(spark, sf001, scratch):
    source = f"{scratch}/in"
    names = split_files(f"{sf001}/lookup_attempts.parquet", source, 4)
    schema = spark.read.parquet(f"{sf001}/lookup_attempts.parquet").schema
    batches = spark.read.parquet(f"{sf001}/lookup_batches.parquet")
    for batch in (names[:2], names[2:]):
        arrive(source, batch)
        stream = read_folder_stream(spark, source, schema, max_files_per_trigger=1)
        run_until_caught_up(lookup_stream.start_lookup_log_enrichment(
            stream, batches, f"{scratch}/rows", f"{scratch}/ck", available_now=True))
    got = spark.read.schema(lookup_stream.OUTPUT).parquet(f"{scratch}/rows")
    keys = [(r.batch_id, r.position) for r in got.select("batch_id", "position").collect()]
    assert len(keys) == len(set(keys))
    want = lookup.enrich_from_log(batches, spark.read.parquet(f"{sf001}/lookup_attempts.parquet"))
    multi = {r.batch_id for r in lookup.classify_attempts(spark.read.parquet(f"{sf001}/lookup_attempts.parquet"), batches)
             .where("acceptable").groupBy("batch_id").count().where("count > 1").collect()}

    def strict(df):
        return df.where(~df.batch_id.isin(list(multi))) if multi else df

    assert_same_rows(rows_of_spark(strict(got)), rows_of_spark(strict(want)))
    assert got.select("batch_id").distinct().count() == want.select("batch_id").distinct().count()


@pytest.mark.parametrize("newest_first", [False, True])
def test_hourly_counts_whatever_the_arrival_order(spark, sf001, scratch, newest_first):
    source = f"{scratch}/in"
    names = split_files(f"{sf001}/point_rows.parquet", source, 4, order_by="received_at")
    schema = spark.read.parquet(f"{sf001}/point_rows.parquet").schema
    gaz = spark.read.parquet(f"{sf001}/postcode_centroids.parquet")
    for batch in (names[2:], names[:2]) if newest_first else (names[:2], names[2:]):
        arrive(source, batch)
        stream = read_folder_stream(spark, source, schema, max_files_per_trigger=1)
        matches = hourly.on_time_matches(stream, gaz)
        run_until_caught_up(hourly.start_hourly_counts(matches, f"{scratch}/out", f"{scratch}/ck", True))
    got = rows_of_spark(hourly.hourly_counts(spark, f"{scratch}/out"))
    want = rows_of_duck(duck(sf001), by_query()["stream_postcode_hourly_counts"])
    assert_same_rows(got, want)
    until = datetime(2026, 4, 1)
    final = hourly.final_hourly_counts(spark, f"{scratch}/out", until)
    ends = {r.window_end for r in final.select("window_end").distinct().collect()}
    assert ends and max(ends) <= until - timedelta(hours=48)


def test_stream_drops_a_repeat_that_differs_in_the_sign_of_zero(spark, scratch):
    rows = spark.createDataFrame([(51.5, 0.0, "a"), (51.5, -0.0, "a"), (51.5, 0.0, "b")],
                                 "latitude double, longitude double, source string")
    rows.coalesce(1).write.parquet(f"{scratch}/in")
    stream = enrich.dedup_stream(read_folder_stream(spark, f"{scratch}/in", rows.schema))
    run_until_caught_up(stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck")
                        .trigger(availableNow=True).start(f"{scratch}/out"))
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_quality_stream_restarts_after_a_half_written_state(spark, scratch):
    os.makedirs(f"{scratch}/state/postcodes/epoch=0/_temporary")
    batch = spark.createDataFrame([("A", 1.0), (None, None)], "postcode string, distance double")
    quality.update_running_totals(batch, 0, f"{scratch}/state")
    assert quality.current_quality_stats(spark, f"{scratch}/state").first().valid_postcodes == 1


def test_closed_hours_are_written_once(spark, scratch):
    # Made-up matches, one landing hour a file.
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(hours=h - late), start + dt.timedelta(hours=h, minutes=5), f"P{h % 3}") for h in range(0, 120, 6) for late in (0, 1, 30)]
    schema = "recorded_at timestamp, received_at timestamp, postcode string"
    for i in range(0, len(rows), 12):
        spark.createDataFrame(rows[i:i + 12], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        run_until_caught_up(hourly.start_hourly_counts(stream, f"{scratch}/out", f"{scratch}/ck", True, f"{scratch}/final"))
    got = sorted(tuple(r)[:4] for r in spark.read.parquet(f"{scratch}/final").collect())
    want = sorted(tuple(r) for r in hourly.final_hourly_counts(spark, f"{scratch}/out", max(r[1] for r in rows)).collect())
    assert got == want and 0 < len(want) < hourly.hourly_counts(spark, f"{scratch}/out").count()


def test_quality_stream_reads_whole_postcode_sets(spark, scratch, monkeypatch):
    monkeypatch.setattr(quality, "WHOLE_SET_EVERY", 2)
    for epoch in [0, 1, 2, 2, 3, 4, 5, 5]:  # two batches are replayed
        batch = spark.createDataFrame([(f"P{epoch}", 1.0), ("P0", 3.0), (None, None)], "postcode string, distance double")
        quality.update_running_totals(batch, epoch, f"{scratch}/state")
    got = quality.current_quality_stats(spark, f"{scratch}/state").first()
    assert (got.total_records, got.valid_postcodes, got.distinct_postcodes, got.avg_distance) == (18, 12, 6, 2.0)
    assert sorted(r.postcode for r in quality._known_postcodes(spark, f"{scratch}/state", 6).collect()) == [f"P{i}" for i in range(6)]
    assert sorted(p for p in os.listdir(f"{scratch}/state/whole-postcodes")) == ["epoch=2", "epoch=4"]


def test_closed_hours_need_only_the_batch_before(spark, scratch):
    # Made-up matches: one late row for a closed hour, and an empty batch.
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    hour = lambda h: start + dt.timedelta(hours=h, minutes=5)
    batches = [[(hour(0), hour(0), "A"), (hour(1), hour(1), "B")], [(hour(0), hour(40), "A"), (hour(49), hour(49), "C")], [],
               [(hour(0), hour(47), "A"), (hour(60), hour(60), "C")]]
    schema = "recorded_at timestamp, received_at timestamp, postcode string"
    for epoch, rows in enumerate(batches):
        (spark.createDataFrame(rows, schema).groupBy(F.window("recorded_at", "1 hour"), "postcode")
         .agg(F.count(F.lit(1)).alias("points"), F.max("received_at").alias("received_at")).write.parquet(f"{scratch}/out/epoch={epoch}"))
        for _ in range(2):  # a replayed batch gives the same
            hourly.close_windows(spark, f"{scratch}/out", f"{scratch}/final", epoch)
    final = spark.read.parquet(f"{scratch}/final").select("epoch", "postcode", "points").collect()
    assert sorted(map(tuple, final)) == [(1, "A", 2), (3, "B", 1)]
