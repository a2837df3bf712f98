"""Uploaded CSV files stored as lines (``upload_id, file_name, line_no, text``).

Each upload is parsed by its own header with Spark expressions, so a file is
never gathered into one task: the header row of each upload is extracted
once, and every data line is joined to its header and split where it lies.

Parsing rules: one trailing carriage return is dropped from every line;
fields are comma-separated; a field opening with a double quote runs to its
closing quote, with ``""`` standing for one quote, and the quotes are
removed.  Header names are trimmed and lower-cased.  A file is usable when
its names include ``lat`` and ``lon`` and no name occurs twice.  Data fields
bind to names by position: missing trailing fields are null, surplus fields
are ignored, and an empty field (quoted or not) is null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinpost.functions.coordinates import trim_space
from pinpost.session import write_and_read

# One field: a quoted run (quotes doubled inside, possibly unterminated) plus
# any text up to the next comma, or an unquoted run without commas.  The
# look-behind anchors every match at the line start or right after a comma.
# Repeats are possessive, so a field may hold any number of doubled quotes.
_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"?[^,]*|[^,]*)'
_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)"?([\s\S]*)$'

# Columns an upload may carry, in output order.
UPLOAD_COLUMNS = ["lat", "lon", "source", "device_id", "recorded_at", "note"]


def strip_cr(text) -> Column:
    """Drop one trailing carriage return."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV line, quotes still in place; an empty line has one
    empty field."""
    fields = F.regexp_extract_all(line, F.lit(_FIELD), 1)
    return F.when(line == "", F.array(F.lit(""))).otherwise(fields)


def unquote(field: Column) -> Column:
    """Remove the quotes of a quoted field and undouble inner quotes."""
    quoted = F.concat(F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"')),
                      F.regexp_extract(field, _QUOTED, 2))
    return F.when(field.startswith('"'), quoted).otherwise(field)


def parse_fields(line: Column) -> Column:
    """Field values of a CSV line; empty values become null."""
    return F.transform(split_fields(line), lambda f: F.nullif(unquote(f), F.lit("")))


def header_names(line: Column) -> Column:
    """Normalized column names of a header line."""
    return F.transform(split_fields(line), lambda f: F.lower(trim_space(unquote(f))))


def upload_headers(lines: DataFrame) -> DataFrame:
    """One row per upload: ``upload_id, file_name, columns, usable, reason``
    (``missing_lat_lon`` or ``duplicate_name`` when not usable)."""
    names = header_names(strip_cr("text"))
    heads = lines.where(F.col("line_no") == 0).select("upload_id", "file_name", names.alias("columns"))
    has = F.array_contains("columns", "lat") & F.array_contains("columns", "lon")
    unique = F.size(F.array_distinct("columns")) == F.size("columns")
    reason = F.when(~has, F.lit("missing_lat_lon")).when(~unique, F.lit("duplicate_name"))
    return heads.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull()) \
        .select("upload_id", "file_name", "columns", "usable", "reason")


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, carriage return dropped."""
    text = strip_cr("text")
    return (lines.where(F.col("line_no") >= 1).select("upload_id", "line_no", text.alias("text"))
            .where(F.col("text") != ""))


class UploadLoad(NamedTuple):
    rows: DataFrame
    rejected_files: DataFrame
    line_counts: DataFrame


def load_uploads(lines: DataFrame, broadcast_headers: bool | None = None,
                 max_broadcast_uploads: int = 2_000_000) -> UploadLoad:
    """Parse uploaded files by their own headers.

    ``rows`` has one row per data line of a usable file (``upload_id,
    line_no`` and the text fields of ``UPLOAD_COLUMNS``); ``rejected_files``
    quarantines unusable files with the reason; ``line_counts`` counts data
    lines per file.  The header table (one row per upload) is broadcast when
    its row count is within ``max_broadcast_uploads``; otherwise the join is
    shuffled and adaptive execution splits the partition of a huge file."""
    heads = upload_headers(lines)
    usable = heads.where("usable").select("upload_id", "columns")
    if broadcast_headers is None:
        broadcast_headers = usable.count() <= max_broadcast_uploads
    side = F.broadcast(usable) if broadcast_headers else usable
    body = data_lines(lines)
    joined = body.join(side, "upload_id", "inner").withColumn("fields", parse_fields(F.col("text")))
    rows = joined.select("upload_id", F.col("line_no").cast("int").alias("line_no"), *[_bound(c) for c in UPLOAD_COLUMNS])
    rejected = heads.where(~F.col("usable")).select("upload_id", "file_name", "reason")
    counts = body.groupBy("upload_id").agg(F.count(F.lit(1)).alias("data_lines"))
    return UploadLoad(rows, rejected, counts)


# ---------------------------------------------------------------- records over several lines

_UNCLOSED = r'^"[^"]*+(?:""[^"]*+)*+$'


def _left_open(line: Column) -> Column:
    """Whether a line that begins outside quotes ends within a quoted field."""
    # Only the last field can be unclosed; an empty match may follow one that ends in a comma.
    return F.coalesce(F.exists(split_fields(line), lambda f: f.rlike(_UNCLOSED)), F.lit(False)).cast("int")


def record_starts(lines: DataFrame, lines_per_section: int = 100_000) -> DataFrame:
    """``lines`` (``upload_id, line_no, text``) with ``first_line``, the line on which the record of each line begins,
    and ``open``, whether a quoted field goes on after it.

    Whether a line begins within quotes depends on all lines before.  Each line keeps, sets or flips that state, so
    the last line that sets it and the number of flips since then decide.  Both are found per section of a file, and the
    sections are joined through one row each: a single huge file is worked on by many tasks."""
    outside = _left_open(F.col("text"))  # the state after the line, for either state before it
    inside = _left_open(F.concat(F.lit('"'), "text"))
    section = F.floor(F.col("line_no") / lines_per_section)
    rows = (lines.withColumns({"_section": section, "_out": outside, "_in": inside})
            .withColumn("_flip", (F.col("_out") > F.col("_in")).cast("int")))
    file = Window.partitionBy("upload_id", "_section").orderBy("line_no")
    flips = F.sum("_flip").over(file.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_flips", flips)
    # The state that a setting line leaves, as if no line had flipped it before.
    rows = rows.withColumn("_set", F.when(F.col("_out") == F.col("_in"), (F.col("_out") + F.col("_flips")) % 2))
    last_set = F.last("_set", ignorenulls=True)
    rows = rows.withColumn("_before", last_set.over(file.rowsBetween(Window.unboundedPreceding, -1)))

    earlier = Window.partitionBy("upload_id").orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    ends = (rows.groupBy("upload_id", "_section").agg(F.sum("_flip").alias("_n"), F.max_by("_set", F.when(F.col("_set").isNotNull(), F.col("line_no"))).alias("_last"))
            .withColumn("_n0", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
            .withColumn("_set0", F.coalesce(F.last((F.col("_last") + F.col("_n0")) % 2, ignorenulls=True).over(earlier), F.lit(0)))
            .select("upload_id", "_section", "_n0", "_set0"))
    rows = rows.join(ends, ["upload_id", "_section"])
    state = F.coalesce((F.col("_before") + F.col("_n0")) % 2, F.col("_set0"))
    begins = (state + F.col("_n0") + F.col("_flips") - F.col("_flip")) % 2 == 0
    rows = rows.withColumn("_start", F.when(begins, F.col("line_no")))
    own = F.last("_start", ignorenulls=True).over(file.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_first", own)
    carried = (rows.groupBy("upload_id", "_section").agg(F.max("_start").alias("_last"))
               .withColumn("_first0", F.max("_last").over(earlier)).select("upload_id", "_section", "_first0"))
    after = F.when(begins, F.col("_out")).otherwise(F.col("_in")) == 1
    return rows.join(carried, ["upload_id", "_section"]).select(
        *lines.columns, F.coalesce("_first", "_first0").alias("first_line"), after.alias("open"))


def load_records(lines: DataFrame, lines_per_section: int = 100_000) -> DataFrame:
    """The records of usable uploads whose quoted fields may hold line breaks: ``upload_id, first_line, last_line`` and the
    text fields of ``UPLOAD_COLUMNS``, by the rules of ``load_uploads`` otherwise.

    A quoted field that is never closed runs to the end of its file.  Empty lines outside quotes are no records."""
    usable = upload_headers(lines).where("usable").select("upload_id", "columns")
    body = lines.where(F.col("line_no") >= 1).select("upload_id", F.col("line_no").cast("long").alias("line_no"), strip_cr("text").alias("text"))
    placed = write_and_read(record_starts(body.join(usable, "upload_id", "left_semi"), lines_per_section), "record-starts")
    single = (F.col("first_line") == F.col("line_no")) & ~F.col("open")
    long = (placed.where(~single).groupBy("upload_id", "first_line")
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
            .select("upload_id", "first_line", F.element_at("parts", -1)["line_no"].alias("last_line"),
                    F.array_join("parts.text", "\n").alias("text")))
    records = (placed.where(single & (F.col("text") != "")).select("upload_id", "first_line", F.col("line_no").alias("last_line"), "text")
               .unionByName(long).join(usable, "upload_id").withColumn("fields", parse_fields(F.col("text"))))
    return records.select("upload_id", "first_line", "last_line", *[_bound(c) for c in UPLOAD_COLUMNS])


def _bound(name: str) -> Column:
    """The field that the header's ``columns`` call ``name``."""
    place = F.array_position("columns", name).cast("int")
    return F.when(place > 0, F.get("fields", place - 1)).alias(name)
