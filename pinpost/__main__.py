"""Command line: ``python -m pinpost <command> ...``.

Commands:

* ``enrich``  -- the whole batch run over landed points (CSV or parquet) and a
  gazetteer: stored table, enriched CSV and both reports.
* ``reports`` -- the top-postcodes and quality reports of a stored enriched
  table (parquet folder or file).
* ``query``   -- any query over a data folder of input tables, written as parquet.
* ``stream``  -- enrich landed points continuously as files arrive in a folder.
"""

from __future__ import annotations

import argparse
import inspect

from pinpost.plans import enrichment, gazetteer, jobs, lookup_log, points, stored, uploads
from pinpost.session import build_session

_QUERY_MODULES = (points, enrichment, stored, lookup_log, uploads, gazetteer)


def query_function(name: str):
    """The query function called ``name`` (taking a session and a data folder)."""
    for module in _QUERY_MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pinpost", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master; omit inside spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("enrich", help="validate, geocode, store and report")
    run.add_argument("points", help="landed points: a CSV file or folder, or parquet with --parquet")
    run.add_argument("gazetteer", help="gazetteer parquet")
    run.add_argument("out_dir", help="folder for the table data, CSV export and reports")
    run.add_argument("--parquet", action="store_true", help="the points are parquet, not CSV")
    run.add_argument("--table", default=jobs.ENRICHED_TABLE)
    run.add_argument("--radius", type=float, default=100.0)
    run.add_argument("--replace", action="store_true", help="replace outputs already in out_dir")

    rep = sub.add_parser("reports", help="write both reports of a stored enriched table")
    rep.add_argument("table_path")
    rep.add_argument("out_dir")
    rep.add_argument("--replace", action="store_true")

    q = sub.add_parser("query", help="run one query over a data folder and write it as parquet")
    q.add_argument("name")
    q.add_argument("data_dir")
    q.add_argument("out_path")

    st = sub.add_parser("stream", help="enrich landed points as parquet files arrive")
    st.add_argument("source_dir")
    st.add_argument("gazetteer")
    st.add_argument("table_path")
    st.add_argument("quarantine_path")
    st.add_argument("checkpoint_path")
    st.add_argument("--radius", type=float, default=100.0)
    st.add_argument("--once", action="store_true", help="process what has arrived, then stop")

    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()

    if args.command == "enrich":
        raw = spark.read.parquet(args.points) if args.parquet else None
        if raw is None:
            from pinpost.sources.files import scan_points_csv
            raw = scan_points_csv(spark, args.points)
        stats = jobs.run_enrichment(raw, spark.read.parquet(args.gazetteer), args.out_dir, args.table,
                                   args.radius, replace=args.replace)
        stats.show(truncate=False)
    elif args.command == "reports":
        top, quality = jobs.write_reports(spark.read.parquet(args.table_path), args.out_dir, replace=args.replace)
        print(top)
        print(quality)
    elif args.command == "query":
        query_function(args.name)(spark, args.data_dir).write.parquet(args.out_path)
    elif args.command == "stream":
        from pinpost.schemas import POINT_ROWS
        from pinpost.streaming.enrich import start_point_enrichment
        from pinpost.streaming.sources import read_folder_stream, run_until_caught_up

        stream = read_folder_stream(spark, args.source_dir, POINT_ROWS)
        queries = start_point_enrichment(stream, spark.read.parquet(args.gazetteer), args.table_path,
                                         args.quarantine_path, args.checkpoint_path, args.radius,
                                         available_now=args.once)
        if args.once:
            run_until_caught_up(*queries)
        else:
            spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
