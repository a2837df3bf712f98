"""The command line runs the batch job, the reports and single queries."""

import glob

from pinpost.__main__ import main


def test_enrich_reports_and_query(spark, sf0001, scratch):
    main(["enrich", f"{sf0001}/point_rows.parquet", f"{sf0001}/postcode_centroids.parquet",
          f"{scratch}/run", "--parquet", "--table", "cli_enriched"])
    assert glob.glob(f"{scratch}/run/quality_stats.csv/part-*")
    main(["reports", f"{scratch}/run/table", f"{scratch}/reports"])
    assert glob.glob(f"{scratch}/reports/top_postcodes.csv/part-*")
    main(["query", "quality_stats", sf0001, f"{scratch}/q"])
    assert spark.read.parquet(f"{scratch}/q").count() == 1
