"""pinpost: coordinate cleaning, nearest-postcode enrichment and data-quality
reporting as Spark DataFrame jobs.

Layout:

* ``sources``   -- reading and writing tables, CSV folders and uploaded files.
* ``functions`` -- column expressions (coordinate parsing, haversine distance,
  rounding, UTC calendar helpers, JSON response fields).
* ``operators`` -- DataFrame-to-DataFrame steps (validation, spatial join,
  lookup-log processing, reports).
* ``plans``     -- whole queries and batch jobs that read a folder of tables.
* ``streaming`` -- Structured Streaming versions of the enrichment and reports.
"""

__version__ = "0.1.0"
