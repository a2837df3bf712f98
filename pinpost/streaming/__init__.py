"""Structured Streaming versions of the enrichment and its reports.

Each job reads a growing folder of parquet files, keeps its progress and
state in a checkpoint folder, and writes exactly once: either through the
file sink's own commit log, or through ``foreachBatch`` writes that replace
the output of their micro-batch, so replaying a batch after a restart
rewrites the same files instead of adding rows twice.
"""
