"""DataFrame-to-DataFrame steps of the enrichment and reporting jobs."""
