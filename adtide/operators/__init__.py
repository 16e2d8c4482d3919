"""DataFrame -> DataFrame operators of the enrichment and rollup jobs."""
