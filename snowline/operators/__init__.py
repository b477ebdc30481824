"""DataFrame -> DataFrame building blocks: filters, joins, windows, aggregates,
extraction from pages and reports, and the per-series model jobs."""
