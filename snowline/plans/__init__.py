"""Named end-to-end queries. Each takes ``(spark, root)`` with ``root`` a folder of
Parquet tables and returns a lazy DataFrame."""
