"""Jobs and named queries.

Each named query is a function ``(spark, tables_dir) -> DataFrame`` that reads
the lake tables under ``tables_dir`` (``<name>.parquet``) and returns its
result lazily.  Jobs with side effects (writing Gold, exporting, gating)
write under the session's checkpoint folder and return what they wrote.
"""
