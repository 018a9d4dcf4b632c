"""Ready-made jobs over a folder of Parquet tables.

Each job is a function ``(spark, root)`` returning a DataFrame, where ``root`` is a
folder holding the input tables as ``<name>.parquet``.  Jobs that also store or
write results put them under a fresh folder below the session's shared
checkpoint folder and return what they wrote.  Constants ending in ``_SQL`` are
reference statements of the same results for DuckDB, used by the tests.
"""
