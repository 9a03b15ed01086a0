"""Entry points: one function per published query, each taking ``(spark, source_dir)``.

``source_dir`` is a folder of ``<table>.parquet`` files holding the source tables
(``src_*``, ``raw_address``, ``column_tags``, ``role_grants``). Jobs that read only
return a lazy DataFrame; jobs that write create their own fresh namespace (database)
in the session's warehouse, write there, and return what they read back.

Next to many jobs sits a ``*_SQL`` constant: the same result stated in plain SQL over
the source tables (DuckDB dialect), used by the test suite as an independent oracle.
"""
