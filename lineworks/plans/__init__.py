"""Named queries over the project tables.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads
``<tables_dir>/<table>.parquet`` and returns a lazy result.  Jobs that must
leave files behind (text folders, quarantine tables, bucketed tables) have a
``write_*`` companion taking an output path.  Where a query's result can be
stated in SQL, a ``*_SQL`` constant beside it states it for DuckDB over the
same tables; the tests compare the two.
"""
