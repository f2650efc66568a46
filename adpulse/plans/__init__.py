"""Named queries over a folder of landed tables, and the batch jobs.

Every query is a function ``(spark, tables_dir, **parameters) -> DataFrame`` that reads
the Parquet tables of ``tables_dir`` (``<tables_dir>/<table>.parquet``) and returns a
lazy DataFrame. Where a query's result can be stated in SQL, the SQL sits next to it as
a module constant; the tests run it in DuckDB and compare.
"""
