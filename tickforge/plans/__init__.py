"""Whole jobs over the stored tables.

Each ``*_job(spark, tables_dir)`` reads the tables it needs from ``tables_dir``
(``<tables_dir>/<name>.parquet``) and returns a DataFrame.  Where a job's result
can be stated in SQL, a DuckDB statement over views named after the tables sits
beside it as a module constant; the tests compare the two.
"""
