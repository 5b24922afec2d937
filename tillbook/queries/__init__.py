"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` that runs on a folder of Parquet tables.

Jobs that persist output write it under the session's ``spark.checkpoint.dir`` and return the data read back from there.
Each module's ``<module>_sql`` counterpart holds the DuckDB reference queries that the tests compare results against.
"""
