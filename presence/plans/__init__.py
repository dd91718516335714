"""Runnable jobs, one per query.  Each takes ``(spark, data_dir)``, where
``data_dir`` is a folder of the input Parquet tables, and returns a DataFrame.
Jobs that maintain a table write it below the session's shared checkpoint
folder (or to an explicit ``table`` path) and return its content."""
