"""Whole jobs. Each ``*_query(spark, data_dir)`` function reads the job's
tables from ``data_dir`` and returns its result as a lazy DataFrame."""
