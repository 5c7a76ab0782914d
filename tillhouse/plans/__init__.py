"""Retail jobs, organised by subject area.

Each ``job(spark, data_dir)`` function reads the Parquet tables in ``data_dir`` and returns its result. Jobs that
write output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each
subject area's ``sql`` module provides plain SQL reference implementations that the tests compare the jobs against.
"""
