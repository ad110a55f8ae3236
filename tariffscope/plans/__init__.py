"""Runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the billing tables as ``<name>.parquet``.
Jobs that write tables write under ``out_dir`` (by default a folder under the
session's ``spark.checkpoint.dir``) and return the written table.
"""
