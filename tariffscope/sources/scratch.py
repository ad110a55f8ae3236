"""Intermediate tables that all executors can read.

A job that reads the same intermediate rows more than once writes them to
Parquet in the folder the session shares (``spark.checkpoint.dir``).  A lost
executor then costs a task, never the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tariffscope.sources.storage import output_root, remove_own_path


class Scratch:
    """A new shared folder for the tables of one run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{output_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Write ``df`` once, in a folder for each value of ``by`` if given, and return the written table."""
        path = f"{self.root}/{name}"
        (df.write if by is None else df.write.partitionBy(by)).parquet(path)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables of this run that nothing reads any more."""
        for name in names:
            path = f"{self.root}/{name}"
            if path in self._written:
                self._written.remove(path)
                remove_own_path(self.spark, path)

    def finish(self, df: DataFrame, name: str) -> DataFrame:
        """Write the run's result as ``name`` and remove every other table of the run."""
        before = [path.rpartition("/")[2] for path in self._written]
        result = self.keep(df, name)
        self.drop(*before)
        return result
