"""Keeping Python workers small between tasks.

Spark keeps a Python worker alive after its task, and the C library and Arrow
keep memory that the task has freed.  Over a chain of jobs this adds up beside
the executor's heap, so functions that handle much text give it back at their end.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 8 * 2**20


def free_unused() -> None:
    """Return freed memory to the system; without glibc only Arrow's part is returned."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def leaves_no_memory(function: Callable[..., Iterator[Any]]) -> Callable[..., Iterator[Any]]:
    """Make a function over batches return freed memory when its task ends, also when it fails."""

    @wraps(function)
    def run(*batches: Iterator[Any]) -> Iterator[Any]:
        try:
            yield from function(*batches)
        finally:
            free_unused()

    return run


def small_batches(spark: SparkSession) -> None:
    """Let the session send at most ``BATCH_BYTES`` of rows to a Python worker at a time.

    Ten thousand whole texts, Spark's usual batch, are held several times over on both sides.  A lower limit
    set by the user stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if size(spark.conf.get(name)) > BATCH_BYTES:
        spark.conf.set(name, str(BATCH_BYTES))
