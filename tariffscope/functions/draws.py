"""Reproducible uniform draws from a hash of (seed, stream, row key).

``rand(seed)`` depends on how rows are split into partitions, so a table
generated with it changes with the cluster.  Hashing the row's own key with
the seed and a stream name gives one independent draw per call site and row
that is the same on any number of executors:

    u = first 13 hex digits of md5("seed:stream:key") / 16**13, in [0, 1)

Thirteen hex digits are 52 bits, which a double holds exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 13
_SCALE = float(16**_HEX_DIGITS)


def uniform(seed: int, stream: str, *keys: str | Column) -> Column:
    """Uniform double in [0, 1) determined by ``seed``, ``stream`` and ``keys``."""
    parts = [F.lit(str(seed)), F.lit(stream)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    as_int = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("double")
    return as_int / F.lit(_SCALE)
