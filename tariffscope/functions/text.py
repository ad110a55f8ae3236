"""Text cleaning for matching plan names typed by hand against the catalog.

Spark has no built-in Unicode normalisation or full case folding, so the
cleaning runs as an Arrow-batched pandas UDF.  It is applied only to the few
values that fail an exact match (and to the small price list), never to a
whole usage table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def clean_name(value: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs made one space, case folded."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    return " ".join(text.split()).casefold()


@pandas_udf(StringType())
def _clean_names(values: pd.Series) -> pd.Series:
    return values.map(clean_name, na_action="ignore")


def cleaned(c: str | Column) -> Column:
    """Column of :func:`clean_name` applied to ``c``."""
    return _clean_names(F.col(c) if isinstance(c, str) else c)
