"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Megabytes per charged gigabyte.
MB_PER_GB = 1024


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(date_col: str | Column) -> Column:
    """First day of the date's calendar month, as a date (null stays null)."""
    return F.trunc(col_(date_col), "month")


def ceil_long(c: str | Column) -> Column:
    """Smallest whole number not below ``c``, as bigint."""
    return F.ceil(col_(c)).cast("bigint")


def excess(used: str | Column, allowance: str | Column) -> Column:
    """``used - allowance`` when strictly greater, else 0 (nulls give 0)."""
    used, allowance = col_(used), col_(allowance)
    return F.when(used > allowance, used - allowance).otherwise(F.lit(0))


def gb_excess(mb_used: str | Column, mb_allowance: str | Column) -> Column:
    """Data over the allowance in GB of 1024 MB, rounded half up to 2 places.

    Division by 1024 is exact in decimal arithmetic, so the only rounding is
    the final one.  Returned as ``decimal(22,2)``; 0 when not over.
    """
    mb_used, mb_allowance = col_(mb_used), col_(mb_allowance)
    over = F.round((mb_used - mb_allowance) / F.lit(MB_PER_GB), 2)
    return (
        F.when(mb_used > mb_allowance, over)
        .otherwise(F.lit(Decimal("0.00")))
        .cast("decimal(22,2)")
    )


def scaled_units(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an exact ``decimal(38,0)`` integer."""
    if scale == 0:
        return c.cast("decimal(38,0)")
    return (c * F.lit(10**scale)).cast("decimal(38,0)")


def units_to_decimal(units: Column, scale: int) -> Column:
    """Turn an integer number of ``10**-scale`` units into ``decimal(38,scale)``."""
    if scale == 0:
        return units.cast("decimal(38,0)")
    step = F.lit(Decimal(1).scaleb(-scale))
    return (units.cast(f"decimal({38 - scale},0)") * step).cast(f"decimal(38,{scale})")


def int_div(a: Column, b: Column) -> Column:
    """Exact integral division ``a div b`` of two whole decimals, as bigint."""
    return F.call_function("div", a.cast("decimal(38,0)"), b.cast("decimal(38,0)"))


def round_ratio(num_units: Column, den: Column) -> Column:
    """``num_units / den`` rounded half away from zero to a whole number.

    Integer arithmetic only: sign(n) * ((2|n| + d) div 2d), for d > 0.
    """
    n = num_units.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = int_div((F.abs(n) * F.lit(2) + d).cast("decimal(38,0)"), (d * F.lit(2)).cast("decimal(38,0)"))
    return F.when(n < 0, -q).otherwise(q)


def exact_mean(total: str | Column, count: str | Column, scale_in: int, scale_out: int) -> Column:
    """Mean ``total / count`` computed exactly, rounded half away from zero.

    ``total`` is a sum with ``scale_in`` decimal places (0 for counts) and
    ``count`` the number of summed values.  Spark's ``avg`` on decimals rounds
    to ``scale + 4`` places first and so can round twice; this does not.
    Returns ``decimal(38, scale_out)``; null when ``count`` is 0 or null.
    """
    total, count = col_(total), col_(count)
    units = scaled_units(total, scale_in)
    if scale_out >= scale_in:
        num = (units * F.lit(10 ** (scale_out - scale_in))).cast("decimal(38,0)")
        den = count.cast("decimal(38,0)")
    else:
        num = units
        den = (count.cast("decimal(38,0)") * F.lit(10 ** (scale_in - scale_out))).cast("decimal(38,0)")
    mean_units = round_ratio(num, den)
    return F.when(count > 0, units_to_decimal(mean_units, scale_out))


def exact_ratio(num: str | Column, den: str | Column, scale_num: int, scale_out: int) -> Column:
    """``num / den`` for a decimal ``num`` and integral ``den``, rounded exactly."""
    return exact_mean(num, den, scale_num, scale_out)
