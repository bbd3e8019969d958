"""Exact money and ratio expressions.

Money stays in decimals end to end. Sums are taken at full precision and cast to decimal(20,4) once;
ratios are computed as decimal quotients and rounded half up to four places. Python floats never
enter an expression (a float literal would turn the whole expression into a double).
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F



def zero_if_null(c: Column, dtype: str = "decimal(20,4)") -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))


def money_sum(c: Column) -> Column:
    """Sum of a money column as decimal(20,4); 0 when no row qualifies."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,4)")


def half_up(c: Column, places: int = 4) -> Column:
    """Round a decimal half up (Spark's ``round`` on decimals rounds HALF_UP)."""
    return F.round(c, places)


def ratio_4(numerator: Column, denominator: Column, dtype: str = "decimal(20,4)") -> Column:
    """numerator / denominator rounded half up to 4 places; 0 when the denominator is 0 or NULL."""
    num = numerator.cast("decimal(20,4)")
    den = denominator.cast("decimal(20,0)")
    q = F.when(den != 0, F.round(num / den, 4))
    return F.coalesce(q, F.lit(0)).cast(dtype)


def percent(part: Column, whole: Column, zero_when_empty: bool = True) -> Column:
    """100 x part / whole rounded half up to 4 places as decimal(9,4).

    With ``zero_when_empty`` a zero or NULL whole gives 0, otherwise NULL.
    """
    num = part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    den = whole.cast("decimal(20,0)")
    q = F.when(den != 0, F.round(num / den, 4))
    if zero_when_empty:
        q = F.coalesce(q, F.lit(0))
    return q.cast("decimal(9,4)")
