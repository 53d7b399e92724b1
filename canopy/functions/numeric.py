"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half(x: Column | str, digits: int = 0) -> Column:
    """Round a double to ``digits`` places, half away from zero.  The
    product with the power of ten is rounded, so 13.085 gives 13.09 and 2.675
    gives 2.68, though both doubles lie just below these decimals."""
    if isinstance(x, str):
        x = F.col(x)
    p = float(10 ** digits)
    return F.when(x.isNotNull(), F.signum(x) * F.floor(F.abs(x) * F.lit(p) + F.lit(0.5)) / F.lit(p))


def rounded_mean(x: Column | str, digits: int) -> Column:
    """Mean rounded to ``digits`` places.  The mean is taken over an exact
    decimal sum, so it does not depend on summation order (and so on
    partitioning); the nearest double to it is then rounded on its binary
    value, as :func:`round_half` does."""
    if isinstance(x, str):
        x = F.col(x)
    return round_half(F.avg(x.cast("decimal(38,12)")).cast("double"), digits)
