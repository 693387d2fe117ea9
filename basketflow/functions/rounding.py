"""Exact rounding of ratios of non-negative integers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, as decimal.

    Both inputs are non-negative integers (for money, pass cents and shift the
    result two places).  Integer arithmetic avoids the double rounding that a
    decimal division followed by a cast can produce.  NULL when the denominator is 0.
    """
    factor = 10 ** scale
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    twice = num * F.lit(2 * factor).cast("decimal(38,0)") + den
    step = den * F.lit(2).cast("decimal(38,0)")
    # twice - (twice mod step) is an exact multiple of step, so the division is exact.
    units = F.when(den != 0, (twice - F.pmod(twice, step)) / step)
    return (units.cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)")).cast(f"decimal(38,{scale})")
