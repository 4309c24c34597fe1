"""Decimal rounding of doubles by their exact binary value.

Spark's `round` rounds half up on the shortest decimal form of a double and
`bround` rounds half to even on that same form.  Reports here round the way
an exact decimal expansion would: 0.03125 (exactly 1/32) is a true tie and
goes to even, 0.0312; 1/160 is stored slightly above 0.00625 and so rounds
up to 0.0063.

The method works on the fractional part x, which a double holds exactly, so
large values round as well as small ones.  With t = 10**places, p = x * t is
the double nearest to the exact product.  When p sits exactly on a half, the exact product may lie a
little above or below it; Dekker's exact product (1971) recovers the error
e = x * t - p without rounding, and its sign decides the direction.  Only
e == 0 is a true tie, which `rint` settles to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schemas import REVENUE

# 2**27 + 1: splits a double into two halves whose products with t are exact.
_SPLITTER = 134217729.0
# Beyond 2**52 every double is an integer and has no fraction to round.
_EXACT_LIMIT = 4503599627370496.0


def round_exact(x: Column, places: int) -> Column:
    """Round a double column to `places` decimals by its exact binary value."""
    t = float(10 ** places)
    part = x % F.lit(1.0)
    p = part * F.lit(t)
    c = part * F.lit(_SPLITTER)
    hi = c - (c - part)
    err = (hi * F.lit(t) - p) + (part - hi) * F.lit(t)
    nearest = F.rint(p)
    tie = F.abs(p - nearest) == F.lit(0.5)
    units = (
        F.when(tie & (err > 0), p + F.lit(0.5))
        .when(tie & (err < 0), p - F.lit(0.5))
        .otherwise(nearest)
    )
    whole = x - part
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        # As one exact integer of units where that fits a double, else as whole and fraction.
        .when(F.abs(x) * F.lit(t) < F.lit(_EXACT_LIMIT), (whole * F.lit(t) + units) / F.lit(t))
        .when(F.abs(x) < F.lit(_EXACT_LIMIT), whole + units / F.lit(t))
        .otherwise(x)
    )


def to_cents6(x: Column) -> Column:
    """A double as its nearest 6-place decimal, for exact sums of money."""
    return round_exact(x, 6).cast(REVENUE)
