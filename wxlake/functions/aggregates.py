"""Reproducible aggregates.

A floating-point ``avg`` depends on the order rows are summed in, which differs between runs,
partitionings and engines.  Summing in fixed point makes the sum exact (inputs carry at most a
few decimals), so the mean is the same however the rows are spread over tasks.  Each value is
rounded half-up to six decimals, as a cast to ``decimal(18,6)`` would, and summed as a count of
whole units and one of millionths, each in a ``long``, so that no total overflows: a long buffer stays in the fast aggregation path, where a
``decimal(28,6)`` sum needs an object per update.  Partial (map-side) aggregation is kept, so
it costs one shuffle like ``avg``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Units per whole value in the fixed-point sum.
_SCALE = 1_000_000


def millionths(col: Column | str) -> Column:
    """The value rounded half-up to six decimals, as a whole number of millionths."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(F.round(c.cast("double"), 6) * F.lit(float(_SCALE))).cast("long")


def exact_sum(col: Column | str) -> Column:
    """Sum of the non-NULL values as an exact ``decimal(38,6)`` (NULL when there are none)."""
    small = millionths(col)
    rest = small % F.lit(_SCALE)
    whole = F.sum(((small - rest) / F.lit(_SCALE)).cast("long")).cast("decimal(25,0)")
    return (whole * F.lit(_SCALE) + F.sum(rest).cast("decimal(25,0)")).cast("decimal(38,0)") / F.lit(_SCALE)


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-NULL values, reproducible across partitionings; NULL when none."""
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(c)
    return F.when(n > 0, exact_sum(c).cast("double") / n)
