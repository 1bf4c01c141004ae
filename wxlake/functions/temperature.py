"""Temperature conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL (``NaN > 85`` is true in Spark, so NaN must never reach a comparison)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def kelvin_to_fahrenheit(col: Column | str) -> Column:
    """``(k - 273.15) * 9 / 5 + 32`` in double precision, evaluated in exactly that order.

    ``* 1.8`` would differ in the last bits; NULL or NaN kelvin gives NULL.
    """
    k = nan_to_null(col)
    return (k - F.lit(273.15)) * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)
