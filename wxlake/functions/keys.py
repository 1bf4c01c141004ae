"""Keys and identifiers of type-2 history rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxlake.functions.time import format_timestamp


def snapshot_key(city_name: Column | str, day: Column | str) -> Column:
    """``city_name || '-' || day`` (day written ``yyyy-MM-dd HH:mm:ss``); NULL if either is NULL.

    ``concat`` is used on purpose: ``concat_ws`` would skip a NULL part.
    """
    name = F.col(city_name) if isinstance(city_name, str) else city_name
    return F.concat(name, F.lit("-"), format_timestamp(day))


def scd_hash(key: Column, valid_from: Column | str) -> Column:
    """Lower-case hex md5 of ``key || '|' || valid_from`` (written ``yyyy-MM-dd HH:mm:ss``)."""
    return F.md5(F.concat(key, F.lit("|"), format_timestamp(valid_from)))
