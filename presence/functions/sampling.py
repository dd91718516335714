"""Repeatable pseudo-random draws derived from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(key: Column) -> Column:
    """A number in [0, 1): the first 8 hex digits of MD5(key as decimal text) / 2^32.

    The same key always gives the same draw, on any engine that has MD5.
    """
    head = F.substring(F.md5(key.cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(float(2 ** 32))
