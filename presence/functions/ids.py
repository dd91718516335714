"""Identifier formatting and remainder labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def badge_code(prefix: str, number: Column, width: int) -> Column:
    """Prefix plus zero-padded number, e.g. BADGE000001.

    ``format_string`` widens long numbers instead of cutting them.
    """
    return F.format_string(f"{prefix}%0{width}d", number.cast("long"))


def label_by_remainder(number: Column, labels: Sequence[str]) -> Column:
    """The label at position ``number % len(labels)``."""
    arr = F.array(*[F.lit(x) for x in labels])
    return F.element_at(arr, (F.pmod(number, F.lit(len(labels))) + 1).cast("int"))
