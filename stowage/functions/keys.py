"""Parsing of the composite passenger key ``group_position``.

The group is the text before the first ``_``. The position follows the
manifest's historical coding: every ``0`` character of the text after ``_`` is
removed before the cast, so ``10`` becomes 1 and ``07`` becomes 7. A plain
decimal reading is available with ``strip_all_zeros=False``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_text(key: Column | str, sep: str = "_") -> Column:
    """The group part of the key, as written (leading zeros kept)."""
    return F.substring_index(_col(key), sep, 1)


def group_number(key: Column | str, sep: str = "_") -> Column:
    """The group part of the key as an integer (leading zeros dropped); NULL if not a number."""
    return group_text(key, sep).try_cast("bigint")


def group_position(key: Column | str, sep: str = "_", strip_all_zeros: bool = True) -> Column:
    """The position part of the key as an integer.

    With ``strip_all_zeros`` every ``0`` is removed first; a position made only
    of zeros then has no value and gives NULL.
    """
    tail = F.substring_index(_col(key), sep, -1)
    if strip_all_zeros:
        tail = F.replace(tail, F.lit("0"), F.lit(""))
    return tail.try_cast("bigint")
