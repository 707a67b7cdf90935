"""Attaching table-wide scalars to rows without collecting them to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a global aggregate) to every row.

    ``one_row`` must be a global aggregate, which has exactly one row, so the
    broadcast is bounded whatever the data size; the plan stays lazy and no
    value passes through the driver program.
    """
    return df.join(F.broadcast(one_row), how="inner")
