"""Row-local column expressions.

All of these are built-in Spark expressions, so they compile into whole-stage
codegen and need no Python at run time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: ColumnLike, numeric: bool = False) -> Column:
    """True when the cell is NULL, or NaN for a numeric column."""
    col = _col(c)
    if numeric:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def row_total(cols: Sequence[ColumnLike]) -> Column:
    """Sum across a row with NULL counted as 0; all NULL gives 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(_col(c).cast("double"), F.lit(0.0))
    return total


def row_total_strict(cols: Sequence[ColumnLike]) -> Column:
    """Sum across a row; any NULL makes the total NULL."""
    total = None
    for c in cols:
        term = _col(c).cast("double")
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def count_where(cols: Sequence[ColumnLike], test: Callable[[Column], Column]) -> Column:
    """Number of the given cells for which ``test`` holds (a NULL test counts as false)."""
    n = F.lit(0)
    for c in cols:
        n = n + F.when(test(_col(c)), 1).otherwise(0)
    return n.cast("int")


def log_space_total(log_cols: Sequence[ColumnLike]) -> Column:
    """ln(1 + sum(exp(l) - 1)) over log-scaled columns, a NULL counting as 0."""
    return F.log1p(row_total([F.expm1(_col(c)) for c in log_cols]))


def part(c: ColumnLike, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) ``sep``-separated part of a text, NULL when absent."""
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return F.get(F.split(_col(c), pattern), index)


def round_even(c: ColumnLike, scale: int = 0) -> Column:
    """Round half to even, the rounding of NumPy and pandas."""
    return F.bround(_col(c), scale)


def bool_text(c: ColumnLike) -> Column:
    """Any value as text; booleans as 'true' / 'false'."""
    return _col(c).cast("string")


def family_name(c: ColumnLike) -> Column:
    """The last blank-separated word of a trimmed name (the whole name if it has no blank)."""
    return F.substring_index(F.trim(_col(c)), " ", -1)


def band(
    c: ColumnLike,
    edges: Sequence[float],
    labels: Sequence[str] | None = None,
    upper: Column | None = None,
) -> tuple[Column, Column | None]:
    """Right-closed bands (e0, e1], (e1, e2], ... as 1-based indexes and optional labels.

    Values at or below the first edge, above ``upper`` (when given) or NULL get
    no band. The last band runs from the last edge up to ``upper``.
    """
    col = _col(c)
    idx = None
    for i in range(1, len(edges)):
        cond = (col > edges[i - 1]) & (col <= edges[i])
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    last = col > edges[-1]
    if upper is not None:
        last = last & (col <= upper)
    idx = (F.when(last, F.lit(len(edges))) if idx is None else idx.when(last, F.lit(len(edges))))
    index = idx.cast("int")
    if labels is None:
        return index, None
    label = None
    for i, text in enumerate(labels, start=1):
        label = F.when(index == i, F.lit(text)) if label is None else label.when(index == i, F.lit(text))
    return index, label
