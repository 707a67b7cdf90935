"""Row and column selection operators: projections, casts, null-safe filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _check_columns(df: DataFrame, cols: Iterable[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep or drop columns by name; unknown names raise instead of being ignored."""
    _check_columns(df, [*(keep or []), *drop])
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None, prefix: str | None = None,
                   subset: Sequence[str] = ()) -> DataFrame:
    """Rename columns by a mapping, or prefix a subset of them."""
    names = dict(mapping or {})
    if prefix:
        names.update({c: f"{prefix}{c}" for c in subset})
    _check_columns(df, names)
    return df.withColumnsRenamed(names)


def select_by_type(df: DataFrame, types: Sequence[type]) -> list[str]:
    """Names of the columns whose Spark type is one of ``types`` (e.g. ``T.StringType``)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, tuple(types))]


def cast_columns(df: DataFrame, casts: Mapping[str, str], null_as: Mapping[str, object] | None = None) -> DataFrame:
    """Cast columns; ``null_as`` first replaces NULL (e.g. a flag cast whose NULL reads as true)."""
    _check_columns(df, casts)
    null_as = null_as or {}
    out = {}
    for c, t in casts.items():
        col = F.col(c)
        if c in null_as:
            col = F.coalesce(col, F.lit(null_as[c]))
        out[c] = col.cast(t)
    return df.withColumns(out)


def drop_where(df: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """Remove rows for which any rule holds; a rule that is NULL never removes a row."""
    keep = F.lit(True)
    for rule in rules:
        keep = keep & ~F.coalesce(rule, F.lit(False))
    return df.where(keep)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any of the given (default: all) columns; NaN counts as missing."""
    cols = list(subset) if subset is not None else df.columns
    return df.where(~any_missing(df, cols))


def any_missing(df: DataFrame, cols: Sequence[str]) -> Column:
    """True when any of the columns is NULL (or NaN for floating columns)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(False)
    for c in cols:
        test = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            test = test | F.isnan(c)
        cond = cond | test
    return cond


def incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with at least one missing value among ``cols`` (default: all)."""
    return df.where(any_missing(df, list(cols) if cols is not None else df.columns))
