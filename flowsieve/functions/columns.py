"""Column references and missing-value expressions.

Statistic names can contain dots, which Spark reads as struct access, so every
name goes through :func:`quoted` before it is resolved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces stay part of the name."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Resolve a column by its literal name."""
    return F.col(quoted(name))


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the value is NULL, or NaN for floating-point columns."""
    c = col(name)
    return (c.isNull() | F.isnan(c)) if is_floating(df, name) else c.isNull()


def nan_as_null(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL, so aggregates skip it."""
    c = col(name)
    return F.when(~F.isnan(c), c) if is_floating(df, name) else c


def zero_filled(df: DataFrame, name: str) -> Column:
    """The column as double, with NULL and NaN replaced by 0.0."""
    c = col(name).cast("double")
    return F.when(is_missing(df, name), F.lit(0.0)).otherwise(c)


def all_present(df: DataFrame, names: Iterable[str]) -> Column:
    """True where none of ``names`` is NULL or NaN."""
    cond = F.lit(True)
    for n in names:
        cond = cond & ~is_missing(df, n)
    return cond
