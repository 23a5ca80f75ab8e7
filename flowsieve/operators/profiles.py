"""Per-column profiles computed as one wide aggregate, then turned long.

Each profile is a single pass: every statistic of every column is one
aggregate expression of the same ``agg``, partially aggregated on the map side,
so the shuffle carries one small row per partition whatever the table size.
The one result row is then unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import col, is_floating, nan_as_null

StatFn = Callable[[DataFrame, str], Column]


def wide_profile(df: DataFrame, columns: Sequence[str], stats: dict[str, StatFn],
                 by: Sequence[str] = ()) -> DataFrame:
    """One row (per group of ``by``) with a column ``s{i}_{stat}`` per column and statistic."""
    aggs = [fn(df, c).alias(f"s{i}_{stat}") for i, c in enumerate(columns) for stat, fn in stats.items()]
    return (df.groupBy(*by) if by else df).agg(*aggs)


def to_long(wide: DataFrame, columns: Sequence[str], stats: Sequence[str],
            by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a wide profile into (``by``..., column_name, position, stat...) rows."""
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            *[F.col(f"s{i}_{s}").alias(s) for s in stats],
        )
        for i, c in enumerate(columns)
    ])
    return wide.select(*by, F.inline(entries))


def profile(df: DataFrame, columns: Sequence[str], stats: dict[str, StatFn],
            by: Sequence[str] = ()) -> DataFrame:
    """Long per-column profile: one row per (group, column) with one field per statistic."""
    return to_long(wide_profile(df, columns, stats, by), columns, list(stats), by)


# Statistic builders over the non-missing values of a column.

def n_null(df: DataFrame, c: str) -> Column:
    return F.count_if(col(c).isNull())


def n_nan(df: DataFrame, c: str) -> Column:
    return F.count_if(F.isnan(col(c))) if is_floating(df, c) else F.lit(0).cast("bigint")


def n_values(df: DataFrame, c: str) -> Column:
    return F.count(nan_as_null(df, c))


def min_value(df: DataFrame, c: str) -> Column:
    return F.min(nan_as_null(df, c)).cast("double")


def max_value(df: DataFrame, c: str) -> Column:
    return F.max(nan_as_null(df, c)).cast("double")


def mean_value(df: DataFrame, c: str) -> Column:
    return F.avg(nan_as_null(df, c)).cast("double")


def var_pop(df: DataFrame, c: str) -> Column:
    return F.var_pop(nan_as_null(df, c).cast("double"))


FEATURE_PROFILE: dict[str, StatFn] = {
    "n_null": n_null,
    "n_nan": n_nan,
    "n_values": n_values,
    "min_value": min_value,
    "max_value": max_value,
    "mean_value": mean_value,
    "var_pop": var_pop,
}


def feature_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls, NaN, count, min, max, mean and population variance of each column."""
    return profile(df, columns, FEATURE_PROFILE).drop("position")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each column's non-null, non-NaN values.

    ``percentile_approx`` keeps a mergeable sketch per column, so this is one
    pass with partial aggregation; its rank error is at most ``1 / accuracy``
    of the value count.
    """
    ps = F.array(*[F.lit(float(p)) for p in probs])
    stats = {"qs": lambda d, c: F.percentile_approx(nan_as_null(d, c).cast("double"), ps, accuracy)}
    long = profile(df, columns, stats)
    return long.select(
        "column_name",
        F.inline(F.arrays_zip(ps.alias("q"), F.col("qs").alias("value"))),
    ).select("column_name", F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"))
