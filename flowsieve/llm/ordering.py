"""Neighbours and running totals in the order of a key, without sorting in one task.

``ranges`` cuts the key into ranges of about equal row counts. Rows of a range are
handled together; what crosses a range's edge is one row or one total per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most ranges that one level of the search table holds.
_WIDTH = 1000


class KeyRanges:
    """Ranges of ``key``, each from one lower bound up to the next.

    The bounds are values of the key, so the first row of a range carries its bound.
    """

    def __init__(self, bounds: list[int]):
        self.bounds = bounds

    def index(self, key: Column) -> Column:
        """Number of the range that holds ``key``: 0 for the first."""
        if not self.bounds:
            return F.lit(0)
        groups = [self.bounds[i:i + _WIDTH] for i in range(0, len(self.bounds), _WIDTH)]
        below = lambda values: F.size(F.filter(values, lambda b: b <= key))
        group = F.greatest(below(_longs([g[0] for g in groups])), F.lit(1))
        own = below(F.element_at(F.array(*map(_longs, groups)), group)) if len(groups) > 1 else below(_longs(groups[0]))
        return F.greatest((group - 1) * _WIDTH + own - 1, F.lit(0)).cast("int")


def _longs(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<bigint>")


def key_ranges(df: DataFrame, key: str, rows_per_range: int) -> KeyRanges:
    """Cut the values of the integer column ``key`` into ranges of about ``rows_per_range`` rows.

    Rows of equal keys fall into one range. Null keys are not counted.
    """
    rows = df.where(F.col(key).isNotNull()).agg(F.count(key), F.min(key)).first()
    if not rows[0]:
        return KeyRanges([])
    n = max(1, -(-rows[0] // rows_per_range))
    cuts = df.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 20 * n)).first()[0] if n > 1 else []
    return KeyRanges(sorted({int(rows[1]), *map(int, cuts)}))


def running_total(df: DataFrame, key: str, value: str, total: str, ranges: KeyRanges) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows before this one in ascending ``key``.

    Rows of equal keys are taken in an arbitrary order. Rows are summed by range
    first, and only these sums meet in one task.
    """
    numbered = df.withColumn("__range", ranges.index(F.col(key)))
    sums = numbered.groupBy("__range").agg(F.sum(value).alias("__sum"))
    before = sums.select(
        "__range",
        F.coalesce(F.sum("__sum").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__before"),
    )
    own = Window.partitionBy("__range").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.join(before, "__range")
        .withColumn(total, F.col("__before") + F.coalesce(F.sum(value).over(own), F.lit(0)))
        .drop("__range", "__before")
    )
