"""Remove constant, near-constant and duplicate columns, fitted on training rows.

The three filters run in order over the training rows only, after missing
values are read as 0, and keep column order:

1. ``constant``: fewer than two distinct values (minimum equals maximum);
2. ``quasi_constant``: population variance not strictly above ``threshold``
   (unscaled values, divisor n);
3. ``duplicate``: equal on every training row to an earlier surviving column;
   the earliest of each group stays.

One aggregate pass computes, per column, min, max, population variance and a
fingerprint: the sum over rows of a 64-bit hash of (row key, value). Equal
columns have equal fingerprints; a column is only compared exactly with the
earliest column sharing its fingerprint, in one more pass, so no pairwise
comparison of all columns is ever made. The row key is hashed too, so the same
values on different rows do not look equal, and -0.0 is read as 0.0 before
hashing since the two are equal.

:class:`ColumnPruner` is an MLlib ``Estimator``; its model applies the fitted
selection to any table with the same columns without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import col, zero_filled

VERDICTS = ["constant", "quasi_constant", "duplicate", "kept"]


def filled_value(df: DataFrame, name: str) -> Column:
    """Value as double with NULL and NaN read as 0 and -0.0 read as 0.0."""
    v = zero_filled(df, name)
    return F.when(v == 0, F.lit(0.0)).otherwise(v)


def profile_columns(train: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> list[dict]:
    """Per column: min, max, population variance and fingerprint over ``train``.

    The result is one bounded row per column (a model statistic), returned to the driver.
    """
    key_cols = [col(k) for k in keys]
    aggs = []
    for i, c in enumerate(columns):
        v = filled_value(train, c)
        aggs += [
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.var_pop(v).alias(f"var{i}"),
            F.sum(F.xxhash64(*key_cols, v).cast("decimal(28,0)")).alias(f"fp{i}"),
        ]
    row = train.agg(*aggs).first()
    return [
        {"column_name": c, "position": i + 1, "min_value": row[f"lo{i}"], "max_value": row[f"hi{i}"],
         "var_pop": row[f"var{i}"], "fingerprint": row[f"fp{i}"]}
        for i, c in enumerate(columns)
    ]


def equal_pairs(train: DataFrame, pairs: Sequence[tuple[str, str]]) -> list[bool]:
    """For each (a, b), whether the filled values are equal on every row of ``train``."""
    if not pairs:
        return []
    aggs = [F.coalesce(F.bool_and(filled_value(train, a) == filled_value(train, b)), F.lit(True)).alias(f"e{i}")
            for i, (a, b) in enumerate(pairs)]
    row = train.agg(*aggs).first()
    return [bool(row[f"e{i}"]) for i in range(len(pairs))]


def duplicate_of(train: DataFrame, candidates: Sequence[dict]) -> dict[str, str | None]:
    """Earliest equal column for each candidate column (in order), or None.

    Columns are grouped by fingerprint; each member is checked against the
    group's earliest column. Members that turn out different (a hash
    collision) form a new group with their own earliest column, until every
    group is settled.
    """
    result: dict[str, str | None] = {c["column_name"]: None for c in candidates}
    groups: dict[object, list[str]] = {}
    for c in candidates:
        groups.setdefault(c["fingerprint"], []).append(c["column_name"])
    pending = [g for g in groups.values() if len(g) > 1]
    while pending:
        pairs = [(m, g[0]) for g in pending for m in g[1:]]
        equal = dict(zip(pairs, equal_pairs(train, pairs)))
        nxt = []
        for g in pending:
            rest = []
            for m in g[1:]:
                if equal[(m, g[0])]:
                    result[m] = g[0]
                else:
                    rest.append(m)
            if len(rest) > 1:
                nxt.append(rest)
        pending = nxt
    return result


def verdicts(train: DataFrame, columns: Sequence[str], keys: Sequence[str],
             threshold: float = 0.01) -> list[dict]:
    """Profile rows of every column with its verdict and, for duplicates, ``duplicate_of``."""
    prof = profile_columns(train, columns, keys)
    for p in prof:
        lo, hi, var = p["min_value"], p["max_value"], p["var_pop"]
        if lo is None or hi is None or not lo < hi:
            p["verdict"] = "constant"
        elif var is None or var != var or not var > threshold:
            p["verdict"] = "quasi_constant"
        else:
            p["verdict"] = None
        p["duplicate_of"] = None
    survivors = [p for p in prof if p["verdict"] is None]
    dup = duplicate_of(train, survivors)
    for p in survivors:
        p["duplicate_of"] = dup[p["column_name"]]
        p["verdict"] = "duplicate" if p["duplicate_of"] else "kept"
    return prof


class _PrunerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to consider, in table order",
                      typeConverter=TypeConverters.toListString)
    keyCols = Param(Params._dummy(), "keyCols", "columns that identify a row",
                    typeConverter=TypeConverters.toListString)
    threshold = Param(Params._dummy(), "threshold", "variance at or below which a column is dropped",
                      typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(threshold=0.01)


class ColumnPruner(Estimator, _PrunerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit the three column filters on training rows."""

    @keyword_only
    def __init__(self, *, inputCols=None, keyCols=None, threshold=0.01):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ColumnPrunerModel":
        cols = self.getOrDefault(self.inputCols)
        keys = self.getOrDefault(self.keyCols)
        report = verdicts(dataset, cols, keys, self.getOrDefault(self.threshold))
        kept = [p["column_name"] for p in report if p["verdict"] == "kept"]
        if not any(p["verdict"] != "constant" for p in report):
            raise ValueError("every column is constant on the training rows; nothing would be kept")
        model = ColumnPrunerModel(keptCols=kept, keyCols=keys, inputCols=cols)
        model.report = report
        return self._copyValues(model)


class ColumnPrunerModel(Model, _PrunerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the key columns, the fitted columns in table order, and every other column."""

    keptCols = Param(Params._dummy(), "keptCols", "columns kept by the filters",
                     typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, keptCols=None, keyCols=None, inputCols=None, threshold=0.01):
        super().__init__()
        self.report: list[dict] = []
        self._set(**self._input_kwargs)

    def kept(self) -> list[str]:
        return self.getOrDefault(self.keptCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.kept():
            raise ValueError("no column has variance above the threshold on the training rows")
        dropped = set(self.getOrDefault(self.inputCols)) - set(self.kept())
        return dataset.select(*[col(c) for c in dataset.columns if c not in dropped])

    def report_frame(self, spark: SparkSession) -> DataFrame:
        """The fitted verdict of every input column as a table."""
        rows = [(p["column_name"], p["position"], p["var_pop"], p["min_value"], p["max_value"],
                 p["verdict"], p["duplicate_of"]) for p in self.report]
        return spark.createDataFrame(
            rows, "column_name string, position int, var_pop double, min_value double, "
                  "max_value double, verdict string, duplicate_of string")
