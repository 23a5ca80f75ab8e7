"""Confusion counts and the rates derived from them.

Class 1 is the positive class. Counts come from one conditional aggregate, so a
report costs a single pass over the scored rows. A rate whose denominator is
zero is NULL rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report rows, in the order and spelling the metric table uses.
METRIC_NAMES = ["TP", "FP", "TN", "FN", "accuracy", "precision", "Recall", "F1"]


def confusion_aggs(prediction: str = "prediction", label: str = "label") -> list[Column]:
    """Aggregates tp, fp, tn, fn and n (every row, whatever its label)."""
    p, y = F.col(prediction), F.col(label)
    return [
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    ]


def accuracy(tp: Column, tn: Column, n: Column) -> Column:
    return F.try_divide((tp + tn).cast("double"), n.cast("double"))


def precision(tp: Column, fp: Column) -> Column:
    return F.try_divide(tp.cast("double"), (tp + fp).cast("double"))


def recall(tp: Column, fn: Column) -> Column:
    return F.try_divide(tp.cast("double"), (tp + fn).cast("double"))


def f1(p: Column, r: Column) -> Column:
    return F.try_divide(2.0 * p * r, p + r)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1 columns to a table of counts."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    p, r = precision(tp, fp), recall(tp, fn)
    return counts.select(
        "*",
        accuracy(tp, tn, n).alias("accuracy"),
        p.alias("precision"),
        r.alias("recall"),
        f1(p, r).alias("f1"),
    )


def metric_rows(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Turn each row of counts into eight (metric, value) rows, counts as doubles.

    Rows come out ordered by ``by`` and then in report order; a NULL rate keeps its row.
    """
    rated = with_rates(counts)
    sources = ["tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"]
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(name).alias("metric"),
                F.col(src).cast("double").alias("value"),
            )
            for i, (name, src) in enumerate(zip(METRIC_NAMES, sources))
        ]
    )
    long = rated.select(*by, F.inline(entries))
    return long.orderBy(*by, "ordinal").select(*by, "metric", "value")


def metric_report(scored: DataFrame, by: Sequence[str] = (), prediction: str = "prediction",
                  label: str = "label") -> DataFrame:
    """Eight-row metric table (per group of ``by``) of scored rows."""
    grouped = scored.groupBy(*by) if by else scored
    counts = grouped.agg(*confusion_aggs(prediction, label))
    return metric_rows(counts, by)
