"""Univariate feature scores against a binary class: ANOVA F and mutual information."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import col


def anova_f(df: DataFrame, columns: Sequence[str], klass: Column) -> DataFrame:
    """(column_name, position, f_score) of a one-way ANOVA with two classes, 0 and 1.

    Per class the count, mean and population variance of each column come from
    one grouped aggregate. F = between-class mean square / within-class mean
    square, with 1 and n - 2 degrees of freedom; NULL when the within-class
    variance is zero.
    """
    grouped = df.select(klass.alias("_class"), *[col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
    aggs = []
    for i in range(len(columns)):
        v = F.col(f"v{i}")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.var_pop(v).alias(f"s{i}")]
    per_class = grouped.where(F.col("_class").isin(0, 1)).groupBy("_class").agg(*aggs)
    pick = []
    for i in range(len(columns)):
        for k in (0, 1):
            is_k = F.col("_class") == k
            pick += [
                F.max(F.when(is_k, F.col(f"n{i}"))).alias(f"n{i}_{k}"),
                F.max(F.when(is_k, F.col(f"m{i}"))).alias(f"m{i}_{k}"),
                F.max(F.when(is_k, F.col(f"s{i}"))).alias(f"s{i}_{k}"),
            ]
    both = per_class.agg(*pick)
    entries = []
    for i, c in enumerate(columns):
        n0 = F.coalesce(F.col(f"n{i}_0"), F.lit(0)).cast("double")
        n1 = F.coalesce(F.col(f"n{i}_1"), F.lit(0)).cast("double")
        n = n0 + n1
        between = n0 * n1 / n * F.pow(F.col(f"m{i}_0") - F.col(f"m{i}_1"), 2)
        within = (n0 * F.col(f"s{i}_0") + n1 * F.col(f"s{i}_1")) / (n - 2)
        f = F.when(within > 0, between / within)
        entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                f.cast("double").alias("f_score")))
    return both.select(F.inline(F.array(*entries)))


def top_k(scores: DataFrame, score: str, k: int) -> DataFrame:
    """The ``k`` rows of largest ``score``, NULL last, ties by position, with their rank.

    ``scores`` has one row per feature, so the ordering window covers features, not data rows.
    """
    w = Window.orderBy(F.col(score).desc_nulls_last(), F.col("position"))
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("column_name", score, "rank").orderBy("rank")


def mutual_information(df: DataFrame, columns: Sequence[str], label: str, bins: int = 16) -> DataFrame:
    """(column_name, position, mi): mutual information in nats of each column with ``label``.

    Each column is cut into ``bins`` equal-width bins between its minimum and
    maximum (the maximum in the last bin, a constant column in one bin). Joint
    counts come from one exploded, map-side-combined aggregate.
    """
    # One bounded row of per-column minima and maxima, used as literals below.
    bounds = df.agg(*[F.min(col(c)).cast("double").alias(f"lo{i}") for i, c in enumerate(columns)],
                    *[F.max(col(c)).cast("double").alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    binned = []
    for i, c in enumerate(columns):
        lo, hi, x = bounds[f"lo{i}"], bounds[f"hi{i}"], col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            b = F.lit(0)
        else:
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * bins), F.lit(bins - 1)).cast("int")
        binned.append(b)
    rows = df.select(F.col(label).alias("_label"), F.posexplode(F.array(*binned)).alias("_pos", "_bin"))
    joint = rows.groupBy("_pos", "_bin", "_label").agg(F.count(F.lit(1)).alias("c"))
    n = F.sum("c").over(Window.partitionBy("_pos"))
    per_bin = F.sum("c").over(Window.partitionBy("_pos", "_bin"))
    per_label = F.sum("c").over(Window.partitionBy("_pos", "_label"))
    terms = joint.select(
        "_pos",
        (F.col("c") / n * F.log(F.col("c") * n / (per_bin * per_label))).alias("t"),
    )
    mi = terms.groupBy("_pos").agg(F.sum("t").alias("mi"))
    names = F.array(*[F.lit(c) for c in columns])
    return mi.select(
        F.element_at(names, F.col("_pos") + 1).alias("column_name"),
        (F.col("_pos") + 1).alias("position"),
        F.col("mi").cast("double").alias("mi"),
    )
