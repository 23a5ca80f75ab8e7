"""Exact per-group order statistics that never put a whole group in one task.

Taking "the first k rows of each group by key" with a window partitioned by the
group sends each group to one task; when one group holds a third of the table,
that task holds a third of the table. Here the k-th key of each group is found
in two levels instead:

1. keys are cut into coarse buckets of ``width`` consecutive values and counted
   per (group, bucket) with map-side combining; a running sum over the
   (small) bucket-count table finds, per group, the bucket holding the k-th key
   and the rank still needed inside it;
2. only the rows of those boundary buckets are ranked. Keys are distinct within
   a group, so a boundary bucket holds at most ``width`` rows.

The result is one threshold key per group; selecting ``key <= threshold`` is a
plain filter after a size-checked broadcast join with that table of one row per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.operators.joins import join_small

DEFAULT_WIDTH = 1 << 16


def kth_smallest(
    df: DataFrame,
    groups: Sequence[str],
    key: str,
    k_of_n: Callable[[Column], Column] | None = None,
    targets: DataFrame | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """(``groups``..., ``threshold``): the k-th smallest ``key`` of each group.

    ``key`` must be an integer column whose values are distinct within a group.
    ``k`` comes either from ``k_of_n``, a function of the group's row count
    ``n``, or from ``targets``, a table of ``groups`` plus ``k``. ``k`` is capped
    at ``n``; a group whose ``k`` is below 1 gets no row.
    """
    g = list(groups)
    keyed = df.select(*g, F.col(key).cast("bigint").alias("_key"))
    keyed = keyed.withColumn("_cb", F.floor(F.col("_key") / F.lit(width)).cast("bigint"))
    counts = keyed.groupBy(*g, "_cb").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*g).orderBy("_cb").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    counts = counts.select(
        *g, "_cb", "_c",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    if targets is not None:
        counts = counts.join(targets.select(*g, F.col("k").cast("bigint").alias("_k")), g)
    else:
        counts = counts.withColumn("_k", k_of_n(F.col("_n")).cast("bigint"))
    counts = counts.withColumn("_k", F.least(F.col("_k"), F.col("_n")))
    boundary = counts.where(
        (F.col("_k") >= 1) & (F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))
    ).select(*g, "_cb", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r"))
    inside = join_small(keyed, boundary, g + ["_cb"])
    rank = F.row_number().over(Window.partitionBy(*g).orderBy("_key"))
    return (
        inside.withColumn("_rn", rank)
        .where(F.col("_rn") == F.col("_r"))
        .select(*g, F.col("_key").alias("threshold"))
    )


def first_k_per_group(df: DataFrame, groups: Sequence[str], key: str, k: int,
                      largest: bool = False, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rows of the ``k`` smallest (or largest) distinct keys of each group, all if fewer."""
    g = list(groups)
    if largest:
        signed = df.withColumn("_neg_key", -F.col(key).cast("bigint"))
        thr = kth_smallest(signed, g, "_neg_key", k_of_n=lambda n: F.lit(k), width=width)
        picked = join_small(signed, thr, g).where(F.col("_neg_key") <= F.col("threshold"))
        return picked.drop("_neg_key", "threshold")
    thr = kth_smallest(df, g, key, k_of_n=lambda n: F.lit(k), width=width)
    return join_small(df, thr, g).where(F.col(key) <= F.col("threshold")).drop("threshold")
