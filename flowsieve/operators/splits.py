"""Train/test splits of a keyed table.

* :func:`hash_sides` - membership from a seeded hash of the key: stable under
  repartitioning and re-execution, nested across ratios.
* :func:`random_sides` - independent seeded coin flips per row, the semantics of
  ``DataFrame.randomSplit``: each row lands on one side, in one pass, but
  membership may change with partitioning.
* :func:`stratified_sides` - per class, an exact share of rows in hash order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.hashing import split_bucket, train_cutoff
from flowsieve.operators.joins import join_small
from flowsieve.operators.order_stats import kth_smallest


def side_of(is_train: Column) -> Column:
    return F.when(is_train, F.lit("train")).otherwise(F.lit("test"))


def hash_sides(df: DataFrame, key: str, train_pcts, seed: int = 7, carry=()) -> DataFrame:
    """(train_pct, key, side, ``carry``...) for every key and ratio, with no join or shuffle."""
    keyed = df.select(key, *carry, split_bucket(F.col(key), seed).alias("_bucket"))
    pcts = F.array(*[F.lit(int(p)) for p in train_pcts])
    cut = F.array(*[F.lit(train_cutoff(p)) for p in train_pcts])
    exploded = keyed.select(key, *carry, "_bucket",
                            F.inline(F.arrays_zip(pcts.alias("train_pct"), cut.alias("_cut"))))
    return exploded.select(F.col("train_pct").cast("int"), key,
                           side_of(F.col("_bucket") < F.col("_cut")).alias("side"), *carry)


def random_sides(df: DataFrame, train_fraction: float, seed: int = 7) -> DataFrame:
    """``df`` plus a ``side`` column: train with probability ``train_fraction``."""
    return df.withColumn("side", side_of(F.rand(seed) < F.lit(train_fraction)))


def stratified_sides(df: DataFrame, key: str, klass: str, train_fraction_tenths: int = 8,
                     seed: int = 7) -> DataFrame:
    """``df`` plus ``side``: per class of ``klass`` (NULL is a class), the first
    round(fraction x n) rows in (hash bucket, key) order go to train, halves rounding up.

    The bucket level is settled from (class, bucket) counts; only the rows of
    the one bucket per class that straddles the cut are ranked, by key.
    """
    grp = F.coalesce(F.col(klass).cast("string"), F.lit("null"))
    d = df.withColumn("_g", grp).withColumn("_bucket", split_bucket(F.col(key), seed))
    counts = d.groupBy("_g", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("_g").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.select("_g", "_bucket", "_c", F.sum("_c").over(running).alias("_cum"),
                           F.sum("_c").over(Window.partitionBy("_g")).alias("_n"))
    # round(t/10 * n), halves up, in integer arithmetic.
    k = F.floor((2 * train_fraction_tenths * F.col("_n") + 10) / 20)
    counts = counts.withColumn("_k", k)
    boundary = counts.where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        "_g", F.col("_bucket").alias("_b_star"), (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("k"))
    boundary = boundary.checkpoint(eager=True)
    inside = join_small(d, boundary, "_g").where(F.col("_bucket") == F.col("_b_star"))
    thr = kth_smallest(inside, ["_g"], key, targets=boundary.select("_g", "k"))
    cuts = boundary.join(thr, "_g", "left")
    tagged = join_small(d, cuts, "_g", "left")
    is_train = (F.col("_b_star").isNotNull()) & (
        (F.col("_bucket") < F.col("_b_star"))
        | ((F.col("_bucket") == F.col("_b_star")) & (F.col(key) <= F.col("threshold")))
    )
    return tagged.withColumn("side", side_of(is_train)).drop("_g", "_bucket", "_b_star", "k", "threshold")
