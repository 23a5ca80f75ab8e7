"""Mixing sources of documents to target weights, in shuffled output shards.

Every source gets a target in words. Its documents are dealt into blocks by hash, once
for each time that a document may be repeated, and blocks are taken in order until the
target is met. A splitting tree then shares the blocks among the output shards: at each
node, a multivariate hypergeometric draw says how many blocks of each source go left.
Each shard walks the tree on its own from the root's counts to its leaf, which tells it
its quota of every source and, as an interval of the permuted blocks, which blocks they
are. No two shards share a block, and only the root's counts are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.sources.tables import read_table
from flowsieve.workspace import work_root

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)

# Words in the mix as a share of all words, and the most times that a source is repeated.
MIX_SHARE = 1.5
MOST_REPEATS = 2

# Words per block, and blocks per output shard.
BLOCK_WORDS = 50_000
SHARD_BLOCKS = 64

# Kinds of blocks that the splitting tree tells apart. More sources than that share kinds.
STRATA = 4096


def n_words(text: str = "text"):
    """Number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` and ``rank`` to a table of ``source, source_size``, one row per source.

    The mix is shared by weight. A target stops at ``MOST_REPEATS`` times the source's
    size and the excess goes to the others by weight, until none is above. With the
    sources in the order in which they reach their limit, the common level of the others
    is the largest that any number of limited sources leads to.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    full = MOST_REPEATS * F.col("source_size")
    before = Window.orderBy(full / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    total = F.sum("source_size").over(whole) * F.lit(MIX_SHARE)
    limited = F.coalesce(F.sum(full).over(before), F.lit(0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("level", (total - limited) / open_weight)
        .withColumn("target", F.least(full.cast("double"), F.max("level").over(whole) * F.col("weight")))
        .select("source", "source_size", "rank", "target")
    )


def shard_quotas(counts: np.ndarray, shards: int, shard: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each kind that ``shard`` gets of ``counts``.

    All nodes draw from a generator seeded by their place in the tree, so every shard
    sees the same draws on its way down, and all blocks go to exactly one shard.
    """
    first, counts, low, high = np.zeros_like(counts), counts.copy(), 0, shards
    total = int(counts.sum())
    while high - low > 1:
        middle = (low + high) // 2
        to_left = total * middle // shards - total * low // shards
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, to_left, method="marginals")
        if shard < middle:
            counts, high = draw, middle
        else:
            first, counts, low = first + draw, counts - draw, middle
    return first, counts


def _block_shards(blocks: DataFrame) -> DataFrame:
    """Add ``shard`` to the taken blocks: their intervals of each kind as the splitting tree deals them."""
    permuted = Window.partitionBy("stratum").orderBy(F.xxhash64("rank", "copy", "block"), "rank", "copy", "block")
    blocks = blocks.withColumn("stratum", (F.col("rank") % STRATA).cast("int"))
    blocks = blocks.withColumn("place", F.row_number().over(permuted) - 1)
    counts = np.zeros(STRATA, np.int64)
    for stratum, n in blocks.groupBy("stratum").count().collect():
        counts[stratum] = n
    counts = counts[:max(1, len(np.trim_zeros(counts, "b")))]
    shards = max(1, -(-int(counts.sum()) // SHARD_BLOCKS))

    def quotas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = shard_quotas(counts, shards, int(shard))
                kinds = np.repeat(np.arange(len(n)), n)
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
                yield pd.DataFrame({"stratum": kinds, "place": place, "shard": int(shard)})

    dealt = blocks.sparkSession.range(shards).mapInPandas(quotas, "stratum int, place int, shard long")
    return blocks.join(dealt, ["stratum", "place"]).drop("stratum", "place")


def mixed_rows(sized: DataFrame) -> DataFrame:
    """Plan the mix over ``doc_id, source, size``: one row per document and possible repeat.

    Adds ``source_size``, ``target``, ``copy``, ``taken`` (whether this repeat is in the
    mix) and ``shard`` (null if not). Sources without words have target 0 and documents
    without words may or may not be taken. Null sources are one source, the last by
    name. Reruns give the same plan. An empty table gives an empty plan.
    """
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    n_blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1))
    placed = (
        sized.withColumnRenamed("source", "__source")
        .join(sources, F.col("__source").eqNullSafe(F.col("source"))).drop("__source")
        .withColumn("copy", F.explode(F.array(*map(F.lit, range(MOST_REPEATS)))))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "copy"), n_blocks).cast("long"))
    )
    block = ["rank", "copy", "block"]
    earlier = Window.partitionBy("rank").orderBy("copy", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (placed.groupBy(*block, "target").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .where("before < target").select(*block, "before")).checkpoint()
    so_far = F.sum("size").over(Window.partitionBy(*block).orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id")
                                .rowsBetween(Window.unboundedPreceding, 0))
    return (
        placed.join(_block_shards(blocks), block, "left")
        .withColumn("taken", F.coalesce(F.col("before") + so_far - F.col("size") / 2 <= F.col("target"), F.lit(False)))
        .withColumn("shard", F.when(F.col("taken"), F.col("shard")))
        .drop("rank", "block", "before")
    )


def mix_documents(docs: DataFrame, place: str | None = None) -> DataFrame:
    """The mixed documents with the columns of ``docs``: shard by shard, shuffled within each.

    A document that the mix repeats has one row for each time. Other rows of equal
    ``doc_id`` are taken together. ``place`` names a column to add, whose ascending
    numbers keep this order for readers of stored rows; a column of that name that is there already
    is replaced. Null and empty texts have no words and may or may not be taken. An empty
    table stays empty.
    """
    work_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", n_words().alias("size")).checkpoint()
    plan = mixed_rows(sized.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size")))
    # The shard, and below it 40 bits that shuffle the shard's documents.
    order = F.shiftleft("shard", 40) + F.shiftrightunsigned(F.xxhash64("doc_id", "copy", "shard"), 24)
    taken = plan.where("taken").select(F.col("doc_id").alias("__id"), F.col("shard").alias("__shard"), order.alias("__place"))
    # Cut off here: the plan of the mix is long, and the texts need only its result.
    mixed = docs.join(taken.checkpoint(), F.col("doc_id").eqNullSafe(F.col("__id")))
    mixed = mixed.repartition("__shard").sortWithinPartitions("__place")
    return mixed.select(*[c for c in docs.columns if c != place], *([F.col("__place").alias(place)] if place else []))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that the mix of all sources takes."""
    work_root(spark)
    sized = read_table(spark, root, "documents").select("doc_id", "source", n_words().alias("size")).checkpoint()
    return mixed_rows(sized).groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken"))
