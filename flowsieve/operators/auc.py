"""Area under the ROC curve as the Mann-Whitney probability.

AUC is the chance that a random positive outscores a random negative, ties
counting one half. Rows are first reduced to (score, positives, negatives) per
distinct score with map-side combining; a running count of negatives over the
distinct scores then gives each positive its share. The window runs over
distinct scores, never over data rows.

For a near-continuous score the distinct values can be as many as rows, so
:func:`approx_roc_auc` first maps scores to about ``bins`` equal-frequency bins
from a quantile sketch. Only pairs that share a bin are counted as ties, which
bounds the error by half the share of same-bin positive-negative pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_counts(scored: DataFrame, score: Column, label: Column, by: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*by, score.alias("score")).agg(
        F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg")
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(``by``..., auc, n_pos, n_neg) from per-score positive and negative counts.

    NULL scores rank below every value. ``auc`` is NULL when a group lacks a class.
    """
    below = Window.partitionBy(*by).orderBy(F.col("score").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    neg_below = F.coalesce(F.sum("neg").over(below), F.lit(0)).cast("double")
    wins = counts.select(
        *by, "pos", "neg",
        (F.col("pos").cast("double") * (neg_below + 0.5 * F.col("neg").cast("double"))).alias("wins"),
    )
    agg = (wins.groupBy(*by) if by else wins).agg(
        F.sum("wins").alias("wins"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        *by,
        F.when(pairs > 0, F.col("wins") / pairs).alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )


def roc_auc(scored: DataFrame, score: Column, label: Column, by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group of ``by`` (one row overall when ``by`` is empty)."""
    return auc_from_counts(score_counts(scored, score, label, by), by)


def approx_roc_auc(scored: DataFrame, score: str, label: Column, bins: int = 2000,
                   accuracy: int = 20000) -> DataFrame:
    """AUC of a continuous score from counts over equal-frequency score bins.

    ``scored`` must hold no NULL or NaN score. The bin edges are a bounded list
    of quantiles, the only thing that reaches the driver.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = scored.agg(F.percentile_approx(F.col(score).cast("double"), probs, accuracy)).first()[0]
    splits = [float("-inf")] + sorted(set(e for e in (edges or []) if e is not None)) + [float("inf")]
    binned = Bucketizer(splits=splits, inputCol=score, outputCol="score_bin").transform(
        scored.withColumn(score, F.col(score).cast("double"))
    )
    return roc_auc(binned, F.col("score_bin"), label)
