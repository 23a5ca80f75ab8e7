"""Jobs over the windowed traffic statistics: filling, labelling, per-capture
head and tail slices, column pruning fitted on training rows, exports and
capture-level summaries.

Rows are keyed by (capture_file, line_no); rows sharing a key are copies, so
deduplicating on the key gives the distinct rows. One capture can hold a third
of all rows, so per-capture slices use :mod:`flowsieve.operators.order_stats`
rather than a window over each capture.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import col, quoted, zero_filled
from flowsieve.functions.metrics import metric_report
from flowsieve.operators.joins import join_small
from flowsieve.operators.order_stats import first_k_per_group, kth_smallest
from flowsieve.operators.profiles import profile
from flowsieve.operators.pruning import ColumnPruner, ColumnPrunerModel
from flowsieve.operators.ranking import anova_f, top_k
from flowsieve.plans.common import is_complete, versioned_dir
from flowsieve.schema import STATS_KEYS, statistic_columns
from flowsieve.sources.csv_io import read_csv_folder, write_csv_folder
from flowsieve.sources.tables import read_table

TRAIN_ROWS = 80000
TEST_ROWS = 50000
THRESHOLD = 0.01


def stats_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "traffic_stats")


def captures_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captures")


def distinct_stats(stats: DataFrame) -> DataFrame:
    """One row per (capture_file, line_no)."""
    return stats.dropDuplicates(STATS_KEYS)


def fill(stats: DataFrame) -> DataFrame:
    """Every statistic as double with NULL and NaN replaced by 0.0; keys unchanged."""
    names = statistic_columns(stats.columns)
    return stats.select(*[col(k) for k in STATS_KEYS], *[zero_filled(stats, c).alias(c) for c in names])


def with_family(stats: DataFrame, captures: DataFrame, name: str = "labels") -> DataFrame:
    """Add the class name of each row's capture file (NULL for an unlisted file).

    ``captures`` holds one row per capture file; the planner broadcasts it when
    its size estimate is below the broadcast threshold.
    """
    fam = captures.select("capture_file", F.col("family").alias(name))
    return stats.join(fam, "capture_file", "left")


def train_rows(stats: DataFrame, n: int = TRAIN_ROWS) -> DataFrame:
    """Per capture file, the ``n`` rows of smallest line_no (all if fewer)."""
    return first_k_per_group(stats, ["capture_file"], "line_no", n)


def test_rows(stats: DataFrame, n: int = TEST_ROWS) -> DataFrame:
    """Per capture file, the ``n`` rows of largest line_no (all if fewer)."""
    return first_k_per_group(stats, ["capture_file"], "line_no", n, largest=True)


def filled_train(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, zero-filled training rows of every capture together."""
    return train_rows(fill(distinct_stats(stats_table(spark, root))))


def fit_pruner(spark: SparkSession, root: str) -> ColumnPrunerModel:
    """The three column filters fitted on the training rows of ``root``."""
    train = filled_train(spark, root)
    names = statistic_columns(train.columns)
    return ColumnPruner(inputCols=names, keyCols=STATS_KEYS, threshold=THRESHOLD).fit(train)


# ---------------------------------------------------------------- jobs


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the statistics table with missing statistics set to 0.0."""
    return fill(stats_table(spark, root))


def tag_label(spark: SparkSession, root: str) -> DataFrame:
    """Every statistics row with the class name (family) of its capture file as ``labels``."""
    return with_family(stats_table(spark, root), captures_table(spark, root))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Capture metadata beside distinct statistic rows; unmatched rows of either side kept.

    A full outer join would shuffle the statistic rows by capture file, one
    task per capture. Instead the statistic rows take a left join with the
    (broadcast) captures table, and the captures without any row are found
    from the distinct capture files, a small aggregate.
    """
    stats = distinct_stats(stats_table(spark, root)).select("capture_file", "line_no", "hh_d1_weight_0")
    caps = captures_table(spark, root).select("capture_file", "family", "malicious")
    matched = stats.join(caps, "capture_file", "left")
    present = stats.select("capture_file").distinct()
    empty = caps.join(present, "capture_file", "left_anti").select(
        "capture_file", F.lit(None).cast("bigint").alias("line_no"), "family", "malicious",
        F.lit(None).cast("double").alias("hh_d1_weight_0"))
    return matched.select("capture_file", "line_no", "family", "malicious", "hh_d1_weight_0").unionByName(empty)


def head_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 80,000 distinct rows of each capture file by line number."""
    return train_rows(distinct_stats(stats_table(spark, root)))


def tail_rows(spark: SparkSession, root: str) -> DataFrame:
    """The last 50,000 distinct rows of each capture file, in ascending line order."""
    return test_rows(distinct_stats(stats_table(spark, root))).orderBy("capture_file", "line_no")


def column_variance(spark: SparkSession, root: str) -> DataFrame:
    """Population variance, minimum and maximum of every statistic over the training rows."""
    train = filled_train(spark, root)
    names = statistic_columns(train.columns)
    stats = {"var_pop": lambda d, c: F.var_pop(col(c)), "min_value": lambda d, c: F.min(col(c)),
             "max_value": lambda d, c: F.max(col(c))}
    return profile(train, names, stats).select("column_name", F.col("position").cast("int"),
                                               "var_pop", "min_value", "max_value")


def _report(spark: SparkSession, root: str) -> DataFrame:
    return fit_pruner(spark, root).report_frame(spark)


def drop_constant(spark: SparkSession, root: str) -> DataFrame:
    """Whether each statistic survives the constant filter on the training rows."""
    r = _report(spark, root)
    return r.select("column_name", "position", (F.col("verdict") != "constant").alias("kept"))


def drop_quasi_constant(spark: SparkSession, root: str) -> DataFrame:
    """Among non-constant statistics, whether the training variance is above 0.01; fails if none is."""
    model = fit_pruner(spark, root)
    if not model.kept():
        raise ValueError("no column has variance above the threshold on the training rows")
    r = model.report_frame(spark).where(F.col("verdict") != "constant")
    return r.select("column_name", "position", "var_pop", (F.col("verdict") != "quasi_constant").alias("kept"))


def drop_duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    """Among surviving statistics, the earliest column each one equals on every training row."""
    r = _report(spark, root).where(F.col("verdict").isin("duplicate", "kept"))
    return r.select("column_name", "position", "duplicate_of", F.col("duplicate_of").isNull().alias("kept"))


def selection_report(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every statistic from the three filters, and how many are kept."""
    model = fit_pruner(spark, root)
    r = model.report_frame(spark)
    return r.select("column_name", "position", "verdict", F.lit(len(model.kept())).cast("int").alias("n_kept"))


def apply_selection(spark: SparkSession, root: str) -> DataFrame:
    """The test rows projected on the columns kept on training rows, in long form."""
    model = fit_pruner(spark, root)
    test = test_rows(fill(distinct_stats(stats_table(spark, root))))
    kept = model.transform(test)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in model.kept()])
    return kept.select("capture_file", "line_no", F.inline(entries))


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and NaN per capture file and statistic, before any filling."""
    stats = stats_table(spark, root)
    names = statistic_columns(stats.columns)
    wide = stats.groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(col(c).isNull()).alias(f"s{i}_n_null") for i, c in enumerate(names)],
        *[F.count_if(F.isnan(col(c))).alias(f"s{i}_n_nan") for i, c in enumerate(names)],
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}_n_null").alias("n_null"),
                                 F.col(f"s{i}_n_nan").alias("n_nan")) for i, c in enumerate(names)])
    long = wide.select("capture_file", "n_rows", F.inline(entries))
    share = ((F.col("n_null") + F.col("n_nan")) / F.col("n_rows")).cast("double")
    return long.select("capture_file", "column_name", "n_rows", "n_null", "n_nan", share.alias("missing_share"))


def capture_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeats, line range, gaps and all-null rows of every capture file."""
    stats = stats_table(spark, root)
    names = statistic_columns(stats.columns)
    all_null = F.lit(True)
    for c in names:
        all_null = all_null & col(c).isNull()
    per_line = stats.groupBy("capture_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max(all_null.cast("int")).alias("all_null"))
    per_file = per_line.groupBy("capture_file").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("min_line"), F.max("line_no").alias("max_line"),
        F.sum("all_null").cast("bigint").alias("all_null_rows"))
    caps = captures_table(spark, root).select(F.col("capture_file").alias("_cf"), "family")
    joined = per_file.join(caps, per_file["capture_file"] == caps["_cf"], "full")
    return joined.select(
        F.coalesce(F.col("capture_file"), F.col("_cf")).alias("capture_file"), "family",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        "min_line", "max_line",
        (F.col("max_line") - F.col("min_line") + 1 - F.col("n_lines")).cast("bigint").alias("gaps"),
        "all_null_rows",
    )


def select_percentile(spark: SparkSession, root: str) -> DataFrame:
    """The top tenth of statistics by ANOVA F, botnet against benign, on training rows."""
    train = filled_train(spark, root)
    caps = captures_table(spark, root).select("capture_file", "malicious")
    labelled = train.join(caps, "capture_file")
    names = statistic_columns(train.columns)
    k = -(-len(names) // 10)
    return top_k(anova_f(labelled, names, F.col("malicious")), "f_score", k)


def prepare_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Fill, label, slice, prune and export the statistics as train and test CSV folders.

    Writes ``train`` and ``test`` headed CSV folders (key columns first, kept
    statistics under their own names, then ``labels``) and a ``report`` table of
    every column's verdict under the job folder, and returns both sides read
    back, tagged with ``side``.
    """
    out = versioned_dir(spark, "prepare_dataset", root)
    base = with_family(fill(distinct_stats(stats_table(spark, root))), captures_table(spark, root))
    names = statistic_columns(stats_table(spark, root).columns)
    train, test = train_rows(base), test_rows(base)
    model = ColumnPruner(inputCols=names, keyCols=STATS_KEYS, threshold=THRESHOLD).fit(train)
    layout = [*STATS_KEYS, *model.kept(), "labels"]
    report_path = f"{out}/report"
    if not is_complete(spark, report_path):
        model.report_frame(spark).coalesce(1).write.mode("overwrite").parquet(report_path)
    sides = []
    for side, rows in (("train", train), ("test", test)):
        path = f"{out}/{side}"
        projected = model.transform(rows).select(*[quoted(c) for c in layout])
        if not is_complete(spark, path):
            write_csv_folder(projected, path)
        back = read_csv_folder(spark, path, projected.schema)
        sides.append(back.select(F.lit(side).alias("side"), *[col(c) for c in layout]))
    return sides[0].unionByName(sides[1])


def classify_traffic_stats(spark: SparkSession, root: str) -> DataFrame:
    """A 20-tree random forest telling botnet from benign rows on the prepared columns."""
    prepared = prepare_dataset(spark, root)
    caps = captures_table(spark, root).select("capture_file", F.col("malicious").alias("label"))
    labelled = prepared.join(caps, "capture_file")
    kept = [c for c in prepared.columns if c not in ("side", *STATS_KEYS, "labels")]
    # The assembler would read a dot in a name as access to a field.
    labelled = labelled.select("side", "label", *[col(c).alias(f"s{i}") for i, c in enumerate(kept)])
    assembler = VectorAssembler(inputCols=[f"s{i}" for i in range(len(kept))], outputCol="features")
    train = assembler.transform(labelled.where(F.col("side") == "train"))
    test = assembler.transform(labelled.where(F.col("side") == "test"))
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=7, featureSubsetStrategy="sqrt").fit(train)
    return metric_report(forest.transform(test).select("prediction", "label"))


def capture_drift(spark: SparkSession, root: str) -> DataFrame:
    """Mean and variance of every statistic in the earlier and the later lines of each capture.

    The first 8 of 13 parts of a capture's lines are the head, the rest the tail: the
    proportion in which training and test rows are taken. ``kept`` tells whether the
    column filters keep the statistic.
    """
    stats = fill(distinct_stats(stats_table(spark, root)))
    names = statistic_columns(stats.columns)
    last_of_head = kth_smallest(stats, ["capture_file"], "line_no", k_of_n=lambda n: F.ceil(n * 8 / 13))
    sided = join_small(stats, last_of_head, "capture_file").withColumn("head", F.col("line_no") <= F.col("threshold"))
    measures = {"n": lambda d, c: F.count(col(c)), "mean": lambda d, c: F.avg(col(c)), "var": lambda d, c: F.var_pop(col(c))}
    sides = profile(sided, names, measures, by=["capture_file", "head"])
    side = lambda value, is_head: F.max(F.when(F.col("head") == is_head, F.col(value)))
    drift = sides.groupBy("capture_file", "column_name").agg(
        side("n", True).alias("n_head"), F.coalesce(side("n", False), F.lit(0)).alias("n_tail"),
        *[side(m, h).alias(f"{s}_{m}") for m in ("mean", "var") for s, h in (("head", True), ("tail", False))])
    kept = F.col("column_name").isin(fit_pruner(spark, root).kept())
    return drift.select("capture_file", "column_name", kept.alias("kept"), "n_head", "n_tail",
                        "head_mean", "tail_mean", "head_var", "tail_var")
