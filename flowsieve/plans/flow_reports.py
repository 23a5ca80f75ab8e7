"""Reports over the flow records: a fixed-rule detector, class balance, traffic
volume, column profiles and univariate feature rankings.

The fixed rule flags a flow as an attack when its source TTL (``col10``) is
254. It needs no training, so its confusion counts make an exact baseline for
the classifiers and for the metric operators themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.metrics import confusion_aggs, metric_rows, with_rates
from flowsieve.operators import auc as auc_ops
from flowsieve.operators.flows import distinct_flows, model_flows, ttl_rule_scored
from flowsieve.operators.joins import join_small
from flowsieve.operators.profiles import approx_quantiles, feature_profile
from flowsieve.operators.ranking import anova_f, mutual_information, top_k
from flowsieve.plans.common import is_complete, versioned_dir
from flowsieve.schema import FLOW_KEY, FLOW_NUMERIC, LABEL
from flowsieve.sources.tables import read_table
from flowsieve.workspace import work_root

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]

# Categorical and address fields, the width drivers of the one-hot vector.
CARDINALITY_COLUMNS = ["col1", "col2", "col3", "col4", "col5", "col6", "col14", "col40"]


def flows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_records")


def _rule_counts(spark: SparkSession, root: str) -> DataFrame:
    scored = ttl_rule_scored(flows(spark, root))
    return with_rates(scored.groupBy("col5").agg(*confusion_aggs()))


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """TP, FP, TN, FN and group size of the TTL rule, per protocol."""
    return _rule_counts(spark, root).select("col5", "tp", "fp", "tn", "fn", "n")


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the TTL rule per protocol; the denominator counts every flow of the group."""
    return _rule_counts(spark, root).select("col5", "accuracy")


def precision(spark: SparkSession, root: str) -> DataFrame:
    """Precision of the TTL rule per protocol, NULL when it flags nothing."""
    return _rule_counts(spark, root).select("col5", "precision")


def recall(spark: SparkSession, root: str) -> DataFrame:
    """Recall of the TTL rule per protocol, NULL when the protocol has no attacks."""
    return _rule_counts(spark, root).select("col5", "recall")


def f1(spark: SparkSession, root: str) -> DataFrame:
    """F1 of the TTL rule per protocol: harmonic mean of precision and recall, NULL when undefined."""
    return _rule_counts(spark, root).select("col5", "f1")


def metric_report(spark: SparkSession, root: str) -> DataFrame:
    """The eight-row metric table of the TTL rule over all flows."""
    scored = ttl_rule_scored(flows(spark, root))
    return metric_rows(scored.agg(*confusion_aggs()))


def filter_outcome(spark: SparkSession, root: str) -> DataFrame:
    """False positives of the TTL rule: normal flows it flags as attacks."""
    scored = ttl_rule_scored(flows(spark, root))
    fp = scored.where((F.col("prediction") == 1) & (F.col(LABEL) == 0))
    return fp.select(FLOW_KEY, "col1", "col5", "col10", LABEL, "prediction")


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Attack, normal and other labels per protocol, plus an all-flows row with NULL col5."""
    y = F.col(LABEL)
    counts = distinct_flows(flows(spark, root)).rollup("col5").agg(
        F.grouping("col5").alias("_total"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("n_attack"),
        F.count_if(y == 0).alias("n_normal"),
        F.count_if(y.isNull() | ~y.isin(0, 1)).alias("n_other"),
    )
    share = F.try_divide(F.col("n_attack").cast("double"), (F.col("n_attack") + F.col("n_normal")).cast("double"))
    return counts.select(
        F.when(F.col("_total") == 0, F.col("col5")).alias("col5"),
        "n", "n_attack", "n_normal", "n_other", share.alias("attack_share"),
    )


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of the source TTL as an attack score, per protocol and over all flows."""
    scored = distinct_flows(flows(spark, root)).where(F.col(LABEL).isin(0, 1))
    score, y = F.col("col10").cast("double"), F.col(LABEL)
    per_proto = auc_ops.roc_auc(scored, score, y, by=["col5"])
    overall = auc_ops.roc_auc(scored, score, y).select(F.lit(None).cast("string").alias("col5"), "*")
    return per_proto.unionByName(overall)


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of source bits per second (col15) as an attack score, from binned score counts."""
    scored = distinct_flows(flows(spark, root)).where(
        F.col(LABEL).isin(0, 1) & F.col("col15").isNotNull() & ~F.isnan("col15")
    ).select("col15", LABEL)
    return auc_ops.approx_roc_auc(scored, "col15", F.col(LABEL))


def hourly_flow_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flows, attacks and bytes per hour of flow start (UTC) and protocol."""
    hour = F.timestamp_seconds(F.floor(F.col("col29") / 3600) * 3600).alias("hour_start")
    bytes_ = F.coalesce(F.col("col8"), F.lit(0)) + F.coalesce(F.col("col9"), F.lit(0))
    return distinct_flows(flows(spark, root)).groupBy(hour, "col5").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.count_if(F.col(LABEL) == 1).alias("n_attack"),
        F.sum(bytes_).cast("bigint").alias("bytes"),
    )


def category_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values, nulls and most frequent value of each categorical or address field.

    Values are first counted per (column, value) with map-side combining, so a
    value that fills a third of the table is one partial row per partition.
    """
    d = distinct_flows(flows(spark, root))
    pairs = d.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in CARDINALITY_COLUMNS
    ])))
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    present = F.col("value").isNotNull()
    top = F.min_by(F.struct(F.col("value").alias("v"), F.col("c").alias("n")),
                   F.when(present, F.struct(-F.col("c"), F.col("value"))))
    return counts.groupBy("column_name").agg(
        F.count_if(present).alias("n_distinct"),
        F.coalesce(F.sum(F.when(~present, F.col("c"))), F.lit(0)).cast("bigint").alias("n_null"),
        top.alias("top"),
    ).select("column_name", "n_distinct", "n_null",
             F.col("top.v").alias("top_value"), F.col("top.n").alias("top_count"))


def approx_category_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the same fields from HyperLogLog++ sketches, in one pass.

    Repeated rows cannot change a sketch, so the table is read as is, without
    the deduplication shuffle. Relative standard deviation 1%.
    """
    f = flows(spark, root)
    row = f.agg(*[F.approx_count_distinct(c, 0.01).alias(c) for c in CARDINALITY_COLUMNS])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_distinct"))
                        for c in CARDINALITY_COLUMNS])
    return row.select(F.inline(entries))


def feature_profile_flows(spark: SparkSession, root: str) -> DataFrame:
    """Count, nulls, NaN, minimum, maximum, mean and population variance of each numeric feature."""
    return feature_profile(distinct_flows(flows(spark, root)), FLOW_NUMERIC)


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """1st, 25th, 50th, 75th and 99th percentile of each numeric feature, rank error under 1%."""
    return approx_quantiles(distinct_flows(flows(spark, root)), FLOW_NUMERIC, QUANTILES)


def select_k_best(spark: SparkSession, root: str) -> DataFrame:
    """The ten numeric features with the largest ANOVA F statistic against the label."""
    scores = anova_f(model_flows(flows(spark, root)), FLOW_NUMERIC, F.col(LABEL))
    return top_k(scores, "f_score", 10)


def mutual_info_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features ranked by mutual information with the label over 16 equal-width bins."""
    mi = mutual_information(model_flows(flows(spark, root)), FLOW_NUMERIC, LABEL, bins=16)
    # Equal joint counts give equal information up to summation order; rounding
    # lets such ties fall to column order.
    w = Window.orderBy(F.round("mi", 12).desc(), F.col("position"))
    return mi.select("column_name", "mi", F.row_number().over(w).cast("int").alias("rank"))


def dedup_flows(spark: SparkSession, root: str) -> DataFrame:
    """One row per flow_id, all columns unchanged."""
    return distinct_flows(flows(spark, root))


def write_sides(spark: SparkSession, root: str) -> tuple[str, str]:
    """Write the flows as two tables that both keep ``flow_id``: the features, and the labels.

    Returns their paths; tables that an earlier run wrote for the same input are kept.
    """
    out = versioned_dir(spark, "separate_label", root)
    distinct = distinct_flows(flows(spark, root))
    sides = {f"{out}/features": distinct.drop(LABEL), f"{out}/labels": distinct.select(FLOW_KEY, LABEL)}
    for path, side in sides.items():
        if not is_complete(spark, path):
            side.write.mode("overwrite").parquet(path)
    features, labels = sides
    return features, labels


def separate_label(spark: SparkSession, root: str) -> DataFrame:
    """The label side (flow_id, label) of the flow table; the feature side is written beside it."""
    return spark.read.parquet(write_sides(spark, root)[1])


def port_number(text: Column) -> Column:
    """The port from 0 to 65535 that a decimal or ``0x`` hexadecimal text names, else NULL."""
    text = F.lower(F.trim(text))
    digits = F.regexp_replace(text, "^(0x)?0*(?=.)", "")
    number = F.when(text.rlike("^0*[0-9]{1,5}$"), digits.cast("int")) \
        .when(text.rlike("^0x0*[0-9a-f]{1,4}$"), F.conv(digits, 16, 10).cast("int"))
    return F.when(number <= 65535, number)


def source_scan_activity(spark: SparkSession, root: str) -> DataFrame:
    """Flows, attack share and distinct destination ports per source host and hour, to find scanners.

    Flows are counted by port first, so a host that sends a large part of all flows
    leaves at most one row per port to the second step.
    """
    hour = F.timestamp_seconds(F.floor(F.col("col29") / 3600) * 3600)
    sent = flows(spark, root).select(FLOW_KEY, "col1", "col4", "col29", LABEL).distinct()
    by_port = sent.groupBy("col1", hour.alias("hour_start"), port_number(F.col("col4")).alias("port")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("attacks"),
        F.count_if(F.col(LABEL).isin(0, 1)).alias("labelled"))
    return by_port.groupBy("col1", "hour_start").agg(
        F.sum("n").alias("n_flows"), F.try_divide(F.sum("attacks"), F.sum("labelled")).alias("attack_share"),
        F.count("port").alias("n_ports"))


# Connection counters: the columns in which a flow must agree with one of the last flows.
CONNECTION_KEYS = {
    "col41": ["col14", "col1"], "col42": ["col14", "col3"], "col43": ["col3"], "col44": ["col1"],
    "col45": ["col1", "col4"], "col46": ["col3", "col2"], "col47": ["col1", "col3"],
}
RECENT_FLOWS = 100

# Consecutive flows that are counted together in one task.
FLOWS_PER_BLOCK = 10_000


def in_order(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``place``: the position from 0 of each row in ascending order of ``keys``.

    Rows are sorted over all tasks, and only the number of rows of each task meets in one.
    The sorted rows are checkpointed, since a second sort could cut them elsewhere.
    """
    work_root(df.sparkSession)
    bits = 33  # of an id, for the row within its partition
    rows = df.orderBy(*keys).withColumn("__id", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("__part", F.shiftright("__id", bits))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = F.col("__id").bitwiseAND(F.lit((1 << bits) - 1))
    return join_small(rows, before, "__part").withColumn("place", F.col("__before") + within) \
        .drop("__id", "__part", "__before")


def recent_connection_counts(spark: SparkSession, root: str) -> DataFrame:
    """The connection counters of every flow, recomputed: how many of the last 100 flows agree with it.

    Flows are ordered by end time, then id. They are counted in blocks of consecutive
    flows, each with the 99 flows before it, so that no host's flows meet in one task.
    """
    columns = sorted({c for keys in CONNECTION_KEYS.values() for c in keys})
    placed = in_order(flows(spark, root).select(FLOW_KEY, "col30", *columns).distinct(), "col30", FLOW_KEY)
    own = F.floor(F.col("place") / FLOWS_PER_BLOCK)
    last = F.floor((F.col("place") + RECENT_FLOWS - 1) / FLOWS_PER_BLOCK)
    blocks = placed.withColumn("own", own).withColumn("block", F.explode(F.sequence(own, last))).repartition("block")
    counts = {
        name: F.count(F.lit(1)).over(
            Window.partitionBy("block", *keys).orderBy("place").rangeBetween(1 - RECENT_FLOWS, 0)).cast("int")
        for name, keys in CONNECTION_KEYS.items()
    }
    return blocks.select(FLOW_KEY, "own", "block", *[count.alias(name) for name, count in counts.items()]) \
        .where("own = block").drop("own", "block")
