"""Jobs that expose the flow encoding and the splits: category numbers, one-hot
slots, assembled vectors, scaling bounds, slot cardinalities and split checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.operators.encoding import block_widths, category_columns, index_name
from flowsieve.operators.flows import distinct_flows, model_flows
from flowsieve.operators.splits import hash_sides, random_sides, stratified_sides
from flowsieve.operators.vectors import nonzero_entries, sparse_columns, storage_schema
from flowsieve.plans.flow_models import TRAIN_PCTS, full_vocab_encoding, model_runs, train_vocab_encoding
from flowsieve.schema import FLOW_CATEGORICAL, FLOW_KEY, LABEL
from flowsieve.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_records")


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The written encoded table with its vector column read as the stored struct."""
    return spark.read.schema(storage_schema(schema)).parquet(path)


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category numbers of col2, col4, col5 and col6: rank by falling count, ties by text.

    Counting is a map-side-combined aggregate; the ranking window covers the
    distinct values of one column (its vocabulary), never the flows.
    """
    flows = model_flows(_records(spark, root))
    pairs = flows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in FLOW_CATEGORICAL
    ])))
    counts = pairs.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("category"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("double"))


def encode_table(spark: SparkSession, root: str) -> DataFrame:
    """Flows with their four category numbers and assembled sparse feature vector.

    The encoded table is written once (vocabularies fitted on all flows before
    any split) and read back; the vector is shown as size, slots and values.
    """
    enc = full_vocab_encoding(spark, root)
    stored = _stored(spark, enc.path, enc.table.schema)
    return stored.select(FLOW_KEY, LABEL, *[index_name(c) for c in FLOW_CATEGORICAL],
                         *sparse_columns(F.col("features")))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The assembled vector of each flow: 39 numeric slots, then four one-hot blocks."""
    enc = full_vocab_encoding(spark, root)
    stored = _stored(spark, enc.path, enc.table.schema)
    return stored.select(FLOW_KEY, *sparse_columns(F.col("features")))


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Per flow and category column, the one-hot slot set (NULL for the last category) and block width."""
    enc = full_vocab_encoding(spark, root)
    widths = dict(zip(category_columns(enc.encoder), block_widths(enc.encoder)))
    slots = [F.when(F.col(index_name(c)) < widths[c], F.col(index_name(c))).cast("int").alias(f"{c}_slot")
             for c in FLOW_CATEGORICAL]
    sizes = [F.lit(widths[c]).cast("int").alias(f"{c}_width") for c in FLOW_CATEGORICAL]
    # As it was written: the order that fits need would take a shuffle.
    return _stored(spark, enc.path, enc.table.schema).select(FLOW_KEY, *slots, *sizes)


def encode_table_train_fit(spark: SparkSession, root: str) -> DataFrame:
    """Flows encoded with vocabularies of the 80% training side; unseen categories set no slot."""
    enc = train_vocab_encoding(spark, root, 80)
    stored = _stored(spark, enc.path, enc.table.schema)
    side = F.when(F.col("bucket") < 8000, F.lit("train")).otherwise(F.lit("test"))
    return stored.select(FLOW_KEY, side.alias("side"), *sparse_columns(F.col("features")))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per-slot training minimum and maximum of the 60/40 split's scaler."""
    runs = model_runs(spark, root)
    scaler = runs._scaler(60)
    lo, hi = scaler.minima(), scaler.maxima()
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(lo, hi))]
    return spark.createDataFrame(rows, "slot int, train_min double, train_max double")


def vector_indexer(spark: SparkSession, root: str, max_categories: int = 20) -> DataFrame:
    """Slots of the feature vector with at most ``max_categories`` distinct values (zeros included)."""
    enc = full_vocab_encoding(spark, root)
    stored = _stored(spark, enc.path, enc.table.schema)
    n_rows = F.lit(stored.count())
    size = stored.select(F.max(F.col("features.size"))).first()[0] or 0
    entries = stored.select(F.inline(nonzero_entries(F.col("features"))))
    per_value = entries.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("c"))
    per_slot = per_value.groupBy("slot").agg(F.count(F.lit(1)).alias("nz"), F.sum("c").alias("nz_rows"))
    slots = spark.range(size).select(F.col("id").cast("int").alias("slot")).join(per_slot, "slot", "left")
    has_zero = F.coalesce(F.col("nz_rows"), F.lit(0)) < n_rows
    counted = slots.select(
        "slot", has_zero.alias("has_zero"),
        (F.coalesce(F.col("nz"), F.lit(0)) + F.when(has_zero, 1).otherwise(0)).cast("bigint").alias("n_values"),
    )
    small = counted.where(F.col("n_values") <= max_categories)
    listed = small.join(per_value, "slot", "left").groupBy("slot", "has_zero").agg(
        F.collect_list("value").alias("nz_values"))
    values = listed.select("slot", F.array_sort(F.concat(
        F.coalesce(F.col("nz_values"), F.array().cast("array<double>")),
        F.when(F.col("has_zero"), F.array(F.lit(0.0))).otherwise(F.array().cast("array<double>")),
    )).alias("values"))
    return counted.join(values, "slot", "left").select(
        "slot", "n_values", (F.col("n_values") <= max_categories).alias("categorical"), "values"
    ).orderBy("slot")


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The 20 encoded flows of smallest flow_id, with protocol, state and their category numbers."""
    enc = full_vocab_encoding(spark, root)
    return enc.table.select(FLOW_KEY, "col5", "col6", index_name("col5"), index_name("col6")) \
        .orderBy(FLOW_KEY).limit(20)


def split_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Hash-split side of every flow for the 60, 70, 80 and 90 percent training ratios."""
    keys = _records(spark, root).select(FLOW_KEY).distinct()
    return hash_sides(keys, FLOW_KEY, TRAIN_PCTS)


def split_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and positive share on each side of each split ratio."""
    flows = distinct_flows(_records(spark, root)).select(FLOW_KEY, LABEL)
    sides = hash_sides(flows, FLOW_KEY, TRAIN_PCTS, carry=[LABEL])
    counts = sides.groupBy("train_pct", "side").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(LABEL) == 1).alias("n_positive"))
    share = F.try_divide(F.col("n_positive").cast("double"), F.col("n_rows").cast("double"))
    return counts.withColumn("positive_share", share)


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows and positives on each side of a seeded 60/40 random split."""
    flows = distinct_flows(_records(spark, root)).select(FLOW_KEY, LABEL)
    sided = random_sides(flows, 0.6, seed=7)
    return sided.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(LABEL) == 1).alias("n_positive"))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """An 80/20 split that keeps each label's share on both sides."""
    flows = distinct_flows(_records(spark, root)).select(FLOW_KEY, LABEL)
    return stratified_sides(flows, FLOW_KEY, LABEL, train_fraction_tenths=8).select(FLOW_KEY, LABEL, "side")
