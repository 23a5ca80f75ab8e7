"""Telling botnet families apart by their traffic statistics, and recognising families never seen before.

Both jobs cut every class exactly 80/20 by a hash of the row's key, fit the column
filters on the train rows, and train a random forest of 20 trees on the columns that are kept.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import col
from flowsieve.operators.column_verdicts import column_profiles, column_verdicts
from flowsieve.operators.splits import stratified_sides
from flowsieve.plans.common import read_for_fitting
from flowsieve.plans.traffic import THRESHOLD, captures_table, distinct_stats, fill, stats_table
from flowsieve.schema import STATS_KEYS, statistic_columns
from flowsieve.workspace import work_root

# Line numbers stay below this power of two, so file and line make one number.
LINE_BITS = 40


def sided_rows(spark: SparkSession, root: str, klass) -> tuple[DataFrame, list[str]]:
    """Rows of listed captures with ``family``, ``malicious``, ``class`` and ``side``, and the statistic columns.

    ``klass`` is an expression of the captures table. The rows are written once for all fits,
    by their key, so a fit does not depend on how the table was stored.
    """
    stats = fill(distinct_stats(stats_table(spark, root)))
    numbers = captures_table(spark, root).select(
        "capture_file", "family", "malicious", klass.alias("class"),
        F.row_number().over(Window.orderBy("capture_file")).cast("long").alias("file"))
    rows = stats.join(numbers, "capture_file").withColumn("key", F.shiftleft("file", LINE_BITS) + F.col("line_no"))
    sided = stratified_sides(rows, "key", "class").drop("file", *STATS_KEYS)
    path = f"{work_root(spark)}/families-{uuid.uuid4().hex}"
    sided.write.parquet(path)
    return read_for_fitting(spark, path, "key"), [c for c in statistic_columns(stats.columns)]


def forest_predictions(train: DataFrame, test: DataFrame, columns: list[str], label: str) -> DataFrame:
    """``test`` with ``prediction`` by a forest fitted on ``train``; ``label`` numbers the classes from 0.

    If no column is kept, or all train rows are of one class, every row gets the most frequent class.
    """
    verdicts = column_verdicts(column_profiles(train, columns), THRESHOLD)
    kept = [r.column_name for r in verdicts.where("verdict = 'kept'").orderBy("position").collect()]
    classes = train.groupBy(label).count().orderBy(F.desc("count"), label).limit(2).collect()
    if not kept or len(classes) < 2:
        return test.withColumn("prediction", F.lit(float(classes[0][0]) if classes else None).cast("double"))
    assembler = VectorAssembler(inputCols=[f"s{i}" for i in range(len(kept))], outputCol="features")
    assembled = lambda rows: assembler.transform(rows.withColumns({f"s{i}": col(c) for i, c in enumerate(kept)}))
    forest = RandomForestClassifier(labelCol=label, numTrees=20, maxDepth=5, seed=7, featureSubsetStrategy="sqrt")
    return forest.fit(assembled(train).select(label, "features")).transform(assembled(test))


def family_confusion(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of families, how many test rows of the first are named as the second."""
    rows, columns = sided_rows(spark, root, F.col("family"))
    families = [r[0] for r in rows.select("family").distinct().orderBy("family").collect()]
    if not families:
        return spark.createDataFrame([], "family string, predicted string, n_test long, n_rows long")
    names = F.array(*map(F.lit, families))
    rows = rows.withColumn("number", (F.array_position(names, F.col("family")) - 1).cast("double"))
    named = forest_predictions(rows.where("side = 'train'"), rows.where("side = 'test'"), columns, "number")
    counts = named.groupBy("family", F.get(names, F.col("prediction").cast("int")).alias("predicted")).count()
    pairs = rows.groupBy("family").agg(F.count_if(F.col("side") == "test").alias("n_test")).withColumn("predicted", F.explode(names))
    return pairs.join(counts, ["family", "predicted"], "left").select(
        "family", "predicted", "n_test", F.coalesce("count", F.lit(0)).alias("n_rows"))


def unseen_family_detection(spark: SparkSession, root: str) -> DataFrame:
    """For every botnet family, how a detector trained without it judges its rows and those of the others."""
    botnet = F.coalesce(F.col("malicious") == 1, F.lit(False))
    # A family's name is marked, so that none is taken for the class of all benign rows.
    rows, columns = sided_rows(spark, root, F.when(botnet, F.concat(F.lit("botnet "), "family")).otherwise("benign"))
    rows = rows.withColumn("label", botnet.cast("int"))
    found = None
    for family in [r[0] for r in rows.where("label = 1").select("family").distinct().orderBy("family").collect()]:
        unseen = (F.col("label") == 1) & (F.col("family") == family)
        judged = forest_predictions(rows.where(~unseen & (F.col("side") == "train")),
                                    rows.where(unseen | (F.col("side") == "test")), columns, "label")
        right = F.col("prediction") == F.col("label")
        one = judged.agg(F.count_if(unseen).alias("n_unseen"), F.count_if(unseen & right).alias("n_unseen_found"),
                         F.count_if(~unseen).alias("n_known"), F.count_if(~unseen & right).alias("n_known_right"))
        one = one.select(F.lit(family).alias("family"), "*")
        found = one if found is None else found.unionByName(one)
    return found if found is not None else spark.createDataFrame(
        [], "family string, n_unseen long, n_unseen_found long, n_known long, n_known_right long")
