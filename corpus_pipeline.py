"""A pipeline that turns a table of documents into token files for training.

``STAGES`` are applied in order. Each takes the documents that the one before has kept,
is written as Parquet, and is read again by the next one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm import decontamination, mixing, simhash, token_files, toxicity
from flowsieve.sources.tables import read_table
from flowsieve.workspace import work_root

# Where a document stands in the mix.
PLACE = "__place_in_mix"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not call toxic.

    Null and empty texts and, where no labelled text is toxic, all documents stay. Repeated rows are judged alike.
    """
    model = toxicity.labelled_toxicity_model(docs, read_table(spark, root, "labels"))
    return toxicity.with_toxicity(docs, model, score="__toxicity").where("__toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of every near-duplicate group: that with the smallest ``doc_id``, or any if none has one."""
    # Rows that share this key are copies of each other, so they are in one group.
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("__key", key)
    kept = simhash.simhash_groups(keyed, "__key").select(F.col("component_id").alias("__key")).distinct().hint("merge")
    copy = F.row_number().over(Window.partitionBy("__key").orderBy(F.lit(0)))
    return keyed.join(kept, "__key", "left_semi").withColumn("__copy", copy).where("__copy = 1").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that quote no benchmark item; null and empty texts stay, and so do all if there are no items."""
    return decontamination.without_contamination(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of all sources in their target shares, shuffled by ``PLACE``; some are repeated, some left out.

    Documents without a source are one source. Documents without words may or may not be taken.
    """
    return mixing.mix_documents(docs, PLACE)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mix, in its order; returns where each document lies in them.

    Null and empty texts have the end id alone.
    """
    return token_files.token_output(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), PLACE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``; an empty table gives no rows.

    Other columns of the table, whatever their names, are carried along.
    """
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
