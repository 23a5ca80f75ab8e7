"""Streaming jobs over the project tables.

Each job streams a table's files through its transformation into a sink in
the job folder, checkpointed there, and returns the sink read back as a batch
table once the available input is processed. Stopping a job at any point and
running it again resumes from the checkpoint and ends with the same tables.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import col
from flowsieve.plans.common import is_complete
from flowsieve.plans.traffic import captures_table, fill, fit_pruner, with_family
from flowsieve.plans.tuning import fit_scoring_models, score_with, scorable
from flowsieve.schema import FLOW_FIELDS, FLOW_KEY, LABEL, STATS_KEYS
from flowsieve.sources.flow_lines import typed_lines
from flowsieve.streaming.runtime import (
    batch_writer,
    read_batches,
    run_foreach_batch,
    run_to_files,
    table_stream,
)
from flowsieve.workspace import job_dir

LINE_KEYS = ["file_name", "line_no"]

# Flows count until their hour has ended a day before the newest flow. Repeats are dropped
# by the flow's own time, which may lie up to an hour before the end of its hour.
LATENESS = "25 hours 1 second"


def stream_ingest_flows(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Flow records streamed into a flow table, each flow_id written once across restarts.

    The set of flow ids already written is the deduplication state, kept in
    the checkpoint; the exactly-once file sink appends the new flows.
    """
    out = job_dir(spark, "stream_ingest_flows", root)
    stream = table_stream(spark, root, "flow_records", max_files).dropDuplicates([FLOW_KEY])
    run_to_files(stream, f"{out}/flows", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/flows")


def stream_hourly_attack_counts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Flows, attacks and distinct sources per hour of flow start, over the flow stream.

    Event time is the flow start (col29). With a watermark of ``LATENESS``, repeats of
    a flow are dropped while they can still arrive, and (hour, source) counts
    are kept in state until their hour is more than a day behind the newest
    flow. Each micro-batch writes the counts it changed; the final table takes
    the latest count of every (hour, source) and sums per hour.
    """
    out = job_dir(spark, "stream_hourly_attack_counts", root)
    stream = table_stream(spark, root, "flow_records", max_files)
    timed = stream.withColumn("event_time", F.timestamp_seconds(F.col("col29"))).withWatermark("event_time", LATENESS)
    flows = timed.dropDuplicatesWithinWatermark([FLOW_KEY])
    per_source = flows.groupBy(F.window("event_time", "1 hour").alias("w"), "col1").agg(
        F.count(F.lit(1)).alias("n_flows"), F.count_if(F.col(LABEL) == 1).alias("n_attack"))
    updates = per_source.select(F.col("w.start").alias("hour_start"), "col1", "n_flows", "n_attack")
    run_foreach_batch(updates, batch_writer(out, {"updates": lambda b: b}), f"{out}/checkpoint", "update")
    table = read_batches(spark, f"{out}/updates", updates.schema)
    latest = table.groupBy("hour_start", "col1").agg(
        F.max_by(F.struct("n_flows", "n_attack"), "batch_id").alias("c"))
    return latest.groupBy("hour_start").agg(
        F.sum("c.n_flows").cast("bigint").alias("n_flows"),
        F.sum("c.n_attack").cast("bigint").alias("n_attack"),
        F.count(F.lit(1)).alias("distinct_sources"),
    )


def stream_ingest_flow_csv(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Export lines parsed as they arrive into a flow table and a quarantine table.

    Lines are judged exactly as in the batch ingest; a line number already seen
    in its file is not written again.
    """
    out = job_dir(spark, "stream_ingest_flow_csv", root)
    judged = typed_lines(table_stream(spark, root, "flow_lines", max_files)).dropDuplicates(LINE_KEYS)
    tables = {
        "flows": lambda b: b.where(F.col("kind") == "good").select(*LINE_KEYS, *FLOW_FIELDS),
        "quarantine": lambda b: b.where(~F.col("kind").isin("good", "blank", "header"))
                                 .select(*LINE_KEYS, "reason", "line"),
    }
    run_foreach_batch(judged, batch_writer(out, tables), f"{out}/checkpoint")
    schema = judged.select(*LINE_KEYS, *FLOW_FIELDS).schema
    return read_batches(spark, f"{out}/flows", schema).drop("batch_id")


def _kept_columns(spark: SparkSession, root: str, path: str) -> list[str]:
    """The columns chosen when the stream first started, fitted and stored on that occasion."""
    if not is_complete(spark, path):
        kept = enumerate(fit_pruner(spark, root).kept())
        spark.createDataFrame(kept, "position long, name string").coalesce(1).write.mode("overwrite").parquet(path)
    return [row.name for row in spark.read.parquet(path).orderBy("position").collect()]


def stream_prepare_traffic_stats(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Incoming statistic rows filled, labelled and projected on the columns kept on training rows.

    The column selection is fitted on the batch table before the stream first
    starts and is stored beside its checkpoint, so a restart keeps it; capture labels come from the static captures table.
    """
    out = job_dir(spark, "stream_prepare_traffic_stats", root)
    kept = _kept_columns(spark, root, f"{out}/kept_columns")
    stream = table_stream(spark, root, "traffic_stats", max_files).dropDuplicates(STATS_KEYS)
    prepared = with_family(fill(stream), captures_table(spark, root))
    projected = prepared.select(*STATS_KEYS, *map(col, kept), "labels")
    run_to_files(projected, f"{out}/prepared", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/prepared")


def stream_score_flows(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Arriving flows scored once each by the saved encoder and random forest."""
    out = job_dir(spark, "stream_score_flows", root)
    enc_path, clf_path = fit_scoring_models(spark, root)
    encoder, classifier = PipelineModel.load(enc_path), PipelineModel.load(clf_path)
    stream = scorable(table_stream(spark, root, "flow_records", max_files).dropDuplicates([FLOW_KEY]))
    run_to_files(score_with(encoder, classifier, stream), f"{out}/scores", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/scores")
