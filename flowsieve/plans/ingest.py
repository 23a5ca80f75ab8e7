"""Ingest and check jobs: raw export lines to typed flows, CSV round trips,
record validation with quarantine, keyed merges and table-level counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import is_missing
from flowsieve.operators.flows import distinct_flows
from flowsieve.operators.merge import merge_batch
from flowsieve.plans.common import versioned_dir
from flowsieve.schema import FLOW_COUNTS, FLOW_FIELDS, FLOW_KEY, LABEL, STATS_KEYS
from flowsieve.sources.csv_io import read_csv_folder, write_csv_folder
from flowsieve.sources.flow_lines import infer_csv, typed_lines
from flowsieve.sources.tables import read_table
from flowsieve.workspace import input_state, job_dir

LINE_KEYS = ["file_name", "line_no"]

# Model inputs checked by validation: col2, col4-col13, col15-col39, col41-col47.
VALIDATED = ["col2"] + [f"col{i}" for i in range(4, 14)] + [f"col{i}" for i in range(15, 40)] \
    + [f"col{i}" for i in range(41, 48)]


def lines_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_lines")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """The export files read as headed CSV with inferred types, keeping file and line number."""
    return infer_csv(lines_table(spark, root))


def write_ingested(spark: SparkSession, judged: DataFrame, out: str) -> tuple[str, str]:
    """Write good rows and quarantined lines, replacing only the files being ingested."""
    good_path, bad_path = f"{out}/flows", f"{out}/quarantine"
    judged = judged.dropDuplicates(LINE_KEYS)
    good = judged.where(F.col("kind") == "good").select(*LINE_KEYS, *FLOW_FIELDS)
    bad = judged.where(~F.col("kind").isin("good", "blank", "header")).select(*LINE_KEYS, "reason", "line")
    for df, path in ((good, good_path), (bad, bad_path)):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)
    return good_path, bad_path


def ingest_flow_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed flow rows of every good export line; bad lines go to a quarantine table.

    Good rows and quarantined lines are written partitioned by export file,
    overwriting only the files being ingested, so ingesting the same files
    again adds nothing.
    """
    out = versioned_dir(spark, "ingest_flow_csv", root)
    good_path, _ = write_ingested(spark, typed_lines(lines_table(spark, root)), out)
    return spark.read.parquet(good_path).select(*LINE_KEYS, *FLOW_FIELDS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table written by :func:`ingest_flow_csv`: file, line number, reason, text."""
    ingest_flow_csv(spark, root)
    out = versioned_dir(spark, "ingest_flow_csv", root)
    return spark.read.parquet(f"{out}/quarantine")


def lines_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each export file by kind: blank, header, short, long, bad_value or good."""
    judged = typed_lines(lines_table(spark, root))
    return judged.groupBy("file_name", "kind").agg(F.count(F.lit(1)).alias("n_lines"))


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flows written as headed CSV to a new folder (flow_id first) and read back with their types."""
    out = versioned_dir(spark, "csv_sink", root)
    flows = distinct_flows(read_table(spark, root, "flow_records"))
    ordered = flows.select(FLOW_KEY, *[c for c in flows.columns if c != FLOW_KEY])
    path = f"{out}/flows-{uuid.uuid4().hex}"
    write_csv_folder(ordered, path)
    return read_csv_folder(spark, path, ordered.schema)


def _failures(flows: DataFrame) -> F.Column:
    missing = F.lit(False)
    for c in VALIDATED:
        missing = missing | is_missing(flows, c)
    label_bad = F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1)
    negative = F.lit(False)
    for c in FLOW_COUNTS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    time_bad = F.coalesce(F.col("col30") < F.col("col29"), F.lit(False))
    return F.array_compact(F.array(
        F.when(missing, F.lit("missing")), F.when(label_bad, F.lit("label")),
        F.when(negative, F.lit("negative")), F.when(time_bad, F.lit("time"))))


def validate_flows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct flow checked against the schema's domain rules, with the failed rules.

    Good flows go to a ``good`` table and failing flows, with their reasons, to
    a ``quarantine`` table; the result lists every flow with its verdict.
    """
    out = versioned_dir(spark, "validate_flows", root)
    flows = distinct_flows(read_table(spark, root, "flow_records"))
    checked = flows.withColumn("reasons", _failures(flows))
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out}/good")
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out}/quarantine")
    good = spark.read.parquet(f"{out}/good").select(
        FLOW_KEY, F.lit(True).alias("ok"), F.array().cast("array<string>").alias("reasons"))
    bad = spark.read.parquet(f"{out}/quarantine").select(FLOW_KEY, F.lit(False).alias("ok"), "reasons")
    return good.unionByName(bad)


def merge_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flow records upserted into a table keyed by flow_id, which later runs add to.

    The files present make one batch; a flow_id already in the table is left as it is.
    Running again on the same files adds nothing, and after files have arrived, also
    with flows of earlier days, only their new flows are added.
    """
    records = read_table(spark, root, "flow_records")
    table = f"{job_dir(spark, 'merge_flows', root)}/flows"
    return merge_batch(spark, table, records, FLOW_KEY, input_state(spark, f"{root.rstrip('/')}/flow_records.parquet"))


# Key columns whose equal values mark copies of one row, per table.
COPY_KEYS = {"flow_records": [FLOW_KEY], "traffic_stats": STATS_KEYS, "flow_lines": LINE_KEYS}


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows (repeats included) and columns of each project table."""
    rows = []
    for name in ("flow_records", "traffic_stats", "captures", "flow_lines"):
        t = read_table(spark, root, name)
        rows.append(t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                          F.lit(len(t.columns)).cast("int").alias("n_columns")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per table, and distinct line texts of the export lines.

    Rows sharing a table's copy key are whole-row copies, so distinct rows are
    counted on the key alone, which shuffles a few key bytes instead of whole
    rows. Distinct line texts are counted over the distinct lines, which have
    the same set of texts as the raw table.
    """
    parts = []
    for name, keys in COPY_KEYS.items():
        t = read_table(spark, root, name)
        has_text = name == "flow_lines"
        per_key = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"),
                                       *([F.first("line").alias("line")] if has_text else []))
        text = F.count_distinct("line") if has_text else F.lit(None).cast("bigint")
        agg = per_key.agg(F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
                          text.alias("n_distinct_text"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "n_rows", "n_distinct",
                                (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"), "n_distinct_text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
