"""Labels that arrive hours after their flows, joined to the flow stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.schema import FLOW_KEY
from flowsieve.streaming.runtime import run_to_files

# How long after its flow a label still counts.
WAIT = "24 hours"

# How far rows of one stream may lie behind the newest row that was read before them.
DISORDER = "24 hours"

# ``flow_id`` of a row that ends a stream. Not null: a join drops null keys before their times are seen.
END_OF_STREAM = -(2**63)


def label_flows(flows: DataFrame, labels: DataFrame, out: str) -> DataFrame:
    """Append every flow once to a table in ``out``: with its label, or without one if none comes within ``WAIT``.

    ``flows`` is a stream of ``flow_id, col1, col30`` that may repeat rows, ``labels`` one of ``flow_id, label,
    labelled_at`` with at most one row per flow; times are epoch seconds above 0, as others
    count as too late. A flow is written as
    soon as its label is there. Flows and labels are forgotten once no partner can come any more, which is judged by
    the slower stream, so it does not matter how far one runs ahead. A stream that has
    ended says so by a row ``END_OF_STREAM`` with a time later than all waiting; the last flows wait for that.
    Another call with the same ``out`` goes on where the last one stopped.
    """
    flows = flows.select(FLOW_KEY, "col1", "col30", F.timestamp_seconds("col30").alias("seen")).withWatermark("seen", DISORDER)
    # Copies of a flow have its time as well, so they are forgotten with it.
    flows = flows.dropDuplicates([FLOW_KEY, "seen"])
    labels = labels.select(F.col(FLOW_KEY).alias("labelled_id"), "label", "labelled_at",
                           F.timestamp_seconds("labelled_at").alias("judged")).withWatermark("judged", DISORDER)
    in_time = F.expr(f"{FLOW_KEY} = labelled_id AND judged >= seen AND judged <= seen + INTERVAL {WAIT}")
    joined = flows.join(labels, in_time, "left")
    run_to_files(joined.select(FLOW_KEY, "col1", "col30", "label", "labelled_at"), f"{out}/flows", f"{out}/checkpoint")
    return flows.sparkSession.read.parquet(f"{out}/flows").where(F.col(FLOW_KEY) != END_OF_STREAM)
