"""Traffic statistics computed from raw flows, for traffic that comes without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.operators.decayed import decayed_statistics
from flowsieve.plans.flow_reports import flows
from flowsieve.schema import FLOW_KEY

# Decay of each window by the name that it has in statistic columns.
DECAYS = {"d5": 5.0, "d3": 3.0, "d1": 1.0, "d0p1": 0.1, "d0p01": 0.01}

# Columns that the flows of a group share, and the ending of the group's statistic columns.
GROUPS = {"mi_dir": (["col1"], ""), "hh": (["col1", "col3"], "_0"), "hphp": (["col1", "col2", "col3", "col4"], "_0")}


def extract_traffic_stats(spark: SparkSession, root: str) -> DataFrame:
    """Decayed weight, mean and deviation of packet sizes per sender, host pair and port pair, for every flow.

    Each flow looks back on its group's flows up to and including itself, ordered by end time,
    then id. A missing size counts as 0, and a missing address or port is a value like any other. A flow
    without an end time has null statistics and counts for no other flow.
    """
    used = flows(spark, root).select(FLOW_KEY, "col1", "col2", "col3", "col4", "col23", "col30").dropDuplicates([FLOW_KEY])
    texts = F.array(*[F.to_json(F.array(*keys)) for keys, _ in GROUPS.values()])
    rows = used.where("col30 is not null").select(
        F.col(FLOW_KEY).alias("key"), F.col("col30").alias("seconds"), F.coalesce("col23", F.lit(0)).alias("size"),
        F.posexplode(texts).alias("kind", "group"))
    rows = rows.select("key", "seconds", "size", F.concat("kind", F.lit(" "), "group").alias("group"))
    found = decayed_statistics(rows, F.col("size"), list(DECAYS.values()))
    wide = found.groupBy(F.col("key").alias(FLOW_KEY)).agg(*[
        F.max(F.when(F.col("group").startswith(f"{kind} "), F.col(f"{stat}_{i}"))).alias(f"{name}_{decay}_{stat}{ending}")
        for kind, (name, (_, ending)) in enumerate(GROUPS.items())
        for i, decay in enumerate(DECAYS) for stat in ("weight", "mean", "std")])
    return wide.unionByName(used.where("col30 is null").select(FLOW_KEY), allowMissingColumns=True)
