"""Cleaning steps for flow records.

A re-exported flow repeats its ``flow_id`` and its whole row, so one row per
``flow_id`` is the table of distinct flows. Deduplicating on the key alone
shuffles one hash-partitioned column set with map-side combining; the key is
close to unique, so no partition runs hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import all_present
from flowsieve.schema import FLOW_KEY, FLOW_USED, LABEL


def distinct_flows(records: DataFrame, key: str = FLOW_KEY) -> DataFrame:
    """One row per flow key. Rows sharing a key are copies, so any one may stay."""
    return records.dropDuplicates([key])


def model_flows(records: DataFrame, used: list[str] = FLOW_USED, label: str = LABEL) -> DataFrame:
    """Distinct flows a classifier can use: every used column present and label 0 or 1."""
    flows = distinct_flows(records)
    return flows.where(all_present(flows, used) & F.col(label).isin(0, 1))


def ttl_rule_scored(records: DataFrame) -> DataFrame:
    """Distinct flows scored by the fixed rule: attack when the source TTL (col10) is 254.

    A NULL TTL predicts normal traffic.
    """
    flows = distinct_flows(records)
    return flows.withColumn(
        "prediction", F.when(F.col("col10") == 254, F.lit(1.0)).otherwise(F.lit(0.0))
    )
