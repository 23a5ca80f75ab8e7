"""Joins of a large table with a table of one row per group.

Per-group results (thresholds, cut points, labels of a capture file) are
joined back onto the data rows. Shuffling the data rows by the group key would
send a hot group to one task, so the small side is broadcast, but only after
its size is checked: it is materialised once (a reliable checkpoint in the
shared checkpoint folder, which also cuts its lineage) and counted. Above
``max_rows`` rows the join falls back to a shuffle join, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.workspace import work_root

BROADCAST_MAX_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it has at most ``max_rows`` rows."""
    work_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
