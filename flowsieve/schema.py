"""Column roles of the project tables.

``flow_records`` keeps the exporter's positional names ``col1``-``col47``. The
classifier jobs use four of them as categories and 39 as numeric features;
``col1``, ``col3``, ``col14`` and ``col40`` are not model inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLOW_KEY = "flow_id"
LABEL = "label"

# Categorical model inputs, in the order their one-hot blocks are assembled.
FLOW_CATEGORICAL = ["col2", "col4", "col5", "col6"]

# Numeric model inputs: col7-col13, col15-col39, col41-col47, in vector order.
FLOW_NUMERIC = (
    [f"col{i}" for i in range(7, 14)]
    + [f"col{i}" for i in range(15, 40)]
    + [f"col{i}" for i in range(41, 48)]
)

# Every column a model reads, which must be present for a flow to be used.
FLOW_USED = FLOW_NUMERIC + FLOW_CATEGORICAL + [LABEL]

# Text columns of a flow record: addresses, ports, protocol, state, service, FTP count.
FLOW_TEXT = ["col1", "col2", "col3", "col4", "col5", "col6", "col14", "col40"]

# Columns whose value is a count of packets or bytes and so may not be negative.
FLOW_COUNTS = ["col8", "col9", "col12", "col13", "col17", "col18"]

_DOUBLE = {"col7", "col15", "col16", "col27", "col28", "col31", "col32", "col33", "col34", "col35"}
_BIGINT = {"col8", "col9", "col21", "col22", "col26", "col29", "col30"}


def flow_field_type(name: str) -> T.DataType:
    """Spark type of a ``flow_records`` field, by its positional name."""
    if name in FLOW_TEXT:
        return T.StringType()
    if name in _DOUBLE:
        return T.DoubleType()
    if name in _BIGINT:
        return T.LongType()
    return T.IntegerType()


# The 48 fields of an exported flow line, in file order.
FLOW_FIELDS = [f"col{i}" for i in range(1, 48)] + [LABEL]

FLOW_LINE_SCHEMA = T.StructType([T.StructField(n, flow_field_type(n), True) for n in FLOW_FIELDS])

FLOW_RECORD_SCHEMA = T.StructType(
    [T.StructField(FLOW_KEY, T.LongType(), True)] + list(FLOW_LINE_SCHEMA.fields)
)

# Key columns of the windowed traffic statistics table.
STATS_KEYS = ["capture_file", "line_no"]


def statistic_columns(columns: list[str]) -> list[str]:
    """The statistic columns of a ``traffic_stats``-shaped table, in table order."""
    return [c for c in columns if c not in STATS_KEYS]
