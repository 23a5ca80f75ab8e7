"""Sparse views of MLlib vectors without leaving the JVM.

An MLlib vector is stored in Parquet as its SQL form
``struct<type, size, indices, values>`` (type 0 sparse, 1 dense). Reading a
written vector column with that struct schema exposes size, slots and values
to ordinary SQL expressions, with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR_STORAGE = T.StructType(
    [
        T.StructField("type", T.ByteType(), False),
        T.StructField("size", T.IntegerType(), True),
        T.StructField("indices", T.ArrayType(T.IntegerType(), False), True),
        T.StructField("values", T.ArrayType(T.DoubleType(), False), True),
    ]
)


def storage_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with every vector column replaced by its stored struct form."""
    fields = []
    for f in schema.fields:
        is_vector = getattr(f.dataType, "typeName", lambda: "")() == "vector" or (
            isinstance(f.dataType, T.UserDefinedType) and f.dataType.simpleString() == "vector"
        )
        fields.append(T.StructField(f.name, VECTOR_STORAGE, f.nullable) if is_vector else f)
    return T.StructType(fields)


def nonzero_entries(stored: Column) -> Column:
    """Array of ``struct(slot, value)`` for the nonzero entries, ascending by slot."""
    dense = F.transform(stored["values"], lambda v, i: F.struct(i.alias("slot"), v.alias("value")))
    sparse = F.arrays_zip(stored["indices"].alias("slot"), stored["values"].alias("value"))
    entries = F.when(stored["type"] == 1, dense).otherwise(
        F.transform(sparse, lambda e: F.struct(e["slot"].alias("slot"), e["value"].alias("value")))
    )
    return F.filter(entries, lambda e: e["value"] != 0)


def sparse_columns(stored: Column) -> list[Column]:
    """``size``, ascending nonzero ``indices`` and their ``values`` of a stored vector."""
    entries = nonzero_entries(stored)
    return [
        stored["size"].alias("size"),
        F.transform(entries, lambda e: e["slot"]).alias("indices"),
        F.transform(entries, lambda e: e["value"]).alias("values"),
    ]
