"""What becomes of every column of several tables at once, from small profiles that can be stored and merged.

A profile has a row for each column of a group of rows, such as those of one file: their number, mean,
squared deviations and extremes, and the earliest column that is equal on all of them. All groups
are profiled in one pass. Profiles of disjoint rows merge exactly, so a
table that grows by whole files never needs its earlier files again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import col

MEASURES = ["n_rows", "mean", "squares", "min_value", "max_value"]


def _first_equal(values: np.ndarray) -> list[int]:
    """For each column of a matrix, the number (from 1) of the first column that is equal to it."""
    seen: dict[bytes, int] = {}
    return [seen.setdefault(column.tobytes(), i) for i, column in enumerate(np.ascontiguousarray(values.T), 1)]


def column_profiles(rows: DataFrame, columns: Sequence[str], by: str | None = None) -> DataFrame:
    """``by``, ``column_name, position``, the ``MEASURES`` and ``equal_to`` of every column of every group.

    The columns are numbers; null and NaN count as 0. ``equal_to`` is the position of the earliest
    column with the same value on every row of the group: its own if there is none. One pass
    reads the rows: each batch gives a small profile, and columns are equal if they are in all
    batches, which two 64-bit sums over the batches tell.
    """
    by_kind = rows.schema[by].dataType.simpleString() if by else "int"

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            groups = batch.column(0).dictionary_encode()
            numbers = groups.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            # Adding 0.0 turns -0.0, which equals it, into 0.0.
            values = np.stack([np.nan_to_num(c.cast(pa.float64()).fill_null(0.0).to_numpy(zero_copy_only=False), nan=0.0,
                                             posinf=np.inf, neginf=-np.inf) for c in batch.columns[1:]], axis=1) + 0.0
            for number in np.unique(numbers):
                own = values[numbers == number]
                mean, seen = own.mean(axis=0), seen + 1
                k = len(columns)
                yield pa.RecordBatch.from_arrays([
                    pa.array([groups.dictionary[int(number)].as_py() if number >= 0 else None] * k, batch.column(0).type),
                    pa.array(np.arange(1, k + 1), pa.int32()), pa.array([len(own)] * k, pa.int64()), pa.array(mean),
                    pa.array(((own - mean) ** 2).sum(axis=0)), pa.array(own.min(axis=0)), pa.array(own.max(axis=0)),
                    pa.array([part] * k, pa.int32()), pa.array([seen] * k, pa.int32()), pa.array(_first_equal(own), pa.int32())],
                    names=["by", "position", *MEASURES, "part", "batch", "alike"])

    partial = rows.select((col(by) if by else F.lit(0)).alias("by"), *[col(c).alias(f"c{i}") for i, c in enumerate(columns)]).mapInArrow(
        profiled, f"by {by_kind}, position int, n_rows long, mean double, squares double, min_value double, max_value double, "
                  "part int, batch int, alike int")
    own = Window.partitionBy("by", "position")
    whole = F.sum(F.col("mean") * F.col("n_rows")).over(own) / F.sum("n_rows").over(own)
    found = partial.withColumn("whole", whole).groupBy("by", "position").agg(
        F.sum("n_rows").alias("n_rows"), F.first("whole").alias("mean"),
        F.sum(F.col("squares") + F.col("n_rows") * (F.col("mean") - F.col("whole")) ** 2).alias("squares"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.bit_xor(F.xxhash64("part", "batch", "alike")).alias("print"),
        F.bit_xor(F.xxhash64("alike", "batch", "part", F.lit("again"))).alias("again"))
    equal = F.first("position").over(Window.partitionBy("by", "print", "again").orderBy("position"))
    names = F.array(*map(F.lit, columns))
    return found.select(*([F.col("by").alias(by)] if by else []), F.element_at(names, F.col("position")).alias("column_name"),
                        "position", *MEASURES, equal.alias("equal_to"))


def merged_profiles(first: DataFrame, second: DataFrame) -> DataFrame:
    """The profiles of the same columns over the rows of both, without groups."""
    a, b = (df.select("column_name", "position", F.struct(*MEASURES, "equal_to").alias(name))
            for df, name in ((first, "a"), (second, "b")))
    both = a.join(b, ["column_name", "position"])
    n = F.col("a.n_rows") + F.col("b.n_rows")
    apart = F.col("b.mean") - F.col("a.mean")
    equal = Window.partitionBy("a.equal_to", "b.equal_to").orderBy("position")
    return both.select(
        "column_name", "position", n.alias("n_rows"),
        (F.col("a.mean") + apart * F.col("b.n_rows") / n).alias("mean"),
        (F.col("a.squares") + F.col("b.squares") + apart * apart * F.col("a.n_rows") * F.col("b.n_rows") / n).alias("squares"),
        F.least("a.min_value", "b.min_value").alias("min_value"), F.greatest("a.max_value", "b.max_value").alias("max_value"),
        F.first("position").over(equal).alias("equal_to"))


def column_verdicts(profiles: DataFrame, threshold: float, by: Sequence[str] = ()) -> DataFrame:
    """Add ``verdict`` to profiles: ``constant``, ``quasi_constant``, ``duplicate`` or ``kept``.

    Each filter looks only at what the ones before it leave, so the first of several equal
    columns is kept.
    """
    varying = (F.when(~(F.col("min_value") < F.col("max_value")), "constant")
               .when(~(F.col("squares") / F.col("n_rows") > threshold), "quasi_constant"))
    first = F.row_number().over(Window.partitionBy(*by, "varying", "equal_to").orderBy("position")) == 1
    return profiles.withColumn("varying", varying).withColumn(
        "verdict", F.coalesce("varying", F.when(first, "kept").otherwise("duplicate"))).drop("varying")
