"""Columns that are nearly equal or multiples of one another, without comparing all pairs row by row.

Every column is standardised and summed up ``SIGNS`` times, each time with random signs on
the rows, the same for all columns. The angle between two columns' sums is close to that between the
columns, so pairs of high correlation are found among small sketches, and
only these are then computed exactly. With the signs used here, a sketched correlation errs by less than
0.01 where the true one is 0.99, so a pair of 0.99 is never missed at ``CANDIDATE``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import col
from flowsieve.operators.column_verdicts import column_profiles

SIGNS = 256
CANDIDATE = 0.9


def _summed(rows: DataFrame, columns: Sequence[str], mean: np.ndarray, spread: np.ndarray,
            values: Callable[[np.ndarray, np.random.Generator], np.ndarray]) -> np.ndarray:
    """Sum over all batches of what ``values`` makes of their standardised rows: an array of fixed size."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, total = np.random.default_rng(TaskContext.get().partitionId()), None
        for batch in batches:
            own = np.stack([np.nan_to_num(c.cast(pa.float64()).fill_null(0.0).to_numpy(zero_copy_only=False)) for c in batch.columns], axis=1)
            found = values((own - mean) / spread, rng).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "value": total})

    parts = rows.select(*[col(c).alias(f"c{i}") for i, c in enumerate(columns)]).mapInArrow(partial, "at int, value double")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()
    return found["value"].to_numpy()


def correlated_pairs(rows: DataFrame, columns: Sequence[str], least: float = 0.99) -> DataFrame:
    """``column_a, column_b, r`` of all pairs whose correlation is at least ``least`` or at most its opposite.

    ``column_a`` is the earlier one. Null and NaN count as 0. Constant columns have no correlation. ``least`` must be above
    ``CANDIDATE`` by more than a sketch errs. Reads ``rows`` three times, so they should be stored.
    """
    known = [r for r in column_profiles(rows, columns).orderBy("position").collect() if r.min_value < r.max_value]
    found, names = [], [r.column_name for r in known]
    if len(names) > 1:
        mean = np.array([r.mean for r in known])
        spread = np.sqrt([r.squares / r.n_rows for r in known])
        signed = lambda z, rng: (rng.integers(0, 2, (SIGNS, len(z)), dtype=np.int8) * 2.0 - 1) @ z
        sketch = _summed(rows, names, mean, spread, signed).reshape(SIGNS, -1)
        sketch /= np.maximum(np.linalg.norm(sketch, axis=0), 1e-300)
        a, b = np.nonzero(np.triu(np.abs(sketch.T @ sketch) >= CANDIDATE, 1))
        if len(a):
            r = _summed(rows, names, mean, spread, lambda z, rng: np.einsum("ij,ij->j", z[:, a], z[:, b])) / known[0].n_rows
            found = [(names[i], names[j], float(x)) for i, j, x in zip(a, b, r) if abs(x) >= least]
    return rows.sparkSession.createDataFrame(found, "column_a string, column_b string, r double")
