"""Weight, mean and spread of a group's rows so far, where older rows count less and less.

A row that lies ``s`` seconds back counts ``2 ** (-decay * s)``. Such statistics of two stretches of a
group merge into those of both, so a group is cut anywhere and a group of any size is done by many tasks:
rows are sorted by group and time over all tasks, each task keeps running statistics
of its own stretch, and what passes from one stretch to the next is one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.workspace import written

# Parts of a running statistic: total weight, weighted mean, and weighted squared deviations from it.
PARTS = ("weight", "mean", "squares")


def _state_columns(decays: Sequence[float]) -> list[str]:
    return [f"{part}_{i}" for part in PARTS for i in range(len(decays))]


def _merged(old: np.ndarray, fade: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Statistics of two stretches together, the older one faded; the first axis holds ``PARTS``."""
    faded = old[0] * fade
    weight = faded + new[0]
    apart = old[1] - new[1]
    share = faded / weight
    return np.stack([weight, new[1] + apart * share, old[2] * fade + new[2] + apart**2 * share * new[0]])


def running_states(same: np.ndarray, seconds: np.ndarray, states: np.ndarray, decays: np.ndarray) -> np.ndarray:
    """Merge each row's state with those of all earlier rows of its group.

    ``same`` tells whether a row is of the group of the row before it. ``states`` has the axes
    part, row and decay. Every pass doubles the number of rows that a state covers.
    """
    total, reach = states.copy(), 1
    rows = np.arange(len(seconds))
    first = np.maximum.accumulate(np.where(same, 0, rows))
    while True:
        rows = rows[rows - first[rows] >= reach]
        if not len(rows):
            return total
        fade = np.exp2(-(seconds[rows] - seconds[rows - reach])[:, None] * decays)
        total[:, rows] = _merged(total[:, rows - reach], fade, total[:, rows])
        reach *= 2


def _same_as_before(groups: pa.Array, last: object) -> np.ndarray:
    """Whether each group is that of the row before it; ``last`` is the group before the first row."""
    within = pc.equal(groups[1:], groups[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate(([groups[0].as_py() == last], within)).astype(bool)


def _run(rows: DataFrame, decays: Sequence[float]) -> DataFrame:
    """Running states within each partition of ``key, group, seconds`` and states, sorted by group and time; adds ``part``."""
    names, rates = _state_columns(decays), np.array(decays)

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last_group, last_second, last_state = TaskContext.get().partitionId(), None, 0, None
        for batch in batches:
            if not len(batch):
                continue
            seconds = batch.column("seconds").to_numpy()
            own = np.stack([batch.column(n).to_numpy() for n in names]).reshape(len(PARTS), len(rates), -1).transpose(0, 2, 1)
            same = _same_as_before(batch.column("group"), last_group)
            if same[0]:
                fade = np.exp2(-(seconds[0] - last_second) * rates)
                own = own.copy()
                own[:, 0] = _merged(last_state, fade, own[:, 0])
                same[0] = False
            total = running_states(same, seconds, own, rates)
            last_group, last_second, last_state = batch.column("group")[-1].as_py(), seconds[-1], total[:, -1]
            flat = total.transpose(0, 2, 1).reshape(len(names), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("group"), batch.column("seconds"),
                 pa.array(np.full(len(batch), part, np.int32)), *map(pa.array, flat)],
                names=["key", "group", "seconds", "part", *names])

    schema = ", ".join(["key bigint, `group` string, seconds bigint, part int", *[f"{n} double" for n in names]])
    return rows.select("key", "group", "seconds", *names).mapInArrow(states, schema)


def decayed_statistics(rows: DataFrame, value: Column, decays: Sequence[float]) -> DataFrame:
    """Decayed weight, mean and standard deviation of ``value`` over each row's group up to and including the row.

    ``rows`` has ``key`` (a bigint, different in all rows of a group), ``group`` (text) and ``seconds`` (a bigint),
    none of them null but ``key``, which also orders rows of one second. Returns ``key, group`` and
    ``weight_i, mean_i, std_i`` for each of ``decays``. The value must not be null.
    """
    count = len(decays)
    start = {"weight": F.lit(1.0), "mean": value.cast("double"), "squares": F.lit(0.0)}
    single = rows.select("key", "group", "seconds", *[start[p].alias(f"{p}_{i}") for p in PARTS for i in range(count)])
    order = ["group", "seconds", "key"]
    # Stored, since what a task passes on must fit the stretches of all others.
    runs = written(_run(single.repartitionByRange(*order).sortWithinPartitions(*order), decays), "decayed-statistics")

    # One row per task: the state at the end of its stretch, merged with the stretches before it.
    ends = runs.groupBy("part").agg(F.max_by(F.struct(*runs.columns), F.struct(*order)).alias("end"))
    ends = ends.select("end.*").withColumn("key", F.col("part").cast("long")).coalesce(1).sortWithinPartitions("part")
    ends = _run(ends, decays).select(F.col("key").cast("int").alias("part"), F.struct("group", "seconds", *_state_columns(decays)).alias("end"))
    before = ends.select("part", F.lag("end").over(Window.orderBy("part")).alias("before"))
    joined = runs.join(F.broadcast(before), "part").withColumn(
        "before", F.when(F.col("before.group") == F.col("group"), F.col("before")))

    result = []
    for i, decay in enumerate(decays):
        old, new = ({p: F.col(f"{side}{p}_{i}") for p in PARTS} for side in ("before.", ""))
        fade = F.pow(F.lit(2.0), (F.col("before.seconds") - F.col("seconds")) * F.lit(float(decay)))
        faded, apart = old["weight"] * fade, old["mean"] - new["mean"]
        weight = new["weight"] + faded
        squares = new["squares"] + old["squares"] * fade + apart * apart * faded / weight * new["weight"]
        merged = {"weight": weight, "mean": new["mean"] + apart * faded / weight, "std": F.sqrt(squares / weight)}
        alone = {"weight": new["weight"], "mean": new["mean"], "std": F.sqrt(new["squares"] / new["weight"])}
        result += [F.when(F.col("before").isNull(), alone[s]).otherwise(merged[s]).alias(f"{s}_{i}") for s in merged]
    return joined.select("key", "group", *result)
