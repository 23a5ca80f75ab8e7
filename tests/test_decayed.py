"""Decayed statistics of groups that many tasks share, against sums over all earlier rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.operators.decayed import decayed_statistics

DECAYS = [1.0, 0.01]


def expected(rows):
    for key, group, seconds, _ in rows:
        seen = [(s, x) for k, g, s, x in rows if g == group and (s, k) <= (seconds, key)]
        age, x = seconds - np.array([s for s, _ in seen]), np.array([x for _, x in seen], float)
        stats = []
        for decay in DECAYS:
            w = 2.0 ** (-decay * age)
            mean = (w * x).sum() / w.sum()
            stats += [w.sum(), mean, np.sqrt((w * (x - mean) ** 2).sum() / w.sum())]
        yield (key, group), stats


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_groups_cut_anywhere(spark, partitions):
    """One group has most rows and so runs through many tasks; others have one row or many of one second."""
    rng = np.random.default_rng(partitions)
    rows = [(k, "hot" if k % 5 else f"g{k % 35}", int(rng.integers(0, 200)), int(rng.integers(0, 1500))) for k in range(400)]
    rows += [(1000 + k, "same second", 7, 1400) for k in range(30)] + [(2000, "", -5, 3)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "key long, `group` string, seconds long, x int")
        got = {(r.key, r.group): list(r)[2:] for r in decayed_statistics(df, F.col("x"), DECAYS).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = dict(expected(rows))
    assert got.keys() == want.keys()
    for key, stats in want.items():
        np.testing.assert_allclose(got[key], stats, rtol=1e-9, atol=1e-6)
    assert got[1029, "same second"] == [30, 1400, 0] * 2


def test_no_rows(spark):
    df = spark.createDataFrame([], "key long, `group` string, seconds long, x int")
    assert decayed_statistics(df, F.col("x"), DECAYS).count() == 0
