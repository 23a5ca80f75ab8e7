"""Intervals, alert thresholds and family forests on small made-up predictions and statistics."""

from __future__ import annotations

import numpy as np
import pytest
from flowsieve.plans import common, families


def test_families_are_cut_exactly_and_forests_do_not_depend_on_storage(spark, tmp_path):
    """Three families of made-up statistics, stored in two ways: the same confusion, and exact test sizes."""
    rng = np.random.default_rng(2)
    files = {"a.csv": ("worm", 1, 33, 0.0), "b.csv": ("bot", 1, 21, 4.0), "c.csv": ("benign", 0, 58, 9.0)}
    rows = [(f, i, *(rng.normal(at, 1, 3).tolist())) for f, (_, _, n, at) in files.items() for i in range(n)]
    captures = spark.createDataFrame([(f, family, bad) for f, (family, bad, _, _) in files.items()], "capture_file string, family string, malicious int")
    found = []
    for parts in (1, 7):
        root = f"{tmp_path}/{parts}"
        stats = spark.createDataFrame(rows + rows[:9], "capture_file string, line_no long, x double, y double, z double")
        stats.repartition(parts).write.parquet(f"{root}/traffic_stats.parquet")
        captures.write.parquet(f"{root}/captures.parquet")
        found.append(sorted(map(tuple, families.family_confusion(spark, root).collect())))
    assert found[0] == found[1] and len(found[0]) == 9
    assert {f: n for f, _, n, _ in found[0]} == {"worm": 33 - 26, "bot": 21 - 17, "benign": 58 - 46}
    assert sum(n for f, named, _, n in found[0] if f == named) >= 15
    unseen = {r.family: tuple(r)[1:] for r in families.unseen_family_detection(spark, root).collect()}
    assert unseen["worm"][0] == 33 and unseen["worm"][2] == 4 + 12 and unseen["bot"][0] == 21


def test_rows_for_fitting_do_not_depend_on_how_they_were_written(spark, tmp_path):
    rows = spark.range(1000)
    for parts in (1, 13):
        rows.repartition(parts).write.parquet(f"{tmp_path}/{parts}")
    one, other = (common.read_for_fitting(spark, f"{tmp_path}/{parts}", "id").rdd.glom().collect() for parts in (1, 13))
    assert one == other and len(one) == common.FIT_MIN_PARTITIONS
