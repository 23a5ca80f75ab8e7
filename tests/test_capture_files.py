"""Capture files prepared each by itself, exports joined line by line, and verdicts that grow with the files."""

from __future__ import annotations

import csv
import glob

import numpy as np
import pytest

from flowsieve.operators.column_verdicts import column_profiles, column_verdicts, merged_profiles
from flowsieve.operators.pruning import verdicts
from flowsieve.plans import traffic

NAMES = ["a.1", "same", "b", "small", "zero", "copy", "late"]


def matrix(n: int, seed: int) -> np.ndarray:
    """Columns of every verdict; ``late`` equals ``b`` but for the last row."""
    b = np.random.default_rng(seed).normal(1e4, 3, n)
    rows = np.stack([b * 2, np.full(n, 7.0), b, b * 1e-3, np.zeros(n), b * 2, b], axis=1)
    rows[-1, -1] = -5
    return rows


def frame(spark, values, group="g"):
    rows = [(group, i, *map(float, row)) for i, row in enumerate(values)]
    return spark.createDataFrame(rows, ["file", "row"] + NAMES)


def found(profiles, by=()):
    return {tuple(r[b] for b in by) + (r.column_name,): r.verdict for r in column_verdicts(profiles, 0.01, by).collect()}


def test_profiles_agree_with_the_column_pruner(spark):
    first, second = frame(spark, matrix(50, 1)), frame(spark, matrix(30, 2), "h")
    both = first.union(second)
    expected = lambda df: {(p["column_name"],): p["verdict"] for p in verdicts(df, NAMES, ["file", "row"])}
    assert found(column_profiles(both.repartition(5), NAMES)) == expected(both)
    grouped = found(column_profiles(both.repartition(5), NAMES, "file"), ["file"])
    assert grouped == {(g, *k): v for g, df in (("g", first), ("h", second)) for k, v in expected(df).items()}
    merged = merged_profiles(*(column_profiles(df, NAMES) for df in (first, second)))
    assert found(merged) == expected(both)
    variance = {r.column_name: r.squares / r.n_rows for r in merged.collect()}
    assert variance["b"] == pytest.approx(np.vstack([matrix(50, 1), matrix(30, 2)])[:, 2].var(), rel=1e-9)


@pytest.fixture
def small_table(spark, tmp_path):
    """Two files of five statistic lines, their rows dealt out of order and one of them twice."""
    rows = [("a.csv", i, i * 1.5, i * 1.5, 0.05 * (i % 2), 3.0, None if i == 2 else float(i * i)) for i in range(1, 6)]
    rows += [("b.csv", i, i * 2.0, i * 2.0, 0.0, 3.0, float("nan")) for i in range(1, 6)]
    stats = spark.createDataFrame(rows[::-1] + rows[:1], "capture_file string, line_no long, x double, twin double, tiny double, flat double, gaps double")
    stats.write.parquet(f"{tmp_path}/traffic_stats.parquet")
    spark.createDataFrame([("a.csv", "worm", 1)], "capture_file string, family string, malicious int").write.parquet(f"{tmp_path}/captures.parquet")
    return str(tmp_path)


def test_prepared_rows_by_hand(spark, small_table, monkeypatch):
    monkeypatch.setattr(traffic.train_rows, "__defaults__", (3,))
    monkeypatch.setattr(traffic.test_rows, "__defaults__", (2,))
    prepared = traffic.prepare_dataset(spark, small_table)
    assert prepared.columns == ["side", "capture_file", "line_no", "x", "gaps", "labels"]
    squares = {1: 1.0, 2: 0.0, 3: 9.0, 4: 16.0, 5: 25.0}
    expected = [(side, name, i, i * times, squares[i] if name == "a.csv" else 0.0, label)
                for side, lines in (("test", (4, 5)), ("train", (1, 2, 3)))
                for name, times, label in (("a.csv", 1.5, "worm"), ("b.csv", 2.0, None)) for i in lines]
    assert sorted(map(tuple, prepared.collect()), key=str) == sorted(expected, key=str)


def test_no_column_above_the_threshold_fails(spark, tmp_path):
    """Every statistic varies, but by less than the threshold."""
    rows = [("a.csv", i, 0.01 * (i % 2), 0.02 * (i % 3)) for i in range(100)]
    spark.createDataFrame(rows, "capture_file string, line_no long, x double, y double").write.parquet(f"{tmp_path}/traffic_stats.parquet")
    assert {r.kept for r in traffic.drop_constant(spark, str(tmp_path)).collect()} == {True}
    with pytest.raises(ValueError, match="threshold"):
        traffic.drop_quasi_constant(spark, str(tmp_path))
