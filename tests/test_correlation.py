"""Correlated columns against numpy, on a wide made-up table with planted pairs."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from flowsieve.operators.correlation import correlated_pairs


def test_planted_pairs_are_found(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(3000, 120)) ** 3
    for a, b, noise in ((3, 70, 0.0), (10, 11, 0.1), (20, 90, 0.13), (21, 91, 0.2)):
        values[:, b] = -7 * (values[:, a] + noise * values[:, a].std() * rng.normal(size=3000)) + 1e6
    values[:, 50] = 4.0
    names = [f"v.{i}" for i in range(120)]
    rows = spark.createDataFrame([tuple(map(float, r)) for r in values], names).repartition(6)
    found = {(r.column_a, r.column_b): r.r for r in correlated_pairs(rows, names).collect()}
    r = np.corrcoef(np.delete(values, 50, axis=1).T)
    kept = names[:50] + names[51:]
    expected = {(kept[i], kept[j]): r[i, j] for i, j in zip(*np.nonzero(np.triu(np.abs(r) >= 0.99, 1)))}
    assert found == pytest.approx(expected, abs=1e-9) and len(found) >= 3
    assert correlated_pairs(rows.limit(0), names).count() == correlated_pairs(rows, names[:1]).count() == 0
