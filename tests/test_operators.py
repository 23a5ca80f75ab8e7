"""Operators on small tables built here, including odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from flowsieve.functions.hashing import split_bucket
from flowsieve.functions.metrics import metric_rows
from flowsieve.operators.auc import approx_roc_auc, roc_auc
from flowsieve.operators.encoding import fit_encoder
from flowsieve.operators.order_stats import first_k_per_group
from flowsieve.operators.pruning import ColumnPruner
from flowsieve.operators.scaling import SparseMinMaxScaler
from flowsieve.operators.splits import stratified_sides


def _metrics(spark, tp, fp, tn, fn, n=None):
    counts = spark.createDataFrame([(tp, fp, tn, fn, n if n is not None else tp + fp + tn + fn)],
                                   "tp bigint, fp bigint, tn bigint, fn bigint, n bigint")
    return {r.metric: r.value for r in metric_rows(counts).collect()}


def test_metric_rates(spark):
    m = _metrics(spark, 3, 1, 4, 2)
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["precision"] == pytest.approx(0.75)
    assert m["Recall"] == pytest.approx(0.6)
    assert m["F1"] == pytest.approx(2 / 3)


def test_zero_denominators_give_null(spark):
    m = _metrics(spark, 0, 0, 3, 1)
    assert m["accuracy"] == pytest.approx(0.75)
    assert m["precision"] is None and m["F1"] is None
    assert m["Recall"] == 0.0


def test_stray_label_counts_in_accuracy_only(spark):
    from flowsieve.functions.metrics import metric_report

    scored = spark.createDataFrame([(1.0, 1), (0.0, 0), (1.0, 2)], "prediction double, label int")
    m = {r.metric: r.value for r in metric_report(scored).collect()}
    assert (m["TP"], m["TN"], m["FP"], m["FN"]) == (1.0, 1.0, 0.0, 0.0)
    assert m["accuracy"] == pytest.approx(2 / 3)


def test_metric_rows_keep_order(spark):
    counts = spark.createDataFrame([(1, 1, 1, 1, 4)], "tp bigint, fp bigint, tn bigint, fn bigint, n bigint")
    assert [r.metric for r in metric_rows(counts).collect()] == [
        "TP", "FP", "TN", "FN", "accuracy", "precision", "Recall", "F1"]


def _cats(spark):
    return spark.createDataFrame([(9, 1.0), (10, 2.0), (2, 3.0), (2, 4.0)], "c int, x double")


def test_index_ties_sort_as_text(spark):
    model = fit_encoder(_cats(spark), numeric=["x"], categorical=["c"])
    assert list(model.stages[0].labelsArray[0]) == ["2", "10", "9"]


def test_one_hot_drops_last_category(spark):
    model = fit_encoder(_cats(spark), numeric=["x"], categorical=["c"])
    got = {r.c: r.features.toArray()[1:].tolist() for r in model.transform(_cats(spark)).collect()}
    assert got == {2: [1.0, 0.0], 10: [0.0, 1.0], 9: [0.0, 0.0]}


def test_unseen_category_encodes_as_zeros_with_train_vocabulary(spark):
    model = fit_encoder(_cats(spark), numeric=["x"], categorical=["c"], train_only=True)
    new = spark.createDataFrame([(5, 1.0), (9, 1.0), (2, 1.0)], "c int, x double")
    got = {r.c: r.features.toArray().tolist() for r in model.transform(new).collect()}
    assert got == {5: [1.0, 0.0, 0.0], 9: [1.0, 0.0, 0.0], 2: [1.0, 1.0, 0.0]}


def test_unseen_category_raises_with_full_vocabulary(spark):
    model = fit_encoder(_cats(spark), numeric=["x"], categorical=["c"])
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([(5, 1.0)], "c int, x double")).collect()


def test_single_category_column_is_rejected(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0)], "c int, x double")
    with pytest.raises(ValueError):
        fit_encoder(df, numeric=["x"], categorical=["c"])


def test_sparse_scaler_matches_minmax_on_varying_slots(spark):
    train = spark.createDataFrame([(Vectors.dense([0.0, 3.0, 0.0]),), (Vectors.dense([10.0, 3.0, 0.0]),)], ["v"])
    test = spark.createDataFrame([(Vectors.dense([20.0, 9.0, 0.0]),), (Vectors.sparse(3, [], []),)], ["v"])
    dense = MinMaxScaler(inputCol="v", outputCol="s").fit(train).transform(test).collect()
    sparse = SparseMinMaxScaler(inputCol="v", outputCol="s", denseSlots=2).fit(train).transform(test).collect()
    assert dense[0].s.toArray().tolist() == [2.0, 0.5, 0.5]
    assert [r.s.toArray()[0] for r in sparse] == [r.s.toArray()[0] for r in dense]
    assert [r.s.toArray()[1:].tolist() for r in sparse] == [[0.0, 0.0], [0.0, 0.0]]


def test_sparse_scaler_keeps_vectors_sparse(spark):
    rows = [(Vectors.sparse(1000, [1, 500 + i % 3], [float(i), 1.0]),) for i in range(6)]
    df = spark.createDataFrame(rows, ["v"])
    out = SparseMinMaxScaler(inputCol="v", outputCol="s", denseSlots=2).fit(df).transform(df).collect()
    assert all(len(r.s.indices) <= 3 for r in out)


def _pruner_verdicts(spark, rows, schema, threshold=0.01):
    df = spark.createDataFrame(rows, schema)
    names = [c for c in df.columns if c != "k"]
    model = ColumnPruner(inputCols=names, keyCols=["k"], threshold=threshold).fit(df)
    return {p["column_name"]: p["verdict"] for p in model.report}


def test_population_variance_decides(spark):
    v = _pruner_verdicts(spark, [(0, 0.0, 0.0), (1, 0.18, 1.0)], "k int, a double, b double")
    assert v == {"a": "quasi_constant", "b": "kept"}


def test_threshold_is_strict(spark):
    v = _pruner_verdicts(spark, [(0, 0.0, 0.0), (1, 1.0, 2.0)], "k int, a double, b double", threshold=0.25)
    assert v == {"a": "quasi_constant", "b": "kept"}


def test_nothing_surviving_raises(spark):
    with pytest.raises(ValueError):
        _pruner_verdicts(spark, [(0, 1.0, None), (1, 1.0, None)], "k int, a double, b double")


def test_mixed_type_duplicate_and_missing_as_zero(spark):
    rows = [(0, 1, 1.0, None, 0.0), (1, 2, 2.0, 5.0, 5.0), (2, 3, 3.0, float("nan"), -0.0)]
    v = _pruner_verdicts(spark, rows, "k int, a int, b double, c double, d double")
    assert v == {"a": "kept", "b": "duplicate", "c": "kept", "d": "duplicate"}


def test_same_values_on_other_rows_are_not_duplicates(spark):
    rows = [(i, float(i % 2), float(1 - i % 2)) for i in range(10)]
    v = _pruner_verdicts(spark, rows, "k int, odd double, even double")
    assert v == {"odd": "kept", "even": "kept"}


def test_first_k_per_group_matches_sorting(spark):
    rng = random.Random(3)
    rows = [("hot", k) for k in rng.sample(range(100000), 3000)]
    rows += [(f"g{g}", k) for g in range(5) for k in rng.sample(range(500), rng.randint(0, 40))]
    df = spark.createDataFrame(rows, "g string, k bigint").repartition(7)
    for largest in (False, True):
        got = sorted(tuple(r) for r in first_k_per_group(df, ["g"], "k", 25, largest, width=64).collect())
        want = []
        for g in {r[0] for r in rows}:
            keys = sorted((r[1] for r in rows if r[0] == g), reverse=largest)[:25]
            want += [(g, k) for k in keys]
        assert got == sorted(want)


def test_stratified_sides_keep_each_share(spark):
    rows = [(i, None if i % 11 == 0 else i % 3) for i in range(1, 500)]
    df = spark.createDataFrame(rows, "id bigint, y int")
    out = stratified_sides(df, "id", "y", 8).collect()
    for label in {r[1] for r in rows}:
        group = [r for r in out if r.y == label]
        assert sum(r.side == "train" for r in group) == math.floor(0.8 * len(group) + 0.5)


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r.k: r.b for r in df.repartition(2).select("k", split_bucket(F.col("k")).alias("b")).collect()}
    b = {r.k: r.b for r in df.repartition(5).select("k", split_bucket(F.col("k")).alias("b")).collect()}
    assert a == b


def _pairs_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    key = lambda s: -math.inf if s is None else s
    wins = sum(1.0 if key(p) > key(n) else 0.5 if key(p) == key(n) else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pair_count(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1.0, 2.0, 3.0, 4.0]), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = roc_auc(df, F.col("s"), F.col("y")).first()
    assert got.auc == pytest.approx(_pairs_auc(rows))


def test_approx_roc_auc_within_two_percent(spark):
    rng = random.Random(9)
    rows = [(rng.gauss(1.0 if y else 0.0, 1.0), y) for y in (rng.randint(0, 1) for _ in range(3000))]
    df = spark.createDataFrame(rows, "s double, y int")
    got = approx_roc_auc(df, "s", F.col("y")).first()
    assert abs(got.auc - _pairs_auc(rows)) <= 0.02 * _pairs_auc(rows)
