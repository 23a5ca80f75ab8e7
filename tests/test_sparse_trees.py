"""Trees on sparse vectors: those of MLlib, without its cost for empty slots."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from flowsieve.operators.classifiers import make_classifier
from flowsieve.operators.sparse_trees import Block, Tree, boosted_margin


def made_up_flows(spark, n: int, ports: int):
    """Two numbers and one port slot for each row; large numbers and even ports are mostly attacks."""
    rng = np.random.default_rng(1)
    port, x, y = (ports * rng.random(n) ** 3).astype(int), rng.random(n), rng.integers(0, 5, n)
    label = (x + y / 5 + (port % 2 == 0) + rng.normal(0, 0.3, n) > 1.5).astype(float)
    rows = [(i, float(label[i]), Vectors.sparse(ports + 2, {0: float(x[i]), 1: float(y[i]), int(port[i]) + 2: 1.0})) for i in range(n)]
    return spark.createDataFrame(rows, ["id", "label", "scaled"]).repartition(4, "id").persist()


def scores(model, rows) -> dict:
    found = model.transform(rows).select("id", vector_to_array("rawPrediction").alias("raw"), "prediction").collect()
    return {r.id: [*r.raw, r.prediction] for r in found}


@pytest.mark.parametrize("name", ["decision_tree", "boosted_trees"])
def test_scores_equal_those_of_mllib(spark, name):
    theirs = DecisionTreeClassifier(featuresCol="scaled", maxDepth=3, seed=7) if name == "decision_tree" else \
        GBTClassifier(featuresCol="scaled", maxIter=10, maxDepth=5, stepSize=0.1, seed=7)
    rows = made_up_flows(spark, 3000, 40)
    ours, expected = scores(make_classifier(name).fit(rows), rows), scores(theirs.fit(rows), rows)
    assert ours.keys() == expected.keys()
    assert np.allclose([ours[i] for i in ours], [expected[i] for i in ours], atol=1e-5)


@pytest.mark.parametrize("name", ["decision_tree", "random_forest", "boosted_trees"])
def test_empty_slots_take_no_memory(spark, name):
    """Stored densely, these rows would take 80 GB."""
    rows = made_up_flows(spark, 10_000, 1_000_000)
    model = make_classifier(name).fit(rows)
    assert scores(model, rows) == scores(make_classifier(name).fit(rows), rows)
    assert len(model.trees) == {"decision_tree": 1, "random_forest": 20, "boosted_trees": 10}[name]


def test_training_rows_are_computed_once(spark):
    """Scaled vectors of many flows are costly; a fit keeps its rows instead of scaling them for each pass."""
    rows, computed = made_up_flows(spark, 500, 20), spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(label):
        computed.add(1)
        return label

    make_classifier("decision_tree").fit(rows.withColumn("label", counted("label")))
    assert computed.value == 500


def test_rows_keep_what_boosted_trees_gave_them():
    """Applying all earlier trees again for each level of the next one costs more than growing it."""
    rng, valued, trees = np.random.default_rng(2), np.array([3]), []
    block = grown = Block(np.zeros(50), rng.integers(0, 9, (50, 1)), rng.integers(5, 8, (50, 2)), (0, 0))
    for i, slots in enumerate([(3, 6), (7, 3)]):
        tree = Tree.empty(2)
        tree.slot[1:3], tree.cut[1:3], tree.weight[:], tree.total[:] = slots, 4, 2, rng.random(8)
        trees.append(tree)
        grown = grown.boosted(tree, 0.1 if i else 1.0, valued)
    assert np.unique(grown.margin).size > 3
    assert np.array_equal(grown.margin, boosted_margin(trees, 0.1, 50, block.right(valued)))
