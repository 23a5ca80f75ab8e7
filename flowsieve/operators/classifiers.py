"""The five binary classifiers and the scale-then-classify pipeline.

Hyper-parameters default to the settings the comparison uses. Tree models get a
fixed seed so a rerun on the same data grows the same trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import DataFrame

from flowsieve.operators.scaling import SparseMinMaxScaler
from flowsieve.operators.sparse_trees import SparseTreeClassifier

SEED = 7

MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest", "linear_svc", "boosted_trees"]

# Models that output a probability column; the SVM and boosted trees are scored by margin only.
PROBABILISTIC = {"logistic_regression", "decision_tree", "random_forest"}


def make_classifier(name: str, features: str = "scaled", label: str = "label", **params):
    """A classifier by name, with the comparison's hyper-parameters unless overridden."""
    common = {"featuresCol": features, "labelCol": label}
    if name == "logistic_regression":
        args = {"maxIter": 10, "regParam": 0.3}
        return LogisticRegression(**common, **{**args, **params})
    if name == "decision_tree":
        args = {"method": "tree", "maxDepth": 3, "maxBins": 32, "seed": SEED}
        return SparseTreeClassifier(**common, **{**args, **params})
    if name == "random_forest":
        args = {"method": "forest", "numTrees": 20, "maxDepth": 5, "seed": SEED}
        return SparseTreeClassifier(**common, **{**args, **params})
    if name == "linear_svc":
        args = {"maxIter": 30, "regParam": 0.1}
        return LinearSVC(**common, **{**args, **params})
    if name == "boosted_trees":
        args = {"method": "boosted", "numTrees": 10, "maxDepth": 5, "stepSize": 0.1, "seed": SEED}
        return SparseTreeClassifier(**common, **{**args, **params})
    raise ValueError(f"unknown classifier {name!r}; expected one of {MODEL_NAMES}")


def scale_and_classify(classifier, features: str = "features", scaled: str = "scaled",
                       dense_slots: int = 0) -> Pipeline:
    """Min-max scaling fitted on the training rows, then the classifier.

    ``dense_slots`` leading slots may have a nonzero minimum (see
    :class:`flowsieve.operators.scaling.SparseMinMaxScaler`).
    """
    scaler = SparseMinMaxScaler(inputCol=features, outputCol=scaled, denseSlots=dense_slots)
    return Pipeline(stages=[scaler, classifier.setFeaturesCol(scaled)])


def fit_and_score(train: DataFrame, test: DataFrame, classifier, features: str = "features",
                  dense_slots: int = 0) -> tuple[PipelineModel, DataFrame]:
    """Fit scaler and classifier on ``train``; return the model and ``test`` scored by it."""
    model = scale_and_classify(classifier, features, dense_slots=dense_slots).fit(train)
    return model, model.transform(test)
