"""Encode flows, train the five classifiers on hash splits and report hold-out metrics.

The flow table is cleaned (one row per flow, complete model inputs, label 0 or
1), encoded once and written, which cuts the lineage the 20 fits would
otherwise replay. Each (split, model) run is kept in a run store: the fitted
scaler-plus-classifier pipeline and its eight metric rows. A restarted job, or
another job over the same runs, loads what an earlier attempt stored instead of
fitting again.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.hashing import split_bucket, train_cutoff
from flowsieve.functions.metrics import METRIC_NAMES, metric_report
from flowsieve.operators.classifiers import MODEL_NAMES, PROBABILISTIC, make_classifier
from flowsieve.operators.encoding import NUMERIC_BLOCK, ONEHOT_BLOCK, fit_encoder, index_name, slot_names
from flowsieve.operators.flows import model_flows
from flowsieve.operators.scaling import SparseMinMaxScaler, SparseMinMaxScalerModel
from flowsieve.plans.common import is_complete, read_for_fitting, versioned_dir
from flowsieve.schema import FLOW_CATEGORICAL, FLOW_KEY, FLOW_NUMERIC, FLOW_USED, LABEL
from flowsieve.sources.tables import read_table

TRAIN_PCTS = (60, 70, 80, 90)
SPLIT_SEED = 7

_TREE_MODELS = {"decision_tree", "random_forest", "boosted_trees"}


@dataclass
class EncodedFlows:
    """A fitted encoder and the encoded flow table it produced, read back from storage.

    Fits that depend on the order of rows take ``fit_table``. It shuffles the table, which scoring can do without.
    """

    encoder: PipelineModel
    table: DataFrame
    path: str

    def fit_table(self) -> DataFrame:
        return read_for_fitting(self.table.sparkSession, self.path, FLOW_KEY)


def encode_flows(spark: SparkSession, records: DataFrame, out_dir: str,
                 fit_below: int | None = None) -> EncodedFlows:
    """Clean, encode and write the flows; reuse an earlier committed attempt.

    With ``fit_below`` the vocabularies are learned only from flows whose split
    bucket is below it, and other categories encode as zeros; otherwise they are
    learned from all flows before any split.
    """
    enc_path, table_path = f"{out_dir}/encoder", f"{out_dir}/table"
    if is_complete(spark, table_path) and is_complete(spark, f"{enc_path}/metadata"):
        return EncodedFlows(PipelineModel.load(enc_path), spark.read.parquet(table_path), table_path)
    # Only what is encoded is shuffled and kept.
    flows = model_flows(records.select(FLOW_KEY, *FLOW_USED)).withColumn("bucket", split_bucket(F.col(FLOW_KEY), SPLIT_SEED))
    flows = flows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fit_rows = flows if fit_below is None else flows.where(F.col("bucket") < fit_below)
        encoder = fit_encoder(fit_rows, train_only=fit_below is not None)
        encoder.write().overwrite().save(enc_path)
        indexes = [F.col(index_name(c)).alias(index_name(c), metadata={}) for c in FLOW_CATEGORICAL]
        keep = [FLOW_KEY, LABEL, "bucket", "col5", "col6", *indexes]
        # Vector columns carry the name of every slot in their metadata, and each file's footer would
        # repeat it: megabytes that every task parses again. The encoder keeps the names.
        vectors = [F.col(c).alias(c, metadata={}) for c in (NUMERIC_BLOCK, ONEHOT_BLOCK, "features")]
        encoder.transform(flows).select(*keep, *vectors).write.mode("overwrite").parquet(table_path)
    finally:
        flows.unpersist()
    return EncodedFlows(encoder, spark.read.parquet(table_path), table_path)


def full_vocab_encoding(spark: SparkSession, root: str) -> EncodedFlows:
    """Flows of ``root`` encoded with vocabularies fitted on all flows."""
    out = versioned_dir(spark, "flow_encoding", root, "all")
    return encode_flows(spark, read_table(spark, root, "flow_records"), out)


def train_vocab_encoding(spark: SparkSession, root: str, train_pct: int) -> EncodedFlows:
    """Flows of ``root`` encoded with vocabularies fitted on the ``train_pct`` side only."""
    out = versioned_dir(spark, "flow_encoding", root, "train", train_pct)
    return encode_flows(spark, read_table(spark, root, "flow_records"), out,
                        fit_below=train_cutoff(train_pct))


def flow_scaler() -> SparseMinMaxScaler:
    """Min-max scaling of the flow vector; only the numeric slots can have a nonzero minimum."""
    return SparseMinMaxScaler(inputCol="features", outputCol="scaled", denseSlots=len(FLOW_NUMERIC),
                              headCol=NUMERIC_BLOCK, tailCol=ONEHOT_BLOCK)


@dataclass
class ModelRuns:
    """Fitted (split, model) pipelines and their metrics over one encoded table."""

    spark: SparkSession
    encoded: EncodedFlows
    store: str
    _lock: threading.Lock = field(default_factory=threading.Lock)
    _scaled: dict = field(default_factory=dict)

    def split(self, train_pct: int) -> tuple[DataFrame, DataFrame]:
        cut = train_cutoff(train_pct)
        bucket, table = F.col("bucket"), self.encoded.table
        return table.where(bucket < cut), table.where(bucket >= cut)

    def _scaler(self, train_pct: int) -> SparseMinMaxScalerModel:
        path = f"{self.store}/scalers/train_pct={train_pct}"
        if is_complete(self.spark, f"{path}/metadata"):
            return SparseMinMaxScalerModel.load(path)
        train, _ = self.split(train_pct)
        scaler = flow_scaler().fit(train)
        scaler.write().overwrite().save(path)
        return scaler

    def _scaled_train(self, train_pct: int) -> tuple[SparseMinMaxScalerModel, DataFrame]:
        """Scaler of a split and its scaled training rows, persisted for the split's fits."""
        with self._lock:
            if train_pct not in self._scaled:
                scaler = self._scaler(train_pct)
                train = self.encoded.fit_table().where(F.col("bucket") < train_cutoff(train_pct))
                scaled = scaler.transform(train).select(LABEL, "scaled")
                self._scaled[train_pct] = (scaler, scaled.persist(StorageLevel.MEMORY_AND_DISK))
            return self._scaled[train_pct]

    def model(self, name: str, train_pct: int, save: bool = True) -> PipelineModel:
        """The scaler-plus-classifier pipeline of a run; stored when ``save`` so later jobs reuse it."""
        path = f"{self.store}/models/{name}/train_pct={train_pct}"
        if is_complete(self.spark, f"{path}/metadata"):
            return PipelineModel.load(path)
        scaler, scaled = self._scaled_train(train_pct)
        model = PipelineModel(stages=[scaler, make_classifier(name, features="scaled").fit(scaled)])
        if save:
            model.write().overwrite().save(path)
        return model

    def scored(self, name: str, train_pct: int, save: bool = True) -> DataFrame:
        """Test rows of a split, scored by the run's model."""
        _, test = self.split(train_pct)
        return self.model(name, train_pct, save).transform(test)

    def metrics_path(self, name: str, train_pct: int) -> str:
        return f"{self.store}/metrics/model={name}/train_pct={train_pct}"

    def run(self, name: str, train_pct: int) -> str:
        """Fit, score and write the eight metric rows of one run, unless already written."""
        path = self.metrics_path(name, train_pct)
        if not is_complete(self.spark, path):
            report = metric_report(self.scored(name, train_pct, save=False).select("prediction", LABEL))
            report.coalesce(1).write.mode("overwrite").parquet(path)
        return path

    def metric_table(self, names: Sequence[str] = MODEL_NAMES,
                     train_pcts: Iterable[int] = TRAIN_PCTS, parallel: int = 8) -> DataFrame:
        """(model, train_pct, metric, value) for every run, running those not yet written.

        Runs are independent Spark jobs; a few are submitted at once so small
        stages of one fit overlap with another's.
        """
        runs = [(n, p) for p in train_pcts for n in names]
        try:
            with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
                paths = list(pool.map(lambda r: self.run(*r), runs))
        finally:
            self.release()
        table = self.spark.read.option("basePath", f"{self.store}/metrics").parquet(*paths)
        order = F.array_position(F.array(*[F.lit(m) for m in METRIC_NAMES]), F.col("metric"))
        return table.select(
            F.col("model").cast("string").alias("model"),
            F.col("train_pct").cast("int").alias("train_pct"),
            "metric",
            F.col("value").cast("double").alias("value"),
        ).orderBy("model", "train_pct", order)

    def release(self) -> None:
        with self._lock:
            for _, scaled in self._scaled.values():
                scaled.unpersist()
            self._scaled.clear()


def model_runs(spark: SparkSession, root: str) -> ModelRuns:
    """The run store over flows encoded with all-flow vocabularies."""
    encoded = full_vocab_encoding(spark, root)
    store = versioned_dir(spark, "model_runs", root, "all")
    return ModelRuns(spark, encoded, store)


def class1(vector_col: str) -> F.Column:
    """Element 1 (the positive class) of a two-element MLlib vector column."""
    return vector_to_array(F.col(vector_col))[1]


# ---------------------------------------------------------------- jobs


def lr_60_40_report(spark: SparkSession, root: str) -> DataFrame:
    """How well logistic regression flags attack flows on the 60/40 split: eight metric rows."""
    runs = model_runs(spark, root)
    table = runs.metric_table(["logistic_regression"], [60])
    return table.select("metric", "value")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Five classifiers on the 60/40, 70/30, 80/20 and 90/10 splits: 160 metric rows."""
    return model_runs(spark, root).metric_table()


def single_model_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One classifier on all four splits: (train_pct, metric, value)."""
    table = model_runs(spark, root).metric_table([name])
    return table.select("train_pct", "metric", "value")


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """L2-regularised logistic regression (10 iterations, 0.3) on each split."""
    return single_model_report(spark, root, "logistic_regression")


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """A depth-3 Gini decision tree on each split."""
    return single_model_report(spark, root, "decision_tree")


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """A 20-tree, depth-5 random forest on each split."""
    return single_model_report(spark, root, "random_forest")


def linear_svc(spark: SparkSession, root: str) -> DataFrame:
    """A linear SVM (30 iterations, L2 0.1) on each split."""
    return single_model_report(spark, root, "linear_svc")


def boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Ten gradient-boosted trees of depth 5 on each split."""
    return single_model_report(spark, root, "boosted_trees")


def best_model_per_split(spark: SparkSession, root: str) -> DataFrame:
    """For each split ratio, the classifier with the highest hold-out F1."""
    table = compare_models(spark, root)
    wide = table.groupBy("model", "train_pct").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m.lower()) for m in ("F1", "accuracy", "Recall")]
    )
    # Largest F1 first, NULL F1 last, ties by model name.
    best = wide.groupBy("train_pct").agg(
        F.min_by(F.struct("model", "f1", "accuracy", "recall"),
                 F.struct(F.col("f1").isNull(), -F.coalesce(F.col("f1"), F.lit(0.0)), F.col("model"))).alias("b")
    )
    return best.select("train_pct", "b.model", "b.f1", "b.accuracy", "b.recall").orderBy("train_pct")


def project_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Key, label, prediction and score columns of 60/40 test flows for each classifier."""
    runs = model_runs(spark, root)
    parts = []
    for name in MODEL_NAMES:
        scored = runs.scored(name, 60)
        prob = class1("probability") if name in PROBABILISTIC else F.lit(None).cast("double")
        parts.append(scored.select(
            F.lit(name).alias("model"), FLOW_KEY, LABEL, "prediction",
            class1("rawPrediction").alias("raw_score"), prob.alias("probability"),
        ))
    runs.release()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_and_score(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression fitted with its scaler on the 60% side, scoring every test flow."""
    runs = model_runs(spark, root)
    scored = runs.scored("logistic_regression", 60)
    runs.release()
    return scored.select(FLOW_KEY, LABEL, "prediction", class1("probability").alias("probability"))


def compare_models_by_proto(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of each classifier's 60/40 test flows, per protocol (col5)."""
    runs = model_runs(spark, root)
    scored = None
    for name in MODEL_NAMES:
        part = runs.scored(name, 60).select(F.lit(name).alias("model"), "col5", "prediction", LABEL)
        scored = part if scored is None else scored.unionByName(part)
    runs.release()
    p, y = F.col("prediction"), F.col(LABEL)
    return scored.groupBy("model", "col5").agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count(F.lit(1)).alias("n"),
    )


def compare_models_train_only_vocab(spark: SparkSession, root: str, parallel: int = 8) -> DataFrame:
    """The 160-row comparison with each split's vocabularies learned from its training side.

    The four encodings are built at once, then all 20 runs share one pool of
    concurrent fits; each split keeps its own run store.
    """
    with ThreadPoolExecutor(max_workers=len(TRAIN_PCTS)) as pool:
        encodings = list(pool.map(lambda p: train_vocab_encoding(spark, root, p), TRAIN_PCTS))
    stores = {p: ModelRuns(spark, e, versioned_dir(spark, "model_runs", root, "train", p))
              for p, e in zip(TRAIN_PCTS, encodings)}
    runs = [(p, name) for p in TRAIN_PCTS for name in MODEL_NAMES]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            list(pool.map(lambda r: stores[r[0]].run(r[1], r[0]), runs))
    finally:
        for store in stores.values():
            store.release()
    tables = [stores[p].metric_table(MODEL_NAMES, [p]) for p in TRAIN_PCTS]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    order = F.array_position(F.array(*[F.lit(m) for m in METRIC_NAMES]), F.col("metric"))
    return out.orderBy("model", "train_pct", order)


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Normalised impurity importances of the 60/40 random forest, per nonzero vector slot."""
    encoded = full_vocab_encoding(spark, root)
    runs = ModelRuns(spark, encoded, versioned_dir(spark, "model_runs", root, "all"))
    forest = runs.model("random_forest", 60).stages[-1]
    runs.release()
    names = slot_names(encoded.encoder)
    rows = [(slot, names[slot], share) for slot, share in forest.importances().items()]
    return spark.createDataFrame(rows, "slot int, feature string, importance double").orderBy("slot")


def tree_shape(model: PipelineModel) -> tuple[int, int, int, list[int]]:
    """Trees, nodes and depth of a run's tree classifier, and the vector slots that it splits on."""
    trees = model.stages[-1].trees
    slots = {int(slot) for tree in trees for slot in tree.slot[tree.inner()]}
    return len(trees), sum(2 * len(t.inner()) + 1 for t in trees), max(t.depth() for t in trees), sorted(slots)


def tree_model_depth_report(spark: SparkSession, root: str, parallel: int = 4) -> DataFrame:
    """Size, depth and split features of the compared tree classifiers, per split."""
    encoder = full_vocab_encoding(spark, root).encoder
    runs = model_runs(spark, root)
    wanted = [(name, pct) for pct in TRAIN_PCTS for name in MODEL_NAMES if name in _TREE_MODELS]
    try:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            shapes = list(pool.map(lambda run: tree_shape(runs.model(*run)), wanted))
    finally:
        runs.release()
    names = slot_names(encoder)
    rows = [(*run, *shape, [names[slot] for slot in shape[-1]]) for run, shape in zip(wanted, shapes)]
    return spark.createDataFrame(rows, "model string, train_pct int, n_trees int, n_nodes bigint, depth int, "
                                       "slots array<int>, features array<string>")
