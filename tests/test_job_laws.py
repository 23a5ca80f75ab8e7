"""Laws of the jobs whose results depend on samplers, solvers or sketches."""

from __future__ import annotations

import contextlib
import io

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.functions.hashing import split_bucket
from flowsieve.operators.flows import model_flows
from flowsieve.plans import flow_encoding, flow_models, flow_reports, ingest, traffic
from flowsieve.streaming import jobs as streaming
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


@pytest.fixture(scope="module")
def flows(spark):
    return model_flows(spark.read.parquet(f"{SMALL}/flow_records.parquet")) \
        .withColumn("bucket", split_bucket(F.col("flow_id")))


def test_compare_models_laws(spark, flows):
    rows = flow_models.compare_models(spark, SMALL).collect()
    assert len(rows) == 160
    table = {(r.model, r.train_pct, r.metric): r.value for r in rows}
    for model in ("logistic_regression", "decision_tree", "random_forest", "linear_svc", "boosted_trees"):
        for pct in (60, 70, 80, 90):
            test = flows.where(F.col("bucket") >= pct * 100)
            n, pos = test.count(), test.where("label = 1").count()
            cells = sum(table[(model, pct, m)] for m in ("TP", "FP", "TN", "FN"))
            assert cells == n
            assert table[(model, pct, "accuracy")] >= max(pos, n - pos) / n - 0.02
    again = flow_models.compare_models(spark, SMALL).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]


def test_best_model_agrees_with_comparison(spark):
    best = flow_models.best_model_per_split(spark, SMALL).collect()
    table = {(r.model, r.train_pct, r.metric): r.value for r in flow_models.compare_models(spark, SMALL).collect()}
    assert [r.train_pct for r in best] == [60, 70, 80, 90]
    for r in best:
        assert r.f1 == table[(r.model, r.train_pct, "F1")]


def test_predictions_laws(spark, flows):
    n_test = flows.where("bucket >= 6000").count()
    preds = flow_models.project_predictions(spark, SMALL).collect()
    for model in ("logistic_regression", "decision_tree", "random_forest", "linear_svc", "boosted_trees"):
        rows = [r for r in preds if r.model == model]
        assert len(rows) == n_test == len({r.flow_id for r in rows})
        if model in ("linear_svc", "boosted_trees"):
            assert all(r.probability is None for r in rows)
            assert all((r.prediction == 1.0) == (r.raw_score > 0) for r in rows)
        else:
            assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in rows)
    fit = flow_models.fit_and_score(spark, SMALL).collect()
    assert len(fit) == n_test and all((r.prediction == 1.0) == (r.probability > 0.5) for r in fit)


def test_by_proto_sums_to_test_flows(spark, flows):
    n_test = flows.where("bucket >= 6000").count()
    rows = flow_models.compare_models_by_proto(spark, SMALL).collect()
    for model in {r.model for r in rows}:
        assert sum(r.n for r in rows if r.model == model) == n_test
    assert all(r.tp + r.fp + r.tn + r.fn == r.n for r in rows)


def test_train_only_vocabulary_comparison(spark, flows):
    rows = flow_models.compare_models_train_only_vocab(spark, SMALL).collect()
    assert len(rows) == 160
    table = {(r.model, r.train_pct, r.metric): r.value for r in rows}
    n = flows.where("bucket >= 9000").count()
    assert sum(table[("random_forest", 90, m)] for m in ("TP", "FP", "TN", "FN")) == n


def test_forest_importances_sum_to_one(spark):
    rows = flow_models.forest_feature_importance(spark, SMALL).collect()
    assert all(r.importance > 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_tree_shapes(spark):
    rows = flow_models.tree_model_depth_report(spark, SMALL).collect()
    assert len({(r.model, r.train_pct) for r in rows}) == len(rows) == 12
    important = {r.slot: r.feature for r in flow_models.forest_feature_importance(spark, SMALL).collect()}
    for r in rows:
        assert r.n_trees == {"decision_tree": 1, "random_forest": 20, "boosted_trees": 10}[r.model]
        assert r.depth <= (3 if r.model == "decision_tree" else 5)
        assert (r.n_nodes - r.n_trees) % 2 == 0 and len(r.slots) <= (r.n_nodes - r.n_trees) // 2
        assert (r.depth == 0) == (not r.slots)
        if (r.model, r.train_pct) == ("random_forest", 60):
            assert important == dict(zip(r.slots, r.features))


def test_connection_counts_do_not_depend_on_blocks(spark, monkeypatch):
    whole = _rows(flow_reports.recent_connection_counts(spark, SMALL))
    monkeypatch.setattr(flow_reports, "FLOWS_PER_BLOCK", 110)
    assert len(whole) > 220 and _rows(flow_reports.recent_connection_counts(spark, SMALL)) == whole


def test_sides_join_back_to_the_flows(spark):
    labels = flow_reports.separate_label(spark, SMALL)
    features = spark.read.parquet(flow_reports.write_sides(spark, SMALL)[0])
    flows = flow_reports.dedup_flows(spark, SMALL)
    assert _rows(features.join(labels, "flow_id").select(*flows.columns)) == _rows(flows)


def test_statistics_with_dotted_names(spark, tmp_path):
    stats = spark.read.parquet(f"{SMALL}/traffic_stats.parquet")
    stats.toDF(*[c.replace("_d0p1_", "_0.1_") for c in stats.columns]).write.parquet(f"{tmp_path}/traffic_stats.parquet")
    spark.read.parquet(f"{SMALL}/captures.parquet").write.parquet(f"{tmp_path}/captures.parquet")
    plain, dotted = (traffic.classify_traffic_stats(spark, root).collect() for root in (SMALL, str(tmp_path)))
    assert plain == dotted
    prepared = streaming.stream_prepare_traffic_stats(spark, str(tmp_path))
    assert prepared.count() > 0 and any("0.1" in c for c in prepared.columns)


def _rows(df):
    """Rows as tuples with NaN replaced by a marker, so equal rows compare equal."""
    return sorted(tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in df.collect())


def test_stream_restart_adds_nothing(spark):
    first = _rows(streaming.stream_ingest_flows(spark, SMALL))
    second = _rows(streaming.stream_ingest_flows(spark, SMALL))
    assert first == second and len({r[0] for r in first}) == len(first)
    prepared = streaming.stream_prepare_traffic_stats(spark, SMALL)
    keys = prepared.select("capture_file", "line_no").collect()
    assert len(keys) == len(set(keys))


def test_merge_and_ingest_are_idempotent(spark):
    a = ingest.merge_flows(spark, SMALL).count()
    assert ingest.merge_flows(spark, SMALL).count() == a
    b = ingest.ingest_flow_csv(spark, SMALL).count()
    assert ingest.ingest_flow_csv(spark, SMALL).count() == b


def test_random_split_is_complete_and_near_its_ratio(spark):
    rows = {r.side: r for r in flow_encoding.random_split(spark, SMALL).collect()}
    n = rows["train"].n_rows + rows["test"].n_rows
    assert n == spark.read.parquet(f"{SMALL}/flow_records.parquet").select("flow_id").distinct().count()
    assert abs(rows["train"].n_rows - 0.6 * n) <= 4 * (0.24 * n) ** 0.5 + 1


def test_approx_cardinality_within_five_percent(spark):
    exact = {r.column_name: r.n_distinct for r in flow_reports.category_cardinality(spark, SMALL).collect()}
    approx = {r.column_name: r.n_distinct for r in flow_reports.approx_category_cardinality(spark, SMALL).collect()}
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_quantiles_rank_error(spark):
    rows = flow_reports.approx_feature_quantiles(spark, SMALL).collect()
    con = duckdb.connect()
    for r in rows:
        if r.value is None:
            continue
        values = np.array([v[0] for v in con.execute(
            f"SELECT CAST({r.column_name} AS DOUBLE) FROM (SELECT DISTINCT * FROM '{SMALL}/flow_records.parquet') "
            f"WHERE {r.column_name} IS NOT NULL").fetchall()], dtype=float)
        values = values[~np.isnan(values)]
        n = len(values)
        lo, hi = np.sum(values < r.value), np.sum(values <= r.value)
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1


def test_csv_scan_keeps_every_data_line(spark):
    got = spark.createDataFrame(ingest.csv_scan(spark, SMALL).select("file_name", "line_no").collect()).count()
    header = duckdb.connect().execute(
        f"SELECT count(*) FROM '{SMALL}/flow_lines.parquet' l JOIN (SELECT file_name, line AS h FROM "
        f"'{SMALL}/flow_lines.parquet' WHERE line_no = 1) USING (file_name) "
        f"WHERE line_no > 1 AND trim(regexp_replace(line, '\\r$', '')) <> '' "
        f"AND regexp_replace(line, '\\r$', '') <> regexp_replace(h, '\\r$', '')").fetchone()[0]
    assert got == header


def test_vector_indexer_agrees_with_mllib(spark):
    from pyspark.ml.feature import VectorIndexer

    enc = flow_models.full_vocab_encoding(spark, SMALL)
    fitted = VectorIndexer(inputCol="features", outputCol="i", maxCategories=20).fit(enc.table)
    rows = flow_encoding.vector_indexer(spark, SMALL).collect()
    assert {r.slot for r in rows if r.categorical} == set(fitted.categoryMaps)
    for r in rows:
        if r.categorical:
            assert sorted(r.values) == sorted(fitted.categoryMaps[r.slot])


def test_classifier_on_prepared_statistics(spark):
    rows = {r.metric: r.value for r in traffic.classify_traffic_stats(spark, SMALL).collect()}
    prepared = traffic.prepare_dataset(spark, SMALL)
    listed = spark.read.parquet(f"{SMALL}/captures.parquet").select("capture_file")
    n_test = prepared.where("side = 'test'").join(listed, "capture_file").count()
    assert rows["TP"] + rows["FP"] + rows["TN"] + rows["FN"] == n_test


@pytest.mark.parametrize("job", [flow_reports.category_cardinality, flow_encoding.encode_table,
                                 traffic.head_rows, traffic.selection_report, ingest.ingest_flow_csv,
                                 flow_encoding.stratified_split, flow_reports.roc_auc])
def test_no_python_in_plans(spark, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, SMALL).explain()
    plan = out.getvalue()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_one_hot_reads_the_encoded_flows_without_a_shuffle(spark):
    table = flow_encoding.one_hot(spark, data_dir("sf0.001"))
    assert table.count() > 0
    assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
