"""Every job that SQL can state is compared with its DuckDB statement.

Runs at sf0.01 and on the ``odd`` tables, which hold nulls, NaN, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from flowsieve.plans import expected_sql as X
from flowsieve.plans import flow_encoding, flow_reports, flow_statistics, ingest, traffic
from flowsieve.streaming import jobs as streaming
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (flow_reports.confusion_counts, X.CONFUSION_COUNTS_SQL),
    (flow_reports.accuracy, X.ACCURACY_SQL),
    (flow_reports.precision, X.PRECISION_SQL),
    (flow_reports.recall, X.RECALL_SQL),
    (flow_reports.f1, X.F1_SQL),
    (flow_reports.metric_report, X.METRIC_REPORT_SQL),
    (flow_reports.filter_outcome, X.FILTER_OUTCOME_SQL),
    (flow_reports.label_balance, X.LABEL_BALANCE_SQL),
    (flow_reports.roc_auc, X.ROC_AUC_SQL),
    (flow_reports.hourly_flow_counts, X.HOURLY_FLOW_COUNTS_SQL),
    (flow_reports.category_cardinality, X.CATEGORY_CARDINALITY_SQL),
    (flow_reports.feature_profile_flows, X.FEATURE_PROFILE_FLOWS_SQL),
    (flow_reports.select_k_best, X.SELECT_K_BEST_SQL),
    (flow_reports.mutual_info_ranking, X.MUTUAL_INFO_RANKING_SQL),
    (flow_reports.dedup_flows, X.DEDUP_FLOWS_SQL),
    (flow_reports.separate_label, X.SEPARATE_LABEL_SQL),
    (flow_reports.source_scan_activity, X.SOURCE_SCAN_ACTIVITY_SQL),
    (flow_reports.recent_connection_counts, X.RECENT_CONNECTION_COUNTS_SQL),
    (flow_statistics.extract_traffic_stats, X.EXTRACT_TRAFFIC_STATS_SQL),
    (traffic.capture_drift, X.CAPTURE_DRIFT_SQL),
    (flow_encoding.index_categories, X.INDEX_CATEGORIES_SQL),
    (flow_encoding.one_hot, X.ONE_HOT_SQL),
    (flow_encoding.preview, X.PREVIEW_SQL),
    (flow_encoding.assemble_features, X.ASSEMBLE_FEATURES_SQL),
    (flow_encoding.encode_table, X.ENCODE_TABLE_SQL),
    (flow_encoding.minmax_scale, X.MINMAX_SCALE_SQL),
    (flow_encoding.encode_table_train_fit, X.ENCODE_TABLE_TRAIN_FIT_SQL),
    (flow_encoding.split_ladder, X.SPLIT_LADDER_SQL),
    (flow_encoding.split_class_counts, X.SPLIT_CLASS_COUNTS_SQL),
    (flow_encoding.stratified_split, X.STRATIFIED_SPLIT_SQL),
    (traffic.fill_missing, X.FILL_MISSING_SQL),
    (traffic.tag_label, X.TAG_LABEL_SQL),
    (traffic.attach_labels, X.ATTACH_LABELS_SQL),
    (traffic.head_rows, X.HEAD_ROWS_SQL),
    (traffic.tail_rows, X.TAIL_ROWS_SQL),
    (traffic.column_variance, X.COLUMN_VARIANCE_SQL),
    (traffic.drop_constant, X.DROP_CONSTANT_SQL),
    (traffic.drop_quasi_constant, X.DROP_QUASI_CONSTANT_SQL),
    (traffic.drop_duplicate_columns, X.DROP_DUPLICATE_COLUMNS_SQL),
    (traffic.selection_report, X.SELECTION_REPORT_SQL),
    (traffic.apply_selection, X.APPLY_SELECTION_SQL),
    (traffic.select_percentile, X.SELECT_PERCENTILE_SQL),
    (traffic.missing_value_report, X.MISSING_VALUE_REPORT_SQL),
    (traffic.capture_summary, X.CAPTURE_SUMMARY_SQL),
    (ingest.table_shape, X.TABLE_SHAPE_SQL),
    (ingest.duplicate_rows_report, X.DUPLICATE_ROWS_REPORT_SQL),
    (ingest.validate_flows, X.VALIDATE_FLOWS_SQL),
    (ingest.merge_flows, X.MERGE_FLOWS_SQL),
    (ingest.csv_sink, X.CSV_SINK_SQL),
    (ingest.ingest_flow_csv, X.INGEST_FLOW_CSV_SQL),
    (ingest.lines_quality_report, X.LINES_QUALITY_REPORT_SQL),
    (streaming.stream_ingest_flows, X.STREAM_INGEST_FLOWS_SQL),
    (streaming.stream_ingest_flow_csv, X.STREAM_INGEST_FLOW_CSV_SQL),
    (streaming.stream_hourly_attack_counts, X.STREAM_HOURLY_ATTACK_COUNTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, job, sql, tables):
    root = data_dir(tables)
    assert_same(job(spark, root), duck(root), sql)
