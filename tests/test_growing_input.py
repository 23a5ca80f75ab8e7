"""Jobs run again after their tables have gained files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsieve.plans import flow_encoding, ingest, traffic
from flowsieve.streaming import jobs as streaming
from tests.conftest import data_dir

TABLES = {"flow_records": "flow_id", "traffic_stats": "line_no", "flow_lines": "line_no"}


@pytest.fixture
def growing(spark, tmp_path):
    """A folder of tables with a first half of the rows, and a function that adds the second."""
    source = data_dir("sf0.001")

    def add(half: int) -> None:
        for name, key in TABLES.items():
            rows = spark.read.parquet(f"{source}/{name}.parquet").where(F.col(key) % 2 == half)
            rows.repartition(3).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    spark.read.parquet(f"{source}/captures.parquet").write.parquet(f"{tmp_path}/captures.parquet")
    add(0)
    return str(tmp_path), lambda: add(1)


def flow_ids(spark, root: str) -> int:
    return spark.read.parquet(f"{root}/flow_records.parquet").select("flow_id").distinct().count()


def test_results_follow_the_input(spark, growing):
    root, add = growing
    before = flow_encoding.encode_table(spark, root).count(), traffic.prepare_dataset(spark, root).collect()
    add()
    whole = flow_encoding.encode_table(spark, data_dir("sf0.001")).count()
    assert flow_encoding.encode_table(spark, root).count() == whole > before[0]
    assert traffic.prepare_dataset(spark, root).collect() != before[1]


def test_merge_adds_late_flows_once(spark, growing):
    root, add = growing
    first = ingest.merge_flows(spark, root)
    assert first.count() == flow_ids(spark, root)
    add()
    for _ in range(2):
        merged = ingest.merge_flows(spark, root)
        assert merged.count() == merged.select("flow_id").distinct().count() == flow_ids(spark, root)


def test_streams_read_folders_of_files_and_resume(spark, growing):
    root, add = growing
    assert streaming.stream_ingest_flows(spark, root, max_files=1).count() == flow_ids(spark, root)
    kept = streaming.stream_prepare_traffic_stats(spark, root).columns
    add()
    flows = streaming.stream_ingest_flows(spark, root, max_files=1)
    assert flows.count() == flows.select("flow_id").distinct().count() == flow_ids(spark, root)
    lines = streaming.stream_ingest_flow_csv(spark, root)
    assert sorted(lines.select("file_name", "line_no").collect()) == sorted(
        ingest.ingest_flow_csv(spark, root).select("file_name", "line_no").collect())
    assert streaming.stream_prepare_traffic_stats(spark, root).columns == kept


def test_hours_accept_flows_up_to_a_day_after_their_end(spark, tmp_path):
    """One flow at 10:05, then one a day and 25 minutes later: the 10:00 hour is still open for 10:06."""
    records = spark.read.parquet(f"{data_dir('sf0.001')}/flow_records.parquet").dropDuplicates(["flow_id"]).limit(3)
    rows = [row.asDict() for row in records.collect()]
    day = 1_770_000_000 // 86_400 * 86_400
    for n, (row, at) in enumerate(zip(rows, (day + 36_300, day + 86_400 + 37_800, day + 36_360))):
        row["col29"] = at
        one = spark.createDataFrame([tuple(row[c] for c in records.columns)], records.schema)
        one.coalesce(1).write.mode("append").parquet(f"{tmp_path}/flow_records.parquet")
        counts = streaming.stream_hourly_attack_counts(spark, str(tmp_path), max_files=1)
    assert sorted(r.n_flows for r in counts.collect()) == [1, 2]
