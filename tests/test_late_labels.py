"""Flows that wait for their labels, over a stop and restart. The rows are made up for the test."""

from __future__ import annotations

from flowsieve.streaming.late_labels import END_OF_STREAM, label_flows

HOUR = 3600
START = 500_000 * HOUR
FLOWS, LABELS = "flow_id long, col1 string, col30 long", "flow_id long, label int, labelled_at long"


def test_flows_wait_a_day(spark, tmp_path):
    def arrive(flows, labels):
        for name, rows, schema in (("flows", flows, FLOWS), ("labels", labels, LABELS)):
            rows = [(*row[:2], START + row[2]) for row in rows]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        streams = [spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}") for name, schema in (("flows", FLOWS), ("labels", LABELS))]
        found = label_flows(*streams, f"{tmp_path}/out").collect()
        return sorted((*r[:2], r.col30 - START, r.label, r.label is not None and r.labelled_at - START) for r in found)

    # The second flow is repeated, the third's label comes a second too late, the fourth has none.
    first = arrive([(1, "a", 0), (2, "b", HOUR), (2, "b", HOUR), (3, None, 0), (4, "d", 5)], [(1, 1, 0), (9, 1, 7)])
    assert first == [(1, "a", 0, 1, 0)]
    end = 1000 * HOUR
    last = arrive([(2, "b", HOUR), (END_OF_STREAM, None, end)],
                  [(2, 0, 25 * HOUR), (3, 1, 24 * HOUR + 1), (END_OF_STREAM, None, end)])
    assert last == [(1, "a", 0, 1, 0), (2, "b", HOUR, 0, 25 * HOUR), (3, None, 0, None, False), (4, "d", 5, None, False)]
