"""The encoded flow table that every model fit reads."""

from __future__ import annotations

from flowsieve.operators.encoding import fit_encoder
from flowsieve.plans.flow_models import full_vocab_encoding, model_runs
from tests.conftest import data_dir


def test_files_do_not_repeat_the_slot_names(spark):
    encoded = full_vocab_encoding(spark, data_dir("sf0.001"))
    stored = spark.read.parquet(encoded.path).schema
    assert "features" in stored.names and not any(f.metadata for f in stored)


def test_test_flows_are_read_without_a_shuffle(spark, capsys):
    """Only fits need flows in a fixed order; every model scores the test flows anew."""
    runs = model_runs(spark, data_dir("sf0.001"))
    runs.split(60)[1].explain()
    assert "Exchange" not in capsys.readouterr().out
    runs.encoded.fit_table().explain()
    assert "Exchange" in capsys.readouterr().out


def test_train_only_encoder_has_no_list_of_slots(spark):
    """Picking slots from a list costs every row a look at every slot, of which ports make over a hundred thousand."""
    seen = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "a"), (4.0, "b"), (5.0, "b"), (6.0, "c")], "x double, k string")
    model = fit_encoder(seen, ["x"], ["k"], train_only=True)
    assert not any(stage.hasParam("indices") for stage in model.stages)
    rows = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "c"), (4.0, "unseen")], "x double, k string")
    found = {r.k: r.features.toArray().tolist() for r in model.transform(rows).collect()}
    assert found == {"a": [1.0, 1.0, 0.0], "b": [2.0, 0.0, 1.0], "c": [3.0, 0.0, 0.0], "unseen": [4.0, 0.0, 0.0]}
