"""Which labelled texts the classifiers learn from, and scoring words that come alone.

All texts here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from flowsieve.llm import batching, toxicity


def test_a_tiny_share_still_draws_every_label(spark):
    """Two rare labels among many rows: all of one, and of the others about what is asked for."""
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(
        F.col("id") < 3, "rare").when(F.col("id") < 500, "some").otherwise("most").alias("label"))
    drawn = Counter(r.label for r in batching.training_sample(rows, rows, 200, 10**9).collect())
    assert drawn["rare"] == 3 and 1 <= drawn["some"] < 30 and 100 < drawn["most"] < 300
    few = Counter(r.label for r in batching.training_sample(rows, rows, 10**9, 9 * 400).collect())
    assert few["rare"] == 3 and 200 < few["most"] < 600
    assert batching.training_sample(rows, rows, 10**9, 10**9).count() == 20_000


def test_new_words_of_one_or_two_letters_are_scored():
    model = toxicity.ToxicityModel(np.zeros(toxicity.BUCKETS), -5.0)
    for texts in (["ok"], ["ok", "hi"], ["a"], ["..."], [None, ""]):
        assert all(0 < s < 0.5 for s in model.score(texts))


def test_fitting_in_a_task_equals_fitting_here(spark):
    rows = [(i, f"plain words {i % 7} here" + (" zorgwug" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.labelled_toxicity_model(docs, docs.select("doc_id", "toxic"))
    kept = docs.where(~toxicity.held_out("doc_id", 5, 0)).orderBy("doc_id").collect()
    here = toxicity.fit_toxicity((r.text, r.toxic) for r in kept)
    assert np.allclose(model.gram_scores, here.gram_scores) and model.offset == here.offset
    assert [s > 0.5 for s in model.score(["zorgwug again", "plain again"])] == [True, False]
    empty = toxicity.labelled_toxicity_model(docs.limit(0), docs.select("doc_id", "toxic"))
    assert empty.score(["x"])[0] < 0.5
