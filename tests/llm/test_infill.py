"""Rearranged texts against cuts by a regular expression, and the exact way back.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from flowsieve.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SIGNS = [" ", "\n", "\t", "  ", "a", "bc", "é", "日本", "😀", " ", "\x1c", ".", "\x0b", "\0"]


def odd_texts(n: int) -> list[str]:
    pick = random.Random(3)
    return ["".join(pick.choice(SIGNS) for _ in range(pick.randint(0, 30))) for _ in range(n)]


def expected(doc_id: int, text: str) -> tuple:
    """Form, lengths and output by the definition, unit by unit."""
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_ranks_and_selection_against_counting():
    symbols = np.random.default_rng(0).integers(0, 4, 300).astype(np.uint8)
    matrix = infill.WaveletMatrix(symbols, 2)
    places = np.arange(301)
    for symbol in range(4):
        counts = np.concatenate(([0], np.cumsum(symbols == symbol)))
        assert (matrix.rank(symbol, places) == counts).all()
        numbers = np.arange(1, counts[-1] + 1)
        found = matrix.select(symbol, numbers, np.zeros_like(numbers), np.full_like(numbers, 300))
        assert (found == np.flatnonzero(symbols == symbol) + 1).all()


def test_texts_are_rearranged_by_definition_and_restored(spark):
    texts = odd_texts(1500) + ["word " * 30_000, "a <S> mark", "<P>", " \n ", "x"]
    rows = list(enumerate(texts)) + [(7, None), (8, ""), (3, texts[3]), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("infill", F.lit("mine"))
    made = infill.with_infill(docs)
    assert made.columns == docs.columns
    found = made.select("doc_id", "text", "infill.*", infill.restored("infill.text", "infill.form").alias("back")) \
        .toDF("doc_id", "given", "n", "form", "p", "m", "text", "back").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.back == (r.given or "")
        assert (r.n, r.form, r.p, r.m, r.text) == expected("" if r.doc_id is None else r.doc_id, r.given or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.with_infill(docs.limit(0)).count() == 0


def test_digests_of_a_table(spark, tmp_path):
    texts = odd_texts(60) + [None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in infill.document_infill(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        *own, output = expected(r.doc_id, text)
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == own
        assert (r.output_sha256, r.restored_sha256) == (digest(output), digest(text))
