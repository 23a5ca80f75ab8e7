"""Helpers for operators that work on texts inside tasks, many at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text that are handled in one batch.
GROUP_CHARS = 4_000_000

# Distinct parts whose values a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def text_groups(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[list[str | None]]:
    """Consecutive texts, about ``chars`` characters at a time; a longer text comes alone or last."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text or "")
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


class PartValues:
    """Values of text parts, such as words: computed for many new parts at once, then remembered."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray]):
        self.compute = compute
        self.seen: dict[str, float] = {}

    def learn(self, parts: list[list[str]]) -> Callable[[str], float]:
        """A lookup that knows every part of ``parts``."""
        seen = self.seen
        fresh = list({p for own in parts for p in own if p not in seen})
        if len(seen) + len(fresh) > REMEMBERED:
            seen.clear()
            fresh = list({p for own in parts for p in own})
        if fresh:
            seen.update(zip(fresh, self.compute(fresh).tolist()))
        return seen.__getitem__


def training_sample(docs: DataFrame, labelled: DataFrame, rows: int, text_bytes: int) -> DataFrame:
    """A sample ``doc_id, text, label`` of at most about ``rows`` texts and ``text_bytes`` bytes.

    ``labelled`` has ``doc_id`` and ``label``, which takes few values. Rows are drawn by a
    hash of ``doc_id``, so reruns draw the same. Every label gets at least a tenth of an
    equal part of the sample, or all its rows, however rare it is. Rows with a null or
    empty text or a null label are left out.
    """
    usable = docs.select("doc_id", "text").where("text != ''")
    labelled = labelled.select("doc_id", "label").where("label is not null").distinct()
    sizes = usable.select("doc_id", F.octet_length("text").alias("n")).join(labelled, "doc_id").groupBy("label").agg(
        F.count("n").alias("rows"), F.sum("n").alias("bytes")).collect()
    share = min([1.0, *(most / total for most, total in (
        (rows, sum(s.rows for s in sizes)), (text_bytes, sum(s.bytes for s in sizes))) if total)])
    drawn = F.lit(False)
    for own in sizes:
        least = min(rows / own.rows, text_bytes / own.bytes) / (10 * len(sizes))
        limit = int(min(1.0, max(share, least)) * 2**62)
        drawn |= (F.col("label") == own.label) & (
            F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("sample")), 2) < limit)
    # The sample has a bounded number of ids, so no text needs to be shuffled to meet its label.
    return usable.join(F.broadcast(labelled.where(drawn)), "doc_id")


def training_texts(docs: DataFrame, labelled: DataFrame, rows: int, text_bytes: int) -> Iterator[tuple[str, object]]:
    """Texts and labels of :func:`training_sample`, partition by partition, so that the caller need not hold all."""
    for row in training_sample(docs, labelled, rows, text_bytes).orderBy("doc_id", "text").toLocalIterator():
        yield row["text"], row["label"]
