"""Benchmark passages inside texts, found even when a few characters were changed.

An item may be quoted with up to ``ERROR_SHARE`` of its characters edited. If it is cut
into one piece more than that many edits, at least one piece must stand in the text
unchanged. All pieces are searched for at once; around each hit the whole item is
verified by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.sources.tables import read_table

# Edited characters allowed in a passage, as a share of the item's length.
ERROR_SHARE = 0.06

# Characters of benchmark items that are searched for in one pass over the texts.
ITEM_CHARS = 1_000_000


def plain(text: str | None) -> str:
    """Lower case with single spaces, so that case and line breaks are not edits."""
    return " ".join(text.lower().split()) if text else ""


def edit_distance_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into any part of ``text`` (Myers, one column per character)."""
    m = len(item)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << m - 1
    up, down, score, best = full, 0, m, m
    for c in text:
        equal = masks.get(c, 0)
        vertical = equal | down
        horizontal = ((equal & up) + up) ^ up | equal
        right_up = down | ~(horizontal | up) & full
        right_down = up & horizontal
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
            best = min(best, score)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | ~(vertical | right_up) & full
        down = right_up & vertical
    return best


class PassageFinder:
    """Finds a bounded set of items in texts."""

    def __init__(self, items: Iterable[tuple[object, str | None]]):
        self.items = [(key, plain(text)) for key, text in items]
        self.items = [(key, text, int(len(text) * ERROR_SHARE)) for key, text in self.items if text]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[object, int]]:
        """Items that the text quotes, with the fewest edits seen, in the items' order."""
        if not self.items or not text:
            return []
        text = plain(text)
        found: dict[int, int] = {}
        checked: dict[int, int] = {}
        for at, places in self.pieces.iter(text):
            for n, end in places:
                _, item, budget = self.items[n]
                start = at + 1 - end
                # Hits close to one already verified lie within the part seen then.
                if found.get(n) == 0 or abs(start - checked.get(n, -len(item) * 9)) <= budget:
                    continue
                checked[n] = start
                part = text[max(0, start - 2 * budget):start + len(item) + 2 * budget]
                edits = 0 if item in part else edit_distance_within(item, part)
                if edits <= budget:
                    found[n] = min(edits, found.get(n, edits))
        return [(self.items[n][0], edits) for n, edits in sorted(found.items())]


def quoted_items(text: Column, items: DataFrame) -> Column:
    """Array of ``(item_id, edits)`` for the items that a text quotes; empty if there are none.

    ``items`` has ``item_id`` and ``text``; null or blank items are never found, items of
    equal text are all reported. The items are handled in blocks of about ``ITEM_CHARS``
    characters, so their number may grow: each block is one more pass over the texts.
    """
    items = items.select("item_id", "text").where("text is not null")
    spark = items.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_CHARS) or 1
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).orderBy("item_id", "text")
        found.append(_finding(spark.sparkContext.broadcast([tuple(row) for row in own.collect()]), kind)(text))
    return F.concat(*found)


def _finding(sent: Broadcast, kind: str):
    """A column function that finds one block of items, sent to the tasks."""

    @F.pandas_udf(f"array<struct<item_id: {kind}, edits: int>>")
    def quoted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = PassageFinder(sent.value)
        for batch in batches:
            yield pd.Series([[{"item_id": k, "edits": e} for k, e in finder.find(t)] for t in batch], dtype=object)

    return quoted


def contaminated_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row ``doc_id, item_id, edits`` for each benchmark item that a document quotes.

    Documents with a null or empty text, or without a quoted item, have no row. Rows
    that are repeated in ``docs`` are each reported; other columns are ignored.
    """
    found = docs.select("doc_id", F.explode(quoted_items(F.col("text"), items)).alias("hit"))
    return found.select("doc_id", "hit.item_id", "hit.edits")


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text quotes no benchmark item, with all their columns."""
    return docs.where(F.size(quoted_items(F.col("text"), items)) == 0)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that quote an item of the benchmark table, and which."""
    return contaminated_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
