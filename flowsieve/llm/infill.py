"""Texts rearranged for learning to fill in a middle part, and the exact way back.

A text is cut into prefix, middle and suffix between words. Where the cuts lie is read
off a wavelet matrix over the classes of its characters: one bit of every character's
class per level, each level ordered by the bits above it, with running counts. The rank
of a class, how many of its characters stand before a place, takes one look-up per
level, so the boundaries before any place are counted without reading the text again,
and the place of the k-th boundary is found by bisection on these ranks. One matrix
serves all texts of a batch, laid end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.batching import text_groups
from flowsieve.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Percentage of texts that are rearranged, and of these, those with the suffix first.
REARRANGED = 50
SUFFIX_FIRST = 80

SEED = 42

# Classes of characters: white space, a character within a word, and the last one of a word.
BLANK, INSIDE, WORD_END = 0, 1, 2


class WaveletMatrix:
    """Ranks of the symbols of a sequence, in one look-up per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones = bits, []
        for bit in reversed(range(bits)):
            is_one = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(is_one, dtype=np.uint32))).astype(np.int64, copy=False))
            symbols = np.concatenate((symbols[~is_one], symbols[is_one]))

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How many times ``symbol`` stands before each ``place``."""
        low = np.zeros_like(place)
        for bit, ones in zip(reversed(range(self.bits)), self.ones):
            if symbol >> bit & 1:
                zeros = len(ones) - 1 - ones[-1]
                low, place = zeros + ones[low], zeros + ones[place]
            else:
                low, place = low - ones[low], place - ones[place]
        return place - low

    def select(self, symbol: int, number: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least place from ``low`` to ``high`` that ``number`` of ``symbol`` stand before; ``high`` if there is none."""
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.rank(symbol, middle) >= number
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return high


def character_classes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Class of every character of all texts laid end to end, and where each text ends."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    blank = (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))
    last = np.append(blank[1:], True)
    last[ends[ends > 0] - 1] = True
    return np.where(blank, BLANK, np.where(last, WORD_END, INSIDE)).astype(np.uint8), ends


def cut_texts(texts: list[str], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of units of each text, and the two places in it where it is cut.

    A unit is a word with the white space before it, or white space at the end of a text.
    With n units, the cuts lie after the smaller and after the larger of ``first`` and
    ``second``, taken modulo n + 1.
    """
    classes, ends = character_classes(texts)
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    matrix = WaveletMatrix(classes, 2)
    before = matrix.rank(WORD_END, starts)
    n = matrix.rank(WORD_END, ends) - before
    # White space at the end is one unit more: no word ends after it.
    last = np.maximum(ends - 1, starts)
    n += (ends > starts) & (matrix.rank(BLANK, ends) > matrix.rank(BLANK, last))
    a, b = first % (n + 1), second % (n + 1)
    cuts = [np.where(k > 0, matrix.select(WORD_END, before + k, starts, ends), starts) - starts
            for k in (np.minimum(a, b), np.maximum(a, b))]
    return n, cuts[0], cuts[1]


def rearranged(text: str, form: str, first: int, second: int) -> str:
    """The text in its form: ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle)."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return text if form == "plain" else f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"


def restored(text: str, form: str) -> Column:
    """The original text of a rearranged one, from columns ``text`` and ``form`` alone."""
    parts = F.split(F.col(text), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    in_order = lambda *at: F.concat(*[F.get(parts, F.lit(i)) for i in at])
    return F.when(F.col(form) == "psm", in_order(1, 3, 2)).when(F.col(form) == "spm", in_order(2, 3, 1)).otherwise(F.col(text))


def with_infill(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``infill``: ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``text``.

    What becomes of a text depends on ``seed`` and ``doc_id`` alone, so repeated rows are
    rearranged alike; a null ``doc_id`` counts as empty. Null texts count as empty. Empty
    texts, and texts that hold one of the three marks, stay plain, and their numbers of
    characters are null. All rows and other columns stay; a column ``infill`` that is there
    already is replaced. An empty table stays empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, text string")
    def infilled(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, *drawn in batches:
            drawn, done = np.array(drawn), []
            for group in text_groups(texts):
                own = [text or "" for text in group]
                first, second, change, order = drawn[:, len(done):len(done) + len(own)]
                n, start, end = cut_texts(own, first, second)
                forms = np.where(change % 100 >= REARRANGED, "plain", np.where(order % 100 < SUFFIX_FIRST, "spm", "psm"))
                for text, units, form, a, b in zip(own, n.tolist(), forms.tolist(), start.tolist(), end.tolist()):
                    if form == "plain" or not text or PREFIX in text or SUFFIX in text or MIDDLE in text:
                        done.append((units, "plain", None, None, text))
                    else:
                        done.append((units, form, a, b - a, rearranged(text, form, a, b)))
            yield pd.DataFrame(done, columns=["n", "form", "prefix_chars", "middle_chars", "text"]).astype(
                {"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn("infill", infilled(F.col("text"), *draws))


def document_infill(spark: SparkSession, root: str) -> DataFrame:
    """Every document's cuts and form, with digests of its rearranged and its restored text."""
    made = with_infill(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "infill.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored("text", "form"), 256).alias("restored_sha256"))
