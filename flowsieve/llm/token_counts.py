"""Token counts of whole texts under a sentencepiece BPE vocabulary.

A text is cut into pre-tokens (a run of spaces with the word after it) that no
vocabulary piece crosses. The distinct pre-tokens of a batch are held as one
ragged array of symbol ids and merged together: every round looks up the rank of
each adjacent pair and applies the lowest-ranked pair of every sequence at once,
until no sequence has a pair left. The symbols that survive are the tokens.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.batching import PartValues, text_groups
from flowsieve.sources.tables import read_table

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max

# Tokens that fit the context window which ``over_limit`` refers to.
CONTEXT_TOKENS = 4096


class PieceMerger:
    """Counts the BPE pieces of strings, many strings at a time."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        scores = {}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
                scores[model.id_to_piece(i)] = model.get_score(i)
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece holds a space after other characters; words can't be merged apart")
        merged = [piece for piece in scores if len(piece) > 1]
        self.apart = "".join(c for c in "\n\t" if not any(c in piece for piece in merged))
        self.pretoken = re.compile(f"[{self.apart}]| *[^ {self.apart}]+| +" if self.apart else " *[^ ]+| +")

        # Symbols are the pieces, then characters that only occur inside pieces.
        names = list(scores)
        known = set(names)
        names += sorted({c for piece in merged for c in piece} - known)
        ids = {name: i for i, name in enumerate(names)}
        self.of_char = np.full(0x110000, -1, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        self.is_piece = np.arange(len(names)) < len(scores)

        order = {s: r for r, s in enumerate(sorted({scores[p] for p in merged}, reverse=True))}
        pairs = [(ids[p[:i]], ids[p[i:]], order[scores[p]], ids[p])
                 for p in merged for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids]
        left, right, rank, whole = np.array(pairs, np.int64).reshape(-1, 4).T
        self.width = len(names)
        keys = left * self.width + right
        at = np.argsort(keys)
        self.keys, self.rank, self.whole = keys[at], rank[at].astype(np.int32), whole[at].astype(np.int32)

        # A merge is "settled" if no pair with its result ranks as high as the merge
        # itself: then all its occurrences in a sequence may be merged in one round.
        best_after = np.full(self.width, NO_PAIR, np.int64)
        np.minimum.at(best_after, left, rank)
        np.minimum.at(best_after, right, rank)
        self.settled = best_after[self.whole] > self.rank

    def count(self, strings: list[str]) -> np.ndarray:
        """Number of pieces of each string; spaces in it stand for the space mark."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        counts = np.zeros(len(strings), np.int64)
        text = "".join(strings).replace(" ", SPACE)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbol = self.of_char[chars]
        # A character outside the vocabulary becomes one token per UTF-8 byte.
        size = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
        size[(symbol >= 0) & self.is_piece[symbol]] = 1
        owner = np.repeat(np.arange(len(strings)), lengths)
        while len(symbol):
            rank, pair = self._pairs(symbol, owner)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            spans = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_PAIR
            if done.any():
                counts[owner[starts[done]]] = np.add.reduceat(size, starts)[done]
                keep = np.repeat(~done, spans)
                symbol, size, owner, rank, pair = (a[keep] for a in (symbol, size, owner, rank, pair))
                if not len(symbol):
                    break
                spans, lowest = spans[~done], lowest[~done]
                starts = np.cumsum(spans) - spans
            hit = np.flatnonzero(rank == np.repeat(lowest, spans))
            hit = self._apart(hit, owner, pair)
            symbol[hit] = self.whole[pair[hit]]
            size[hit] = 1
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            symbol, size, owner = symbol[keep], size[keep], owner[keep]
        return counts

    def _pairs(self, symbol: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and table row of the pair that starts at each symbol."""
        key = np.full(len(symbol), -1, np.int64)
        both = (symbol[:-1] >= 0) & (symbol[1:] >= 0) & (owner[:-1] == owner[1:])
        key[:-1][both] = symbol[:-1][both].astype(np.int64) * self.width + symbol[1:][both]
        pair = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[pair] == key, self.rank[pair], NO_PAIR), pair

    def _apart(self, hit: np.ndarray, owner: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The pairs of one rank that merging from the left would merge next.

        Of pairs that overlap, every second one; of a sequence with a merge whose
        result could rank higher than what is left, only the first.
        """
        first = np.diff(owner[hit], prepend=-1) != 0
        run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        place = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
        group = np.cumsum(first) - 1
        settled = np.logical_and.reduceat(self.settled[pair[hit]], np.flatnonzero(first))
        return hit[np.where(settled[group], place % 2 == 0, first)]


@functools.lru_cache(maxsize=2)
def _merger(model_path: str) -> tuple[PieceMerger, PartValues]:
    merger = PieceMerger(model_path)
    return merger, PartValues(merger.count)


def count_text_tokens(texts: Iterable[str | None], model_path: str) -> list[int]:
    """Tokens of each text, without begin, end or padding tokens; 0 for null and empty texts."""
    merger, counts = _merger(model_path)
    out: list[int] = []
    for group in text_groups(texts):
        parts = [merger.pretoken.findall(" " + text.replace(SPACE, " ")) if text else [] for text in group]
        count = counts.learn(parts)
        out += [sum(map(count, own)) for own in parts]
    return out


def token_counts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of the whole column ``text``, to ``docs``.

    Null and empty texts have 0 tokens, an empty table gives an empty table, and
    repeated rows are each counted. All other columns stay; an ``n_tokens`` column
    that ``docs`` has already is replaced. The model file must be readable under
    the same path on every executor.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(count_text_tokens(batch, model_path), dtype="int64")

    return docs.withColumn("n_tokens", counted(F.col(text)))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, tokens and context overflow of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
