"""Token ids of whole texts, written as compressed segments in a given order and read back.

Documents are dealt to tasks by ranges of the column that orders them, so each task writes one stretch of
the whole sequence. A segment row names its documents and their token counts and holds
their ids, end id included, as ``range_coder`` packs them. The segments lie in Parquet
files: Spark commits these as a whole, on any store, even if executors are lost.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm.batching import REMEMBERED, text_groups
from flowsieve.llm.ordering import key_ranges
from flowsieve.llm.range_coder import decode_ids, encode_ids
from flowsieve.sources.tables import read_table
from flowsieve.workspace import work_root

# Appended to every document.
END_ID = 2

# Bytes of text in a range of documents, about, and ids after which a task starts a new segment.
RANGE_BYTES = 8_000_000
SEGMENT_IDS = 4_000_000

SEGMENT_SCHEMA = "range int, part int, doc_ids array<bigint>, n_tokens array<bigint>, ids binary"

# A word of plain letters and the signs after it: the tokenizer makes one piece of each.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

# Pieces that are encoded as one text.
JOINED = 1000


class Numbers(dict):
    """Numbers from 0 for keys, in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def _gather(flat: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``rows`` one after another, and how many each has; row i lies between ends i and i + 1."""
    first = ends[rows]
    sizes = ends[rows + 1] - first
    past = np.cumsum(sizes)
    return flat[np.arange(past[-1]) + np.repeat(first - past + sizes, sizes)], sizes


class WordIds:
    """Token ids of texts, with the ids of each distinct word kept.

    For tokenizers that drop white space, never join what it parts, and mark the last
    token of each piece by a suffix: the ids of a text are those of its words in order.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        suffix = self.tokenizer.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer does not mark the ends of words")
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        # The end of a text counts as a word.
        self.number = Numbers({None: 0})
        self.flat, self.ends = np.full(1, END_ID, np.uint32), np.array([0, 1])
        self.pieces = Numbers()
        self.piece_ids, self.piece_sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the number of ids of each."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: letters, and the signs after them, once for all words that share them."""
        # A word has two places: -1 is nothing, -2 and below are the words that are no plain ones.
        pieces, others, known = self.pieces, [], len(self.pieces)
        first, second = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            match = PLAIN_WORD.fullmatch(text.lower())
            if match:
                first.append(pieces[match[1]])
                second.append(pieces[match[2]] if match[2] else -1)
            else:
                others.append(text)
                first.append(-1 - len(others))
                second.append(-1)
        # The tokenizer does not part a piece, so many are encoded as one text.
        texts = list(islice(pieces, known, None))
        ids, _ = self._encoded([" ".join(texts[i:i + JOINED]) for i in range(0, len(texts), JOINED)])
        self.piece_ids = np.concatenate((self.piece_ids, ids))
        self.piece_sizes = np.concatenate((self.piece_sizes, np.diff(np.flatnonzero(self.is_last[ids]), prepend=-1)))
        other_ids, other_sizes = self._encoded(others)
        # Ids lie in this order: pieces, other words, nothing.
        ends = np.cumsum(np.concatenate(([0], self.piece_sizes, other_sizes, [0])))
        place = np.array([first, second]).T.reshape(-1)
        place = np.where(place < -1, len(pieces) - 2 - place, np.where(place < 0, len(ends) - 2, place))
        new, sizes = _gather(np.concatenate((self.piece_ids, other_ids)), ends, place)
        self.flat = np.concatenate((self.flat, new))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes.reshape(-1, 2).sum(axis=1))))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id, and the number of ids of each."""
        if len(self.number) > REMEMBERED:
            self._forget()
        words = [[*(text or "").encode("utf-8", "surrogatepass").split(), None] for text in texts]
        lengths = np.array([len(own) for own in words])
        known = len(self.number)
        number = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
        if len(self.number) > known:
            self._learn(list(islice(self.number, known, None)))
        ids, sizes = _gather(self.flat, self.ends, number)
        return ids, np.add.reduceat(sizes, np.cumsum(lengths) - lengths)


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer_path: str) -> WordIds:
    return WordIds(tokenizer_path)


def _segment(at: int, part: int, keys: list, sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "range": pa.array([at], pa.int32()), "part": pa.array([part], pa.int32()),
        "doc_ids": pa.array([keys], pa.list_(pa.int64())),
        "n_tokens": pa.array([np.concatenate(sizes).tolist()], pa.list_(pa.int64())),
        "ids": pa.array([encode_ids(np.concatenate(ids))], pa.binary())})


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, order: str = "doc_id") -> None:
    """Write the token ids of ``text`` for every row of ``docs`` to ``path`` in ascending ``order``, an integer column.

    Null and empty texts have the end id alone. Rows without a value of ``order`` come
    first, rows of equal ones follow each other by ``doc_id`` and text; other columns are
    ignored. An empty table gives files without segments. The tokenizer file must be
    readable on every executor.
    """
    docs = docs.select("doc_id", "text", F.col(order).alias("__order"))
    mean = docs.agg(F.avg(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 1
    ranges = key_ranges(docs, "__order", max(1, int(RANGE_BYTES / mean)))
    placed = docs.withColumn("__range", ranges.index(F.col("__order")))
    placed = (placed.repartition(max(1, len(ranges.bounds)), "__range")
              .sortWithinPartitions("__range", "__order", "doc_id", "text").drop("__order"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        at, part, held, keys, sizes, ids = None, 0, 0, [], [], []
        for batch in batches:
            own = batch.column("__range").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
            for low, high in zip(cuts, cuts[1:]):
                for texts in text_groups(batch.column("text").slice(low, high - low).to_pylist()):
                    if keys and (at != own[low] or held >= SEGMENT_IDS):
                        yield _segment(at, part, keys, sizes, ids)
                        part, held, keys, sizes, ids = part + 1 if at == own[low] else 0, 0, [], [], []
                    at = int(own[low])
                    found, n = words.encode(texts)
                    keys += batch.column("doc_id").slice(low, len(texts)).to_pylist()
                    low += len(texts)
                    sizes.append(n)
                    ids.append(found)
                    held += len(found)
        if keys:
            yield _segment(at, part, keys, sizes, ids)

    placed.mapInArrow(encoded, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read segments back: one row ``doc_id, start, n_tokens, ids`` per document.

    ``start`` counts the ids of all documents before it. A damaged block fails the read.
    """
    return _read(spark, path, "ids array<bigint>", lambda own: [pa.array(
        [i.tolist() for i in own], pa.list_(pa.int64()))])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read segments back and return ``doc_id, start, n_tokens, ids_crc32`` per document.

    The checksum is taken over a document's ids as little-endian unsigned 32-bit integers.
    """
    return _read(spark, path, "ids_crc32 bigint", lambda own: [pa.array(
        [zlib.crc32(i.tobytes()) for i in own], pa.int64())])


def _read(spark: SparkSession, path: str, column: str, describe) -> DataFrame:
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = segments.select("range", "part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = before.select("range", "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                at, part, keys, n, packed = (c[row].as_py() for c in batch.columns)
                ends = np.cumsum(n)
                ids = np.split(decode_ids(packed).astype("<u4"), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at] * len(n), pa.int32()), pa.array([part] * len(n), pa.int32()),
                     pa.array(keys, pa.int64()), pa.array(ends - n, pa.int64()), pa.array(n, pa.int64()),
                     *describe(ids)],
                    names=["range", "part", "doc_id", "within", "n_tokens", column.split()[0]])

    docs = segments.mapInArrow(decoded, f"range int, part int, doc_id bigint, within bigint, n_tokens bigint, {column}")
    return docs.join(before, ["range", "part"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", column.split()[0])


def token_output(docs: DataFrame, tokenizer_path: str, order: str = "doc_id") -> DataFrame:
    """Write the token files of ``docs`` in ascending ``order`` to a new shared folder and return their index."""
    path = f"{work_root(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer_path, order)
    return token_file_index(docs.sparkSession, path)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the sequence of all documents, as read from the files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_output(read_table(spark, root, "documents"), tokenizer)
