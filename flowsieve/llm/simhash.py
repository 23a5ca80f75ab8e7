"""Near-duplicate groups of documents by SimHash fingerprints and Golay codes.

The 64 bits of a fingerprint are read as segments of 23, 23 and 18 bits. The binary
Golay code divides all 23-bit words among 4,096 codewords, so a segment has one nearest
codeword. Two fingerprints that differ in four bits meet half way: flipping two bits of
either can give the same fingerprint. So each fingerprint is filed under the codewords
of itself and of all fingerprints within two flips, about a hundred different keys, and
fingerprints within four bits of each other always share a key. Whatever shares a key
is then verified by its bit distance.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.components import connected_components
from flowsieve.sources.tables import read_table
from flowsieve.workspace import work_root

# Words per shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 4
MAX_BITS = 4

HASH_SEED = 42

# First bit and width of the fingerprint's segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of length 23.
GOLAY = 0b101011100011

# Fingerprints of one key that are compared within one task; larger groups are cut up.
BLOCK = 2048


def text_simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the shingles of ``words`` words, repeats included.

    Letters A to Z count as lower case, and ASCII white space parts words. A text of
    fewer words is one shingle; without any word the fingerprint is 0. A bit is 1 if it
    is set in more than half of the shingles' hashes.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    last = ends[min(words, len(tokens)) - 1:] - 1
    first = np.concatenate(([0], ends))[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(first.tolist(), last.tolist())),
                         np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash``, the fingerprint of the whole ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_simhash(t, words) for t in texts], np.uint64).astype(np.int64))

    return docs.withColumn("simhash", hashed(F.col(text)))


@functools.cache
def _codewords() -> np.ndarray:
    """Number of the nearest Golay codeword of every 23-bit word."""
    data = np.arange(1 << 12, dtype=np.uint32)
    code = np.zeros(1 << 12, np.uint32)
    for i in range(12):
        code ^= np.where(data >> i & 1, np.uint32(GOLAY << i), np.uint32(0))
    nearest = np.empty(1 << 23, np.uint16)
    flips = [0] + [1 << i for i in range(23)]
    flips += [1 << i | 1 << j for i in range(23) for j in range(i)]
    flips += [1 << i | 1 << j | 1 << k for i in range(23) for j in range(i) for k in range(j)]
    for flip in flips:
        nearest[code ^ np.uint32(flip)] = data
    return nearest


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint: pairs of (position in ``fingerprints``, key), without repeats."""
    nearest = _codewords()
    own = np.arange(len(fingerprints))
    levels = []
    for start, width in SEGMENTS:
        word = (fingerprints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.uint32)
        single = [1 << i for i in range(width)]
        double = [a | b for i, a in enumerate(single) for b in single[:i]]
        known = {0: [nearest[word]]}
        known[1] = [nearest[word ^ np.uint32(f)] for f in single]
        known[2] = [nearest[word ^ np.uint32(f)] for f in double]
        levels.append([_distinct(own, known[n]) for n in range(3)])
    found = []
    for flips in ((0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (2, 0, 0), (0, 2, 0), (0, 0, 2),
                  (1, 1, 0), (1, 0, 1), (0, 1, 1)):
        at, key = own, np.zeros(len(own), np.int64)
        for level, n in zip(levels, flips):
            at, key = _times(at, key, *level[n])
        found.append(at * (1 << 36) + key)
    both = np.unique(np.concatenate(found))
    return both >> 36, both & ((1 << 36) - 1)


def _distinct(own: np.ndarray, codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each fingerprint without repeats, and where each fingerprint's codes start."""
    table = np.sort(np.stack(codes, axis=1), axis=1)
    fresh = np.ones(table.shape, bool)
    fresh[:, 1:] = table[:, 1:] != table[:, :-1]
    return table[fresh].astype(np.int64), np.concatenate(([0], np.cumsum(fresh.sum(axis=1))))


def _times(at: np.ndarray, key: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Extend every partial key by each code of its fingerprint."""
    n = (starts[1:] - starts[:-1])[at]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(at, n), np.repeat(key, n) << 12 | codes[np.repeat(starts[at], n) + within]


def _spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all ``values`` that links of at most ``max_bits`` bits connect."""
    links: list[tuple[int, int]] = []
    left = values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            links += [(at, b) for b in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.column("members")
        values = groups.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        sizes = groups.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        pairs = starts[sizes == 2]
        near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits
        links = [np.stack([values[pairs[near]], values[pairs[near] + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            if found := _spanning_links(values[start:start + size], max_bits):
                links.append(np.array(found, np.uint64))
        links = np.unique(np.concatenate(links), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect what ``max_bits`` bits connect.

    ``fingerprints`` has one column of distinct 64-bit numbers. Keys that more than
    ``BLOCK`` fingerprints share are cut into blocks, and every two blocks are compared
    on their own, so no task holds more than two blocks of a key. Of the pairs within a
    comparison only a spanning forest is returned. Keys are many times as many as
    fingerprints, so they are made by as many tasks as a shuffle has, and met by a merge
    join: a broadcast would gather them in the driver.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints that differ in at most 4 bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for start in range(0, len(values), 4096):
                part = values[start:start + 4096]
                at, key = golay_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[at])], names=["key", "value"])

    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = fingerprints.repartition(tasks).mapInArrow(keyed, "key long, value long")
    shared = keys.groupBy("key").count().where("count > 1").hint("merge")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("value"), blocks).cast("int")
    members = keys.join(shared, "key").select(
        "key", "value",
        F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
            F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))).alias("blocks"))
    groups = members.groupBy("key", "blocks").agg(F.collect_list("value").alias("members")).where(F.size("members") > 1)
    return groups.select("members").mapInArrow(lambda b: _linked(b, max_bits), "a long, b long").distinct()


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or by others.

    Returns ``key, simhash, component_id`` with one row per row of ``docs``; other
    columns are ignored. ``component_id`` is the smallest key of the group. Documents
    without a word have fingerprint 0 and are linked like any other. Rows of equal keys
    stay separate rows; a null key is never a group's name unless the group has no
    other. An empty table gives an empty table. No table is gathered in the driver.
    """
    work_root(docs.sparkSession)
    hashed = with_simhash(docs.select(key, text), text, words).select(key, "simhash").checkpoint()
    first = hashed.groupBy("simhash").agg(F.min(key).alias("first"))
    groups = connected_components(fingerprint_links(first.select("simhash"), max_bits))
    named = first.join(groups.hint("merge"), first.simhash == groups.node, "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("component"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(names.hint("merge"), "component").select("simhash", "component_id")
    return hashed.join(named.hint("merge"), "simhash").select(key, "simhash", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
