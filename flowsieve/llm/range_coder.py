"""Compression of token ids by context mixing and range coding.

``encode_ids`` writes one segment: the ids that occur with their counts, then blocks of
``BLOCK`` ids. Three predictions are mixed for every id: its frequency in the segment
(order 0), the id that last followed the previous id (order 1), and the one that last
followed the previous two (order 2), each trusted as far as it has been right before.
The mixed probability drives a range coder. Predictions and coder start afresh in every
block, and each block has a checksum of its ids, so damage stays within it. All blocks
of a segment are coded side by side, one id of each per step.

Layout, in little-endian 32-bit unsigned integers: magic, number of distinct ids, number
of ids, checksum of the table; the distinct ids; their counts; for each block its
checksum and number of 16-bit words; then the words of all blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x31534449  # "IDS1"
BLOCK = 2048

# Bits of the mixed probabilities, and of the order-0 frequencies within them.
MIX_BITS = 24
TABLE_BITS = 20

# Contexts remembered per block, as bits of a hash.
CONTEXT_BITS = (9, 10)

# Share of the probability, in 1/256, that a context's prediction gets after so many hits.
TRUST = np.array([[0, 24, 48, 64, 76, 84, 90, 96], [0, 40, 64, 80, 92, 96, 96, 96]], np.int64) << MIX_BITS - 8

_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
_TOP, _LEAST = np.uint64(1 << 48), np.uint64(1 << 40)
_WORD, _MIX = np.uint64(16), np.uint64(MIX_BITS)


class DamagedBlock(ValueError):
    """A checksum does not fit."""


class _Predictions:
    """Order-1 and order-2 predictions of all blocks, by the position of an id in the table.

    A context is held as one number: the position it predicts, times 8, plus its hits.
    """

    def __init__(self, blocks: int):
        self.held = [np.zeros(blocks << bits, np.int32) for bits in CONTEXT_BITS]
        self.base = [np.arange(blocks) << bits for bits in CONTEXT_BITS]
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def guess(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Predicted positions and their shares for the first ``n`` blocks."""
        last = self.last[:n]
        keys = last * 0x9E3779B1, (last * 0x85EBCA6B + self.before[:n] * 0xC2B2AE35)
        self.at = [base[:n] + (key >> 12 & (1 << bits) - 1) for base, key, bits in zip(self.base, keys, CONTEXT_BITS)]
        self.found = [held.take(at) for held, at in zip(self.held, self.at)]
        one, two = self.found
        return one >> 3, two >> 3, TRUST[0].take(one & 7), TRUST[1].take(two & 7)

    def learn(self, actual: np.ndarray, right_one: np.ndarray, right_two: np.ndarray) -> None:
        """Take in the ids that came, and whether each prediction was right."""
        fresh = (actual << 3 | 1).astype(np.int32)
        for held, at, found, right in zip(self.held, self.at, self.found, (right_one, right_two)):
            hits = found & 7
            wrong = np.where(hits > 1, found - hits + (hits >> 1), fresh)
            held[at] = np.where(right, found + (hits < 7), wrong)
        n = len(actual)
        self.before[:n] = self.last[:n]
        self.last[:n] = actual


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Running sums of the counts scaled to ``TABLE_BITS`` bits, at least 1 for each id."""
    spare = (1 << TABLE_BITS) - len(counts)
    total = np.concatenate(([0], np.cumsum(counts.astype(np.int64))))
    return total * spare // total[-1] + np.arange(len(counts) + 1)


def _steps(n_ids: int) -> list[int]:
    """Number of blocks that have an id at each step."""
    blocks, rest = -(-n_ids // BLOCK), n_ids % BLOCK or BLOCK
    return [blocks if step < rest else blocks - 1 for step in range(BLOCK if blocks > 1 else rest)]


def _shrink(low: np.ndarray, span: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
    unit = span >> _MIX
    low += start.astype(np.uint64) * unit
    np.multiply(unit, size.astype(np.uint64), out=span)


def _shift(low: np.ndarray, span: np.ndarray):
    """Move settled words out of the coders; yields the coders that move one, until none does."""
    rows, own_low, own_span = None, low, span
    while True:
        settled = (own_low ^ (own_low + own_span)) < _TOP
        moved = np.flatnonzero(settled | (own_span < _LEAST))
        if not len(moved):
            return
        narrow = moved[~settled.take(moved)]
        if rows is not None:
            moved, narrow = rows.take(moved), rows.take(narrow)
        if len(narrow):
            span[narrow] = (~low[narrow] + np.uint64(1)) & (_LEAST - np.uint64(1))
        rows = moved
        yield rows
        own_low, own_span = low.take(rows) << _WORD, span.take(rows) << _WORD
        low[rows], span[rows] = own_low, own_span


def encode_ids(ids: np.ndarray) -> bytes:
    """One segment that holds ``ids``, an array of at least one unsigned 32-bit integer."""
    ids = np.ascontiguousarray(ids, "<u4")
    table, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    if len(table) >= 1 << TABLE_BITS - 1:
        raise ValueError("too many distinct ids in one segment")
    total = _frequencies(counts)
    blocks = -(-len(ids) // BLOCK)
    place = np.concatenate((place, np.zeros(blocks * BLOCK - len(ids), np.int64))).reshape(blocks, BLOCK).T.copy()
    model = _Predictions(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, _FULL)
    words, used = np.zeros((blocks, 2 * BLOCK + 8), "<u2"), np.zeros(blocks, np.int64)
    for step, n in enumerate(_steps(len(ids))):
        actual = place[step, :n]
        one, two, share_one, share_two = model.guess(n)
        rest = (1 << MIX_BITS) - share_one - share_two
        start, end = total.take(actual) * rest >> TABLE_BITS, total.take(actual + 1) * rest >> TABLE_BITS
        right_one, right_two = one == actual, two == actual
        size = end - start + share_one * right_one + share_two * right_two
        start = start + share_one * (one < actual) + share_two * (two < actual)
        _shrink(low[:n], span[:n], start, size)
        for rows in _shift(low[:n], span[:n]):
            words[rows, used[rows]] = low[rows] >> np.uint64(48)
            used[rows] += 1
        model.learn(actual, right_one, right_two)
    for part in (48, 32, 16, 0):
        words[np.arange(blocks), used] = low >> np.uint64(part) & np.uint64(0xFFFF)
        used += 1
    sums = [zlib.crc32(ids[i:i + BLOCK].tobytes()) for i in range(0, len(ids), BLOCK)]
    table, counts = table.astype("<u4").tobytes(), counts.astype("<u4").tobytes()
    head = np.array([MAGIC, len(total) - 1, len(ids), zlib.crc32(table + counts)], "<u4").tobytes()
    index = np.stack([np.array(sums, "<u4"), used.astype("<u4")], axis=1).tobytes()
    return head + table + counts + index + words[np.arange(words.shape[1]) < used[:, None]].tobytes()


def decode_ids(segment: bytes) -> np.ndarray:
    """The ids of a segment; raises ``DamagedBlock`` if a checksum does not fit."""
    magic, distinct, n_ids, check = np.frombuffer(segment, "<u4", 4).tolist()
    tables = segment[16:16 + 8 * distinct]
    if magic != MAGIC or zlib.crc32(tables) != check:
        raise DamagedBlock("the segment's table is damaged")
    table, counts = np.frombuffer(tables, "<u4").reshape(2, -1)
    total = _frequencies(counts)
    # The id that holds each of the order-0 frequencies.
    holder = np.repeat(np.arange(distinct, dtype=np.int32), np.diff(total))
    blocks = -(-n_ids // BLOCK)
    index = np.frombuffer(segment, "<u4", 2 * blocks, 16 + 8 * distinct).reshape(-1, 2).astype(np.int64)
    words = np.frombuffer(segment, "<u2", offset=16 + 8 * distinct + 8 * blocks)
    words = np.concatenate((words, np.zeros(8, "<u2"))).astype(np.uint64)
    at = np.cumsum(index[:, 1]) - index[:, 1]
    last_word = len(words) - 1
    code = np.zeros(blocks, np.uint64)
    for _ in range(4):
        code = code << _WORD | words[at]
        at = at + 1
    model = _Predictions(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, _FULL)
    found = np.zeros((BLOCK, blocks), np.int64)
    for step, n in enumerate(_steps(n_ids)):
        one, two, share_one, share_two = model.guess(n)
        rest = (1 << MIX_BITS) - share_one - share_two
        value = np.minimum((code[:n] - low[:n]) // (span[:n] >> _MIX), np.uint64((1 << MIX_BITS) - 1)).astype(np.int64)
        # Take the predictions' shares out of the value, the earlier id's first.
        swap = one > two
        near, far = np.where(swap, two, one), np.where(swap, one, two)
        near_share, far_share = np.where(swap, share_two, share_one), np.where(swap, share_one, share_two)
        value, is_near = _without(value, near, near_share, total, rest)
        value, is_far = _without(value, far, far_share, total, rest)
        # The quotient of such numbers is exact enough as a double to be cut to the right integer.
        plain = holder.take((((value + 1 << TABLE_BITS) - 1) / rest).astype(np.int64), mode="clip")
        actual = np.where(is_near, near, np.where(is_far, far, plain))
        start, end = total.take(actual) * rest >> TABLE_BITS, total.take(actual + 1) * rest >> TABLE_BITS
        right_one, right_two = one == actual, two == actual
        size = end - start + share_one * right_one + share_two * right_two
        start = start + share_one * (one < actual) + share_two * (two < actual)
        _shrink(low[:n], span[:n], start, size)
        for rows in _shift(low[:n], span[:n]):
            code[rows] = code[rows] << _WORD | words[np.minimum(at[rows], last_word)]
            at[rows] += 1
        found[step, :n] = actual
        model.learn(actual, right_one, right_two)
    ids = table[np.minimum(found.T.reshape(-1)[:n_ids], distinct - 1)]
    for block, check in enumerate(index[:, 0].tolist()):
        if zlib.crc32(ids[block * BLOCK:(block + 1) * BLOCK].tobytes()) != check:
            raise DamagedBlock(f"block {block} is damaged")
    return ids


def _without(value, guess, share, total, rest):
    """The value as it would be without a prediction's share, and whether it lies in that id's interval."""
    start, end = total.take(guess) * rest >> TABLE_BITS, (total.take(guess + 1) * rest >> TABLE_BITS) + share
    inside = (value >= start) & (value < end) & (share > 0)
    return np.where((value >= end) & (share > 0), value - share, value), inside
