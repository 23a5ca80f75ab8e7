"""Decision trees, random forests and boosted trees on wide sparse vectors.

MLlib's tree learners store and scan every slot of every row, so their cost is rows times slots. One-hot
vectors of ports have over a hundred thousand slots, of which a row sets a few dozen. The learner here
works on the slots that are set: what a node counts for "slot not set" is its total less the rest.

The trees are those of MLlib: binary labels, up to ``maxBins`` bins for each slot, the split with the
largest gain, siblings that predict the same merged. Rows stay in Spark partitions. For each level of a tree, tasks add up
the labels by node, slot and bin, Spark adds these sums by ranges of slots, and only the best
split of each range reaches the driver.
"""

from __future__ import annotations

import itertools
import json
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16  # rows that a task handles at once
ROWS_PER_TASK = 1 << 14  # with fewer, starting tasks takes longer than their work
BIN_SAMPLE_ROWS = 50_000  # rows from which the bins of a slot with many values are taken
SLOTS_PER_RANGE = 1 << 14


class Tree(NamedTuple):
    """A binary tree as arrays: node 1 is the root, and node i has the children 2i and 2i + 1.

    An inner node sends rows whose ``slot`` exceeds ``threshold`` (in bins: ``cut``) to the right; leaves have slot -1.
    ``weight`` and ``total`` are the number of training rows and the sum of their targets.
    """

    slot: np.ndarray
    cut: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> "Tree":
        size = 2 << depth
        return cls(np.full(size, -1), np.zeros(size, int), *np.zeros((4, size)))

    def inner(self) -> np.ndarray:
        return np.flatnonzero(self.slot >= 0)

    def depth(self) -> int:
        return max((int(i).bit_length() for i in self.inner()), default=0)

    def leaves(self, rows: int, right: Callable) -> np.ndarray:
        """The leaf of each row; ``right(tree, rows, nodes)`` tells which rows go to the right."""
        node = np.ones(rows, int)
        while (moving := np.flatnonzero(self.slot[node] >= 0)).size:
            node[moving] = 2 * node[moving] + right(self, moving, node[moving])
        return node

    def means(self, nodes: np.ndarray) -> np.ndarray:
        return self.total[nodes] / self.weight[nodes]

    def merge_equal_leaves(self, prediction: Callable) -> None:
        for i in self.inner()[::-1]:
            a, b = 2 * i, 2 * i + 1
            if self.slot[a] < 0 and self.slot[b] < 0 and prediction(self, a) == prediction(self, b):
                self.slot[i] = -1


# ---------------------------------------------------------------- rows


class Block(NamedTuple):
    """Binned training rows: a bin for each slot with several values, and the other slots that are set.

    ``margin`` is what the boosted trees so far give each row (None: there are none).
    """

    label: np.ndarray
    bins: np.ndarray
    flags: np.ndarray
    seed: tuple[int, int]
    margin: np.ndarray | None = None

    def right(self, valued: np.ndarray) -> Callable:
        def test(tree: Tree, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            found = np.zeros(rows.size, bool)
            # A level has few nodes, so each is looked up once and tests all of its rows.
            for node in np.flatnonzero(np.bincount(nodes)):
                own, slot = np.flatnonzero(nodes == node), tree.slot[node]
                at = np.searchsorted(valued, slot)
                if at < valued.size and valued[at] == slot:
                    found[own] = self.bins[:, at][rows[own]] > tree.cut[node]
                else:
                    for flags in self.flags.T:
                        found[own] |= flags[rows[own]] == slot
            return found
        return test

    def boosted(self, tree: Tree, weight: float, valued: np.ndarray) -> "Block":
        """The same rows after one more boosted tree."""
        before = 0.0 if self.margin is None else self.margin
        return self._replace(margin=before + weight * tree.means(tree.leaves(self.label.size, self.right(valued))))


def vector_entries(features: Column) -> tuple[Column, Column]:
    """Slots and values that a vector column stores."""
    vector = F.unwrap_udt(features)
    slots = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    return slots.alias("slots"), vector["values"].alias("values")


def entry_arrays(slots: pa.ListArray, values: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, slot and value of all nonzero entries."""
    rows = np.repeat(np.arange(len(slots)), slots.value_lengths().to_numpy(zero_copy_only=False))
    slot, value = slots.flatten().to_numpy(), values.flatten().to_numpy()
    return rows[value != 0], slot[value != 0], value[value != 0]


def columns_of(wanted: np.ndarray, n_rows: int, rows: np.ndarray, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The slots ``wanted`` (ascending) as a dense matrix."""
    out = np.zeros((n_rows, wanted.size))
    if wanted.size:
        at = np.minimum(np.searchsorted(wanted, slots), wanted.size - 1)
        hit = wanted[at] == slots
        out[rows[hit], at[hit]] = values[hit]
    return out


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        held += [batch] if batch is not None else []
        if held and (batch is None or sum(map(len, held)) >= BLOCK_ROWS):
            label, slots, values = (c.combine_chunks() for c in pa.Table.from_batches(held).columns)
            slots, values = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in (slots, values))
            packed = pickle.dumps((label.to_numpy(zero_copy_only=False), *entry_arrays(slots, values)))
            yield pa.RecordBatch.from_pydict({"block": pa.array([packed], pa.binary())})
            held = []


def bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Midpoints between neighbouring values that deal ``values`` evenly to at most ``max_bins`` bins."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if middles.size < max_bins:
        return middles
    # A bin ends where the number of values seen is closest to its share.
    seen, stride = np.cumsum(counts), values.size / max_bins
    around, chosen, target = seen[:-1] + seen[1:], [], stride
    i = int(np.searchsorted(around, 2 * target, "right"))
    while i < middles.size:
        chosen.append(middles[i])
        target += stride
        i = max(i + 1, int(np.searchsorted(around, 2 * target, "right")))
    return np.array(chosen)


def bin_rows(rows: tuple, valued: np.ndarray, single: np.ndarray, cuts: list[np.ndarray], seed: tuple[int, int]) -> Block:
    label, row, slot, value = rows
    dense = columns_of(valued, label.size, row, slot, value)
    # Column by column, as bins and flags are read.
    bins = np.zeros(dense.shape, np.min_scalar_type(max(map(len, cuts), default=0)), "F")
    for i, thresholds in enumerate(cuts):
        bins[:, i] = np.searchsorted(thresholds, dense[:, i])
    row, slot = row[single[slot]], slot[single[slot]]
    count = np.bincount(row, minlength=label.size)
    flags = np.full((label.size, max(1, count.max(initial=0))), -2, np.int32, "F")
    flags[row, np.arange(row.size) - np.repeat(np.cumsum(count) - count, count)] = slot
    return Block(label, bins, flags, seed)


# ---------------------------------------------------------------- growing


class Sums(NamedTuple):
    """Number of rows and sum of targets: of nodes, and of their rows by bin (``keys`` None) or by slot set."""

    nodes: np.ndarray
    keys: np.ndarray | None
    parts: np.ndarray

    def __add__(self, other: "Sums") -> "Sums":
        nodes = self.nodes + other.nodes
        if self.keys is None:
            return Sums(nodes, None, self.parts + other.parts)
        return Sums(nodes, *summed(np.concatenate([self.keys, other.keys]), np.concatenate([self.parts, other.parts], 1)))


def summed(keys: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.stack([np.bincount(at, p, distinct.size) for p in parts])


def gini_gain(lw, ls, w, s):
    impurity = lambda n, ones: 1.0 - ((n - ones) / n) ** 2 - (ones / n) ** 2
    return impurity(w, s) - lw / w * impurity(lw, ls) - (w - lw) / w * impurity(w - lw, s - ls)


def variance_gain(lw, ls, w, s):
    gain = (ls * ls / lw + (s - ls) ** 2 / (w - lw) - s * s / w) / w
    return np.where(gain > 1e-12, gain, 0.0)  # less is rounding


class Level(NamedTuple):
    """The open nodes of a tree, and for each the slots that it may split on (None: all)."""

    tree: Tree
    open: np.ndarray
    slots: list[np.ndarray] | None


def level_sums(block: Block, target: np.ndarray, level: Level, number: int, bootstrap: bool, seed: int,
               size: int, valued: np.ndarray, n_bins: int) -> Iterator[tuple[tuple[int, int], Sums]]:
    """Sums of one block for one tree, keyed by tree and range of slots (-1: the binned slots)."""
    weight = np.ones(target.size)
    if bootstrap:
        weight = np.random.default_rng([seed, number, *block.seed]).poisson(1.0, target.size).astype(float)
    place = np.full(level.tree.slot.size, -1)
    place[level.open] = np.arange(level.open.size)
    at = place[level.tree.leaves(target.size, block.right(valued))]
    rows = np.flatnonzero((at >= 0) & (weight > 0))
    at, parts, n = at[rows], np.stack([weight[rows], weight[rows] * target[rows]]), level.open.size
    nodes = np.stack([np.bincount(at, p, n) for p in parts])

    binned = np.zeros((2, n, valued.size, n_bins))
    for i, slot in enumerate(valued):
        if level.slots is None or any(slot in own for own in level.slots):
            cell = at * n_bins + block.bins[:, i][rows]
            for k in range(2):
                binned[k, :, i] = np.bincount(cell, parts[k], n * n_bins).reshape(n, n_bins)
    yield (number, -1), Sums(nodes, None, binned)

    flags = block.flags[rows]
    keys, row = (at[:, None] * size + flags)[flags >= 0], np.nonzero(flags >= 0)[0]
    if level.slots is not None:
        allowed = np.concatenate([i * size + np.sort(own) for i, own in enumerate(level.slots)])
        hit = allowed[np.minimum(np.searchsorted(allowed, keys), allowed.size - 1)] == keys
        keys, row = keys[hit], row[hit]
    keys, own = summed(keys, parts[:, row])
    ranges = keys % size // SLOTS_PER_RANGE
    for r in range(-(-size // SLOTS_PER_RANGE) if keys.size or level.slots is None else 0):
        yield (number, r), Sums(nodes, keys[ranges == r], own[:, ranges == r])


def best_splits(sums: Sums, level: Level, gain: Callable, size: int, valued: np.ndarray) -> list[tuple]:
    """For each open node that can be split: place, gain, slot, cut, and rows and targets on the left."""
    (w, s), found = sums.nodes, []
    with np.errstate(divide="ignore", invalid="ignore"):
        if sums.keys is None:
            lw, ls = np.cumsum(sums.parts, axis=3)[..., :-1]
            gains = np.where((lw > 0) & (lw < w[:, None, None]), gain(lw, ls, w[:, None, None], s[:, None, None]), 0.0)
            for i in range(w.size):
                if level.slots is not None:
                    gains[i, ~np.isin(valued, level.slots[i])] = 0.0
                if gains[i].size and gains[i].max() > 0:
                    v, cut = np.unravel_index(gains[i].argmax(), gains[i].shape)
                    found.append((i, gains[i, v, cut], int(valued[v]), int(cut), lw[i, v, cut], ls[i, v, cut]))
            return found
        node, slot = sums.keys // size, sums.keys % size
        lw, ls = w[node] - sums.parts[0], s[node] - sums.parts[1]
        gains = np.where(lw > 0, gain(lw, ls, w[node], s[node]), 0.0)
    order = np.lexsort((slot, -gains, node))
    _, first = np.unique(node[order], return_index=True)
    return [(int(node[i]), gains[i], int(slot[i]), 0, lw[i], ls[i]) for i in order[first] if gains[i] > 0]


class _TreeParams(HasFeaturesCol, HasLabelCol, HasSeed):
    method = Param(Params._dummy(), "method", "tree, forest or boosted", typeConverter=TypeConverters.toString)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits between root and leaf", typeConverter=TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins of a slot", typeConverter=TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "weight of all boosted trees after the first",
                     typeConverter=TypeConverters.toFloat)


class SparseTreeClassifier(Estimator, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """One Gini tree, a forest of bootstrapped Gini trees, or trees boosted on logistic loss.

    A forest tries the square root of all slots at each node, drawn anew. Draws depend on the seed and on the
    order of rows in their partitions.
    """

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", method="tree", numTrees=1, maxDepth=5, maxBins=32,
                 stepSize=0.1, seed=7):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(method="tree", numTrees=1, maxDepth=5, maxBins=32, stepSize=0.1, seed=7)

    def setFeaturesCol(self, value: str) -> "SparseTreeClassifier":
        return self._set(featuresCol=value)

    def _fit(self, dataset: DataFrame) -> "SparseTreeModel":
        method, seed, max_bins = (self.getOrDefault(p) for p in (self.method, self.seed, self.maxBins))
        features = F.col(self.getFeaturesCol())
        vector = F.unwrap_udt(features)
        size = dataset.select(F.coalesce(vector["size"], F.size(vector["values"]))).first()[0]
        raw = dataset.select(F.col(self.getLabelCol()).cast("double").alias("label"), *vector_entries(features)) \
            .mapInArrow(pack_rows, "block binary").rdd.map(lambda r: pickle.loads(r[0])).persist(StorageLevel.MEMORY_AND_DISK)

        def extremes(rows):
            low, high = np.full(size, np.inf), np.full(size, -np.inf)
            slots = rows[2].astype(np.intp)
            np.minimum.at(low, slots, rows[3])
            np.maximum.at(high, slots, rows[3])
            return rows[0].size, low, high

        n, low, high = raw.map(extremes).treeReduce(
            lambda a, b: (a[0] + b[0], np.minimum(a[1], b[1]), np.maximum(a[2], b[2])))
        single = (low == high) & (low > 0)
        valued = np.flatnonzero(~single & (low <= high))

        def sample(part, blocks):
            rng = np.random.default_rng([seed, part])
            for label, *entries in blocks:
                yield columns_of(valued, label.size, *entries)[rng.random(label.size) < BIN_SAMPLE_ROWS / n]

        drawn = np.concatenate(raw.mapPartitionsWithIndex(sample).collect())
        cuts = [bin_thresholds(drawn[:, i], min(max_bins, n)) for i in range(valued.size)]
        blocks = raw.mapPartitionsWithIndex(lambda part, own: (
            bin_rows(rows, valued, single, cuts, (part, i)) for i, rows in enumerate(own)))
        blocks = blocks.coalesce(-(-n // ROWS_PER_TASK)).persist(StorageLevel.MEMORY_AND_DISK)
        threshold = lambda slot, cut: cuts[np.searchsorted(valued, slot)][cut] if slot in valued else low[slot] / 2
        grow = lambda blocks, count, boosted: self._grow(
            blocks, count, boosted, size, valued, max(map(len, cuts), default=0) + 1, threshold)
        try:
            blocks.count()
            raw.unpersist()
            if method != "boosted":
                trees = grow(blocks, self.getOrDefault(self.numTrees), False)
            else:
                trees = grow(blocks, 1, True)
                while len(trees) < self.getOrDefault(self.numTrees):
                    weight = self.getOrDefault(self.stepSize) if len(trees) > 1 else 1.0
                    before, blocks = blocks, with_tree(blocks, trees[-1], weight, valued)
                    trees += grow(blocks, 1, True)
                    before.unpersist()
        finally:
            raw.unpersist()
            blocks.unpersist()
        names = Tree._fields
        text = json.dumps([{name: array.tolist() for name, array in zip(names, tree)} for tree in trees])
        return SparseTreeModel(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(), method=method,
                               stepSize=self.getOrDefault(self.stepSize), size=size, nodes=text)

    def _grow(self, blocks, count: int, boosted: bool, size: int, valued: np.ndarray, n_bins: int,
              threshold: Callable) -> list[Tree]:
        """Grow ``count`` trees level by level, on the labels or, if ``boosted``, on what the trees before them leave."""
        depth, seed = self.getOrDefault(self.maxDepth), self.getOrDefault(self.seed)
        bootstrap, gain = count > 1, variance_gain if boosted else gini_gain
        trees = [Tree.empty(depth) for _ in range(count)]
        opened = {number: [1] for number in range(count)}
        tasks = min(blocks.getNumPartitions(), count * (1 + -(-size // SLOTS_PER_RANGE)))
        for floor in range(depth):
            levels = {}
            for number, nodes in opened.items():
                slots = [np.random.default_rng([seed, number, node]).choice(size, int(np.ceil(np.sqrt(size))), replace=False)
                         for node in nodes] if bootstrap else None
                levels[number] = Level(trees[number], np.array(nodes), slots)

            def sums(block):
                target = residuals(block) if boosted else block.label
                for number, level in levels.items():
                    yield from level_sums(block, target, level, number, bootstrap, seed, size, valued, n_bins)

            def best(item):
                (number, part), own = item
                return number, own.nodes if part < 0 else None, best_splits(own, levels[number], gain, size, valued)

            splits: dict[tuple[int, int], tuple] = {}
            for number, nodes, found in blocks.flatMap(sums).reduceByKey(lambda a, b: a + b, tasks).map(best).collect():
                if nodes is not None and floor == 0:
                    trees[number].weight[1], trees[number].total[1] = nodes[:, 0]
                for place, *split in found:
                    key = number, int(levels[number].open[place])
                    if key not in splits or (-split[0], split[1]) < (-splits[key][0], splits[key][1]):
                        splits[key] = tuple(split)
            opened = {}
            for (number, node), (value, slot, cut, lw, ls) in sorted(splits.items()):
                tree = trees[number]
                tree.slot[node], tree.cut[node], tree.gain[node], tree.threshold[node] = slot, cut, value, threshold(slot, cut)
                for child, w, s in ((2 * node, lw, ls), (2 * node + 1, tree.weight[node] - lw, tree.total[node] - ls)):
                    tree.weight[child], tree.total[child] = w, s
                    if boosted or 0 < s < w:
                        opened.setdefault(number, []).append(child)
            if not opened:
                break
        for tree in trees:
            tree.merge_equal_leaves(Tree.means if boosted else lambda t, i: t.means(i) > 0.5)
        return trees


def boosted_margin(trees: list[Tree], step: float, rows: int, right: Callable) -> np.ndarray:
    margin = np.zeros(rows)
    for i, tree in enumerate(trees):
        margin += (step if i else 1.0) * tree.means(tree.leaves(rows, right))
    return margin


def with_tree(blocks, tree: Tree, weight: float, valued: np.ndarray):
    """The blocks after one more boosted tree, kept so that each tree is applied to them once."""
    return blocks.map(lambda block: block.boosted(tree, weight, valued)).persist(StorageLevel.MEMORY_AND_DISK)


def residuals(block: Block) -> np.ndarray:
    """What the next boosted tree learns: the labels as -1 and 1, then the negative gradient of the logistic loss.

    Multiples of 2^-24 add up exactly, so the order in which Spark adds them doesn't change a tree.
    """
    sign = 2 * block.label - 1
    if block.margin is None:
        return sign
    return np.round(4 * sign / (1 + np.exp(2 * sign * block.margin)) * 2**24) / 2**24


class SparseTreeModel(Model, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds ``rawPrediction``, ``prediction`` and, but for boosted trees, ``probability``."""

    size = Param(Params._dummy(), "size", "number of vector slots", typeConverter=TypeConverters.toInt)
    nodes = Param(Params._dummy(), "nodes", "the trees as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", method="tree", stepSize=0.1, size=0, nodes="[]"):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def trees(self) -> list[Tree]:
        return [Tree(*(np.array(tree[name]) for name in Tree._fields)) for tree in json.loads(self.getOrDefault(self.nodes))]

    def importances(self) -> dict[int, float]:
        """Share of each slot in the impurity decrease, averaged over trees."""
        shares: dict[int, float] = {}
        for tree in self.trees:
            inner = tree.inner()
            decrease = tree.gain[inner] * tree.weight[inner]
            for slot, share in zip(tree.slot[inner], decrease / decrease.sum()):
                shares[int(slot)] = shares.get(int(slot), 0.0) + float(share)
        return {slot: share / sum(shares.values()) for slot, share in sorted(shares.items())}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, method, step = self.trees, self.getOrDefault(self.method), self.getOrDefault(self.stepSize)
        used = np.unique(np.concatenate([tree.slot[tree.inner()] for tree in trees]))

        def raw(slots: pa.Array, values: pa.Array) -> pa.Array:
            scores = [np.zeros((0, 2))]
            for start in range(0, len(slots), 4096):
                part = slots[start:start + 4096], values[start:start + 4096]
                n = len(part[0])
                dense = columns_of(used, n, *entry_arrays(*part))
                right = lambda tree, rows, nodes: dense[rows, np.searchsorted(used, tree.slot[nodes])] > tree.threshold[nodes]
                if method == "boosted":
                    margin = boosted_margin(trees, step, n, right)
                    scores.append(np.stack([-margin, margin], 1))
                    continue
                votes = np.zeros((n, 2))
                for tree in trees:
                    leaf = tree.leaves(n, right)
                    ones, weight = tree.total[leaf], tree.weight[leaf]
                    votes += np.stack([weight - ones, ones], 1) / (weight[:, None] if method == "forest" else 1.0)
                scores.append(votes)
            flat = np.concatenate(scores).ravel()
            return pa.ListArray.from_arrays(pa.array(np.arange(0, flat.size + 1, 2), pa.int32()), pa.array(flat))

        score = F.arrow_udf(raw, "array<double>")(*vector_entries(F.col(self.getFeaturesCol())))
        out, votes = dataset.withColumn("_votes", score), F.col("_votes")
        out = out.withColumn("rawPrediction", array_to_vector(votes))
        if method != "boosted":
            out = out.withColumn("probability", array_to_vector(F.transform(votes, lambda v: v / (votes[0] + votes[1]))))
        return out.withColumn("prediction", (votes[1] > votes[0]).cast("double")).drop("_votes")
