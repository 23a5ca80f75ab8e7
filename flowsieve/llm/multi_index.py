"""Nearest vectors by an inverted multi-index.

Each vector is cut into two halves, and each half is quantised by centroids of its own, so
a few centroids make many cells: one for every pair. A query visits the cells by the sum
of its halves' distances to the two centroids, nearest first, taken from a heap, until these cells
hold a given share of all vectors. The vectors of visited cells are then ranked by their
true distances.

How large that share must be depends on the data: vectors in tight clusters need few
cells, vectors without structure need many. It is measured on the sample that the centroids are
fitted on. The nearest vectors among all are nearer than those of a sample, and so are
their cells, so the share errs on the safe side for the whole table.

Vectors are dealt to parts by the centroid of their first half, and crowded parts are split.
A task holds one part, while the queries that visit it pass through.
"""

from __future__ import annotations

import dataclasses
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.sources.tables import read_table
from flowsieve.workspace import work_root

# Centroids of each half, and rounds in which they are fitted.
CENTROIDS = 64
ROUNDS = 8

# The centroids are fitted on about so many vectors, and the share of cells on so many of them as queries.
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 200

# Of the sample's true neighbours, the part whose cells must be visited.
RECALL = 0.95

# Vectors that a query compares itself with at least.
LEAST_CANDIDATES = 1000

# Vectors per part, and queries per block: each block meets each part in a task of its own.
PART_VECTORS = 20_000
BLOCK_QUERIES = 100_000
QUERY_ROWS = 256


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all rows of ``y``."""
    return np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0)


def fit_centroids(vectors: np.ndarray) -> np.ndarray:
    """Centroids of ``vectors``: as dense as the vectors are, so that crowds are divided too."""
    distinct = np.unique(vectors, axis=0)
    rng = np.random.default_rng(0)
    # Started from rows as they are drawn, repeats and all, but no two centroids alike.
    centroids = np.unique(vectors[rng.permutation(len(vectors))[:CENTROIDS]], axis=0)
    if len(centroids) < min(CENTROIDS, len(distinct)):
        centroids = distinct[rng.permutation(len(distinct))[:CENTROIDS]]
    for _ in range(ROUNDS):
        own = _squares(vectors, centroids).argmin(axis=1)
        n = np.bincount(own, minlength=len(centroids))
        total = np.stack([np.bincount(own, column, len(centroids)) for column in vectors.T], axis=1)
        centroids = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centroids)
    return centroids


@dataclasses.dataclass(frozen=True)
class MultiIndex:
    """Centroids of the first and second halves, and the share of all vectors that a query visits."""

    first: np.ndarray
    second: np.ndarray
    share: float

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the vectors' halves to the centroids of each."""
        cut = self.first.shape[1]
        return _squares(vectors[:, :cut], self.first), _squares(vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Nearest centroids of both halves: one row ``(first, second)`` per vector."""
        return np.stack([own.argmin(axis=1) for own in self.halves(vectors)], axis=1)


def visited_reach(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> float:
    """Largest summed distance among the nearest cells that together hold ``wanted`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of either half. A
    heap holds, for each first centroid that has been reached, its next second one.
    """
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near, far, n = first[by_first].tolist(), second[by_second].tolist(), sizes[by_first][:, by_second].tolist()
    heap, held = [(near[0] + far[0], 0, 0)], 0
    while heap:
        total, i, j = heapq.heappop(heap)
        held += n[i][j]
        if held >= wanted:
            return total
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
    return np.inf


def fit_multi_index(sample: np.ndarray, neighbours: int) -> MultiIndex:
    """Fit the centroids on ``sample``, and the share that finds ``RECALL`` of its vectors' true neighbours in it."""
    cut = sample.shape[1] // 2
    index = MultiIndex(fit_centroids(sample[:, :cut]), fit_centroids(sample[:, cut:]), 1.0)
    queries = np.random.default_rng(1).permutation(len(sample))[:SAMPLE_QUERIES]
    if len(sample) <= neighbours:
        return index
    apart = _squares(sample[queries], sample)
    apart[np.arange(len(queries)), queries] = np.inf
    nearest = np.argpartition(apart, neighbours - 1, axis=1)[:, :neighbours]
    first, second = index.halves(sample[queries])
    own = index.cells(sample)
    reach = first[:, own[:, 0]] + second[:, own[:, 1]]
    # Vectors in cells that are no farther than a neighbour's must be compared before it is found.
    needed = [np.searchsorted(np.sort(every), every[found], "right") for every, found in zip(reach, nearest)]
    return dataclasses.replace(index, share=float(np.quantile(needed, RECALL) / len(sample)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that take part, one for each ``vec_id``.

    Null and zero vectors, those with null or non-finite components, and those without a
    ``vec_id`` are left out, and so are those of any other length than most have. Of rows of
    equal ``vec_id``, that of the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (usual.n if usual else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _with_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Add ``first`` and ``second``, the centroids of the vectors' halves."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column("embedding"))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells.T)], names=["vec_id", "embedding", "first", "second"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(placed, f"{kinds}, first int, second int")


def _visits(queries: DataFrame, index: MultiIndex, sizes: np.ndarray, parts: np.ndarray, wanted: int) -> DataFrame:
    """A row of each query for every part that it visits; ``rest`` is how far second halves may lie there."""
    first_part = np.cumsum(parts) - parts

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = index.halves(_matrix(batch.column("embedding")))
            reach = np.array([visited_reach(a, b, sizes, wanted) for a, b in zip(first, second)])
            query, centroid = np.nonzero(first + second.min(axis=1)[:, None] <= reach[:, None])
            rest = reach[query] - first[query, centroid]
            n = parts[centroid]
            own = np.repeat(np.arange(len(n)), n)
            part = first_part[centroid][own] + np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
            rows = batch.take(pa.array(query[own]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(part.astype(np.int32)), pa.array(rest[own])],
                                             names=["vec_id", "embedding", "part", "rest"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in queries.schema)
    return queries.mapInArrow(visiting, f"{kinds}, part int, rest double")


class _Part:
    """The vectors of one part, cell by cell, and their distances to queries."""

    def __init__(self, index: MultiIndex, rows: list[pa.RecordBatch]):
        table = pa.Table.from_batches(rows).combine_chunks()
        cells = table["second"].to_numpy()
        order = np.argsort(cells, kind="stable")
        self.index, self.ids = index, table["vec_id"].to_numpy()[order]
        self.vectors = _matrix(table["embedding"].combine_chunks())[order]
        self.ends = np.searchsorted(cells[order], np.arange(len(index.second) + 1))

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``query_id, vec_id, score`` of the ``k`` nearest vectors in visited cells, for every query."""
        _, second = self.index.halves(vectors)
        apart = np.full((len(ids), len(self.ids)), np.inf)
        # The limit was found by subtraction, so the last visited cell may be off by a rounding error.
        for cell, visited in enumerate((second <= (rest + 1e-9 * (1 + np.abs(rest)))[:, None]).T):
            low, high = self.ends[cell:cell + 2]
            if low < high and visited.any():
                apart[visited, low:high] = _squares(vectors[visited], self.vectors[low:high])
        apart[ids[:, None] == self.ids] = np.inf
        last = np.partition(apart, min(k, apart.shape[1]) - 1, axis=1)[:, min(k, apart.shape[1]) - 1]
        # Close calls are decided by the distances as defined.
        slack = 1e-12 * ((vectors**2).sum(axis=1) + (self.vectors**2).sum(axis=1).max())
        query, entry = np.nonzero((apart <= (last + slack)[:, None]) & (apart < np.inf))
        score = np.sqrt(((vectors[query] - self.vectors[entry]) ** 2).sum(axis=1))
        order = np.lexsort((self.ids[entry], score, query))
        query, entry, score = query[order], entry[order], score[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        return ids[query[kept]], self.ids[entry[kept]], score[kept]


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every row of ``vectors`` (``vec_id, embedding``) where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``: by Euclidean distance, which is ``score``, ties by
    ``vec_id``. Which vectors take part is said at :func:`usable_vectors`. If there are no more
    than ``k`` others, all are returned. Other columns are ignored, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    work_root(spark)
    usable = usable_vectors(vectors)
    # Of equal vectors, no result can name more than the first k and the query itself.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = usable.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    n = entries.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], result)
    drawn = F.shiftrightunsigned(F.xxhash64("vec_id"), 2) < int(min(1.0, SAMPLE_ROWS / n) * 2**62)
    sample = entries.where(drawn).orderBy("vec_id").select("embedding").toArrow()["embedding"].combine_chunks()
    index = fit_multi_index(_matrix(sample if len(sample) else entries.limit(1).toArrow()["embedding"].combine_chunks()), k)

    entries = _with_cells(entries, index).checkpoint()
    sizes = np.zeros((len(index.first), len(index.second)), np.int64)
    for first, second, count in entries.groupBy("first", "second").count().collect():
        sizes[first, second] = count
    parts = -(-sizes.sum(axis=1) // PART_VECTORS)
    queries = usable.where(is_query)
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    visits = _visits(queries, index, sizes, parts, max(LEAST_CANDIDATES, int(np.ceil(index.share * n))) + k).select(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(None).cast("int").alias("second"),
        "rest", "vec_id", "embedding")
    number = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("first") + 1)
    dealt = number(np.cumsum(parts) - parts) + F.pmod(F.xxhash64("vec_id"), F.greatest(number(parts), F.lit(1)))
    held = entries.select(dealt.cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                          "second", F.lit(None).cast("double").alias("rest"), "vec_id", "embedding")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows, part = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("part", "block")], axis=1)
            is_entry = batch.column("rest").is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1) | (np.diff(is_entry) != 0)) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if at != tuple(keys[low]):
                    at, rows, part = tuple(keys[low]), [], None
                if is_entry[low]:
                    rows.append(batch.slice(low, high - low))
                    continue
                if part is None:
                    part, rows = _Part(index, rows), []
                for start in range(low, high, QUERY_ROWS):
                    own = batch.slice(start, min(QUERY_ROWS, high - start))
                    found = part.nearest(own.column("vec_id").to_numpy(), _matrix(own.column("embedding")),
                                         own.column("rest").to_numpy(), k)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    # A part's vectors come before the queries that visit it.
    near = (held.unionAll(visits).repartition("part", "block")
            .sortWithinPartitions("part", "block", F.col("rest").asc_nulls_first())
            .mapInArrow(compared, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), "vec_id % 100 = 0")
