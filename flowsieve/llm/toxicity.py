"""Toxicity of whole texts by subword-bag embeddings.

A word is the bag of its character n-grams, each with a trained vector, so a misspelt
or inflected word that was never seen still shares most vectors with the known one. A
passage of ``PASSAGE`` words is the average of its words' vectors. The average of a
text's most toxic passages goes through a linear softmax, so the rest of a long text does
not dilute them, and toxic words that lie far apart count together. Vectors and softmax are trained together. As both are linear, scoring a text needs one
number per n-gram, which is all that is sent to the tasks.
"""

from __future__ import annotations

import dataclasses
import functools
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.batching import PartValues, text_groups, training_sample
from flowsieve.sources.tables import read_table

# Lengths of the n-grams, with marks at the word's ends, and the number of their vectors.
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8

# Words averaged into one passage; passages start at every half of it.
PASSAGE = 2

# Passages that speak for a text: its most toxic ones.
STRONGEST = 4

# N-grams that fewer texts of the sample hold have no vector: they could only be learned by heart.
LEAST_TEXTS = 10

# The model is fitted on at most about so many labelled texts and bytes.
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 20_000_000

# Words whose n-grams are handled at a time while fitting.
SLICE = 50_000

# Texts whose passages are sorted at a time.
SORTED_TEXTS = 256

EPOCHS = 30
STEP = 0.05
DECAY = 2e-4
SHARPNESS = 10.0

EDGES = string.punctuation


def words(text: str | None) -> list[str]:
    """Lower-case words between white space, with their punctuation."""
    return text.lower().split() if text else []


def word_grams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words, and the position of the word that each belongs to."""
    marked = [f"<{p.strip(EDGES)}>" for p in parts]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(marked), dtype=np.int32), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
    buckets, owners = [], []
    rolling = np.zeros(len(chars), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        last = max(0, len(chars) - n + 1)
        rolling[:last] = (rolling[:last] * np.uint64(0x100000001B3)) ^ chars[n - 1:]
        if n in GRAMS:
            whole = np.flatnonzero(left >= n)
            mixed = (rolling[whole] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - 18)).astype(np.int32))
            owners.append(owner[whole])
    return np.concatenate(buckets), np.concatenate(owners)


def _word_scores(parts: list[str], gram_scores: np.ndarray) -> np.ndarray:
    buckets, owner = word_grams(parts)
    n = np.bincount(owner, minlength=len(parts))
    return np.bincount(owner, gram_scores[buckets], len(parts)) / np.maximum(n, 1)


def _passages(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-last word of every passage of texts laid end to end, and each text's first passage.

    There are about as many passages as words, so their positions take four bytes each where that is enough.
    """
    lengths = lengths.astype(np.int32 if lengths.sum() < 2**30 else np.int64)
    n = np.maximum(1, -(-(lengths - PASSAGE // 2) // (PASSAGE // 2)))
    first = np.cumsum(n, dtype=n.dtype) - n
    starts = np.cumsum(lengths, dtype=n.dtype) - lengths
    begin = (np.arange(n.sum(), dtype=n.dtype) - np.repeat(first, n)) * (PASSAGE // 2) + np.repeat(starts, n)
    return begin, np.minimum(begin + PASSAGE, np.repeat(starts + lengths, n)), first


def _strongest(value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The passages of highest value of every text, text by text, and how many each text has."""
    n = np.diff(first, append=len(value))
    chosen = []
    for i in range(0, len(first), SORTED_TEXTS):
        start, own = first[i], n[i:i + SORTED_TEXTS]
        part = value[start:start + own.sum()]
        order = np.lexsort((-part, np.repeat(np.arange(len(own)), own)))
        rank = np.arange(len(part)) - np.repeat(first[i:i + SORTED_TEXTS] - start, own)
        chosen.append(order[rank < STRONGEST] + start)
    return np.concatenate(chosen), np.minimum(n, STRONGEST)


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: the softmax's answer to each n-gram's vector, and its offset."""

    gram_scores: np.ndarray
    offset: float

    def score(self, texts: Iterable[str | None]) -> list[float]:
        """Probability that each text is toxic; texts without words get that of an empty passage."""
        values = PartValues(functools.partial(_word_scores, gram_scores=self.gram_scores))
        return self.score_with(values, texts)

    def score_with(self, values: PartValues, texts: Iterable[str | None]) -> list[float]:
        out = []
        for group in text_groups(texts):
            parts = [words(text) for text in group]
            value = values.learn(parts)
            lengths = np.array([len(own) for own in parts])
            most = np.zeros(len(parts))
            if lengths.any():
                known = np.fromiter((value(p) for own in parts for p in own), np.float64, lengths.sum())
                begin, end, first = _passages(lengths[lengths > 0])
                total = np.concatenate(([0.0], np.cumsum(known)))
                value = (total[end] - total[begin]) / (end - begin)
                at, n = _strongest(value, first)
                most[lengths > 0] = np.add.reduceat(value[at], np.cumsum(n) - n) / n
            out += (1 / (1 + np.exp(-np.clip(most * SHARPNESS + self.offset, -50, 50)))).tolist()
        return out


class _Adam:
    """Adaptive steps for one array of weights."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.mean, self.square, self.n = weights, 0.0, 0.0, 0

    def step(self, slope: np.ndarray) -> None:
        self.n += 1
        self.mean = 0.9 * self.mean + 0.1 * slope
        self.square = 0.99 * self.square + 0.01 * slope**2
        self.weights -= STEP * (self.mean / (1 - 0.9**self.n)) / (np.sqrt(self.square / (1 - 0.99**self.n)) + 1e-7)


def fit_toxicity(sample: Iterable[tuple[str, int]]) -> ToxicityModel:
    """Train n-gram vectors and softmax on texts labelled 1 (toxic) or 0.

    Each text teaches through its most toxic passages as the model sees them at that time.
    Without any text of one of the labels, every text gets the same score.
    """
    number: dict[str, int] = {}
    texts, target = [], []
    for text, label in sample:
        if own := words(text):
            texts.append(np.array([number.setdefault(p, len(number)) for p in own], np.int32))
            target.append(float(label))
    target = np.array(target)
    if not len(texts) or target.min() == target.max():
        return ToxicityModel(np.zeros(BUCKETS), 5.0 if len(texts) and target.max() else -5.0)
    lengths = np.array([len(own) for own in texts])
    parts = list(number)
    seen_in = np.zeros(len(parts))
    for own in texts:
        seen_in[np.unique(own)] += 1
    ids = np.concatenate(texts)
    del texts, number
    # Word by word in slices, as the n-grams take far more room than the words. Only known ones are kept.
    slices = [parts[at:at + SLICE] for at in range(0, len(parts), SLICE)]
    held, n_grams = np.zeros(BUCKETS), []
    for i, own in enumerate(slices):
        buckets, owner = word_grams(own)
        held += np.bincount(buckets, seen_in[i * SLICE + owner], BUCKETS)
        n_grams.append(np.bincount(owner, minlength=len(own)))
    known, n_grams = held >= LEAST_TEXTS, np.maximum(np.concatenate(n_grams), 1)
    grams = []
    for own in slices:
        buckets, owner = word_grams(own)
        grams.append((buckets[known[buckets]], owner[known[buckets]]))
    begin, end, first = _passages(lengths)

    random = np.random.default_rng(0)
    vectors = _Adam(random.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * known[:, None])
    softmax = _Adam(random.normal(0, 1, DIMENSIONS))
    offset = _Adam(np.array([-2.0]))
    for _ in range(EPOCHS):
        scores = vectors.weights @ softmax.weights
        per_word = np.concatenate([np.bincount(owner, scores[buckets], len(parts[i * SLICE:(i + 1) * SLICE]))
                                   for i, (buckets, owner) in enumerate(grams)]) / n_grams
        total = np.zeros(len(ids) + 1)
        np.cumsum(per_word[ids], out=total[1:])
        value = total[end]
        value -= total[begin]
        value /= end - begin
        at, n = _strongest(value, first)
        most = np.add.reduceat(value[at], np.cumsum(n) - n) / n
        error = (1 / (1 + np.exp(-np.clip(most * SHARPNESS + offset.weights, -50, 50))) - target) / len(target)
        span = end[at] - begin[at]
        place = np.repeat(begin[at], span) + np.arange(span.sum()) - np.repeat(np.cumsum(span) - span, span)
        by_word = np.bincount(ids[place], np.repeat(np.repeat(error * SHARPNESS / n, n) / span, span), len(parts)) / n_grams
        by_gram = sum(np.bincount(buckets, by_word[i * SLICE + owner], BUCKETS)
                      for i, (buckets, owner) in enumerate(grams))
        slope = by_gram[:, None] * softmax.weights + DECAY * vectors.weights
        softmax_slope = by_gram @ vectors.weights
        vectors.step(slope)
        softmax.step(softmax_slope)
        offset.step(np.array([error.sum()]))
    return ToxicityModel(vectors.weights @ softmax.weights, float(offset.weights[0]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the column ``score``, the probability from 0 to 1 that the whole ``text`` is toxic.

    Null and empty texts are scored as an empty passage. All rows and other columns stay;
    a column of that name that is there already is replaced. An empty table stays empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = sent.value
        values = PartValues(functools.partial(_word_scores, gram_scores=model.gram_scores))
        for batch in batches:
            yield pd.Series(model.score_with(values, batch), dtype="float64")

    return docs.withColumn(score, scored(F.col(text)))


def held_out(key: str, folds: int, fold: int):
    """True for rows that must not be learned from: one in ``folds``, by the key's CRC."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def labelled_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the rows of ``labels`` (``doc_id, toxic``) that are not held out.

    The sample is fitted in one task, and the n-grams' scores alone are sent back.
    """
    train = labels.where(~held_out("doc_id", 5, 0)).select("doc_id", F.col("toxic").alias("label"))
    sample = training_sample(docs, train, SAMPLE_ROWS, SAMPLE_BYTES)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = fit_toxicity(row for batch in batches for row in zip(batch["text"], batch["label"]))
        yield pd.DataFrame({"gram_scores": [model.gram_scores.tobytes()], "offset": [model.offset]})

    found = sample.repartition(1).sortWithinPartitions("doc_id", "text").mapInPandas(
        fitted, "gram_scores binary, offset double").first()
    return ToxicityModel(np.frombuffer(found.gram_scores), found.offset) if found else fit_toxicity([])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out rows' labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, labelled_toxicity_model(docs, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
