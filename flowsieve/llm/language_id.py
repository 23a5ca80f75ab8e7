"""Language of whole texts by a byte convolutional network.

A text's UTF-8 bytes are cut into windows of fixed length. Filters two, three and four
bytes wide slide over each window, every filter reports its strongest response, and a
softmax over these responses names the language. The text's answer is the average over
all its windows. The network is trained in numpy on labelled texts.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.batching import text_groups, training_texts
from flowsieve.llm.toxicity import held_out
from flowsieve.sources.tables import read_table

# Bytes per window, widths of the filters and filters of each width.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8

# The network is fitted on at most about so many labelled texts and bytes.
SAMPLE_ROWS = 3_000
SAMPLE_BYTES = 6_000_000

# Windows per training step, and steps.
BATCH = 256
STEPS = 400
STEP = 0.01

UNDETERMINED = "und"


def byte_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, filled up with zeros, and how many each text has (one at least)."""
    raw = [text.encode("utf-8", "surrogatepass") for text in texts]
    n = np.array([max(1, -(-len(b) // WINDOW)) for b in raw])
    flat = np.frombuffer(b"".join(b.ljust(k * WINDOW, b"\0") for b, k in zip(raw, n.tolist())), np.uint8)
    return flat.reshape(-1, WINDOW), n


@dataclasses.dataclass(frozen=True)
class LanguageNet:
    """Filter weights by byte, and the softmax over the filters' strongest responses."""

    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    weights: np.ndarray  # (responses, languages)
    offsets: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Responses to two neighbouring bytes at a time, so that a filter needs fewer look-ups."""
        tables = []
        for own in self.filters:
            halves = [own[i:i + 2] for i in range(0, len(own), 2)]
            tables.append([
                (h[0][:, None] + h[1][None, :]).reshape(65536, -1) if len(h) == 2 else h[0] for h in halves])
        return tables

    def windows(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Probability of each language for every window."""
        out = []
        for start in range(0, len(windows), 128):
            part = windows[start:start + 128]
            pairs = part[:, :-1].astype(np.int32) << 8 | part[:, 1:]
            strongest = []
            for own, width in zip(tables, WIDTHS):
                last = WINDOW - width + 1
                response = own[0].take(pairs[:, :last], axis=0)
                if len(own) == 2:
                    response += own[1].take((pairs if len(own[1]) == 65536 else part)[:, 2:2 + last], axis=0)
                strongest.append(response.max(axis=1))
            out.append(_softmax(np.maximum(np.concatenate(strongest, axis=1), 0) @ self.weights + self.offsets))
        return np.concatenate(out)

    def predict(self, texts: Iterable[str | None], tables: list[list[np.ndarray]]) -> Iterator[tuple[str, float]]:
        """Language and its average probability for each text."""
        for group in text_groups(texts):
            named = [bool(text and self.languages and any(map(str.isalpha, text))) for text in group]
            if any(named):
                windows, n = byte_windows([text for text, known in zip(group, named) if known])
                mean = np.add.reduceat(self.windows(windows, tables), np.cumsum(n) - n) / n[:, None]
                best = iter(zip(mean.argmax(axis=1), mean.max(axis=1)))
            for known in named:
                if known:
                    language, score = next(best)
                    yield self.languages[language], min(1.0, float(score))
                else:
                    yield UNDETERMINED, 0.0


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_net(sample: Iterable[tuple[str, str]]) -> LanguageNet:
    """Train filters and softmax together on texts and their languages.

    An empty sample gives a network without languages, which calls every text ``und``.
    """
    sample = list(sample)
    languages = sorted({language for _, language in sample})
    random = np.random.default_rng(0)
    filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    offsets = np.zeros(len(languages), np.float32)
    net = LanguageNet(languages, filters, weights, offsets)
    if not sample:
        return net
    windows, n = byte_windows([text for text, _ in sample])
    target = np.repeat([languages.index(language) for _, language in sample], n)
    state = [[a, np.zeros_like(a), np.zeros_like(a)] for a in (*filters, weights, offsets)]
    for step in range(1, STEPS + 1):
        pick = random.integers(0, len(windows), BATCH)
        x = windows[pick].astype(np.int32)
        rows = np.arange(BATCH)[:, None]
        strongest, places = [], []
        for own, width in zip(filters, WIDTHS):
            response = sum(own[j][x[:, j:WINDOW - width + 1 + j]] for j in range(width))
            places.append(response.argmax(axis=1))
            strongest.append(response.max(axis=1))
        hidden = np.maximum(np.concatenate(strongest, axis=1), 0)
        error = _softmax(hidden @ weights + offsets)
        error[np.arange(BATCH), target[pick]] -= 1
        error /= BATCH
        back = (error @ weights.T) * (hidden > 0)
        slopes = []
        for i, (own, width) in enumerate(zip(filters, WIDTHS)):
            slope = np.zeros_like(own)
            mine = back[:, i * FILTERS:(i + 1) * FILTERS]
            for j in range(width):
                np.add.at(slope[j], (x[rows, places[i] + j], np.arange(FILTERS)[None, :]), mine)
            slopes.append(slope)
        for (a, mean, square), slope in zip(state, [*slopes, hidden.T @ error, error.sum(axis=0)]):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            a -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return net


def with_language(docs: DataFrame, net: LanguageNet, text: str = "text") -> DataFrame:
    """Add ``language`` and ``language_score`` (0 to 1) for the whole ``text``.

    Null texts and texts without a letter are ``und`` with score 0. All rows and other
    columns stay; columns of the new names that are there already are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("language string, score double")
    def named(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = sent.value.pair_tables()
        for batch in batches:
            yield pd.DataFrame(list(sent.value.predict(batch, tables)), columns=["language", "score"])

    return (docs.withColumn("__named", named(F.col(text)))
            .withColumns({"language": F.col("__named.language"), "language_score": F.col("__named.score")})
            .drop("__named"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    train = docs.where(~held_out("doc_id", 4, 2)).select("doc_id", F.col("lang").alias("label"))
    net = fit_language_net(training_texts(docs, train, SAMPLE_ROWS, SAMPLE_BYTES))
    return with_language(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"),
        F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
