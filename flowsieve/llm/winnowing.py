"""Document fingerprints by winnowing, in SQL functions only.

A text is read as a sequence of terms. Every run of ``GRAM`` terms is hashed, and of
every ``WINDOW`` consecutive hashes the smallest is kept, the rightmost if several are
equal. Two texts that share ``GRAM + WINDOW - 1`` terms in a row therefore share a kept
hash. The positions are kept too, so a shared hash can be traced to its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm.ordering import KeyRanges, key_ranges
from flowsieve.sources.tables import read_table

# Terms hashed together, and hashes of which one is kept.
GRAM = 4
WINDOW = 8

# Scripts written without spaces: Thai to Myanmar, Khmer, Japanese, Chinese, Korean.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uAC00-\uD7AF])"

# Documents whose texts are compared with their successors in one task.
ROWS_PER_RANGE = 2000


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _terms(text: Column) -> Column:
    """Words of a text in order; a character of an unspaced script is a word of its own."""
    spaced = F.btrim(F.regexp_replace(text, UNSPACED, " $1 "), F.lit(" \t\n\x0b\f\r"))
    return _let(spaced, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"\s+")))


def _gram_hashes(terms: Column) -> Column:
    """Hash of every ``GRAM`` terms in a row; of all terms together if there are fewer."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(terms) - GRAM, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(terms, i + j) for j in range(GRAM)]))
    return F.when(F.size(terms) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def _smallest_of_windows(ranks: Column) -> Column:
    """The smallest of every ``WINDOW`` ranks in a row; of all ranks if there are fewer."""

    def spread(smallest: Column, step: int) -> Column:
        return _let(smallest, lambda m: F.zip_with(
            m, F.slice(m, step + 1, F.greatest(F.size(m), F.lit(1))), lambda a, b: F.least(a, b)))

    smallest, span = ranks, 1
    while span < WINDOW:
        step = min(span, WINDOW - span)
        smallest, span = spread(smallest, step), span + step
    return F.slice(smallest, 1, F.greatest(F.size(ranks) - WINDOW + 1, F.lit(1)))


def fingerprint(text: Column) -> Column:
    """The kept hashes of a text: an array of ``(position, hash)`` by position, counted in terms.

    Empty for a null or blank text. A text of fewer than ``GRAM`` terms keeps one hash.
    """

    def kept(hashes: Column) -> Column:
        # One number holds the upper hash bits and, for ties, how far from the end it stands.
        ranks = F.transform(hashes, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 33), 32)
                            + (F.lit((1 << 32) - 1) - i.cast("long")))
        at = F.transform(F.array_distinct(_let(ranks, _smallest_of_windows)),
                         lambda r: (F.lit((1 << 32) - 1) - r.bitwiseAND(F.lit((1 << 32) - 1))).cast("int"))
        return F.transform(at, lambda i: F.struct(i.alias("position"), F.get(hashes, i).alias("hash")))

    terms = _terms(F.coalesce(text, F.lit("")))
    return _let(_let(terms, _gram_hashes), kept)


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have; 1 if both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def with_next(docs: DataFrame, key: str, ranges: KeyRanges) -> DataFrame:
    """Place each row beside its successor: add ``__range`` and ``__guest``.

    The first row of every range also appears, marked as a guest, at the end of the
    range before it, and that of the first range at the end of the last.
    """
    own = ranges.index(F.col(key))
    n = max(1, len(ranges.bounds))
    leads = F.array_contains(F.from_json(F.lit(str(ranges.bounds)), "array<bigint>"), F.col(key))
    places = F.when(leads, F.array(F.struct(own.alias("at"), F.lit(False).alias("guest")),
                                   F.struct(F.pmod(own - 1, F.lit(n)).alias("at"), F.lit(True).alias("guest"))))
    places = F.coalesce(places, F.array(F.struct(own.alias("at"), F.lit(False).alias("guest"))))
    return (docs.withColumn("__place", F.explode(places))
            .select("*", F.col("__place.at").alias("__range"), F.col("__place.guest").alias("__guest"))
            .drop("__place"))


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited text and its successor, and compare them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The successor is
    the next document in ascending ``doc_id``, after the last the first. The edited
    text is the text with its last ``floor(n_chars / 2)`` characters replaced by the
    first as many of the successor. Null texts count as empty. Rows of equal ids follow
    each other by text; rows without an id come before all others. An empty table gives
    an empty table.

    Returns ``doc_id, text, edited, kept, edited_kept, next_kept``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("__tie", F.xxhash64("text"))
    placed = with_next(docs, "doc_id", key_ranges(docs, "doc_id", ROWS_PER_RANGE))
    order = Window.partitionBy("__range").orderBy("__guest", "doc_id", "__tie")
    half = F.floor(F.char_length("text") / 2).cast("int")
    return (
        placed.withColumn("__next", F.coalesce(F.lead("text").over(order), F.lit("")))
        .withColumn("edited", F.concat(F.expr("left(text, char_length(text) - cast(char_length(text) div 2 as int))"),
                                       F.substring(F.col("__next"), F.lit(1), half)))
        .withColumn("kept", fingerprint(F.col("text")))
        .withColumn("next_kept", F.lead("kept").over(order))
        .where(~F.col("__guest"))
        .select("doc_id", "text", "edited", "kept", fingerprint(F.col("edited")).alias("edited_kept"), "next_kept")
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint digests of every document and its likeness to an edited text and its successor."""
    compared = compare_fingerprints(read_table(spark, root, "documents"))
    digest = lambda kept: F.md5(F.array_join(F.col(f"{kept}.hash").cast("array<string>"), ","))
    return compared.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        digest("kept").alias("fingerprint"),
        digest("edited_kept").alias("edited_fingerprint"),
        likeness(F.col("kept.hash"), F.col("edited_kept.hash")).alias("near_edited"),
        likeness(F.col("kept.hash"), F.col("next_kept.hash")).alias("near_next"),
    )
