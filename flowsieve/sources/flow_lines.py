"""Parse raw flow export lines, kept one row per text line.

Each export file starts with the header ``col1,...,col47,label``; data lines
carry the 48 fields of a flow record. Export files are messy: carriage
returns, repeated headers, blank, truncated and junk lines, ``NA`` or empty
numbers, spaces around fields. Parsing is plain Spark SQL over the ``line``
column (split, trim, pattern tests, casts), so it runs in whole-stage code
generation and works the same on a batch table or a stream of lines.

Two readers:

* :func:`typed_lines` applies the explicit flow schema and sorts lines into
  good rows and quarantined lines with a reason;
* :func:`infer_csv` reads every file as a permissive headed CSV and infers each
  column's type from all of its values, like a CSV reader's schema inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsieve.schema import FLOW_FIELDS, FLOW_LINE_SCHEMA, LABEL

HEADER = ",".join(FLOW_FIELDS)
N_FIELDS = len(FLOW_FIELDS)

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text fields keep their text; col40 is not even trimmed, since a single blank is a value.
UNTRIMMED = {"col40"}


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def line_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``text`` (line without trailing CR), ``fields`` (split on commas) and ``n_fields``."""
    text = strip_cr(F.col(line))
    return (df.withColumn("text", text)
              .withColumn("fields", F.split(F.col("text"), ",", -1))
              .withColumn("n_fields", F.size("fields")))


def is_blank(text: Column) -> Column:
    return F.trim(text) == ""


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _missing_token(v: Column) -> Column:
    return (v == "") | (v == "NA")


def _valid_number(v: Column, dtype: T.DataType) -> Column:
    """True when ``v`` is a plain decimal of ``dtype`` within its range."""
    if isinstance(dtype, T.DoubleType):
        return v.rlike(DECIMAL_PATTERN) & v.try_cast("double").isNotNull()
    name = "int" if isinstance(dtype, T.IntegerType) else "bigint"
    return v.rlike(INT_PATTERN) & v.try_cast(name).isNotNull()


def typed_lines(lines: DataFrame) -> DataFrame:
    """Judge every line against the flow schema.

    Returns ``file_name``, ``line_no``, ``kind`` (blank, header, short, long,
    bad_value or good), ``reason`` (bad fields for bad_value lines), the raw
    ``line`` and the 48 typed fields (NULL unless the line is good).
    """
    df = line_fields(lines)
    checks, values = [], []
    for i, f in enumerate(FLOW_LINE_SCHEMA.fields):
        raw = _field(i)
        if isinstance(f.dataType, T.StringType):
            v = raw if f.name in UNTRIMMED else F.trim(raw)
            values.append(v.alias(f.name))
            continue
        v = F.trim(raw)
        ok = _missing_token(v) | _valid_number(v, f.dataType)
        if f.name == LABEL:
            ok = v.isin("0", "1")
        checks.append(F.when(~ok, F.lit(f.name)))
        values.append(F.when(_missing_token(v), F.lit(None)).otherwise(v.try_cast(f.dataType)).alias(f.name))
    bad = F.array_compact(F.array(*checks))
    kind = (F.when(is_blank(F.col("text")), "blank")
            .when(F.col("text") == HEADER, "header")
            .when(F.col("n_fields") < N_FIELDS, "short")
            .when(F.col("n_fields") > N_FIELDS, "long")
            .when(F.size(bad) > 0, "bad_value")
            .otherwise("good"))
    judged = df.withColumn("kind", kind).withColumn("bad", bad)
    good = F.col("kind") == "good"
    reason = F.when(F.col("kind") == "bad_value", F.concat(F.lit("bad_value: "), F.array_join("bad", ","))) \
        .otherwise(F.col("kind"))
    return judged.select(
        "file_name", "line_no", "kind", reason.alias("reason"), "line",
        *[F.when(good, v).alias(f.name) for v, f in zip(values, FLOW_LINE_SCHEMA.fields)],
    )


def infer_csv(lines: DataFrame) -> DataFrame:
    """Read each file of ``lines`` as a permissive headed CSV with inferred column types.

    Line 1 of a file is its header; later lines equal to it, and blank lines,
    are skipped. Fields are trimmed; an empty result or ``NA`` is NULL; short
    lines get NULLs and extra fields are dropped. A column is ``int`` when
    every non-null value is a decimal integer that fits (``bigint`` when one
    needs it), ``double`` when every value is a number, else ``string``. The
    type pass is one aggregate over all files; the header names come from the
    first line of the first file.
    """
    df = line_fields(lines)
    header_row = df.where(F.col("line_no") == 1).orderBy("file_name").select("text").first()
    if header_row is None:
        raise ValueError("no header line found")
    names = header_row[0].split(",")
    headers = df.where(F.col("line_no") == 1).select("file_name", F.col("text").alias("_header"))
    body = df.join(headers, "file_name", "left").where(
        (F.col("line_no") > 1) & ~is_blank(F.col("text")) & ~F.col("text").eqNullSafe(F.col("_header")))
    vals = [F.when(~_missing_token(F.trim(_field(i))), F.trim(_field(i))) for i in range(len(names))]
    typed = body.select("file_name", "line_no", *[v.alias(f"v{i}") for i, v in enumerate(vals)])
    checks = []
    for i in range(len(names)):
        v = F.col(f"v{i}")
        checks += [
            F.bool_and(v.isNull() | (v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull())).alias(f"i{i}"),
            F.bool_and(v.isNull() | (v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull())).alias(f"l{i}"),
            F.bool_and(v.isNull() | (v.rlike(NUMBER_PATTERN) & v.try_cast("double").isNotNull())).alias(f"d{i}"),
        ]
    verdict = typed.agg(*checks).first()
    out = []
    for i, n in enumerate(names):
        if verdict[f"i{i}"] is not False:
            t = "int"
        elif verdict[f"l{i}"]:
            t = "bigint"
        elif verdict[f"d{i}"]:
            t = "double"
        else:
            t = "string"
        out.append(F.col(f"v{i}").cast(t).alias(n))
    return typed.select("file_name", "line_no", *out)
