"""Category indexing, one-hot encoding and feature assembly.

Categories are numbered by falling frequency with ties in text order, one-hot
encoded with the last category dropped, and appended after the numeric fields
in one sparse vector. Everything is MLlib stages, so a fitted encoder is a
``PipelineModel`` that can be saved, loaded and reused on new flows.

Two fitting modes:

* vocabularies learned from every row handed to :func:`fit_encoder`, so no
  category is unseen when the same rows are transformed;
* ``train_only=True``: vocabularies learned from training rows, with any other
  category encoded as all zeros. A column with ``k`` training categories keeps
  a block of ``k - 1`` slots, so its last training category sets none either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from flowsieve.schema import FLOW_CATEGORICAL, FLOW_NUMERIC


# The numeric slots and the one-hot slots as separate vectors; ``features`` is
# their concatenation. Keeping the blocks lets scaling treat them apart
# without slicing the wide vector.
NUMERIC_BLOCK = "numeric_block"
ONEHOT_BLOCK = "onehot_block"


def index_name(column: str) -> str:
    return f"{column}_index"


def vector_name(column: str) -> str:
    return f"{column}_vec"


def fit_encoder(
    df: DataFrame,
    numeric: Sequence[str] = FLOW_NUMERIC,
    categorical: Sequence[str] = FLOW_CATEGORICAL,
    output: str = "features",
    train_only: bool = False,
) -> PipelineModel:
    """Fit the index, one-hot and assembly stages on ``df``.

    The result keeps the input columns and adds ``<col>_index`` for each
    category column, the numeric and one-hot blocks, and the assembled vector ``output``.
    """
    indexer = StringIndexer(
        inputCols=list(categorical),
        outputCols=[index_name(c) for c in categorical],
        stringOrderType="frequencyDesc",
        handleInvalid="keep" if train_only else "error",
    ).fit(df)
    widths = [len(labels) for labels in indexer.labelsArray]
    if min(widths) < 2:
        narrow = [c for c, k in zip(categorical, widths) if k < 2]
        raise ValueError(f"one-hot encoding needs two or more categories in {narrow}")
    codes = [index_name(c) for c in categorical]
    stages = [indexer]
    if train_only:
        # Any number from k - 1 on, the last training category and unseen ones, is to set no slot. The encoder
        # does so if it knows k - 1 categories. Codes are copies of the indexes without their list of categories.
        codes = [f"{c}_code" for c in categorical]
        copies = ", ".join(f"{index_name(c)} + 0D AS {code}" for c, code in zip(categorical, codes))
        stages.append(SQLTransformer(statement=f"SELECT *, {copies} FROM __THIS__"))
        sizes = df.sparkSession.createDataFrame([[float(k - 2) for k in widths]], codes)
    onehot = OneHotEncoder(
        inputCols=codes,
        outputCols=[vector_name(c) for c in categorical],
        handleInvalid="keep" if train_only else "error",
        dropLast=True,
    )
    stages += [
        onehot.fit(sizes) if train_only else onehot,
        VectorAssembler(inputCols=list(numeric), outputCol=NUMERIC_BLOCK, handleInvalid="error"),
        VectorAssembler(inputCols=[vector_name(c) for c in categorical], outputCol=ONEHOT_BLOCK, handleInvalid="error"),
        VectorAssembler(inputCols=[NUMERIC_BLOCK, ONEHOT_BLOCK], outputCol=output),
    ]
    return Pipeline(stages=stages).fit(df)


def vocabularies(model: PipelineModel) -> list[list[str]]:
    """Category labels of each category column, in index order."""
    return [list(labels) for labels in model.stages[0].labelsArray]


def category_columns(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def block_widths(model: PipelineModel) -> list[int]:
    """Width of each one-hot block in the assembled vector."""
    return [len(labels) - 1 for labels in vocabularies(model)]


def slot_names(model: PipelineModel, numeric: Sequence[str] = FLOW_NUMERIC) -> list[str]:
    """Name of every slot: the numeric column, or ``column=category`` for one-hot slots."""
    names = list(numeric)
    for column, labels in zip(category_columns(model), vocabularies(model)):
        names.extend(f"{column}={label}" for label in labels[:-1])
    return names
