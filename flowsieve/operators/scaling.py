"""Min-max scaling that keeps one-hot vectors sparse.

MLlib's ``MinMaxScaler`` maps every slot to (x - min) / (max - min) and a slot
that is constant on the training rows to 0.5. Its output is dense: with
tens of thousands of one-hot port slots, most of them zero or constant on a
given split, every row becomes tens of thousands of stored doubles.

:class:`SparseMinMaxScaler` fits the same per-slot minimum and maximum (with
``MinMaxScaler`` itself) and produces, for every non-constant slot, the same
double MLlib computes, ``(x - min) * (1 / (max - min))``. A slot with a nonzero
minimum must lie in the leading ``denseSlots`` block (the numeric fields), which
is shifted before the scale factors are applied; elsewhere the minimum is 0, so
zeros stay zeros. When the two blocks are also available as separate vector
columns (``headCol``, ``tailCol``), they are used directly instead of slicing
the wide vector, which costs a lookup per selected slot on every row. A slot
constant on the training rows scales to 0 instead of
0.5. Classifiers cannot tell the two apart: linear models give a
zero-variance feature a zero weight, and trees never split on it.

Everything runs as JVM-side MLlib stages and SQL array functions.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import ElementwiseProduct, MinMaxScaler, VectorAssembler, VectorSizeHint, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ScalerParams(HasInputCol, HasOutputCol):
    denseSlots = Param(Params._dummy(), "denseSlots",
                       "number of leading slots that may have a nonzero minimum",
                       typeConverter=TypeConverters.toInt)
    headCol = Param(Params._dummy(), "headCol",
                    "optional column holding the leading denseSlots slots as their own vector",
                    typeConverter=TypeConverters.toString)
    tailCol = Param(Params._dummy(), "tailCol",
                    "optional column holding the remaining slots as their own vector",
                    typeConverter=TypeConverters.toString)

    def _blocks(self) -> tuple[str | None, str | None]:
        head = self.getOrDefault(self.headCol) if self.isDefined(self.headCol) else None
        tail = self.getOrDefault(self.tailCol) if self.isDefined(self.tailCol) else None
        return head, tail


class SparseMinMaxScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit per-slot training minimum and maximum of a vector column."""

    @keyword_only
    def __init__(self, *, inputCol="features", outputCol="scaled", denseSlots=0, headCol=None, tailCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SparseMinMaxScalerModel":
        inner = MinMaxScaler(inputCol=self.getInputCol(), outputCol="_unused").fit(dataset)
        lo = [float(v) for v in inner.originalMin.toArray()]
        hi = [float(v) for v in inner.originalMax.toArray()]
        dense = self.getOrDefault(self.denseSlots)
        stray = [i for i in range(dense, len(lo)) if lo[i] != 0.0 and hi[i] != lo[i]]
        if stray:
            raise ValueError(f"slots {stray[:5]} beyond the first {dense} have a nonzero training minimum")
        head, tail = self._blocks()
        model = SparseMinMaxScalerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                        denseSlots=dense, originalMin=lo, originalMax=hi)
        if head and tail:
            model._set(headCol=head, tailCol=tail)
        return model


class SparseMinMaxScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Apply fitted minima and maxima; see the module description."""

    originalMin = Param(Params._dummy(), "originalMin", "training minimum of each slot",
                        typeConverter=TypeConverters.toListFloat)
    originalMax = Param(Params._dummy(), "originalMax", "training maximum of each slot",
                        typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol="features", outputCol="scaled", denseSlots=0, originalMin=None,
                 originalMax=None, headCol=None, tailCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def minima(self) -> list[float]:
        return self.getOrDefault(self.originalMin)

    def maxima(self) -> list[float]:
        return self.getOrDefault(self.originalMax)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lo, hi = self.minima(), self.maxima()
        size, dense = len(lo), self.getOrDefault(self.denseSlots)
        factors = [1.0 / (b - a) if b != a else 0.0 for a, b in zip(lo, hi)]
        src, out = self.getInputCol(), self.getOutputCol()
        head, tail, joined = f"_{out}_head", f"_{out}_tail", f"_{out}_joined"
        head_block, tail_block = self._blocks()
        df = dataset
        if dense:
            shifts = F.array(*[F.lit(a) for a in lo[:dense]])
            if head_block:
                df = df.withColumn(head, F.col(head_block))
            else:
                df = VectorSlicer(inputCol=src, outputCol=head, indices=list(range(dense))).transform(df)
            df = df.withColumn(head, array_to_vector(
                F.zip_with(vector_to_array(F.col(head)), shifts, lambda x, m: x - m)))
            df = VectorSizeHint(inputCol=head, size=dense, handleInvalid="error").transform(df)
            parts = [head]
            if size > dense:
                if tail_block:
                    df = df.withColumn(tail, F.col(tail_block))
                else:
                    df = VectorSlicer(inputCol=src, outputCol=tail, indices=list(range(dense, size))).transform(df)
                df = VectorSizeHint(inputCol=tail, size=size - dense, handleInvalid="error").transform(df)
                parts.append(tail)
            df = VectorAssembler(inputCols=parts, outputCol=joined).transform(df)
            product_input = joined
        else:
            product_input = src
        scaled = ElementwiseProduct(scalingVec=Vectors.dense(factors), inputCol=product_input, outputCol=out)
        return scaled.transform(df).drop(head, tail, joined)
