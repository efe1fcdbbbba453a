"""Scoring with a model that is plain Python (for example NumPy weights or a
model loaded from a file), as a column function.

``predict_batch_udf`` turns the model into a pandas UDF: rows travel to the
Python workers in Arrow batches and the model is loaded once per worker
process, not once per row.  Spark ML pipelines do not need this; they score
with ``PipelineModel.transform`` entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def score_with_udf(df: DataFrame, make_predict_fn: Callable, columns: list[str] | None = None,
                   batch_size: int = 4096, output: str = "prediction") -> DataFrame:
    """Every input column plus ``output``: the model applied to ``columns`` (default:
    all input columns, in order) as doubles.

    ``make_predict_fn`` is called once per worker and returns ``predict(*arrays)``,
    which maps one NumPy array per column to one array of predictions.  Rows
    with a NULL input get a NULL prediction; the model sees NaN for them.
    """
    cols = columns or df.columns
    udf = predict_batch_udf(make_predict_fn, return_type=DoubleType(), batch_size=batch_size)
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in cols]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return df.withColumn(output, F.when(complete, udf(*filled)))
