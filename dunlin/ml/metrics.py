"""Weighted classification metrics from one confusion matrix.

For each class ``c`` (the labels present): ``w = support / N``, precision
``p = TP / predicted`` (0 if never predicted), recall ``r = TP / support`` and
``f = 2pr / (p + r)`` (0 if both are 0).  Then ``f1 = sum(w f)``,
``weightedPrecision = sum(w p)``, ``weightedRecall = sum(w r)`` and
``accuracy = correct / N``; weighted recall always equals accuracy.  These
are the definitions of Spark's ``MulticlassClassificationEvaluator``.

The matrix is a grouped count (partial aggregation, one row per
label/prediction pair), so the metrics cost one pass over the predictions
whatever their number; the four metrics come from the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["f1", "weightedPrecision", "weightedRecall", "accuracy"]


def weighted_metrics(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """``(metric, value)`` rows for f1, weightedPrecision, weightedRecall and accuracy."""
    matrix = (predictions.select(F.col(label).cast("double").alias("l"), F.col(prediction).cast("double").alias("p"))
              .where(F.col("l").isNotNull() & F.col("p").isNotNull())
              .groupBy("l", "p").agg(F.count(F.lit(1)).alias("n")))
    per_label = matrix.groupBy("l").agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0)).alias("tp"))
    per_pred = matrix.groupBy(F.col("p").alias("l")).agg(F.sum("n").alias("predicted"))
    classes = per_label.join(per_pred, "l", "left").fillna(0, ["predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("support")
    scored = classes.select("support", "tp", precision.alias("pr"), recall.alias("rc"))
    f = F.when(F.col("pr") + F.col("rc") > 0, 2 * F.col("pr") * F.col("rc") / (F.col("pr") + F.col("rc"))).otherwise(0.0)
    total = F.sum("support")
    sums = scored.agg(
        (F.sum(F.col("support") * f) / total).alias("f1"),
        (F.sum(F.col("support") * F.col("pr")) / total).alias("weightedPrecision"),
        (F.sum(F.col("support") * F.col("rc")) / total).alias("weightedRecall"),
        (F.sum("tp") / total).alias("accuracy"))
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])))


def weighted_f1_by(predictions: DataFrame, keys: list[str], label: str, prediction: str = "prediction") -> DataFrame:
    """The weighted F1 of each group of ``keys``, as ``f1``, all groups in one pass."""
    matrix = (predictions.select(*keys, F.col(label).cast("double").alias("l"), F.col(prediction).cast("double").alias("p"))
              .where(F.col("l").isNotNull() & F.col("p").isNotNull())
              .groupBy(*keys, "l", "p").agg(F.count(F.lit(1)).alias("n")))
    # F1 of a class is 2 TP / (support + predicted), so a cell counts for its label and for its prediction.
    cells = matrix.select(*keys, "n", (F.col("l") == F.col("p")).alias("hit"),
                          F.inline(F.array(F.struct(F.col("l").alias("class"), F.lit(True).alias("own")),
                                           F.struct(F.col("p").alias("class"), F.lit(False).alias("own")))))
    classes = cells.groupBy(*keys, "class").agg(
        F.sum(F.when(F.col("own"), F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).alias("twice_hit"), F.sum("n").alias("both"))
    return classes.groupBy(*keys).agg(
        (F.sum(F.col("support") * F.col("twice_hit") / F.col("both")) / F.sum("support")).alias("f1"))


def weighted_metrics_sql(predictions_sql: str) -> str:
    """The same four metrics in plain SQL over a query with columns ``l`` (label)
    and ``p`` (prediction)."""
    return f"""
WITH d AS ({predictions_sql}),
m AS (SELECT CAST(l AS DOUBLE) AS l, CAST(p AS DOUBLE) AS p, count(*) AS n FROM d
      WHERE l IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2),
lab AS (SELECT l, sum(n) AS support, sum(CASE WHEN l = p THEN n ELSE 0 END) AS tp FROM m GROUP BY l),
prd AS (SELECT p AS l, sum(n) AS predicted FROM m GROUP BY p),
c AS (SELECT lab.l, lab.support, lab.tp, coalesce(prd.predicted, 0) AS predicted FROM lab LEFT JOIN prd ON lab.l = prd.l),
s AS (SELECT support, tp, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr, tp / support AS rc FROM c)
SELECT 'f1' AS metric, CAST(sum(support * CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) / sum(support) AS DOUBLE) AS value FROM s
UNION ALL SELECT 'weightedPrecision', CAST(sum(support * pr) / sum(support) AS DOUBLE) FROM s
UNION ALL SELECT 'weightedRecall', CAST(sum(support * rc) / sum(support) AS DOUBLE) FROM s
UNION ALL SELECT 'accuracy', CAST(sum(tp) / sum(support) AS DOUBLE) FROM s
"""
