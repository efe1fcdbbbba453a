"""How much each input column contributes to a fitted classifier.

A column's values are dealt out anew among the rows, which breaks their tie to
the label and leaves everything else as it was.  The model isn't fitted again;
what its score loses is what the column was worth to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.ml.accident import SEED, complete_rows, stored_model
from dunlin.ml.metrics import weighted_f1_by
from dunlin.operators.ranking import ranked
from dunlin.plans.drivers import LABEL, read_drivers
from dunlin.sources.files import written_once

TRAITS = ["age", "sex", "car_class", "driving_experience", "speeding_penalties", "parking_penalties",
          "total_car_accident"]


def dealt_anew(rows: DataFrame, key: str, columns: list[str], seed: int) -> DataFrame:
    """``key`` and, as ``dealt``, the ``columns`` of another row, each row's values being given once.

    The rows are put in two random orders, and each takes the values of the row at
    its place in the other.
    """
    takers = ranked(rows.select(key, F.xxhash64(key, F.lit(2 * seed)).alias("draw")), ["draw", key])
    givers = ranked(rows.select(key, F.xxhash64(key, F.lit(2 * seed + 1)).alias("draw"),
                                F.struct(*columns).alias("dealt")), ["draw", key])
    return takers.select(key, "position").join(givers.select("position", "dealt"), "position").drop("position")


def feature_importance(model, rows: DataFrame, key: str, columns: list[str], label: str, runs: int = 5,
                       seed: int = SEED) -> DataFrame:
    """Per column: the weighted F1 on ``rows``, its mean over ``runs`` shuffles of the column, and the drop.

    ``key`` is unique.  All shuffles of all columns are scored in one pass.
    """
    rows = written_once(rows.select(key, *columns, label))

    def shuffled(run: int) -> DataFrame:
        joined = rows.join(dealt_anew(rows, key, columns, seed + run), key)
        variants = [F.struct(F.lit(moved).alias("feature"), *[
            (F.col("dealt")[c] if c == moved else F.col(c)).alias(c) for c in columns]) for moved in columns]
        return joined.select(F.lit(run).alias("run"), label, F.inline(F.array(*variants)))

    scores = weighted_f1_by(model.transform(reduce(DataFrame.unionByName, map(shuffled, range(runs)))),
                            ["feature", "run"], label).withColumnRenamed("f1", "run_f1")
    whole = weighted_f1_by(model.transform(rows), [], label).first()
    # The mean of the drops, not the drop of the mean: a column without effect gets exactly 0.
    f1 = F.lit(whole["f1"]).cast("double")
    return (scores.groupBy("feature").agg(F.avg(f1 - F.col("run_f1")).alias("f1_drop"))
            .select("feature", f1.alias("f1"), (f1 - F.col("f1_drop")).alias("shuffled_f1"), "f1_drop"))


def feature_importance_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """What each driver trait is worth to the stored accident model (trained first if absent), on the test drivers."""
    _, test = read_drivers(spark, data_dir)
    return feature_importance(stored_model(spark, data_dir, model_path), complete_rows(test), "driver_id", TRAITS, LABEL)
