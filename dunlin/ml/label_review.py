"""Sessions whose bot label is probably wrong.

A detector that has seen a wrong label tends to repeat it.  So the labelled
sessions are dealt into folds, and those of each fold are judged by a forest
fitted on the other folds only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.ml.models import build_pipeline, classifier, estimator_params, fold_parts
from dunlin.plans.sessions import CATEGORICAL, FEATURES, SPLIT_SEED, labelled
from dunlin.sources.files import read_table, written_once

LABEL = "is_bot"
FOREST = {"maxDepth": 8, "numTrees": 40, "minInstancesPerNode": 5}
#: Tells the forest that there are two classes, also where one has no session.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "name": LABEL, "vals": ["0", "1"]}}


def label_review(sessions: DataFrame, folds: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Every labelled session with the probability of its own label; below one half it is suspect.

    A session that no other fold can judge, because they are empty, gets 0.5.
    """
    numbers = [c for c in FEATURES if not c.endswith("_index")]
    rows = written_once(labelled(sessions).select("session_id", *CATEGORICAL, *numbers, LABEL))
    target = F.col(LABEL).cast("double").alias("target", metadata=_TWO_CLASSES)
    forest = classifier("rf", "target", seed)
    pipeline = build_pipeline(CATEGORICAL, FEATURES, forest)

    def judged(others: DataFrame, fold: DataFrame) -> DataFrame:
        if others.isEmpty():
            return fold.select("session_id", LABEL, F.lit(0.5).alias("bot"))
        model = pipeline.fit(others.select("*", target), estimator_params(forest, FOREST))
        return model.transform(fold).select("session_id", LABEL, vector_to_array("probability")[1].alias("bot"))

    scored = reduce(DataFrame.unionAll, [judged(*part) for part in fold_parts(rows, "session_id", seed, folds)])
    own = F.when(F.col(LABEL) == 1, F.col("bot")).otherwise(1 - F.col("bot"))
    return scored.select("session_id", LABEL, own.alias("label_probability"), (own < 0.5).alias("is_suspect"))


def label_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_review(read_table(spark, data_dir, "sessions"))
