"""Bot detection: train three tree families, keep the best, score sessions.

Training takes the labelled sessions, splits each class about 80/20 with a
seeded hash of the session id, and for decision trees, random forests and
gradient-boosted trees searches ``maxDepth x maxBins`` by mean weighted F1
over two hash folds of the training rows.  Each family's best setting is
refitted on all training rows and scored on the test rows; the family with
the highest test F1 (ties: dt, rf, gbt) is saved as a whole pipeline, with
its category indexing, to the model folder.

Choosing the family on the test rows makes the winner's test score slightly
optimistic; the cross-validated score of every setting is kept beside it.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.functions.stats import ratio
from dunlin.ml.models import (FAMILIES, classifier, f1_evaluator, fit_on_all, fold_parts, grid_search,
                              load_model, merged_vectors, save_model)
from dunlin.operators.sampling import hash_split
from dunlin.plans.sessions import CATEGORICAL, FEATURES, SPLIT_SEED, labelled
from dunlin.session import content_key, path_exists, work_path
from dunlin.sources.files import read_table, table_path

LABEL = "is_bot"
DEFAULT_GRID = {"maxDepth": [2, 5, 10], "maxBins": [10, 20, 40]}

SUMMARY_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()), T.StructField("f1", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()), T.StructField("max_bins", T.IntegerType()),
    T.StructField("is_best", T.BooleanType())])
GRID_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()), T.StructField("max_depth", T.IntegerType()),
    T.StructField("max_bins", T.IntegerType()), T.StructField("cv_f1", T.DoubleType())])


def split_sessions(sessions: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Labelled sessions marked ``train`` or ``test``: a column drawn from each row's own id, no join, no shuffle."""
    return hash_split(labelled(sessions), "session_id", [0.8, 0.2], seed, ["train", "test"])


def train(spark: SparkSession, sessions: DataFrame, model_path: str, grid: dict | None = None,
          seed: int = SPLIT_SEED, parallelism: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Search, select and save; returns (per-family summary, per-setting CV scores).

    Both small results are also saved next to the model (``summary``,
    ``grid_scores``) so scoring jobs and reports can reuse a finished search.
    """
    grid = grid or DEFAULT_GRID
    data = (split_sessions(sessions, seed).withColumn(LABEL, F.col(LABEL).cast("double"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    train_rows = data.where(F.col("split") == "train")
    test_rows = data.where(F.col("split") == "test")
    evaluator = f1_evaluator(LABEL)

    def search(family: str, vectors: dict):
        estimator = classifier(family, LABEL, seed)
        chosen, cv = grid_search(estimator, grid, vectors, LABEL, parallelism)
        model = fit_on_all(CATEGORICAL, FEATURES, estimator, chosen, train_rows, LABEL)
        f1 = evaluator.evaluate(model.transform(test_rows))
        best_tree = model.stages[-1]
        row = [family, float(f1), int(best_tree.getOrDefault("maxDepth")), int(best_tree.getOrDefault("maxBins"))]
        return row, [(family, int(s["maxDepth"]), int(s["maxBins"]), float(m)) for s, m in cv], model

    try:
        # The families' searches are independent, so they are submitted together:
        # the scheduler interleaves their jobs instead of idling between small ones.
        # They share the merged vectors of the folds.
        parts = fold_parts(train_rows, "session_id", seed + 1)
        with (merged_vectors(CATEGORICAL, FEATURES, parts, LABEL, grid["maxBins"]) as vectors,
              ThreadPoolExecutor(max_workers=len(FAMILIES)) as pool):
            results = list(pool.map(lambda family: search(family, vectors), FAMILIES))
    finally:
        data.unpersist()
    summary = [row for row, _, _ in results]
    scores = [s for _, family_scores, _ in results for s in family_scores]
    models = {row[0]: model for row, _, model in results}
    best = max(range(len(summary)), key=lambda i: (summary[i][1], -i))
    save_model(models[summary[best][0]], os.path.join(model_path, "model"))
    summary_df = spark.createDataFrame([tuple(r) + (i == best,) for i, r in enumerate(summary)], SUMMARY_SCHEMA)
    grid_df = spark.createDataFrame(scores, GRID_SCHEMA)
    summary_df.write.mode("overwrite").parquet(os.path.join(model_path, "summary"))
    grid_df.write.mode("overwrite").parquet(os.path.join(model_path, "grid_scores"))
    return summary_df, grid_df


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Model folder for the current content of the table ``sessions``, in the shared work folder."""
    return work_path(spark, "models", f"bots-{content_key(spark, table_path(data_dir, 'sessions'))}")


def trained_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> str:
    """The model folder for ``data_dir``, training first if no finished search is there."""
    path = model_path or default_model_path(spark, data_dir)
    if not path_exists(spark, os.path.join(path, "grid_scores", "_SUCCESS")):
        train(spark, read_table(spark, data_dir, "sessions"), path)
    return path


def train_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train and save the bot model; one row per family with its test F1."""
    path = model_path or default_model_path(spark, data_dir)
    summary, _ = train(spark, read_table(spark, data_dir, "sessions"), path)
    return summary


def grid_scores_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Cross-validated F1 of every family and setting of the search."""
    path = trained_model(spark, data_dir, model_path)
    return spark.read.parquet(os.path.join(path, "grid_scores"))


def score(model, sessions: DataFrame) -> DataFrame:
    """``(session_id, prediction)`` for every session, labelled or not."""
    return model.transform(sessions).select("session_id", "prediction")


def predict_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                result_dir: str | None = None) -> DataFrame:
    """Score every session with the saved model and overwrite the predictions."""
    path = trained_model(spark, data_dir, model_path)
    scored = score(load_model(os.path.join(path, "model")), read_table(spark, data_dir, "sessions"))
    out = result_dir or work_path(spark, "predictions", "bots")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def challenge_thresholds(scored: DataFrame, percents: tuple[int, ...] = tuple(range(10, 100, 10))) -> DataFrame:
    """For each threshold, how many bots and humans have at least that ``probability`` of being a bot.

    One aggregation counts all thresholds.  Precision and recall over nothing are NULL.
    """
    bot = F.col(LABEL) == 1
    counts = scored.agg(F.count_if(bot).alias("bots"), *[
        F.count_if((F.col("probability") >= percent / 100) & who).alias(f"{name}_{percent}")
        for percent in percents for name, who in [("bots", bot), ("humans", ~bot)]])
    rows = F.array(*[F.struct(F.lit(percent).alias("threshold_percent"), F.col(f"bots_{percent}").alias("bots_challenged"),
                              F.col(f"humans_{percent}").alias("humans_challenged")) for percent in percents])
    challenged = F.col("bots_challenged") + F.col("humans_challenged")
    return counts.select("bots", F.inline(rows)).select(
        "threshold_percent", challenged.alias("challenged"), "bots_challenged", "humans_challenged",
        ratio(F.col("bots_challenged"), challenged).alias("precision"),
        ratio(F.col("bots_challenged"), F.col("bots")).alias("recall"))


def challenge_thresholds_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Thresholds on the sessions that the saved model's training held out (trained first if absent)."""
    model = load_model(os.path.join(trained_model(spark, data_dir, model_path), "model"))
    held_out = split_sessions(read_table(spark, data_dir, "sessions")).where(F.col("split") == "test")
    return challenge_thresholds(model.transform(held_out).select(
        LABEL, vector_to_array("probability")[1].alias("probability")))
