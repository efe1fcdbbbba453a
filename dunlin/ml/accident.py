"""Accident risk: a boosted-tree classifier tuned on a holdout, its run log and scoring.

Training drops rows with a missing numeric feature, indexes ``sex`` and
``car_class`` by falling frequency on the training rows (NULL or unseen
values take an extra index), assembles the seven features in order, and
searches ``maxDepth x maxIter x maxBins`` by weighted F1 on a seeded 80/20
hash holdout of the training rows.  The chosen setting is refitted on all
training rows and evaluated on the test set.

The tracked run also saves the fitted pipeline and appends its parameters and
metrics, one ``(run_id, kind, key, value)`` row each, to a Parquet run log.

``train_job`` and ``train_tracked_job`` train on every call.  A finished search
is kept in the shared work folder under a name that depends on the content of
both driver tables, so ``grid_scores_job`` reads its scores only while the
tables are unchanged.  The search is seeded and hash-split, so rerunning it
gives the same result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunlin.ml.metrics import weighted_metrics
from dunlin.ml.models import (classifier, fit_on_all, grid_search, holdout_part, load_model, merged_vectors,
                              save_model)
from dunlin.operators.ranking import equal_band, ranked
from dunlin.plans.drivers import CATEGORICAL, FEATURES, LABEL, NUMERIC, read_drivers
from dunlin.session import content_key, path_exists, work_path
from dunlin.sources.files import table_path, written_once
from dunlin.sources.schemas import DRIVER_COLUMNS

SEED = 42
DEFAULT_GRID = {"maxDepth": [3, 5], "maxIter": [20, 30], "maxBins": [16, 32]}
# The input and feature columns the run log records.
INPUT_COLUMNS = ["age", "sex", "car_class", "driving_experience", "speeding_penalties", "parking_penalties",
                 "total_car_accident", "has_car_accident"]
FEATURE_NAMES = ["age", "sex_index", "car_class_index", "driving_experience", "speeding_penalties",
                 "parking_penalties", "total_car_accident"]

GRID_SCHEMA = T.StructType([
    T.StructField("max_depth", T.IntegerType()), T.StructField("max_iter", T.IntegerType()),
    T.StructField("max_bins", T.IntegerType()), T.StructField("holdout_f1", T.DoubleType())])
LOG_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ["run_id", "kind", "key", "value"]])


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows whose numeric features are all present."""
    cond = F.lit(True)
    for c in NUMERIC:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def train(spark: SparkSession, train_df: DataFrame, test_df: DataFrame, grid: dict | None = None,
          seed: int = SEED, parallelism: int | None = None):
    """Holdout search, refit, test metrics.

    Returns (model, chosen setting, test metrics frame, holdout scores frame).
    """
    grid = grid or DEFAULT_GRID
    estimator = classifier("gbt", LABEL, seed)
    rows = complete_rows(train_df).withColumn(LABEL, F.col(LABEL).cast("double"))
    parts = holdout_part(rows, "driver_id", seed)
    with merged_vectors(CATEGORICAL, FEATURES, parts, LABEL, grid["maxBins"]) as vectors:
        chosen, scores = grid_search(estimator, grid, vectors, LABEL, parallelism)
    model = fit_on_all(CATEGORICAL, FEATURES, estimator, chosen, rows, LABEL)
    predictions = model.transform(complete_rows(test_df))
    metrics = weighted_metrics(predictions, LABEL)
    grid_df = spark.createDataFrame(
        [(int(s["maxDepth"]), int(s["maxIter"]), int(s["maxBins"]), float(f1)) for s, f1 in scores], GRID_SCHEMA)
    return model, chosen, metrics, grid_df


def drivers_key(spark: SparkSession, data_dir: str) -> str:
    """Name of the current content of the two driver tables."""
    return content_key(spark, table_path(data_dir, "drivers_train"), table_path(data_dir, "drivers_test"))


def run_search(spark: SparkSession, data_dir: str):
    """Run the search and keep its holdout scores; returns (model, chosen setting, test metrics)."""
    path = work_path(spark, "models", f"accident-search-{drivers_key(spark, data_dir)}")
    model, chosen, metrics, grid_df = train(spark, *read_drivers(spark, data_dir))
    grid_df.write.mode("overwrite").parquet(path)
    return model, chosen, written_once(metrics)


def train_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Four test metrics of the newly tuned model; saves the model when given a path."""
    model, _, metrics = run_search(spark, data_dir)
    if model_path:
        save_model(model, model_path)
    return metrics


def grid_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout F1 of every setting of the search over the current driver tables."""
    path = work_path(spark, "models", f"accident-search-{drivers_key(spark, data_dir)}")
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        run_search(spark, data_dir)
    return spark.read.parquet(path)


#: What the run log says about a stage, and the parameters that may hold it.
LOGGED_PARAMS = {"input": ("inputCols", "inputCol"), "output": ("outputCols", "outputCol"),
                 "features": ("featuresCol",), "label": ("labelCol",)}


def _declared(stage, names: tuple[str, ...]) -> str | None:
    """The value of the first of ``names`` that the stage declares and has a value for."""
    values = (stage.getOrDefault(n) for n in names if stage.hasParam(n) and stage.isDefined(n))
    value = next(values, None)
    return ",".join(value) if isinstance(value, list) else value


def stage_params(model) -> list[tuple[str, str]]:
    """Kind and description of each fitted stage, and the columns that it declares, whatever its type."""
    facts = [(f"stage_{i}{suffix}", value) for i, stage in enumerate(model.stages) for suffix, value in [
        ("", type(stage).__name__), ("_type", str(stage)),
        *((f"_{key}", _declared(stage, names)) for key, names in LOGGED_PARAMS.items())]]
    return [(key, value) for key, value in facts if value is not None]


def record_run(spark: SparkSession, model, chosen: dict, metrics: DataFrame, model_path: str,
               log_path: str) -> DataFrame:
    """Save the pipeline (overwriting) and append the run's report to the log."""
    save_model(model, model_path)
    run_id = uuid.uuid4().hex
    params = [("maxDepth", str(chosen["maxDepth"])), ("maxIter", str(chosen["maxIter"])),
              ("maxBins", str(chosen["maxBins"])), ("target", LABEL), ("features", ",".join(FEATURE_NAMES)),
              ("input_columns", ",".join(INPUT_COLUMNS))] + stage_params(model)
    param_rows = spark.createDataFrame([(run_id, "param", k, v) for k, v in params], LOG_SCHEMA)
    metric_rows = metrics.select(F.lit(run_id).alias("run_id"), F.lit("metric").alias("kind"),
                                 F.col("metric").alias("key"), F.col("value").cast("string").alias("value"))
    param_rows.unionByName(metric_rows).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path).where(F.col("run_id") == run_id)


def tracked_run(spark: SparkSession, train_df: DataFrame, test_df: DataFrame, model_path: str,
                log_path: str) -> DataFrame:
    """Train, save the pipeline (overwriting) and append the run's report to the log."""
    model, chosen, metrics, _ = train(spark, train_df, test_df)
    return record_run(spark, model, chosen, metrics, model_path, log_path)


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Model folder for the current content of the driver tables, in the shared work folder."""
    return work_path(spark, "models", f"accident-{drivers_key(spark, data_dir)}")


def train_tracked_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      log_path: str | None = None) -> DataFrame:
    """Train anew; the model goes to ``model_path``, the report to the run log."""
    model, chosen, metrics = run_search(spark, data_dir)
    return record_run(spark, model, chosen, metrics, model_path or default_model_path(spark, data_dir),
                      log_path or work_path(spark, "runs", "accident"))


def score(model, drivers: DataFrame, with_probability: bool = False) -> DataFrame:
    """Every input column plus ``prediction`` (and, if asked, ``probability`` of an
    accident); NULL when a numeric feature is missing."""
    complete = F.lit(True)
    for c in NUMERIC:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(drivers)
    extra = [F.when(complete, vector_to_array("probability")[1]).alias("probability")] if with_probability else []
    return scored.select(*drivers.columns, F.when(complete, F.col("prediction")).alias("prediction"), *extra)


def stored_model(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """A stored model version, trained first if absent."""
    path = model_path or default_model_path(spark, data_dir)
    if not path_exists(spark, os.path.join(path, "metadata", "_SUCCESS")):
        train_tracked_job(spark, data_dir, path)
    return load_model(path)


def score_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
              result_dir: str | None = None) -> DataFrame:
    """Score the test drivers with a stored model version (trained first if absent)."""
    _, test_df = read_drivers(spark, data_dir)
    scored = score(stored_model(spark, data_dir, model_path), test_df.select(*DRIVER_COLUMNS))
    out = result_dir or work_path(spark, "predictions", "accident")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def risk_bands(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Drivers with a ``probability`` in equal bands of rising risk, each with its predicted and actual accidents.

    Ties are ordered by ``driver_id``; drivers without a probability are left out.
    """
    drivers = ranked(scored.where(F.col("probability").isNotNull()).select("driver_id", "probability", LABEL),
                     ["probability", "driver_id"])
    probability = F.col("probability")
    return (drivers.groupBy(equal_band(F.col("position"), F.col("total"), bands).alias("band"))
            .agg(F.count(F.lit(1)).alias("drivers"), F.min(probability).alias("min_probability"),
                 F.max(probability).alias("max_probability"), F.avg(probability).alias("mean_probability"),
                 F.count_if(F.col(LABEL) == 1).alias("accidents"))
            .withColumn("accident_rate", F.col("accidents") / F.col("drivers")))


def risk_bands_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Risk bands of the test drivers under a stored model version (trained first if absent)."""
    _, test_df = read_drivers(spark, data_dir)
    return risk_bands(score(stored_model(spark, data_dir, model_path), test_df, with_probability=True))
