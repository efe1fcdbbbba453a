"""Tree-model pipelines and seeded parameter searches.

A pipeline is two category indexers, an assembler of the ordered feature
columns and one classifier.  Searches are reproducible whatever the
partitioning: folds and holdouts are hash draws of a row key (never
``randomSplit``), and every estimator gets an explicit seed.  The many fits of a
search read cached vectors; in large tables, rows that a tree cannot tell apart are
merged and weighted, so their cost follows the number of different rows; a forest draws
its samples from the merged rows.  The chosen setting is fitted on all rows, in large
tables merged as well; the saved pipeline then sorts numbers into the same bins.  The fits of a grid run ``parallelism`` at a time, each fit itself
distributed by Spark ML (split statistics are aggregated on the executors, the
driver only picks splits).
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import fmean

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassificationModel, GBTClassifier,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Bucketizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.operators.sampling import hash_fold, hash_split

FAMILIES = ["dt", "rf", "gbt"]
ROWS_IN_TASK = 200_000


def classifier(family: str, label: str, seed: int):
    """An untuned classifier of a tree family: dt, rf or gbt."""
    common = dict(labelCol=label, featuresCol="features", seed=seed)
    if family == "dt":
        return DecisionTreeClassifier(**common)
    if family == "rf":
        return RandomForestClassifier(**common)
    if family == "gbt":
        return GBTClassifier(**common)
    raise ValueError(f"unknown family {family!r}")


def feature_stages(categorical: list[str], feature_order: list[str], handle_invalid: str = "keep") -> list:
    """Indexers for ``categorical`` (``<c>_index``) and an assembler of ``feature_order``
    (which names the index columns where they go).

    With ``handle_invalid='keep'`` unseen or NULL categories take an extra index
    (which must still fit in ``maxBins``) and NULL numbers become NaN instead of
    failing the job; ``'error'`` fails on them and ``'skip'`` drops their rows.
    """
    indexer = StringIndexer(inputCols=categorical, outputCols=[f"{c}_index" for c in categorical],
                            handleInvalid=handle_invalid, stringOrderType="frequencyDesc")
    return [indexer, VectorAssembler(inputCols=feature_order, outputCol="features", handleInvalid=handle_invalid)]


def build_pipeline(categorical: list[str], feature_order: list[str], estimator,
                   handle_invalid: str = "keep") -> Pipeline:
    """The ``feature_stages`` followed by ``estimator``."""
    return Pipeline(stages=[*feature_stages(categorical, feature_order, handle_invalid), estimator])


def fit_parallelism(spark, fits: int, requested: int | None = None) -> int:
    """How many of a search's ``fits`` run at once: as requested, else as many as the cluster has task slots."""
    if requested:
        return requested
    return max(1, min(fits, spark.sparkContext.defaultParallelism))


def f1_evaluator(label: str, metric: str = "f1") -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction", metricName=metric)


def fold_parts(train: DataFrame, key: str, seed: int, folds: int = 2) -> list[tuple[DataFrame, DataFrame]]:
    """For each hash fold of ``key``: the rows outside it and the rows in it."""
    fold = hash_fold(F.col(key), seed, folds)
    return [(train.where(fold != k), train.where(fold == k)) for k in range(folds)]


def holdout_part(train: DataFrame, key: str, seed: int, train_ratio: float = 0.8) -> list[tuple[DataFrame, DataFrame]]:
    """A seeded ``train_ratio`` share of the rows, and the rest."""
    split = hash_split(train, key, [train_ratio, 1 - train_ratio], seed, ["fit", "holdout"])
    return [(split.where(F.col("split") == "fit"), split.where(F.col("split") == "holdout"))]


def bin_edges(rows: DataFrame, columns: list[str], bins: list[int]) -> dict[int, list[list[float]]]:
    """For each number of ``bins``, the inner edges of that many bins at most for each numeric column.

    A column with no more values than bins has one for each value; others have bins of about equal size.
    """
    most = max(bins)
    counts = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    few = [c for c in columns if counts[c] <= 2 * most]
    found = rows.agg(F.lit(0), *[F.collect_set(F.col(c).cast("double")).alias(c) for c in few]).first()
    values = {c: sorted(found[c]) for c in few}

    def edges(column: str, quantiles: list[float], number: int) -> list[float]:
        if column in values and len(values[column]) <= number:
            quantiles = [(low + high) / 2 for low, high in itertools.pairwise(values[column])]
        return sorted(set(quantiles)) or [0.0]

    places = sorted({k / number for number in bins for k in range(1, number)})
    quantiles = [dict(zip(places, found)) for found in rows.approxQuantile(columns, places, 0.1 / most)]
    return {number: [edges(c, [found[k / number] for k in range(1, number) if found], number)
                     for c, found in zip(columns, quantiles)] for number in set(bins)}


def binning(numeric: list[str], edges: list[list[float]]) -> Bucketizer:
    """Sorts each numeric column into the bins between its inner ``edges``, as ``<c>_bin``."""
    return Bucketizer(inputCols=numeric, outputCols=[f"{c}_bin" for c in numeric], handleInvalid="keep",
                      splitsArray=[[-math.inf, *inner, math.inf] for inner in edges])


def merged_rows(binned: DataFrame, numeric: list[str], feature_order: list[str], label: str,
                weight: Column | None = None) -> DataFrame:
    """Rows that agree in all bins, categories and the label as one, with their number (or their ``weight``) added up."""
    # The cast makes a bin a number again; as a category it would lose its order.
    columns = [F.col(f"{c}_bin").cast("int").alias(c) if c in numeric else F.col(c) for c in feature_order]
    weight = F.lit(1.0) if weight is None else weight
    return binned.select(*columns, label, weight.alias("weight")).groupBy(*feature_order, label).agg(
        F.sum("weight").alias("weight"))


def in_finest_bins(rows: DataFrame, numeric: list[str], feature_order: list[str], label: str,
                   edges: dict[int, list[list[float]]]) -> DataFrame:
    """Rows merged as far as no number of bins in ``edges`` tells them apart, each number as its bin's lower edge."""
    finest = [sorted(set(itertools.chain(*found))) for found in zip(*edges.values())]
    merged = merged_rows(binning(numeric, finest).transform(rows), numeric, feature_order, label)
    # NaN has a bin of its own after the last one, and NULL stays NULL.
    lower = {c: F.get(F.array(*map(F.lit, [-math.inf, *inner, math.nan])), F.col(c)).alias(c)
             for c, inner in zip(numeric, finest)}
    return merged.select(*[lower.get(c, c) for c in feature_order], label, "weight")


def fit_on_all(categorical: list[str], feature_order: list[str], estimator, setting: dict, rows: DataFrame,
               label: str) -> PipelineModel:
    """The pipeline with a ``setting`` of ``estimator``, fitted on all ``rows``, merged if they don't fit in one task."""
    total = rows.count()
    if total <= ROWS_IN_TASK:
        return build_pipeline(categorical, feature_order, estimator).fit(rows, estimator_params(estimator, setting))
    indexer, assembler = feature_stages(categorical, feature_order)
    numeric = [c for c in feature_order if c not in indexer.getOutputCols()]
    indexed = indexer.fit(rows)
    binned = binning(numeric, bin_edges(rows, numeric, [setting["maxBins"]])[setting["maxBins"]])
    merged = merged_rows(binned.transform(indexed.transform(rows)), numeric, feature_order, label)
    if estimator.hasParam("bootstrap"):
        # A forest draws rows by chance, so one that stands for many is several again.
        parts = F.ceil(F.col("weight") * ROWS_IN_TASK / total).cast("int")
        merged = merged.select(*feature_order, label, (F.col("weight") / parts).alias("weight"),
                               F.explode(F.sequence(F.lit(1), parts)).alias("part"))
    merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        few = merged.coalesce(-(-merged.count() // ROWS_IN_TASK) or 1)
        model = estimator.fit(assembler.transform(few), estimator_params(estimator, setting | {"weightCol": "weight"}))
    finally:
        merged.unpersist()
    bins = [f"{c}_bin" if c in numeric else c for c in feature_order]
    return PipelineModel([indexed, binned, assembler.copy({assembler.inputCols: bins}), model])


@contextmanager
def merged_vectors(categorical: list[str], feature_order: list[str], parts: list[tuple[DataFrame, DataFrame]],
                   label: str, bins: list[int]) -> Iterator[dict[int, list[tuple[DataFrame, DataFrame]]]]:
    """Each part's cached rows as ``features``, ``label`` and ``weight``, for each number of ``bins``.

    A tree tells numbers apart only by the bin they fall in, so rows that agree in
    all bins, categories and the label are one row that weighs as much as they do.
    A part whose first rows fit in one task keeps all its rows as they are.
    The bins and the indices of the categories are those of the part's first rows.
    """
    indexer, assembler = feature_stages(categorical, feature_order)
    numeric = [c for c in feature_order if c not in indexer.getOutputCols()]
    merged: dict[int, list[tuple[DataFrame, DataFrame]]] = {number: [] for number in bins}
    cached: list[DataFrame] = []

    def kept(rows: DataFrame) -> DataFrame:
        cached.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        return rows

    def vectors(rows: DataFrame) -> DataFrame:
        kept(rows)
        # Many fits run at once, each with many short jobs: a few large tasks for each keep the cores busy.
        few = rows.coalesce(-(-rows.count() // ROWS_IN_TASK) or 1)
        return assembler.transform(few).select("features", label, "weight")

    try:
        for part in parts:
            indexed = indexer.fit(part[0])
            # All passes over a part read these columns, so that its folds and categories are worked out once.
            own = [kept(indexed.transform(rows).select(*feature_order, label)) for rows in part]
            if own[0].count() <= ROWS_IN_TASK:
                single = tuple(vectors(rows.withColumn("weight", F.lit(1.0))) for rows in own)
                for number in merged:
                    merged[number].append(single)
                continue
            edges = bin_edges(own[0], numeric, bins)
            fine = [kept(in_finest_bins(rows, numeric, feature_order, label, edges)) for rows in own]
            for number, inner in edges.items():
                merged[number].append(tuple(vectors(merged_rows(
                    binning(numeric, inner).transform(rows), numeric, feature_order, label, F.col("weight"))) for rows in fine))
            for rows in own:
                rows.unpersist()
        yield merged
    finally:
        for counts in cached:
            counts.unpersist()


def first_trees(model: GBTClassificationModel, number: int, rows: DataFrame) -> DataFrame:
    """Add the ``prediction`` that a boosted model gave when it had only its first ``number`` trees."""
    columns = [f"_tree_{k}" for k in range(number)]
    for column, tree in zip(columns, model.trees):
        rows = tree.setPredictionCol(column).transform(rows)
    margin = functools.reduce(operator.add, [F.col(c) * w for c, w in zip(columns, model.treeWeights)])
    return rows.withColumn("prediction", (margin > 0).cast("double")).drop(*columns)


def grid_search(estimator, grid: dict[str, list], vectors: dict[int, list[tuple[DataFrame, DataFrame]]], label: str,
                parallelism: int | None = None) -> tuple[dict, list[tuple[dict, float]]]:
    """Fit every setting of the Cartesian ``grid`` (param name -> values) on the first rows of
    each part of ``merged_vectors`` for its ``maxBins`` and score weighted F1 on the second.

    Boosting adds tree after tree, so settings that differ only in ``maxIter`` share the
    fit of the longest one, of which the others are the first trees.

    Returns the best setting (first in grid order on ties) and ``[(setting, mean F1)]``.
    """
    settings = [dict(zip(grid, combo)) for combo in itertools.product(*grid.values())]
    evaluator = f1_evaluator(label).setWeightCol("weight")

    longest = max(grid.get("maxIter", [0]))
    shared = [s for s in settings if s.get("maxIter", 0) == longest]

    def score(fit: DataFrame, rest: DataFrame, setting: dict) -> dict[int, float]:
        """F1 by number of iterations."""
        model = estimator.fit(fit, estimator_params(estimator, setting | {"weightCol": "weight"}))
        return {n: evaluator.evaluate(model.transform(rest) if n == longest else first_trees(model, n, rest))
                for n in grid.get("maxIter", [0])}

    parts = len(next(iter(vectors.values())))
    spark = next(iter(vectors.values()))[0][0].sparkSession
    with ThreadPoolExecutor(max_workers=fit_parallelism(spark, len(shared) * parts, parallelism)) as pool:
        fits = [(s, [pool.submit(score, *part, s) for part in vectors[s["maxBins"]]]) for s in shared]
        found = [(s, [fit.result() for fit in folds]) for s, folds in fits]
    scores = [next(fmean(f1[s.get("maxIter", 0)] for f1 in folds) for longer, folds in found
                   if s | {"maxIter": 0} == longer | {"maxIter": 0}) for s in settings]
    best = max(range(len(settings)), key=lambda i: (scores[i], -i))
    return settings[best], list(zip(settings, scores))


def estimator_params(estimator, setting: dict) -> dict:
    """A setting by parameter name as the parameter map that ``fit`` takes."""
    return {estimator.getParam(name): value for name, value in setting.items()}


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, replacing whatever model was at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
