"""Suspect bot labels, the worth of driver traits, and changes between two versions of a table."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from dunlin.ml import importance, label_review
from dunlin.ml.metrics import weighted_f1_by, weighted_metrics
from dunlin.ml.models import build_pipeline
from dunlin.operators.versions import version_changes
from dunlin.plans.drivers import CATEGORICAL, FEATURES, LABEL, read_drivers
from dunlin.sources.files import read_table


def test_switched_labels_are_suspect(spark, sf001):
    """The labels of 2% of the sessions are switched for the test."""
    sessions = read_table(spark, sf001, "sessions").where("is_bot IS NOT NULL")
    switched = F.pmod(F.xxhash64("session_id", F.lit(5)), F.lit(50)) == 0
    wrong = sessions.withColumn("is_bot", F.when(switched, 1 - F.col("is_bot")).otherwise(F.col("is_bot")))
    found = label_review.label_review(wrong).withColumn("switched", switched)
    assert found.select("session_id").distinct().count() == sessions.count() == found.count()
    share = {r.switched: r.share for r in found.groupBy("switched").agg(
        F.avg(F.col("is_suspect").cast("int")).alias("share")).collect()}
    assert share[True] > 5 * share[False] and share[False] < 0.2
    assert found.where("label_probability NOT BETWEEN 0 AND 1").count() == 0


def test_few_sessions(spark, sf0001):
    sessions = read_table(spark, sf0001, "sessions")
    assert label_review.label_review(sessions.limit(0)).count() == 0
    humans = label_review.label_review(sessions.where("is_bot = 0").limit(30)).collect()
    assert len(humans) == 30 and not any(r.is_suspect for r in humans)


def test_worth_of_traits(spark, sf0001):
    train, test = read_drivers(spark, sf0001)
    test = test.dropna().withColumn("sex", F.lit("male"))
    tree = DecisionTreeClassifier(labelCol=LABEL, maxDepth=4, seed=1)
    model = build_pipeline(CATEGORICAL, FEATURES, tree).fit(train.dropna())
    found = {r.feature: r for r in importance.feature_importance(
        model, test, "driver_id", importance.TRAITS, LABEL).collect()}
    assert set(found) == set(importance.TRAITS) and len({r.f1 for r in found.values()}) == 1
    predictions = model.transform(test)
    f1 = weighted_metrics(predictions, LABEL).where("metric = 'f1'").first().value
    assert found["age"].f1 == pytest.approx(f1) == weighted_f1_by(predictions, [], LABEL).first().f1
    assert found["sex"].f1_drop == 0
    assert max(r.f1_drop for r in found.values()) > 0


def test_values_are_dealt_out_once(spark):
    rows = spark.range(500).select(F.col("id").alias("key"), F.when(F.col("id") > 9, F.col("id")).alias("value"))
    dealt = importance.dealt_anew(rows, "key", ["value"], 1).select("key", "dealt.value").collect()
    assert sorted(r.key for r in dealt) == list(range(500))
    assert sorted(r.value or 0 for r in dealt) == [0] * 10 + list(range(10, 500))
    assert sum(r.key == r.value for r in dealt) < 10


def test_version_changes(spark):
    schema = "id long, `a.b` string, n double"
    old = spark.createDataFrame([(1, "x", 1.0), (2, None, None), (3, "X", 2.0), (4, "y", None)], schema)
    new = spark.createDataFrame([(5, None, None), (4, None, 0.0), (3, "x", 2.0), (2, None, None)], schema)
    assert sorted(map(tuple, version_changes(old, new, "id").collect())) == [
        (1, "removed", None), (3, "changed", "a.b"), (4, "changed", "a.b,n"), (5, "added", None)]
    assert sorted(map(tuple, version_changes(new, old, "id").collect())) == [
        (1, "added", None), (3, "changed", "a.b"), (4, "changed", "a.b,n"), (5, "removed", None)]
    assert version_changes(old, old, "id").count() == 0
