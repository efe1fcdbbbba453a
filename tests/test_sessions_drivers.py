"""Session and driver jobs against SQL; feature vectors against a direct computation."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from dunlin.ml.metrics import weighted_metrics
from dunlin.plans import drivers, sessions
from dunlin.sources.files import read_table
from tests.oracle import check_against_sql

EXACT = [
    (sessions.category_index_job, sessions.CATEGORY_INDEX_SQL),
    (sessions.rule_metrics_job, sessions.RULE_METRICS_SQL),
    (sessions.bot_rate_job, sessions.BOT_RATE_SQL),
    (sessions.quality_report_job, sessions.QUALITY_REPORT_SQL),
    (sessions.stratified_split_job, sessions.STRATIFIED_SPLIT_SQL),
    (drivers.accident_rate_job, drivers.ACCIDENT_RATE_SQL),
    (drivers.quality_report_job, drivers.QUALITY_REPORT_SQL),
    (drivers.rule_metrics_job, drivers.RULE_METRICS_SQL),
    (sessions.feature_vectors_job, sessions.FEATURE_VECTORS_SQL),
    (drivers.feature_vectors_job, drivers.FEATURE_VECTORS_SQL),
    (drivers.feature_drift_job, drivers.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__module__ + "." + j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), data_dir, sql, rel=1e-9)


def test_metrics_worked_example(spark):
    # TN 3, FP 1, FN 2, TP 1
    rows = [(0, 0.0)] * 3 + [(0, 1.0)] + [(1, 0.0)] * 2 + [(1, 1.0)]
    df = spark.createDataFrame(rows, "label int, prediction double")
    got = {r.metric: r.value for r in weighted_metrics(df, "label").collect()}
    assert got["f1"] == pytest.approx(0.552381, abs=1e-6)
    assert got["weightedPrecision"] == pytest.approx(0.557143, abs=1e-6)
    assert got["weightedRecall"] == pytest.approx(0.571429, abs=1e-6)
    assert got["accuracy"] == pytest.approx(0.571429, abs=1e-6)


def test_metrics_equal_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    rows = [(0, 0.0), (0, 0.0), (1, 0.0), (1, 0.0), (2, 2.0), (2, 0.0), (0, 2.0)]
    df = spark.createDataFrame(rows, "label int, prediction double")
    got = {r.metric: r.value for r in weighted_metrics(df, "label").collect()}
    for m in ["f1", "weightedPrecision", "weightedRecall", "accuracy"]:
        want = MulticlassClassificationEvaluator(labelCol="label", metricName=m).evaluate(df)
        assert got[m] == pytest.approx(want, rel=1e-12)


def test_split_is_stratified_and_stable(spark, sf001):
    rows = sessions.stratified_split_job(spark, sf001).collect()
    by_class = Counter((r.is_bot, r.split) for r in rows)
    for label in (0, 1):
        n = by_class[(label, "train")] + by_class[(label, "test")]
        assert abs(by_class[(label, "train")] - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        again = sessions.stratified_split_job(spark, sf001).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == sorted(again)


def _index(values):
    counts = Counter(v for v in values if v is not None)
    order = sorted(counts, key=lambda v: (-counts[v], v.encode()))
    return {v: i for i, v in enumerate(order)}, len(order)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_vectors(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = read_table(spark, data_dir, "sessions").collect()
    plat, kp = _index([r.platform for r in rows])
    user, ku = _index([r.user_type for r in rows])
    want = {r.session_id: [float(r.duration), float(r.item_info_events), float(r.select_item_events),
                           float(r.make_order_events), float(r.events_per_min),
                           float(plat.get(r.platform, kp)), float(user.get(r.user_type, ku))] for r in rows}
    got = {r.session_id: list(r.features) for r in sessions.feature_vectors_job(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_driver_vectors(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    train = read_table(spark, data_dir, "drivers_train").collect()
    test = read_table(spark, data_dir, "drivers_test").collect()
    sex, ks = _index([r.sex for r in train])
    car, kc = _index([r.car_class for r in train])

    def vec(r):
        return [None if r.age is None else float(r.age), float(sex.get(r.sex, ks)), float(car.get(r.car_class, kc)),
                float(r.driving_experience), float(r.speeding_penalties), float(r.parking_penalties),
                float(r.total_car_accident)]
    want = {r.driver_id: ("train", vec(r), r.has_car_accident) for r in train}
    want |= {r.driver_id: ("test", vec(r), r.has_car_accident) for r in test}
    got = {r.driver_id: (r.dataset, list(r.features), r.has_car_accident)
           for r in drivers.feature_vectors_job(spark, data_dir).collect()}
    assert got == want


def test_feature_drift_is_symmetric_and_zero_for_equal_tables(spark, odd_dir):
    train, test = drivers.read_drivers(spark, odd_dir)
    there = {r.feature: r for r in drivers.feature_drift(train, test).collect()}
    back = {r.feature: r for r in drivers.feature_drift(test, train).collect()}
    assert len(there) == 7 and all(0 <= r.drift <= 1 for r in there.values())
    assert all(r.drift == pytest.approx(back[f].drift) and r.train_missing == back[f].test_missing
               for f, r in there.items())
    assert {r.drift for r in drivers.feature_drift(train, train.union(train)).collect()} == {0.0}
    empty = drivers.feature_drift(train, test.limit(0)).collect()
    assert len(empty) == 7 and {(r.test_missing, r.drift) for r in empty} == {(None, None)}
