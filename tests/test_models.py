"""Trained models, checked by their laws: bounds, selection, reuse and repeatability."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dunlin.ml import accident, bots, models
from dunlin.ml.models import load_model
from dunlin.session import fresh_path
from dunlin.sources.files import read_table


@pytest.fixture(scope="module")
def bot_model(spark, sf001):
    path = fresh_path(spark, "test-bots")
    summary, grid = bots.train(spark, read_table(spark, sf001, "sessions"), path)
    return path, summary.collect(), grid.collect()


def test_bot_selection(bot_model):
    _, summary, grid = bot_model
    assert [r.family for r in summary] == ["dt", "rf", "gbt"]
    assert sum(r.is_best for r in summary) == 1
    best = [r for r in summary if r.is_best][0]
    assert best.f1 == max(r.f1 for r in summary) and best.f1 >= 0.85
    assert all(0 <= r.f1 <= 1 for r in summary)
    assert len(grid) == 27 and all(0 <= r.cv_f1 <= 1 for r in grid)
    for fam in summary:
        rows = [g for g in grid if g.family == fam.family]
        top = max(rows, key=lambda g: g.cv_f1)
        assert (fam.max_depth, fam.max_bins) in {(g.max_depth, g.max_bins) for g in rows if g.cv_f1 == top.cv_f1}


def test_bot_predictions(spark, sf001, bot_model):
    path, _, _ = bot_model
    sessions = read_table(spark, sf001, "sessions")
    first = bots.predict_job(spark, sf001, path, fresh_path(spark, "p1"))
    assert first.count() == sessions.count() == first.select("session_id").distinct().count()
    model = load_model(os.path.join(path, "model"))
    again = bots.score(model, sessions.repartition(5))
    assert first.exceptAll(again).count() == 0
    labelled = first.join(sessions.where(F.col("is_bot").isin(0, 1)), "session_id")
    agree = labelled.where(F.col("prediction") == F.col("is_bot")).count() / labelled.count()
    assert agree >= 0.85


def test_bot_model_keeps_unseen_categories(spark, bot_model):
    path, _, _ = bot_model
    # Sessions made up for the test, with a platform and user type never seen in training.
    rows = [("s1", "robot", None, 10, 1, 0, 0, 3.0, None), ("s2", None, "console", 5, 0, 0, 1, 1.0, 0)]
    df = spark.createDataFrame(rows, "session_id string, user_type string, platform string, duration bigint, "
                                     "item_info_events bigint, select_item_events bigint, make_order_events bigint, "
                                     "events_per_min double, is_bot int")
    got = bots.score(load_model(os.path.join(path, "model")), df).collect()
    assert {r.prediction for r in got} <= {0.0, 1.0} and len(got) == 2


@pytest.fixture(scope="module")
def accident_run(spark, sf001):
    model_path = fresh_path(spark, "test-accident")
    log_path = fresh_path(spark, "test-runs")
    train_df, test_df = read_table(spark, sf001, "drivers_train"), read_table(spark, sf001, "drivers_test")
    report = accident.tracked_run(spark, train_df, test_df, model_path, log_path).collect()
    return model_path, log_path, report


def test_accident_metrics_laws(spark, sf001, accident_run):
    _, _, report = accident_run
    metrics = {r.key: float(r.value) for r in report if r.kind == "metric"}
    assert set(metrics) == {"f1", "weightedPrecision", "weightedRecall", "accuracy"}
    assert all(0 <= v <= 1 for v in metrics.values())
    assert metrics["weightedRecall"] == pytest.approx(metrics["accuracy"])
    test = accident.complete_rows(read_table(spark, sf001, "drivers_test"))
    n = test.count()
    majority = max(test.where(F.col("has_car_accident") == c).count() for c in (0, 1)) / n
    assert metrics["accuracy"] >= majority - 0.01


def test_accident_report_and_grid(spark, sf001, accident_run):
    _, log_path, report = accident_run
    params = {r.key: r.value for r in report if r.kind == "param"}
    assert params["target"] == "has_car_accident"
    assert params["features"] == ("age,sex_index,car_class_index,driving_experience,speeding_penalties,"
                                  "parking_penalties,total_car_accident")
    assert params["input_columns"].split(",")[-1] == "has_car_accident"
    assert {"stage_0", "stage_1", "stage_2", "stage_2_label"} <= set(params)
    assert len({r.run_id for r in report}) == 1
    grid = accident.grid_scores_job(spark, sf001).collect()
    assert len(grid) == 8
    best = max(grid, key=lambda g: g.holdout_f1)
    assert (str(best.max_depth), str(best.max_iter), str(best.max_bins)) == \
        (params["maxDepth"], params["maxIter"], params["maxBins"]) or \
        sum(1 for g in grid if g.holdout_f1 == best.holdout_f1) > 1


def test_accident_scoring(spark, sf001, accident_run):
    model_path, _, _ = accident_run
    test = read_table(spark, sf001, "drivers_test")
    a = accident.score(load_model(model_path), test).collect()
    b = accident.score(load_model(model_path), test.repartition(3)).collect()
    assert sorted(a) == sorted(b) and len(a) == test.count()
    for r in a:
        if r.age is None:
            assert r.prediction is None
        else:
            assert r.prediction in (0.0, 1.0)


def test_accident_probability_column(spark, sf001, accident_run):
    model_path, _, _ = accident_run
    test = read_table(spark, sf001, "drivers_test")
    rows = accident.score(load_model(model_path), test, with_probability=True).collect()
    for r in rows:
        if r.prediction is None:
            assert r.probability is None
        else:
            assert 0.0 <= r.probability <= 1.0 and (r.probability > 0.5) == (r.prediction == 1.0)


def test_risk_bands(spark, sf001, accident_run):
    model_path, _, _ = accident_run
    bands = sorted(accident.risk_bands_job(spark, sf001, model_path).collect())
    scored = accident.complete_rows(read_table(spark, sf001, "drivers_test"))
    sizes = [b.drivers for b in bands]
    assert [b.band for b in bands] == list(range(1, 11)) and sum(sizes) == scored.count()
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    assert sum(b.accidents for b in bands) == scored.where(F.col("has_car_accident") == 1).count()
    assert all(0 <= b.min_probability <= b.mean_probability <= b.max_probability <= 1 for b in bands)
    assert all(a.max_probability <= b.min_probability for a, b in zip(bands, bands[1:]))


def test_bands_of_few_drivers(spark):
    # Probabilities made up for the test; the tie goes by driver_id.
    rows = [(3, 0.5, 1), (1, 0.5, 0), (2, 0.1, 0), (4, None, 1)]
    df = spark.createDataFrame(rows, "driver_id bigint, probability double, has_car_accident int")
    got = sorted((r.band, r.drivers, r.accidents) for r in accident.risk_bands(df).collect())
    assert got == [(1, 1, 0), (2, 1, 0), (3, 1, 1)]
    assert sorted((r.band, r.drivers) for r in accident.risk_bands(df, bands=2).collect()) == [(1, 2), (2, 1)]


def test_challenge_thresholds(spark, sf001, bot_model):
    rows = sorted(bots.challenge_thresholds_job(spark, sf001, bot_model[0]).collect())
    assert [r.threshold_percent for r in rows] == list(range(10, 100, 10))
    assert all(r.challenged == r.bots_challenged + r.humans_challenged for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert a.bots_challenged >= b.bots_challenged and a.humans_challenged >= b.humans_challenged
    assert rows[4].precision > 0.5 and rows[4].recall > 0.5


def test_challenge_thresholds_count_the_threshold_itself(spark):
    # Probabilities made up for the test.
    df = spark.createDataFrame([(1, 0.9), (1, 0.3), (0, 0.3), (0, 0.05)], "is_bot int, probability double")
    got = {r.threshold_percent: tuple(r)[1:] for r in bots.challenge_thresholds(df).collect()}
    assert got[30] == (3, 2, 1, 2 / 3, 1.0) and got[40] == (1, 1, 0, 1.0, 0.5) == got[90]
    assert bots.challenge_thresholds(df.where("is_bot = 2")).first()[1:] == (0, 0, 0, None, None)


def test_searches_merge_rows_that_trees_cannot_tell_apart(spark, monkeypatch):
    # Rows made up for the test: 4,000 different numbers, but few bins of them for each category and label.
    rows = spark.range(4000).selectExpr("id * 1.5 AS size", "id % 3 AS parts", "IF(id % 2 = 0, 'a', 'b') AS kind",
                                        "CAST(id >= 2000 AS double) AS label")
    with models.merged_vectors(["kind"], ["size", "kind_index", "parts"], [(rows, rows)], "label", [4]) as vectors:
        assert vectors[4][0][0].count() == 4000  # few enough to stay as they are
    monkeypatch.setattr(models, "ROWS_IN_TASK", 1000)
    with models.merged_vectors(["kind"], ["size", "kind_index", "parts"], [(rows, rows.limit(0))], "label", [4, 8]) as vectors:
        for bins, [(fit, rest)] in vectors.items():
            merged = fit.collect()
            assert sum(r.weight for r in merged) == 4000 and rest.count() == 0
            assert len(merged) <= (bins + 1) * 2 * 3  # a bin may hold the change of label
            assert {r.features[2] for r in merged} == {0.0, 1.0, 2.0}  # few values keep a bin each
            attributes = fit.schema["features"].metadata["ml_attr"]["attrs"]
            assert [a["name"] for a in attributes["nominal"]] == ["kind_index"]


@pytest.mark.parametrize("family", ["dt", "rf", "gbt"])
def test_final_fits_merge_rows_and_score_unmerged_ones(spark, monkeypatch, scratch, family):
    # Rows made up for the test; the label changes at one size for each kind.
    rows = spark.range(4000).selectExpr("id * 1.5 AS size", "id % 3 AS parts", "IF(id % 2 = 0, 'a', 'b') AS kind",
                                        "CAST(id >= IF(id % 2 = 0, 1000, 3000) AS double) AS label")
    monkeypatch.setattr(models, "ROWS_IN_TASK", 1000)
    fitted, classifier = [], models.classifier(family, "label", 1)
    fit = type(classifier).fit

    def counted(estimator, vectors, params=None):
        fitted.append(vectors.groupBy().agg(F.count("*"), F.sum("weight")).first())
        return fit(estimator, vectors, params)
    monkeypatch.setattr(type(classifier), "fit", counted)
    model = models.fit_on_all(["kind"], ["size", "kind_index", "parts"], classifier, {"maxDepth": 5, "maxBins": 16},
                              rows, "label")
    assert fitted[0][0] < 2000 and fitted[0][1] == pytest.approx(4000)
    models.save_model(model, os.path.join(scratch, "model"))
    scored = load_model(os.path.join(scratch, "model")).transform(rows)
    assert scored.where("prediction = label").count() > 3700


def test_coarse_bins_are_merged_from_the_finest_ones(spark):
    # Rows made up for the test, some without a size.
    rows = spark.range(3000).selectExpr("IF(id % 50 = 0, NULL, id * 1.5) AS size", "id % 3 AS parts",
                                        "CAST(id % 4 = 0 AS double) AS label").cache()
    columns = ["size", "parts"]
    edges = models.bin_edges(rows, columns, [4, 10])
    assert len(edges[4][0]) == 3 and len(edges[10][0]) == 9 and edges[4][1] == edges[10][1] == [0.5, 1.5]
    fine = models.in_finest_bins(rows, columns, columns, "label", edges).cache()
    assert fine.count() < 200
    for inner in edges.values():
        binned = models.binning(columns, inner)
        want = models.merged_rows(binned.transform(rows), columns, columns, "label").collect()
        found = models.merged_rows(binned.transform(fine), columns, columns, "label", F.col("weight")).collect()
        assert set(found) == set(want) and sum(r.weight for r in found) == 3000


def test_settings_that_differ_in_iterations_share_a_fit(spark, monkeypatch):
    # Rows made up for the test, with labels that few trees cannot learn.
    rows = spark.range(600).selectExpr("id % 37 AS size", "id % 11 AS parts", "IF(id % 2 = 0, 'a', 'b') AS kind",
                                       "CAST((id * id) % 7 < 3 AS double) AS label").cache()
    estimator, fitted = models.classifier("gbt", "label", 1), []
    fit = type(estimator).fit

    def counted(self, vectors, params=None):
        fitted.append(params)
        return fit(self, vectors, params)
    monkeypatch.setattr(type(estimator), "fit", counted)

    def search(iterations: list[int]) -> list[tuple[dict, float]]:
        with models.merged_vectors(["kind"], ["size", "kind_index", "parts"], [(rows, rows)], "label", [16]) as vectors:
            return models.grid_search(estimator, {"maxDepth": [3], "maxIter": iterations, "maxBins": [16]}, vectors, "label")[1]
    together = search([1, 3, 6])
    assert len(fitted) == 1
    assert together == [score for n in (1, 3, 6) for score in search([n])]
    assert len({f1 for _, f1 in together}) > 1
