"""Insured drivers: accident rates, quality checks and the inputs of the accident model.

``drivers_train`` and ``drivers_test`` are separate sets of drivers (ids never
overlap) with their accident label; the model itself is in
``dunlin.ml.accident``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dunlin.functions.stats import ratio
from dunlin.ml.features import category_index, feature_array, with_indices
from dunlin.ml.metrics import weighted_metrics, weighted_metrics_sql
from dunlin.operators.quality import report_sql, standard_report
from dunlin.session import work_path
from dunlin.sources.files import read_table, write_and_keep
from dunlin.sources.schemas import DRIVER_COLUMNS

LABEL = "has_car_accident"
CATEGORICAL = ["sex", "car_class"]
NUMERIC = ["age", "driving_experience", "speeding_penalties", "parking_penalties", "total_car_accident"]
# Feature order of the accident model.
FEATURES = ["age", "sex_index", "car_class_index", "driving_experience", "speeding_penalties",
            "parking_penalties", "total_car_accident"]
# Violation rules checked on the training table; the label is the predicate.
DRIVER_RULES = ["age < 18", "driving_experience > age - 16", "has_car_accident NOT IN (0, 1)"]


def read_drivers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "drivers_train"), read_table(spark, data_dir, "drivers_test")


def accident_rate(drivers: DataFrame) -> DataFrame:
    """Per car class and sex (NULL is a group): drivers, accidents, accident rate."""
    return (drivers.groupBy("car_class", "sex")
            .agg(F.count(F.lit(1)).alias("drivers"), F.count_if(F.col(LABEL) == 1).alias("accidents"))
            .withColumn("accident_rate", F.col("accidents") / F.col("drivers")))


def accident_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = read_drivers(spark, data_dir)
    return accident_rate(train.unionByName(test))


ACCIDENT_RATE_SQL = """
SELECT car_class, sex, count(*) AS drivers, count(*) FILTER (WHERE has_car_accident = 1) AS accidents,
       (count(*) FILTER (WHERE has_car_accident = 1)) / count(*) AS accident_rate
FROM (SELECT * FROM drivers_train UNION ALL SELECT * FROM drivers_test) GROUP BY car_class, sex
"""


def quality_report_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Size, completeness of the nine columns, distinct driver ids and rule shares of the training table."""
    train, _ = read_drivers(spark, data_dir)
    report = standard_report(train, DRIVER_COLUMNS, "driver_id", [(r, r) for r in DRIVER_RULES])
    return write_and_keep(report, report_dir or work_path(spark, "reports", "drivers_quality"), "overwrite")


QUALITY_REPORT_SQL = report_sql("drivers_train", DRIVER_COLUMNS, "driver_id", [(r, r) for r in DRIVER_RULES])


def rule_prediction():
    """The fixed stand-in rule: three speeding penalties or two earlier accidents."""
    return F.when((F.col("speeding_penalties") >= 3) | (F.col("total_car_accident") >= 2), 1.0).otherwise(0.0)


def rule_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted metrics of the stand-in rule on the test drivers."""
    _, test = read_drivers(spark, data_dir)
    return weighted_metrics(test.withColumn("prediction", rule_prediction()), LABEL)


RULE_METRICS_SQL = weighted_metrics_sql(
    "SELECT has_car_accident AS l, CASE WHEN speeding_penalties >= 3 OR total_car_accident >= 2 THEN 1 ELSE 0 END AS p "
    "FROM drivers_test")


def feature_vectors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every driver's seven-feature vector, category indices fitted on the training set."""
    index = category_index(train, CATEGORICAL)
    both = (train.withColumn("dataset", F.lit("train"))
            .unionByName(test.withColumn("dataset", F.lit("test"))))
    indexed = with_indices(both, index, CATEGORICAL)
    return indexed.select("driver_id", "dataset", feature_array(FEATURES).alias("features"), LABEL)


def feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_vectors(*read_drivers(spark, data_dir))


FEATURE_VECTORS_SQL = """
WITH counts AS (
  SELECT 'sex' AS col, sex AS value, count(*) AS n FROM drivers_train WHERE sex IS NOT NULL GROUP BY sex
  UNION ALL
  SELECT 'car_class', car_class, count(*) FROM drivers_train WHERE car_class IS NOT NULL GROUP BY car_class),
idx AS (SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS index FROM counts),
k AS (SELECT col, count(*) AS k FROM idx GROUP BY col),
both_sets AS (SELECT *, 'train' AS dataset FROM drivers_train UNION ALL SELECT *, 'test' FROM drivers_test)
SELECT d.driver_id, d.dataset,
       [CAST(d.age AS DOUBLE),
        CAST(coalesce(s.index, (SELECT k FROM k WHERE col = 'sex'), 0) AS DOUBLE),
        CAST(coalesce(c.index, (SELECT k FROM k WHERE col = 'car_class'), 0) AS DOUBLE),
        CAST(d.driving_experience AS DOUBLE), CAST(d.speeding_penalties AS DOUBLE),
        CAST(d.parking_penalties AS DOUBLE), CAST(d.total_car_accident AS DOUBLE)] AS features,
       d.has_car_accident
FROM both_sets d
LEFT JOIN idx s ON s.col = 'sex' AND s.value = d.sex
LEFT JOIN idx c ON c.col = 'car_class' AND c.value = d.car_class
"""


# --------------------------------------------------------------------------
# Drift between the training drivers and those to be scored


def feature_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per source column of the accident model: missing shares and how far both distributions lie apart.

    For numbers ``drift`` is the largest difference between the shares of values up to
    any value, for categories half the summed difference between the shares of each
    value; missing values are left out.  It is NULL if a table has no value, and a
    missing share is NULL for an empty table.

    Both tables are counted per feature and distinct value first; the numbers are whole
    years and counts of events, so few rows reach the running sums.
    """
    columns = [c.removesuffix("_index") for c in FEATURES]
    cells = F.array(*[F.struct(F.lit(c).alias("feature"),
                               F.col(c).cast("double").alias("number") if c in NUMERIC
                               else F.lit(None).cast("double").alias("number"),
                               F.col(c).alias("text") if c in CATEGORICAL
                               else F.lit(None).cast("string").alias("text")) for c in columns])
    rows = (train.select(*columns, F.lit(1).alias("in_train"))
            .unionByName(test.select(*columns, F.lit(0).alias("in_train"))))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = (rows.select("in_train", F.inline(cells)).groupBy("feature", "number", "text")
              .agg(F.sum("in_train").alias("train"), F.sum(1 - F.col("in_train")).alias("test")))
    whole = Window.partitionBy("feature")
    upto = whole.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def share(table: str, window: WindowSpec | None = None) -> Column:
        count = F.when(known, F.col(table)).otherwise(0)
        return ratio(count if window is None else F.sum(count).over(window), F.sum(count).over(whole))

    gaps = counts.select("feature", "train", "test", "text", known.alias("known"),
                         F.abs(share("train") - share("test")).alias("gap"),
                         F.abs(share("train", upto) - share("test", upto)).alias("gap_upto"))

    def missing(table: str) -> Column:
        return ratio(F.sum(F.when(~F.col("known"), F.col(table)).otherwise(0)), F.sum(table)).alias(f"{table}_missing")

    drift = F.when(F.col("feature").isin(CATEGORICAL), F.sum(F.when(F.col("known"), F.col("gap"))) / 2).otherwise(
        F.max(F.when(F.col("known"), F.col("gap_upto"))))
    found = gaps.groupBy("feature").agg(missing("train"), missing("test"), drift.alias("drift"))
    features = train.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return features.join(found, "feature", "left")


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_drift(*read_drivers(spark, data_dir))


def _drift_sql(column: str) -> str:
    """One feature's row; sums over all pairs of values instead of running sums."""
    missing = ", ".join(f"(SELECT 1 - count({column}) / nullif(count(*), 0) FROM drivers_{t}) AS {t}_missing"
                        for t in ["train", "test"])
    compare = "<=" if column in NUMERIC else "="
    shares = [f"(SELECT (count(*) FILTER (WHERE {column} {compare} v.x)) / nullif(count({column}), 0) "
              f"FROM drivers_{t})" for t in ["train", "test"]]
    total = "max(gap)" if column in NUMERIC else "sum(gap) / 2"
    return (f"SELECT '{column}' AS feature, {missing}, (SELECT {total} FROM (SELECT abs({shares[0]} - {shares[1]}) AS gap "
            f"FROM (SELECT {column} AS x FROM drivers_train UNION SELECT {column} FROM drivers_test) v "
            f"WHERE v.x IS NOT NULL)) AS drift")


FEATURE_DRIFT_SQL = " UNION ALL ".join(_drift_sql(c.removesuffix("_index")) for c in FEATURES)
