"""Visitor sessions: bot shares, quality checks and the inputs of the bot models.

``sessions`` holds one row per visitor session with its event counts and,
for most sessions, a bot label (``is_bot``; NULL for the sessions still to
score).  The jobs here prepare and check what the bot models consume; the
models themselves are in ``dunlin.ml.bots``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.ml.features import category_index, feature_array, with_indices
from dunlin.ml.metrics import weighted_metrics, weighted_metrics_sql
from dunlin.operators.quality import report_sql, standard_report
from dunlin.operators.sampling import hash_split
from dunlin.session import work_path
from dunlin.sources.files import read_table, write_and_keep
from dunlin.sources.schemas import SESSION_COLUMNS

CATEGORICAL = ["user_type", "platform"]
# Feature order of the bot models.
FEATURES = ["duration", "item_info_events", "select_item_events", "make_order_events", "events_per_min",
            "platform_index", "user_type_index"]
SPLIT_SEED = 42

# Violation rules checked on the session table; the label is the predicate.
SESSION_RULES = ["duration <= 0", "events_per_min < 0", "is_bot NOT IN (0, 1)"]


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sessions")


def labelled(sessions: DataFrame) -> DataFrame:
    """Sessions labelled bot (1) or human (0); others are left out."""
    return sessions.where(F.col("is_bot").isin(0, 1))


def category_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of user type and platform values by falling frequency over all sessions."""
    return category_index(_sessions(spark, data_dir), CATEGORICAL)


CATEGORY_INDEX_SQL = """
SELECT "column", value, frequency,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, value) - 1 AS INTEGER) AS index
FROM (SELECT 'user_type' AS "column", user_type AS value, count(*) AS frequency FROM sessions
      WHERE user_type IS NOT NULL GROUP BY user_type
      UNION ALL
      SELECT 'platform', platform, count(*) FROM sessions WHERE platform IS NOT NULL GROUP BY platform)
"""


def feature_vectors(sessions: DataFrame) -> DataFrame:
    """The seven-feature vector of every session, with indices over all sessions."""
    indexed = with_indices(sessions, category_index(sessions, CATEGORICAL), CATEGORICAL)
    return indexed.select("session_id", feature_array(FEATURES).alias("features"), "is_bot")


def feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_vectors(_sessions(spark, data_dir))


FEATURE_VECTORS_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL}),
k AS (SELECT "column", count(*) AS k FROM idx GROUP BY "column")
SELECT s.session_id,
       [CAST(s.duration AS DOUBLE), CAST(s.item_info_events AS DOUBLE), CAST(s.select_item_events AS DOUBLE),
        CAST(s.make_order_events AS DOUBLE), CAST(s.events_per_min AS DOUBLE),
        CAST(coalesce(p.index, (SELECT k FROM k WHERE "column" = 'platform'), 0) AS DOUBLE),
        CAST(coalesce(u.index, (SELECT k FROM k WHERE "column" = 'user_type'), 0) AS DOUBLE)] AS features,
       s.is_bot
FROM sessions s
LEFT JOIN idx p ON p."column" = 'platform' AND p.value = s.platform
LEFT JOIN idx u ON u."column" = 'user_type' AND u.value = s.user_type
"""


def rule_prediction():
    """The fixed stand-in rule: a session that browses items but never orders is a bot."""
    return F.when((F.col("item_info_events") > 0) & (F.col("make_order_events") == 0), 1.0).otherwise(0.0)


def rule_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted metrics of the stand-in rule against the labels."""
    scored = labelled(_sessions(spark, data_dir)).withColumn("prediction", rule_prediction())
    return weighted_metrics(scored, "is_bot")


RULE_METRICS_SQL = weighted_metrics_sql(
    "SELECT is_bot AS l, CASE WHEN item_info_events > 0 AND make_order_events = 0 THEN 1 ELSE 0 END AS p "
    "FROM sessions WHERE is_bot IN (0, 1)")


def bot_rate(sessions: DataFrame) -> DataFrame:
    """Per platform and user type (NULL is a group): labelled sessions, bots, bot share."""
    return (labelled(sessions).groupBy("platform", "user_type")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("is_bot") == 1).alias("bots"))
            .withColumn("bot_share", F.col("bots") / F.col("sessions")))


def bot_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bot_rate(_sessions(spark, data_dir))


BOT_RATE_SQL = """
SELECT platform, user_type, count(*) AS sessions, count(*) FILTER (WHERE is_bot = 1) AS bots,
       (count(*) FILTER (WHERE is_bot = 1)) / count(*) AS bot_share
FROM sessions WHERE is_bot IN (0, 1) GROUP BY platform, user_type
"""


def quality_report_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Size, completeness of the nine columns, distinct session ids and rule shares."""
    report = standard_report(_sessions(spark, data_dir), SESSION_COLUMNS, "session_id",
                             [(r, r) for r in SESSION_RULES])
    return write_and_keep(report, report_dir or work_path(spark, "reports", "sessions_quality"), "overwrite")


QUALITY_REPORT_SQL = report_sql("sessions", SESSION_COLUMNS, "session_id", [(r, r) for r in SESSION_RULES])


def stratified_split(sessions: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded train/test assignment of labelled sessions; every class keeps the
    weights in expectation and the draw depends only on the session id."""
    return hash_split(labelled(sessions).select("session_id", "is_bot"), "session_id", list(weights), seed,
                      ["train", "test"])


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(_sessions(spark, data_dir))


STRATIFIED_SPLIT_SQL = f"""
SELECT session_id, is_bot,
       CASE WHEN CAST(('0x' || substr(md5('{SPLIT_SEED}:' || session_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM sessions WHERE is_bot IN (0, 1)
"""
