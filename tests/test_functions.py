"""Column helpers: code decoding, calendar labels and NULL-safe statistics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dunlin.functions.codes import PAYMENT_NAMES, decode, decode_strict
from dunlin.functions.stats import ratio, safe_corr
from dunlin.functions.time import iso_weekday, minutes_between, month_key, month_label


def test_decode_and_strict_decode(spark):
    df = spark.createDataFrame([(1,), (6,), (None,)], "code int")
    got = [r.name for r in df.select(decode(F.col("code"), PAYMENT_NAMES).alias("name")).collect()]
    assert got == ["Credit card", "Voided trip", None]
    bad = spark.createDataFrame([(2,), (7,)], "code int")
    assert [r.n for r in bad.select(decode(F.col("code"), PAYMENT_NAMES).alias("n")).collect()] == ["Cash", None]
    with pytest.raises(Exception, match="unknown payment code: 7"):
        bad.select(decode_strict(F.col("code"), PAYMENT_NAMES, "payment")).collect()


def test_calendar_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 1, 23, 30), dt.datetime(2020, 3, 2, 0, 15))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(month_key(F.col("a")).alias("k"), month_label(F.col("a")).alias("l"),
                  iso_weekday(F.col("a")).alias("w"), minutes_between(F.col("a"), F.col("b")).alias("m"),
                  minutes_between(F.col("b"), F.col("a")).alias("n")).first()
    assert (r.k, r.l, r.w, r.m, r.n) == ("2020-3", "2020-03", 7, 45.0, -45.0)


def test_safe_corr_and_ratio(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 2), ("a", 3.0, 3), ("b", 5.0, 1), ("b", 5.0, 2),
                                ("c", 1.0, 1), ("d", None, 1), ("d", 2.0, None)], "g string, x double, y int")
    got = {r.g: r.c for r in df.groupBy("g").agg(safe_corr("x", "y").alias("c")).collect()}
    assert got["a"] == pytest.approx(1.0) and got["b"] is None and got["c"] is None and got["d"] is None
    r = spark.range(1).select(ratio(F.lit(1), F.lit(0)).alias("z"), ratio(F.lit(1), F.lit(4)).alias("q")).first()
    assert r.z is None and r.q == 0.25


def test_hash_split_and_folds(spark):
    from collections import Counter

    from dunlin.operators.sampling import hash_fold, hash_split
    df = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    split = hash_split(df, "key", [0.5, 0.3, 0.2], 7, ["a", "b", "c"])
    counts = Counter(r.split for r in split.collect())
    for name, share in (("a", 0.5), ("b", 0.3), ("c", 0.2)):
        assert abs(counts[name] - share * 20000) <= 4 * (share * (1 - share) * 20000) ** 0.5
    again = hash_split(df.repartition(7), "key", [0.5, 0.3, 0.2], 7, ["a", "b", "c"])
    assert split.exceptAll(again).count() == 0
    folds = {r.f for r in df.select(hash_fold(F.col("key"), 7, 3).alias("f")).collect()}
    assert folds == {0, 1, 2}
