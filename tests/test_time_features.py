import math

from pyspark.sql import functions as F

from txnguard.functions import time as tf


def test_calendar_examples(spark):
    df = spark.createDataFrame([(0,), (90000,), (259200,)], "txn_dt long")
    ts = tf.offset_timestamp(F.col("txn_dt"))
    rows = df.select(tf.day_of_week(ts).alias("d"), tf.hour_of_day(ts).alias("h"), tf.month_of_year(ts).alias("m")).collect()
    assert [(r.d, r.h, r.m) for r in rows] == [(3, 0, 11), (4, 1, 12), (6, 0, 12)]


def test_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(3600 * 24 * 120 + 5,)], "txn_dt long")
    before = df.select(tf.offset_timestamp("txn_dt").cast("string")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(tf.offset_timestamp("txn_dt").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == "2018-03-30 00:00:05"


def test_cyclic_hour_uses_whole_hour(spark):
    df = spark.createDataFrame([(6 * 3600 + 59 * 60,), (18 * 3600,)], "txn_dt long")
    h = tf.hour_of_day(tf.offset_timestamp("txn_dt"))
    rows = df.select(tf.hour_sin(h).alias("s"), tf.hour_cos(h).alias("c")).collect()
    assert math.isclose(rows[0].s, 1.0) and abs(rows[0].c) < 1e-12
    assert math.isclose(rows[1].s, -1.0) and abs(rows[1].c) < 1e-12
