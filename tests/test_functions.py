"""Column functions on small rows built here (values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from airtrace.functions import  time


def test_time_columns(spark):
    df = spark.createDataFrame([("2024-03-04 01:02:03", 1709514123456, 1709514123, 250)],
                               "t string, ms long, s long, us long")
    r = df.select(time.to_epoch_ms(F.col("t")).alias("a"),
                  time.report_time(F.col("ms")).alias("b"),
                  time.whole_seconds_ms(F.col("ms")).alias("c"),
                  time.epoch_ms_of(time.from_seconds_micros(F.col("s"), F.col("us"))).alias("d"),
                  time.ms_to_minutes(F.lit(90_000)).alias("e"),
                  time.iso_time(F.col("ms")).alias("f")).first()
    assert r.a == 1709514123000
    assert r.b == "2024-03-04 01:02:03"
    assert r.c == 1709514123000
    assert r.d == 1709514123000
    assert r.e == 1.5
    assert r.f == "2024-03-04T01:02:03.456Z"
