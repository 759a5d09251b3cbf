"""Times are zone-free: a session in another zone gives the same results, clock changes included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.columns import duration_hours
from batchlens.operators.stages import valid_interval


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hours_and_stuck_times(zoned):
    rows = [("2019-03-10 01:30", "2019-03-10 04:00"), ("2019-03-10 04:00", "2019-03-10 02:30"), ("2019-02-12 10:00", "2019-02-12 12:46")]
    df = zoned.createDataFrame(rows, "s string, f string").selectExpr("cast(s as timestamp_ntz) s", "cast(f as timestamp_ntz) f")
    got = df.select(duration_hours("s", "f").alias("h"), valid_interval(F.col("s"), F.col("f")).alias("ok")).collect()
    assert [(round(r.h, 6), r.ok) for r in got] == [(2.5, True), (-1.5, False), (round(2 + 46 / 60, 6), False)]
