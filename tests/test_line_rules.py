"""Line rules apply in order, each to what the ones before it wrote."""

from __future__ import annotations

from pyspark.sql import functions as F

from batchlens.operators.timeline import LineRule, add_pipe_columns, apply_rules, pivot_stages


def test_a_thousand_line_rules_that_test_what_they_write(spark):
    row = [(1, "tk", 0.0, None, None)]
    clean = spark.createDataFrame(row, "batch_id long, device_kind string, device_number double, start timestamp_ntz, finish timestamp_ntz")
    rules = [LineRule("device_number_tk", "device_number_tk", (float(i),), i + 1) for i in range(1000)]
    got = apply_rules(add_pipe_columns(pivot_stages(clean)), [], rules).select(F.col("device_number_tk")).first()
    assert got[0] == 1000.0
