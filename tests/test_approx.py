"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from batchlens.plans import report_jobs, stage_jobs
from batchlens.operators import stages as st
from batchlens.sources.tables import read_table


def test_approx_deciles_within_one(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    exact = {r["id"]: r["decile"] for r in stage_jobs.stage_duration_deciles(spark, sf).collect()}
    approx = stage_jobs.approx_stage_duration_deciles(spark, sf).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["id"]]
        if e is None:
            assert r["decile"] is None or r["hours"] is not None
        else:
            assert r["decile"] is not None and abs(r["decile"] - e) <= 1 and 0 <= r["decile"] <= 9


def test_approx_batches_within_five_percent(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    typed = st.typed_stages(st.current_versions(read_table(spark, sf, "stage_log"))).filter("batch_id is not null")
    exact = {
        (r["device_kind"], r["device_number"]): r["n"]
        for r in typed.groupBy("device_kind", "device_number").agg(F.count_distinct("batch_id").alias("n")).collect()
    }
    got = report_jobs.approx_batches_per_device(spark, sf).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r["device_kind"], r["device_number"])]
        assert r["batches"] >= 1 and abs(r["batches"] - n) <= 0.05 * n + 1e-9


def test_approx_median_rank_error(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    clean = stage_jobs.clean_stages(spark, sf)
    t = st.transfers(clean).filter("seq > 1 and in_hours is not null").select("prev_kind", "device_kind", "in_hours")
    values = t.toPandas().groupby(["prev_kind", "device_kind"])["in_hours"].apply(lambda s: sorted(s)).to_dict()
    for r in report_jobs.approx_transition_gap_median(spark, sf).collect():
        hours = values[(r["from_kind"], r["to_kind"])]
        assert r["timed"] == len(hours)
        middle = math.ceil(len(hours) / 2)
        slack = max(1, 0.01 * len(hours))
        ranks = [i + 1 for i, h in enumerate(hours) if h == r["median_hours"]]
        assert ranks and min(abs(k - middle) for k in ranks) <= slack
