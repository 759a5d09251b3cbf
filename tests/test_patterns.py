"""Jobs that look for patterns across batches, against SQL, brute force and hand-made cases."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random

import pytest
from compare import duckdb_rows
from pyspark.sql import functions as F

from batchlens.operators import occupancy
from batchlens.operators.contamination import contamination_trace
from batchlens.operators.device_chains import frequent_device_chains, longer_chains
from batchlens.operators.fetch_ranges import join_windows, sensor_fetch_ranges
from batchlens.operators.spelling import suggest_tags
from batchlens.plans import history_jobs, pattern_jobs
from batchlens.plans.expected_sql import MASK_INVALID_STAGES_SQL
from batchlens.sources.store import shared_folder

DAY = dt.datetime(2019, 5, 6)
MASKED = "id long, batch_id long, device_kind string, device_number double, start timestamp_ntz, finish timestamp_ntz, invalid boolean"


def hour(h: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=h)


def readings(spark, rows):
    """Valid readings from ``(batch, kind, number, start hour, finish hour)``."""
    return spark.createDataFrame([(i, b, k, n, hour(s), hour(f), False) for i, (b, k, n, s, f) in enumerate(rows)], MASKED)


def test_peak_counts_a_batch_once_and_not_when_it_leaves(spark):
    rows = readings(spark, [(1, "tk", 1.0, 0, 4), (1, "tk", 2.0, 1, 3), (2, "tk", 1.0, 4, 6), (3, "tk", 1.0, 5, 30), (0, "tk", 1.0, 0, 9), (4, "tk", 1.0, 29, 31)])
    assert [tuple(r) for r in occupancy.peak_batches_per_kind(rows).collect()] == [("tk", 2, hour(5))]


def test_shift_takes_the_earliest_of_equal_splits(spark):
    rows = [(1, "tk", 1.0, 0, 1), (2, "tk", 1.0, 30, 32), (3, "tk", 1.0, 60, 61)]  # both splits score the same
    rows += [(k, "mp", 1.0, k, k + 1) for k in range(3)] + [(1, "cv", 1.0, 0, 2), (2, "cv", 1.0, 0, 3)]
    assert [tuple(r) for r in occupancy.device_duration_shifts(readings(spark, rows)).collect()] == [("tk", 1.0, hour(30), 1, 1.0, 2, 1.5)]


def test_deviation_leaves_out_the_fewest_stages(spark):
    stages = [(1, k, 1.0, at, at + 1) for k, at in (("cd", 0), ("tk", 1), ("mp", 2), ("mp", 3), ("cv", 2.5), ("tk", 3))]
    stages += [(2, "mp", 1.0, 1, 2), (2, "tk", 1.0, 1, 2), (2, "other", 1.0, 0, 1)]
    got = {tuple(r) for r in occupancy.process_order_deviations(readings(spark, stages)).collect()}
    assert got == {(1, 6, 3), (2, 2, 0)}


def test_chains_with_gaps_and_repeats(spark):
    stages = [(b, k, 1.0, at, at + 1) for b in (1, 2) for at, k in enumerate(("tk", "mp", "tk"))] + [(3, "tk", 1.0, 0, 1), (3, "mp", 1.0, 0, 1)]
    got = {(tuple(r.device_kinds), r.batches) for r in frequent_device_chains(readings(spark, stages), 60).collect()}
    assert got == {(("tk", "mp"), 2), (("mp", "tk"), 2), (("tk", "tk"), 2), (("tk", "mp", "tk"), 2)}


def test_chains_grow_without_grouping_a_batchs_chains(spark):
    device = "struct<device_kind:string,device_number:double>"
    visits = spark.createDataFrame(
        [(1, ("tk", 1.0), hour(0), None), (1, ("tk", 1.0), hour(2), hour(0)), (1, ("tk", 1.0), hour(3), hour(2)), (1, ("mp", 1.0), hour(0), None)],
        f"batch_id long, device {device}, start timestamp_ntz, previous timestamp_ntz",
    )
    followed = spark.createDataFrame([(1, [("mp", 1.0)], hour(0))], f"batch_id long, chain array<{device}>, end timestamp_ntz")
    longer = longer_chains(followed, visits)
    assert [(b, [tuple(d) for d in chain], end) for b, chain, end in longer.collect()] == [(1, [("mp", 1.0), ("tk", 1.0)], hour(2))]
    assert "Aggregate" not in longer._jdf.queryExecution().executedPlan().toString()


def test_chains_read_the_stages_once(spark):
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda _: read.add(1) is None, "boolean")
    stages = readings(spark, [(b, k, 1.0, at, at + 1) for b in range(5) for at, k in enumerate(("tk", "mp"))])
    assert [r.batches for r in frequent_device_chains(stages.filter(seen("id"))).collect()] == [5]
    assert read.value == 10


def test_chains_of_odd_devices_and_repeated_stages(spark):
    stages = [(b, k, n, at, at + 1) for b in (1, 2) for k, n, at in ((None, 1.0, 0), ("tk", math.nan, 1), ("tk", -0.0, 2), ("tk", 0.0, 2))] * 2
    got = {(tuple(r.device_kinds), str(r.device_numbers), r.batches) for r in frequent_device_chains(readings(spark, stages)).collect()}
    pairs = {((None, "tk"), "[1.0, nan]", 2), ((None, "tk"), "[1.0, 0.0]", 2), (("tk", "tk"), "[nan, 0.0]", 2)}
    assert got == pairs | {((None, "tk", "tk"), "[1.0, nan, 0.0]", 2)}
    assert frequent_device_chains(readings(spark, stages).filter("false")).collect() == []


def test_contamination_by_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    _, rows = duckdb_rows(history_jobs.STAGES_SINCE_CLEANING_SQL, data_dir)
    stages = [(r[1], (r[2], r[3]), r[4], r[5]) for r in rows]
    kind, number, since, until = pattern_jobs.CONTAMINATED
    links = {i: 0 for i, (_, device, start, _) in enumerate(stages) if device == (kind, number) and since <= start < until}
    newest = list(links)
    while newest:
        reached = []
        for i in newest:
            batch, device, start, _ = stages[i]
            for j, (b, d, s, cleaned) in enumerate(stages):
                if j not in links and s > start and (b == batch or d == device and (cleaned is None or cleaned <= start)):
                    links[j] = links[i] + 1
                    reached.append(j)
        newest = reached
    want = {}
    for i, n in links.items():
        batch, _, start, _ = stages[i]
        at, fewest = want.get(batch, (start, n))
        want[batch] = (min(at, start), min(fewest, n))
    got = pattern_jobs.contamination_trace(spark, data_dir)
    assert {r.batch_id: (r.reached_at, r.links) for r in got.collect()} == want
    none = history_jobs.stages_since_cleaning(spark, data_dir)
    assert contamination_trace(none, "none", 1.0, since, until).count() == 0


def test_contamination_leaves_out_earlier_stages(spark):
    rows = [(b, "tk", 1.0, hour(b), None) for b in range(10)]
    stages = spark.createDataFrame(rows, "batch_id long, device_kind string, device_number double, start timestamp_ntz, last_cleaned timestamp_ntz")
    written = os.path.join(shared_folder(spark).removeprefix("file:"), "batchlens", "scratch", "contamination-*")
    before = set(glob.glob(written))
    got = contamination_trace(stages, "tk", 1.0, hour(6), hour(7)).collect()
    assert {(r.batch_id, r.links) for r in got} == {(6, 0), (7, 1), (8, 1), (9, 1)}
    kept = [spark.read.parquet(folder) for folder in set(glob.glob(written)) - before]
    assert kept and all(rows.filter(F.col("start") < F.lit(hour(6)).cast("timestamp_ntz")).isEmpty() for rows in kept)


def test_rolling_deciles_by_exact_ranks(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    statement = f"SELECT device_kind, start, finish FROM ({MASK_INVALID_STAGES_SQL}) WHERE NOT invalid AND batch_id <> 0 AND device_kind IS NOT NULL"
    _, rows = duckdb_rows(statement, data_dir)
    by_kind = {}
    for kind, start, finish in rows:
        by_kind.setdefault(kind, []).append((start.date(), (finish - start).total_seconds() / 3600))
    want = {}
    for kind, mine in by_kind.items():
        for n in range(365):
            day = dt.date(2019, 1, 1) + dt.timedelta(n)
            hours = sorted(h for d, h in mine if day - dt.timedelta(27) <= d <= day)
            if hours:
                want[kind, day] = hours
    got = pattern_jobs.rolling_stage_durations(spark, data_dir).collect()
    assert {(r.device_kind, r.day) for r in got} == set(want)
    for r in got:
        hours = want[r.device_kind, r.day]
        n = len(hours)
        assert r.stages == n
        for d, value in enumerate(r.deciles, 1):
            ranks = [k for k, h in enumerate(hours, 1) if math.isclose(h, value, abs_tol=1e-9)]
            assert ranks and min(abs(k - math.ceil(d * n / 10)) for k in ranks) <= max(1, n / 100)


def test_suggestions_by_brute_force(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(4)
    known = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(300)}
    odd = {"".join(rng.choices("abé", k=rng.randint(0, 10))) for _ in range(200)} - known
    want = set()
    for tag in odd:
        near = {k: distance(tag, k) for k in known}
        least = min(near.values())
        want |= {(tag, k, d) for k, d in near.items() if d == least <= 2}
    tables = [spark.createDataFrame([(t,) for t in tags], "sensor_tagname string") for tags in (odd, known)]
    assert {tuple(r) for r in suggest_tags(*tables).collect()} == want


SENSORS = [("a", 7, "tk", 1.0), ("b", None, "tk", 1.0), ("c", 9, "mp", None)]
SENSOR = "sensor_tagname string, lVarId long, device_kind string, device_number double"
TIMELINE = "batch_id long, device_kind string, device_number double, start timestamp_ntz, finish timestamp_ntz"


def test_fetch_ranges_join_windows_that_overlap_or_touch(spark):
    windows = [(1, 0, 5), (2, 1, 2), (3, 5, 30), (4, 30.5, 31), (5, 9, 8), (6, 40, 40), (7, 0, 5)]
    rows = [(b, "tk", 1.0, hour(s), hour(f)) for b, s, f in windows] + [(8, "mp", None, hour(1), hour(2)), (9, "mp", None, None, hour(2))]
    found = sensor_fetch_ranges(spark.createDataFrame(SENSORS, SENSOR), spark.createDataFrame(rows, TIMELINE))
    ranges = {(hour(0), hour(30), 4), (hour(30.5), hour(31), 1)}
    assert {tuple(r) for r in found.collect()} == {(s, v, *r) for s, v in (("a", 7), ("b", None)) for r in ranges} | {("c", 9, hour(1), hour(2), 1)}


def test_fetch_ranges_by_brute_force(spark):
    rng = random.Random(8)
    micro = dt.timedelta(microseconds=1)
    rows = []
    for batch in range(600):
        day = rng.choice([DAY, dt.datetime(1969, 12, 30)])
        start = day + rng.randrange(0, 96) * dt.timedelta(minutes=45) + rng.choice([-1, 0, 0, 1]) * micro
        finish = start + rng.choice([dt.timedelta(), -micro, micro, 2 * micro, dt.timedelta(minutes=45), dt.timedelta(minutes=rng.randrange(300))])
        rows.append((batch, *rng.choice([("tk", 1.0), ("mp", None), ("cv", 2.0)]), start, rng.choice([finish] * 9 + [None])))
    rows += rows[:50]
    want = set()
    for tag, var, kind, number in SENSORS:
        ranges = []
        for start, finish in sorted(r[3:] for r in rows if r[1:3] == (kind, number) and r[4] and r[4] > r[3]):
            if ranges and start <= ranges[-1][1]:
                ranges[-1][1:] = max(finish, ranges[-1][1]), ranges[-1][2] + 1
            else:
                ranges.append([start, finish, 1])
        want |= {(tag, var, *r) for r in ranges}
    found = sensor_fetch_ranges(spark.createDataFrame(SENSORS, SENSOR), spark.createDataFrame(rows, TIMELINE)).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_overlapping_windows_are_joined_before_the_shuffle(spark):
    rows = [(b, "tk", 1.0, DAY + dt.timedelta(minutes=b), DAY + dt.timedelta(minutes=b + 600)) for b in range(1000)]
    joined = join_windows(spark.createDataFrame(rows, TIMELINE)).collect()
    assert sum(r.batches for r in joined) == 1000
    assert len(joined) == 5  # one for each midnight, noon, 6:00 and 18:00 from the first start to the last finish
