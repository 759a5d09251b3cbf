"""Jobs that look for patterns across batches: peaks, shifts, strays, chains, contamination and misspelt tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import occupancy, rolling_durations
from batchlens.operators.contamination import contamination_trace as trace
from batchlens.operators.device_chains import frequent_device_chains as frequent_chains
from batchlens.operators.sensor_reports import unused_name_overrides
from batchlens.operators.spelling import suggest_tags
from batchlens.operators.stage_history import stages_since_cleaning
from batchlens.plans.expected_sql import KINDS, MASKED_CTE, MATCH_SENSORS_TO_BATCHES_SQL, UNUSED_NAME_OVERRIDES_SQL
from batchlens.plans.inputs import PlantInputs
from batchlens.sources.sinks import write_table
from batchlens.sources.store import materialize, scratch_folder
from batchlens.sources.versioned import read_latest

CONTAMINATED = ("tk", 1.0, dt.datetime(2019, 11, 4), dt.datetime(2019, 11, 11))
"""The device that was contaminated, from when, and until when."""


def peak_batches_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most batches in the plant's devices of each kind at once, and when this first happened."""
    return occupancy.peak_batches_per_kind(PlantInputs(spark, data_dir).masked())


def device_duration_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device's stage durations shifted most, and from which mean to which."""
    return occupancy.device_duration_shifts(materialize(PlantInputs(spark, data_dir).masked()))


def process_order_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stages of each batch stand in the way of the plant's process order."""
    p = PlantInputs(spark, data_dir)
    return occupancy.process_order_deviations(p.masked(), p.config)


def rolling_stage_durations(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Duration deciles per kind over the trailing four weeks, from daily summaries written to ``summaries``."""
    path = summaries or scratch_folder(spark, "daily-durations")
    write_table(rolling_durations.daily_duration_summaries(PlantInputs(spark, data_dir).masked()), path)
    return rolling_durations.rolling_stage_durations(read_latest(spark, path))


def frequent_device_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of devices that at least one in a hundred batches passes through in this order."""
    return frequent_chains(occupancy.device_readings(PlantInputs(spark, data_dir).masked()))


def contamination_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that a contaminated device could have reached before cleaning stopped it."""
    return trace(stages_since_cleaning(materialize(PlantInputs(spark, data_dir).masked())), *CONTAMINATED)


def misspelt_override_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For override entries that rename no sensor, the existing tags they were probably meant for."""
    p = PlantInputs(spark, data_dir)
    known = p.table("sensor_tags").select(F.lower("sensor_tagname").alias("sensor_tagname")).filter("sensor_tagname != ''").distinct()
    return suggest_tags(unused_name_overrides(p.table("sensor_tags"), p.table("name_overrides")), known)


_BATCHES = f"""WITH RECURSIVE {MASKED_CTE.strip()},
valid AS (
  SELECT *, date_diff('microsecond', start, finish) AS micros FROM masked
  WHERE NOT invalid AND batch_id <> 0 AND device_kind IS NOT NULL)"""

PEAK_BATCHES_PER_KIND_SQL = f"""{_BATCHES},
present AS (
  SELECT s.device_kind, s.start, count(DISTINCT o.batch_id) AS n
  FROM (SELECT DISTINCT device_kind, start FROM valid WHERE finish > start) s
  JOIN valid o ON o.device_kind = s.device_kind AND o.start <= s.start AND o.finish > s.start
  GROUP BY ALL)
SELECT device_kind, max(n) AS peak_batches, arg_max(start, (n, -epoch_us(start))) AS peak_start
FROM present GROUP BY device_kind"""

DEVICE_DURATION_SHIFTS_SQL = f"""{_BATCHES},
splits AS (
  SELECT device_kind, device_number, start, count(*) OVER before AS a, sum(micros) OVER before AS x,
         count(*) OVER device - count(*) OVER before AS b, sum(micros) OVER device - sum(micros) OVER before AS y
  FROM valid WHERE device_number IS NOT NULL
  WINDOW device AS (PARTITION BY device_kind, device_number),
         before AS (PARTITION BY device_kind, device_number ORDER BY start
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
scored AS (
  SELECT DISTINCT *, a * b * pow(x / a / 3600000000.0 - y / b / 3600000000.0, 2) AS score FROM splits WHERE a > 0)
SELECT device_kind, device_number, start AS shifted_at, a AS stages_before, x / a / 3600000000.0 AS mean_before,
       b AS stages_after, y / b / 3600000000.0 AS mean_after
FROM (SELECT *, max(score) OVER (PARTITION BY device_kind, device_number) AS best FROM scored)
WHERE score >= best * (1 - 1e-9) AND best > 1e-12
QUALIFY row_number() OVER (PARTITION BY device_kind, device_number ORDER BY start) = 1"""

PROCESS_ORDER_DEVIATIONS_SQL = f"""{_BATCHES},
ranked AS (
  SELECT batch_id, id, start, list_position({list(KINDS)}, device_kind) AS place FROM valid
  WHERE device_kind IN {KINDS}),
chains AS (
  SELECT batch_id, id, start, place, 1 AS n FROM ranked
  UNION
  SELECT r.batch_id, r.id, r.start, r.place, c.n + 1 FROM chains c
  JOIN ranked r ON r.batch_id = c.batch_id AND r.place >= c.place AND (r.start, r.place, r.id) > (c.start, c.place, c.id))
SELECT batch_id, CAST(count(DISTINCT id) AS INTEGER) AS stages, CAST(count(DISTINCT id) - max(n) AS INTEGER) AS misplaced
FROM chains GROUP BY batch_id"""

FREQUENT_DEVICE_CHAINS_SQL = f"""{_BATCHES},
visits AS (SELECT DISTINCT batch_id, device_kind, device_number, start FROM valid WHERE device_number IS NOT NULL),
chains AS (
  SELECT batch_id, start, [device_kind] AS device_kinds, [device_number] AS device_numbers FROM visits
  UNION
  SELECT v.batch_id, v.start, list_append(device_kinds, device_kind), list_append(device_numbers, device_number)
  FROM chains c JOIN visits v ON v.batch_id = c.batch_id AND v.start > c.start)
SELECT device_kinds, device_numbers, count(DISTINCT batch_id) AS batches FROM chains
WHERE len(device_kinds) > 1 GROUP BY ALL
HAVING 100 * count(DISTINCT batch_id) >= (SELECT count(DISTINCT batch_id) FROM visits)"""

MISSPELT_OVERRIDE_TAGS_SQL = f"""
WITH unused AS ({UNUSED_NAME_OVERRIDES_SQL}),
known AS (SELECT DISTINCT lower(sensor_tagname) AS suggested_tag FROM sensor_tags WHERE sensor_tagname <> '')
SELECT sensor_tagname, suggested_tag, CAST(levenshtein(sensor_tagname, suggested_tag) AS INTEGER) AS distance
FROM unused CROSS JOIN known WHERE levenshtein(sensor_tagname, suggested_tag) <= 2
QUALIFY rank() OVER (PARTITION BY sensor_tagname ORDER BY levenshtein(sensor_tagname, suggested_tag)) = 1"""

SENSOR_FETCH_RANGES_SQL = f"""
WITH windows AS ({MATCH_SENSORS_TO_BATCHES_SQL}),
marked AS (
  SELECT sensor_tagname, lVarId, start, finish,
         coalesce(start > max(finish) OVER (PARTITION BY sensor_tagname ORDER BY start, finish, batch_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens,
         batch_id
  FROM windows WHERE finish > start),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY sensor_tagname ORDER BY start, finish, batch_id ROWS UNBOUNDED PRECEDING) AS n
  FROM marked)
SELECT sensor_tagname, any_value(lVarId) AS lVarId, min(start) AS range_start, max(finish) AS range_end, count(*) AS batches
FROM numbered GROUP BY sensor_tagname, n"""
