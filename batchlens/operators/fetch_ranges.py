"""Time ranges of readings to fetch from the control system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.columns import micros_since_epoch
from batchlens.operators.matching import KEYS, match_sensors_to_batches
from batchlens.operators.running import running
from batchlens.sources.store import materialize

_DAY_MICROS = 86_400_000_000
_HALVINGS = 8


def shared_instant() -> Column:
    """An instant within the window, in microseconds, that many overlapping windows share.

    The last midnight in it, else the last midnight or noon, and so on with
    half the step each time; a window too short for all steps gives its start.
    """
    start, finish = micros_since_epoch("start"), micros_since_epoch("finish")
    instants = [finish - F.pmod(finish, F.lit(_DAY_MICROS >> n)) for n in range(_HALVINGS + 1)]
    return F.coalesce(*[F.when(instant >= start, instant) for instant in instants], start)


def join_windows(timeline: DataFrame) -> DataFrame:
    """Each device's non-empty windows, those that share an instant joined to one, with their number as ``batches``."""
    windows = timeline.filter("finish > start").groupBy(*KEYS, shared_instant().alias("instant"))
    return windows.agg(F.min("start").alias("start"), F.max("finish").alias("finish"), F.count("*").alias("batches")).drop("instant")


def sensor_fetch_ranges(sensors: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per sensor, the time ranges that cover its batch windows without overlapping or touching.

    All sensors of a device watch the same windows, so these are joined up once
    per device and only the few ranges meet the sensors.  Windows that hold the
    same instant belong to one range, so most are joined before the shuffle.  A
    range opens where a window starts after all earlier ones have finished.
    """
    starts = join_windows(timeline).groupBy(*KEYS, "start").agg(F.max("finish").alias("finish"), F.sum("batches").alias("batches"))
    starts = materialize(starts)
    reached = running(starts, KEYS, "start", {"reached": (F.max, "finish")}, before=True)
    opened = F.when(F.col("reached").isNull() | (F.col("start") > F.col("reached")), F.col("start"))
    windows = running(reached.withColumn("opened", opened), KEYS, "start", {"range_start": (F.max, "opened")})
    ranges = windows.groupBy(*KEYS, "range_start").agg(F.max("finish").alias("range_end"), F.sum("batches").alias("batches"))
    columns = ("sensor_tagname", "lVarId", "range_start", "range_end", "batches")
    return match_sensors_to_batches(sensors, ranges, columns=columns)
