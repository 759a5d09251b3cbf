"""Stage durations over any range of days, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.config import DEFAULT, PlantConfig
from batchlens.functions.columns import duration_hours
from batchlens.operators.occupancy import batch_readings

SKETCH_SIZE = 2048
"""Values that a quantile sketch keeps about; ranks are then off by some 0.2 % of the stages, 0 up to this many."""


def daily_duration_summaries(masked: DataFrame) -> DataFrame:
    """Per device kind and start day: the number of batch stages and a mergeable sketch of their hours."""
    stages = batch_readings(masked).withColumn("hours", duration_hours("start", "finish"))
    return stages.groupBy("device_kind", F.col("start").cast("date").alias("day")).agg(
        F.count("*").alias("stages"), F.kll_sketch_agg_double("hours", SKETCH_SIZE).alias("hours")
    )


def rolling_stage_durations(summaries: DataFrame, days: int = 28, config: PlantConfig = DEFAULT) -> DataFrame:
    """Stages and hour deciles of the ``days`` up to each day of the year: ``device_kind, day, stages, deciles``.

    Every summary goes to all days whose range holds it, so days without a
    stage of their own still have a row.  Only summaries are read and merged,
    a few kilobytes per kind and day, whatever the size of the stage log.
    """
    upto = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    ranged = summaries.select("device_kind", upto, "stages", "hours").filter(F.year("day") == config.valid_year)
    merged = ranged.groupBy("device_kind", "day").agg(F.sum("stages").alias("stages"), F.kll_merge_agg_double("hours").alias("hours"))
    ranks = F.array(*[F.lit(d / 10) for d in range(1, 10)])
    return merged.select("device_kind", "day", "stages", F.kll_sketch_get_quantile_double("hours", ranks).alias("deciles"))
