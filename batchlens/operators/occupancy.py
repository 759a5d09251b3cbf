"""How full and how orderly the plant runs: peaks, shifts in durations, strays from the process order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.config import DEFAULT, PlantConfig
from batchlens.functions.columns import micros_between
from batchlens.operators.running import running
from batchlens.operators.stage_history import CLEANING_BATCH, DEVICE
from batchlens.operators.stages import process_rank

MICROS_PER_HOUR = 3_600_000_000

NEARLY_EQUAL = 1e-9
"""Scores this close to the greatest, relative to it, count as equal."""


def batch_readings(masked: DataFrame) -> DataFrame:
    """Valid readings of real batches: no cleaning, no missing batch or kind."""
    return masked.filter(f"not invalid and batch_id != {CLEANING_BATCH} and device_kind is not null")


def device_readings(masked: DataFrame) -> DataFrame:
    """Valid readings of real batches on a numbered device."""
    return batch_readings(masked).filter("device_number is not null")


def peak_batches_per_kind(masked: DataFrame) -> DataFrame:
    """The most batches in each device kind at one instant, and the first instant with so many.

    A batch counts once per kind, however many of its stages overlap: a stage
    adds only the time after all earlier ones of its batch and kind.  Arrivals
    and departures are netted per instant, so the sweep runs over instants and
    not over stages, and is spread over days.
    """
    stays = batch_readings(masked).filter("finish > start")
    earlier = Window.partitionBy("device_kind", "batch_id").orderBy("start", "finish", "id").rowsBetween(Window.unboundedPreceding, -1)
    stays = stays.withColumn("start", F.greatest("start", F.max("finish").over(earlier))).filter("finish > start")
    moves = stays.select("device_kind", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("finish").alias("at"), F.lit(-1).alias("n")))).alias("move"))
    net = moves.groupBy("device_kind", "move.at").agg(F.sum("move.n").alias("n"))
    present = running(net, ["device_kind"], "at", {"batches": (F.sum, "n")})
    # The greatest number first, then the earliest instant: the least pair of its negative and the instant.
    peak = F.min(F.struct((-F.col("batches")).alias("less"), "at")).alias("peak")
    return present.groupBy("device_kind").agg(peak).select(
        "device_kind", (-F.col("peak.less")).cast("long").alias("peak_batches"), F.col("peak.at").alias("peak_start")
    )


def device_duration_shifts(masked: DataFrame) -> DataFrame:
    """Per device, the split in time that parts its stage durations most.

    A split's score is the product of the stages before and after it and the
    squared difference of their mean hours.  Stages that start together stay
    together.  Durations are summed per start in whole microseconds, so the
    order of rows cannot change a score.
    """
    stages = device_readings(masked).withColumn("micros", micros_between("start", "finish"))
    starts = stages.groupBy(*DEVICE, "start").agg(F.count("*").alias("n"), F.sum("micros").alias("micros"))
    totals = {"stages_before": (F.sum, "n"), "micros_before": (F.sum, "micros")}
    splits = running(starts, DEVICE, "start", totals, before=True).filter("stages_before > 0")
    whole = stages.groupBy(*DEVICE).agg(F.count("*").alias("stages"), F.sum("micros").alias("total"), F.min("micros").alias("low"), F.max("micros").alias("high"))
    whole = whole.filter("low < high").drop("low", "high")
    after = F.col("stages") - F.col("stages_before")

    def mean(micros: Column, stages: Column) -> Column:
        return micros / (stages * F.lit(float(MICROS_PER_HOUR)))

    splits = splits.join(whole, list(DEVICE)).select(
        *DEVICE,
        F.col("start").alias("shifted_at"),
        "stages_before",
        mean(F.col("micros_before"), F.col("stages_before")).alias("mean_before"),
        after.alias("stages_after"),
        mean(F.col("total") - F.col("micros_before"), after).alias("mean_after"),
    )
    difference = F.col("mean_after") - F.col("mean_before")
    splits = splits.withColumn("score", F.col("stages_before").cast("double") * F.col("stages_after") * difference * difference)
    best = splits.groupBy(*DEVICE).agg(F.max("score").alias("best"))
    near = splits.join(best, list(DEVICE)).filter(F.col("score") >= F.col("best") * (1 - NEARLY_EQUAL))
    columns = ["shifted_at", "stages_before", "mean_before", "stages_after", "mean_after"]
    return near.groupBy(*DEVICE).agg(F.min(F.struct(*columns)).alias("first")).select(*DEVICE, "first.*")


def process_order_deviations(masked: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Per batch, its stages and the fewest to leave out so that the rest keep the process order.

    Stages that keep the order form a sequence, by start, in which the kind
    never goes back.  ``kept`` grows kind by kind: the longest sequence that
    ends in a kind switches to it at the best place seen so far.  Every step is
    a running maximum over the batch's stages in one order, so they are sorted
    once and never gathered.
    """
    stages = batch_readings(masked).withColumn("rank", process_rank(F.col("device_kind"), config)).filter("rank is not null")
    upto = Window.partitionBy("batch_id").orderBy("start", "rank", "id").rowsBetween(Window.unboundedPreceding, 0)
    rows = stages.select("batch_id", "start", "rank", "id", F.lit(0).cast("long").alias("kept"))
    for rank in range(1, len(config.process_order) + 1):
        rows = rows.withColumn("own", F.count_if(F.col("rank") == rank).over(upto))
        rows = rows.withColumn("switch", F.max(F.col("kept") - F.col("own")).over(upto))
        rows = rows.withColumn("kept", F.col("own") + F.greatest("switch", F.lit(0)))
    count = F.count("*")
    return rows.groupBy("batch_id").agg(count.cast("int").alias("stages"), (count - F.max("kept")).cast("int").alias("misplaced"))
