"""How the stage log's picture of a month or a device develops over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.config import DEFAULT, PlantConfig
from batchlens.functions.columns import duration_hours, micros_between
from batchlens.operators.stages import exclude_kinds, typed_stages, valid_interval

DEVICE = ("device_kind", "device_number")
CLEANING_BATCH = 0


def month_close_restatements(stage_log: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Valid readings and hours per month and kind, as known at month close and as known now.

    A version of a reading is current from its export until the next one's, so
    one pass over each reading's versions tells which of them counted at the
    close of the month it starts in; the log is shuffled once for all months.
    """
    replaced = F.lead("exported_at").over(Window.partitionBy("id").orderBy("exported_at"))
    versions = exclude_kinds(typed_stages(stage_log).withColumn("replaced_at", replaced), config)
    valid = versions.filter(valid_interval(F.col("start"), F.col("finish"), config))
    day = F.col("start").cast("date")
    close = F.date_add(F.last_day(day), 1).cast("timestamp_ntz")
    final = F.col("replaced_at").isNull()
    closed = (F.col("exported_at") < close) & (final | (F.col("replaced_at") >= close))
    counted = valid.select(
        F.substring(day.cast("string"), 1, 7).alias("month"),
        "device_kind",
        micros_between(F.col("start"), F.col("finish")).alias("micros"),
        closed.alias("closed"),
        final.alias("final"),
    ).filter("closed or final")
    # Whole microseconds are summed, so the order of rows cannot change the hours.
    sums = [
        column
        for state in ("closed", "final")
        for column in (
            F.count_if(state).alias(f"{state}_readings"),
            (F.sum(F.when(F.col(state), F.col("micros")).otherwise(0)) / 3_600_000_000).alias(f"{state}_hours"),
        )
    ]
    return counted.groupBy("month", "device_kind").agg(*sums)


def stages_since_cleaning(masked: DataFrame) -> DataFrame:
    """For each valid batch stage, the device's last cleaning before it and the stages started since.

    Each device's events are first counted per instant and numbered day by
    day; only one row a day carries over, so a device that holds much of the
    log is still spread over as many tasks as it has days.  Stages that start
    together do not count each other.
    """
    stages = masked.filter("not invalid and batch_id is not null and device_kind is not null and device_number is not null")
    cleaning = F.col("batch_id") == CLEANING_BATCH
    events = (
        stages.groupBy(*DEVICE, F.when(cleaning, F.col("finish")).otherwise(F.col("start")).alias("at"))
        .agg(F.count_if(~cleaning).alias("started"), F.max(cleaning).alias("cleaned"))
        .withColumn("day", F.col("at").cast("date"))
    )
    in_day = Window.partitionBy(*DEVICE, "day").orderBy("at")
    events = events.withColumn("before", F.sum("started").over(in_day) - F.col("started"))
    cleaned = F.when(F.col("cleaned"), F.struct("at", "before"))
    events = events.withColumn("clean", F.max(cleaned).over(in_day))

    earlier_days = Window.partitionBy(*DEVICE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*DEVICE, "day").agg(F.sum("started").alias("started"), F.max("clean").alias("last"))
    days = days.withColumn("earlier", F.coalesce(F.sum("started").over(earlier_days), F.lit(0)))
    last = F.when(F.col("last").isNotNull(), F.struct("last.at", (F.col("last.before") + F.col("earlier")).alias("before")))
    days = days.select(*DEVICE, "day", "earlier", F.max(last).over(earlier_days).alias("carried"))

    same_day = F.col("clean").isNotNull()
    upto_clean = F.when(same_day, F.col("clean.before") + F.col("earlier")).otherwise(F.col("carried.before"))
    history = events.filter("started > 0").join(days, [*DEVICE, "day"]).select(
        *DEVICE,
        F.col("at").alias("start"),
        F.coalesce("clean.at", "carried.at").alias("last_cleaned"),
        (F.col("before") + F.col("earlier") - F.coalesce(upto_clean, F.lit(0))).alias("stages_since"),
    )
    return (
        stages.filter(~cleaning)
        .join(history, [*DEVICE, "start"])
        .withColumn("hours_since", duration_hours("last_cleaned", "start"))
        .select("id", "batch_id", *DEVICE, "start", "last_cleaned", "hours_since", "stages_since")
    )
