"""Stage log operators: current versions, validity masks, collapsing, deciles and transfers.

The stage log is the big table.  Every operator here is either narrow or
shuffles on a key with partial (map-side) aggregation, so a hot batch such as
the cleaning batch 0 is reduced before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.config import DEFAULT, PlantConfig
from batchlens.functions.columns import duration_hours, micros_between, to_number_or_null, zone_free
from batchlens.sources.store import broadcast_if_small

# Quantile edge tables have one row per group (a key and eleven doubles); they
# are broadcast only up to this many rows, about 40 MB.
MAX_BROADCAST_GROUPS = 250_000

STAGE_KEYS = ("batch_id", "device_kind")
CLEAN_COLUMNS = ("batch_id", "device_kind", "device_number", "start", "finish")
INGEST_COLUMNS = ("id", "batch_id", "device_kind", "device_number", "start", "finish", "exported_at")


def current_versions(stage_log: DataFrame) -> DataFrame:
    """Keeps, per reading ``id``, the exported row with the greatest ``exported_at``.

    Rows equal in ``id`` and ``exported_at`` are identical copies, so the
    latest version is found with a windowed maximum and the copies collapse
    with a whole-row distinct.  Both run after the single shuffle by ``id``
    (the distinct's keys include ``id``, so it needs no exchange of its own),
    and no map-side sort is spent on a table where repeats are rare.
    """
    w = Window.partitionBy("id")
    return (
        stage_log.withColumn("_latest", F.max("exported_at").over(w))
        .filter(F.col("exported_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
    )


def as_current(stage_log: DataFrame, is_current: bool = False) -> DataFrame:
    """``stage_log`` itself when it already holds one current row per id, else its current versions."""
    return stage_log if is_current else current_versions(stage_log)


def typed_stages(current: DataFrame) -> DataFrame:
    """Names and types stage columns: batch id, lower-cased kind, numeric device number."""
    return current.select(
        "id",
        F.col("batchid").alias("batch_id"),
        F.lower("stage").alias("device_kind"),
        to_number_or_null("stageid").alias("device_number"),
        "start",
        "finish",
        "exported_at",
    )


def split_quarantine(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits current raw rows into placeable rows and rows with no batch or no stage."""
    placeable = F.col("batchid").isNotNull() & F.col("stage").isNotNull()
    return current.filter(placeable), current.filter(~placeable)


def ingest_stage_rows(stage_log: DataFrame, is_current: bool = False) -> DataFrame:
    """Typed stage table: one row per id, its latest version, quarantined rows left out."""
    good, _ = split_quarantine(as_current(stage_log, is_current))
    return typed_stages(good).select(*INGEST_COLUMNS)


def valid_interval(start: Column, finish: Column, config: PlantConfig = DEFAULT) -> Column:
    """True only for a complete, in-year, non-stuck interval of allowed length; never null."""
    micros = micros_between(start, finish)
    ok = (
        start.isNotNull()
        & finish.isNotNull()
        & (F.year(start) == config.valid_year)
        & (F.year(finish) == config.valid_year)
        & ~finish.isin([zone_free(t) for t in config.stuck_finishes])
        & (micros >= F.lit(int(config.min_hours * 3_600_000_000)))
        & (micros <= F.lit(int(config.max_hours * 3_600_000_000)))
    )
    return F.coalesce(ok, F.lit(False))


def exclude_kinds(df: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Drops rows of excluded kinds (packing); a null kind stays."""
    keep = F.lit(True)
    for kind in config.excluded_kinds:
        keep = keep & ~F.col("device_kind").eqNullSafe(F.lit(kind))
    return df.filter(keep)


def mask_invalid(typed: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Flags invalid intervals and nulls both ends of each; no row is removed."""
    invalid = ~valid_interval(F.col("start"), F.col("finish"), config)
    return typed.withColumn("invalid", invalid).withColumns(
        {
            "start": F.when(~F.col("invalid"), F.col("start")),
            "finish": F.when(~F.col("invalid"), F.col("finish")),
        }
    )


def masked_stages(stage_log: DataFrame, config: PlantConfig = DEFAULT, is_current: bool = False) -> DataFrame:
    """Current rows (quarantined included) without excluded kinds, invalid times blanked.

    With ``is_current`` the input already holds one current row per id (an
    ingested stage table) and the id shuffle is skipped.
    """
    typed = typed_stages(as_current(stage_log, is_current))
    return mask_invalid(exclude_kinds(typed, config), config).select(
        "id", "batch_id", "device_kind", "device_number", "start", "finish", "invalid"
    )


def collapse_stages(masked: DataFrame) -> DataFrame:
    """One row per batch and kind; device number, start and finish are independent maxima.

    Rows with a null batch or kind are dropped.  One output row may combine
    values of different readings, which is the documented behaviour.
    """
    return (
        masked.filter(F.col("batch_id").isNotNull() & F.col("device_kind").isNotNull())
        .groupBy(*STAGE_KEYS)
        .agg(
            F.max("device_number").alias("device_number"),
            F.max("start").alias("start"),
            F.max("finish").alias("finish"),
        )
    )


def clean_stages(stage_log: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """The shared clean stage table: current, masked, collapsed to batch and kind."""
    return collapse_stages(masked_stages(stage_log, config))


def stage_hours(stage_log: DataFrame, is_current: bool = False) -> DataFrame:
    """Current rows (quarantined included) with lower-cased kind and signed duration hours."""
    return as_current(stage_log, is_current).select(
        "id",
        F.lower("stage").alias("device_kind"),
        duration_hours("start", "finish").alias("hours"),
    )


def quantile_edges(df: DataFrame, value: str, by: str, q: int) -> DataFrame:
    """Distinct linearly interpolated quantiles at 0, 1/q, ..., 1 of each group, as ``_edges``.

    Equal values are counted first, and a running sum over the distinct ones
    tells which ranks each of them takes; no group is ever held as a whole.
    """
    counts = df.filter(F.col(value).isNotNull() & F.col(by).isNotNull()).groupBy(by, value).agg(F.count("*").alias("_n"))
    running = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(by)
    ranked = counts.withColumn("_upto", F.sum("_n").over(running)).withColumn("_total", F.sum("_n").over(whole))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_n")), F.col(value)))

    ranks = [(F.col("_total") - 1) * F.lit(i / q) for i in range(q + 1)]
    found = ranked.groupBy(by).agg(
        F.max("_total").alias("_total"),
        *[at(F.floor(r)).alias(f"_low{i}") for i, r in enumerate(ranks)],
        *[at(F.ceil(r)).alias(f"_high{i}") for i, r in enumerate(ranks)],
    )
    edges = []
    for i, rank in enumerate(ranks):
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        between = (F.ceil(rank) - rank) * low + (rank - F.floor(rank)) * high
        edges.append(F.when(low == high, low).otherwise(between))
    return found.select(by, F.array_distinct(F.array(*edges)).alias("_edges"))


def quantile_bins(
    df: DataFrame,
    value: str,
    by: str,
    q: int = 10,
    out: str = "decile",
) -> DataFrame:
    """Zero-based quantile bin of ``value`` within each ``by`` group.

    The edges are the distinct quantiles at 0, 1/q, ..., 1 of the group's
    non-null values, linearly interpolated.  A value falls in bin ``max(#edges below it - 1, 0)``, so
    bins are closed on the right and the first holds the minimum.  The bin is
    null for a null value or key, or when the group has under two distinct
    edges.  The edge table (one row per group) is written once, counted, and
    broadcast back onto the rows only when it is small; otherwise it is joined
    with a shuffle.
    """
    edges = quantile_edges(df, value, by, q)
    v = F.col(value)
    below = F.size(F.filter(F.col("_edges"), lambda e: e < v))
    return (
        df.join(broadcast_if_small(edges, MAX_BROADCAST_GROUPS), on=by, how="left")
        .withColumn(
            out,
            F.when(
                v.isNotNull() & (F.size(F.col("_edges")) >= 2),
                F.greatest(below - 1, F.lit(0)),
            ).cast(T.IntegerType()),
        )
        .drop("_edges")
    )


def process_rank(kind: Column, config: PlantConfig = DEFAULT) -> Column:
    """1-based position of the kind in the process order; null for any other kind."""
    order = F.array(*[F.lit(k) for k in config.process_order])
    return F.nullif(F.array_position(order, kind), F.lit(0)).cast(T.IntegerType())


def _process_window() -> Window:
    return Window.partitionBy("batch_id").orderBy(
        F.col("process_rank").asc_nulls_last(), F.col("device_kind").asc()
    )


def order_by_process(clean: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Adds ``process_rank`` and ``seq``, the row's position in its batch's process order.

    Unlisted kinds rank null and come last, ties broken by the kind's text.
    Time plays no part.  Clean stages hold one row per batch and kind, so a
    batch's window is a handful of rows even for the cleaning batch.
    """
    ranked = clean.withColumn("process_rank", process_rank(F.col("device_kind"), config))
    return ranked.withColumn("seq", F.row_number().over(_process_window()).cast(T.IntegerType()))


def transfers(clean: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Both transfer intervals of every clean stage in one window pass.

    ``in_start`` is the previous row's finish and ``out_finish`` the next row's
    start, in process order; ``in_hours`` and ``out_hours`` are signed.
    """
    w = _process_window()
    ordered = clean.withColumn("process_rank", process_rank(F.col("device_kind"), config))
    return ordered.select(
        *clean.columns,
        "process_rank",
        F.row_number().over(w).cast(T.IntegerType()).alias("seq"),
        F.lag("device_kind").over(w).alias("prev_kind"),
        F.lag("finish").over(w).alias("in_start"),
        F.lead("start").over(w).alias("out_finish"),
    ).withColumns(
        {
            "in_hours": duration_hours("in_start", "start"),
            "out_hours": duration_hours("finish", "out_finish"),
        }
    )


def inbound_transfers(clean: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Interval from the previous stage's finish to this stage's start, per clean stage."""
    return transfers(clean, config).select(
        "batch_id",
        "device_kind",
        F.col("in_start").alias("start"),
        F.col("start").alias("finish"),
        F.col("in_hours").alias("hours"),
    )


def outbound_transfers(clean: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Interval from this stage's finish to the next stage's start, per clean stage."""
    return transfers(clean, config).select(
        "batch_id",
        "device_kind",
        F.col("finish").alias("start"),
        F.col("out_finish").alias("finish"),
        F.col("out_hours").alias("hours"),
    )


def positive_gap_share(clean: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """One row: clean stage count and the shares of positive inbound and outbound gaps.

    Null hours count in the denominator only; both shares are null on empty input.
    """
    t = transfers(clean, config)
    pairs = F.count(F.lit(1))
    return t.agg(
        pairs.alias("pairs"),
        F.try_divide(F.count_if(F.col("in_hours") > 0), pairs).cast(T.DoubleType()).alias("inbound_share"),
        F.try_divide(F.count_if(F.col("out_hours") > 0), pairs).cast(T.DoubleType()).alias("outbound_share"),
    )
