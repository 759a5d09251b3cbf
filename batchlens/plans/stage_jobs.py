"""Stage-log jobs: typed ingest, validity, collapsing, deciles, transfers and the timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import stages as st
from batchlens.operators import timeline as tl
from batchlens.plans.inputs import PlantInputs
from batchlens.sources.store import materialize


def ingest_stage_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stage table: latest version per reading id, unplaceable rows left out."""
    p = PlantInputs(spark, data_dir)
    return st.ingest_stage_rows(p.stage_rows(), p.stages_are_current)


def mask_invalid_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings without packing, invalid intervals blanked and flagged."""
    return PlantInputs(spark, data_dir).masked()


def clean_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch and device kind from the valid current readings."""
    return PlantInputs(spark, data_dir).clean().select(*st.CLEAN_COLUMNS)


def _hours_table(p: PlantInputs) -> DataFrame:
    # Edges and bins both read the current readings' hours; writing that narrow
    # table once runs the id shuffle of the stage log once instead of twice.
    return materialize(p.hours())


def stage_duration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact zero-based duration decile of every current reading within its kind."""
    p = PlantInputs(spark, data_dir)
    hours = _hours_table(p)
    return st.quantile_bins(hours, "hours", "device_kind", q=p.config.deciles).select(
        "id", "device_kind", "hours", "decile"
    )


def approx_stage_duration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration deciles under their older name: counting equal durations makes exact edges cheap at any size."""
    return stage_duration_deciles(spark, data_dir)


def process_ordered_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stages numbered within their batch by the process sequence."""
    p = PlantInputs(spark, data_dir)
    return st.order_by_process(p.clean(), p.config).select("batch_id", "device_kind", "process_rank", "seq")


def inbound_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer into each clean stage from the previous one, in process order."""
    p = PlantInputs(spark, data_dir)
    return st.inbound_transfers(p.clean(), p.config)


def outbound_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer out of each clean stage to the next one, in process order."""
    p = PlantInputs(spark, data_dir)
    return st.outbound_transfers(p.clean(), p.config)


def positive_gap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transfers with a positive gap, inbound and outbound."""
    p = PlantInputs(spark, data_dir)
    return st.positive_gap_share(p.clean(), p.config)


def batch_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch with device number, start and finish of each process kind."""
    p = PlantInputs(spark, data_dir)
    return tl.pivot_stages(p.clean(), p.config).select(
        "batch_id", *tl.wide_columns(p.config.process_order)
    )


def batch_wide_with_pipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide view with pipe times and line numbers filled in from the rule sheets."""
    p = PlantInputs(spark, data_dir)
    time_rules, line_rules = p.rules()
    return tl.wide_with_pipes(p.clean(), time_rules, line_rules, p.config)


def batch_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense timeline: one row per batch and kind, pipes included."""
    return PlantInputs(spark, data_dir).timeline()
