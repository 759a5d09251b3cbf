"""Report jobs over stages, the catalog and the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import loads as ld
from batchlens.operators import sensor_reports as sr
from batchlens.operators import stage_reports as rp
from batchlens.plans.inputs import PlantInputs


def stage_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind: readings removed or masked by each validity rule."""
    p = PlantInputs(spark, data_dir)
    return rp.stage_quality_report(p.stage_rows(), p.config, p.stages_are_current)


def multi_row_stage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and kind groups with several readings, and whether collapsing mixed them."""
    return rp.multi_row_stage_groups(PlantInputs(spark, data_dir).masked())


def batch_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: span from first valid start to last valid finish."""
    return rp.batch_spans(PlantInputs(spark, data_dir).clean())


def transition_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap statistics per pair of consecutive device kinds."""
    p = PlantInputs(spark, data_dir)
    return rp.transition_gap_stats(p.clean(), p.config)


def approx_transition_gap_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median gap per pair of consecutive device kinds."""
    p = PlantInputs(spark, data_dir)
    return rp.approx_transition_gap_median(p.clean(), p.config)


def device_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly occupied hours and batches per device."""
    return rp.device_busy_hours(PlantInputs(spark, data_dir).clean())


def device_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of batches that occupied the same device at overlapping times."""
    return rp.device_double_bookings(PlantInputs(spark, data_dir).clean())


def device_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle time on each device between consecutive batches."""
    return rp.device_idle_gaps(PlantInputs(spark, data_dir).clean())


def process_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches per route through the device kinds."""
    p = PlantInputs(spark, data_dir)
    return rp.process_route_counts(p.clean(), p.config)


def stage_export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export day: rows arrived and how late they were."""
    return rp.stage_export_lag(PlantInputs(spark, data_dir).table("stage_log"))


def stage_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings exported more than once and whether their finish changed."""
    return rp.stage_version_audit(PlantInputs(spark, data_dir).table("stage_log"))


def approx_batches_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct batches per device."""
    p = PlantInputs(spark, data_dir)
    return rp.approx_batches_per_device(p.stage_rows(), p.config, p.stages_are_current)


def pipe_transfer_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred pipe transfer times per pipe and line number."""
    p = PlantInputs(spark, data_dir)
    return rp.pipe_transfer_durations(p.timeline(), p.config)


def generic_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic names shared by several catalog sensors."""
    return sr.generic_name_collisions(PlantInputs(spark, data_dir).catalog())


def unparsed_relevant_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant catalog tags the grammar cannot split."""
    return sr.unparsed_relevant_tags(PlantInputs(spark, data_dir).catalog())


def case_duplicate_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags written in several cases and the spelling the catalog keeps."""
    return sr.case_duplicate_tags(PlantInputs(spark, data_dir).table("sensor_tags"))


def tag_description_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags whose sheet text changed between snapshots."""
    return sr.tag_description_drift(PlantInputs(spark, data_dir).table("sensor_tags"))


def unused_name_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override entries that rename no sensor."""
    p = PlantInputs(spark, data_dir)
    return sr.unused_name_overrides(p.table("sensor_tags"), p.table("name_overrides"))


def description_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: how many catalog sensors have a description."""
    return sr.description_coverage(PlantInputs(spark, data_dir).described())


def catalog_device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and kind: sensors, devices, named and renamed sensors."""
    return sr.catalog_device_summary(PlantInputs(spark, data_dir).catalog())


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest printed value or header of every catalog column."""
    return sr.column_width_profile(PlantInputs(spark, data_dir).catalog())


def latest_load_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load and number of loads per table name in the load log."""
    return ld.latest_load_per_table(PlantInputs(spark, data_dir).table("load_log"))


def source_file_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target table: source files, total size and latest modification."""
    return ld.source_file_times(PlantInputs(spark, data_dir).table("source_files"))


def stale_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables whose sources changed after their last load, or never loaded."""
    p = PlantInputs(spark, data_dir)
    return ld.stale_sources(p.table("source_files"), p.table("load_log"))
