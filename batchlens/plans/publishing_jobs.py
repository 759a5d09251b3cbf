"""Jobs that write their results: the catalog table, the described sensor CSV and the flagship."""

from __future__ import annotations

from pyspark.sql import SparkSession

from batchlens.operators import catalog as cat
from batchlens.operators import matching as mt
from batchlens.plans.inputs import PlantInputs
from batchlens.sources.sinks import write_csv, write_sorted, write_table
from batchlens.sources.store import remove_own_folder, scratch_folder


def write_sensor_catalog(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Replaces the catalog table at ``out_path``: ``id`` first, then the published column order."""
    write_table(PlantInputs(spark, data_dir).catalog(), out_path, cat.CATALOG_COLUMNS)


def write_described_sensors(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Writes the described sensor list as a headed CSV at the caller's (new) path, no index column."""
    write_csv(PlantInputs(spark, data_dir).described(), out_path, cat.DESCRIBED_COLUMNS)


def write_sensor_batch_windows(spark: SparkSession, data_dir: str, windows_path: str, unmatched_path: str) -> None:
    """Runs the flagship once and writes both outputs.

    The timeline is written once to the shared folder and both joins read it,
    so the stage pipeline runs a single time.  The windows are written sorted
    by batch and device kind; unused sensors go to their own table.
    """
    from batchlens.operators import timeline as tl

    p = PlantInputs(spark, data_dir)
    time_rules, line_rules = p.rules()
    scratch = scratch_folder(spark, "timeline")
    try:
        tl.batch_timeline(p.clean(), time_rules, line_rules, p.config).write.parquet(scratch)
        timeline = spark.read.parquet(scratch)
        sensors = mt.sized_sensor_side(p.qualified())
        write_sorted(mt.match_sensors_to_batches(sensors, timeline), windows_path, ["batch_id", "device_kind"])
        write_table(mt.unmatched_sensors(sensors, timeline), unmatched_path)
    finally:
        remove_own_folder(spark, scratch)


def write_transfer_analysis(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Runs the transfer job once and writes its five outputs as tables under ``out_dir``.

    Clean stages feed every output, so they are written once to a scratch
    folder and read back, instead of re-running the stage pipeline per output.
    """
    from batchlens.operators import stages as st
    from batchlens.operators import timeline as tl

    p = PlantInputs(spark, data_dir)
    scratch = scratch_folder(spark, "clean-stages")
    try:
        p.clean().write.parquet(scratch)
        clean = spark.read.parquet(scratch)
        sensors = mt.sized_sensor_side(cat.numeric_device_sensors(p.described()))
        stage_rows = clean.select("device_kind", "device_number", "batch_id", "start", "finish")
        outputs = {
            "matches": mt.match_sensors_to_batches(sensors, stage_rows, columns=("id",) + mt.MATCH_COLUMNS),
            "inbound": st.inbound_transfers(clean, p.config),
            "outbound": st.outbound_transfers(clean, p.config),
            "shares": st.positive_gap_share(clean, p.config),
            "wide": tl.pivot_stages(clean, p.config),
        }
        for name, df in outputs.items():
            write_table(df, f"{out_dir.rstrip('/')}/{name}")
    finally:
        remove_own_folder(spark, scratch)
