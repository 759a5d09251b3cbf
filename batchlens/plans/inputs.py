"""The plant's input tables, read from one data folder with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from batchlens.config import DEFAULT, PlantConfig
from batchlens.functions.columns import blank_to_null
from batchlens.operators import catalog as cat
from batchlens.operators import stages as st
from batchlens.operators import timeline as tl
from batchlens.schemas import TABLES
from batchlens.sources.files import read_csv
from batchlens.sources.tables import read_table
from batchlens.sources.workbooks import read_workbooks


@dataclass(frozen=True)
class PlantInputs:
    """Lazily scanned inputs of one data folder, plus the derived views most jobs share.

    ``current_stages`` may hold an already-current stage table (one row per
    reading id in the stage log's schema, for example one written once by the
    export ingest or kept by the export stream); the stage views then skip the
    shuffle by id that deduplicating the raw log needs.
    """

    spark: SparkSession
    data_dir: str
    config: PlantConfig = DEFAULT
    current_stages: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stage_rows(self) -> DataFrame:
        """The current stage table if one was given, else the raw stage log."""
        return self.current_stages if self.current_stages is not None else self.table("stage_log")

    @property
    def stages_are_current(self) -> bool:
        return self.current_stages is not None

    def hours(self) -> DataFrame:
        return st.stage_hours(self.stage_rows(), self.stages_are_current)

    # Sensor side -----------------------------------------------------------
    def catalog(self) -> DataFrame:
        return cat.sensor_catalog(self.table("sensor_tags"), self.table("name_overrides"), self.config)

    def described(self) -> DataFrame:
        return cat.attach_descriptions(self.catalog(), self.table("sensor_desc"))

    def qualified(self) -> DataFrame:
        return cat.qualify_pipe_sensors(self.described(), self.config)

    # Stage side ------------------------------------------------------------
    def masked(self) -> DataFrame:
        return st.masked_stages(self.stage_rows(), self.config, self.stages_are_current)

    def clean(self) -> DataFrame:
        return st.collapse_stages(self.masked())

    def rules(self) -> tuple[list[tl.TimeRule], list[tl.LineRule]]:
        """Rule sheets, checked against the wide view's columns before any stage is read."""
        time_rules = tl.load_time_rules(self.table("time_rules"))
        line_rules = tl.load_line_rules(self.table("line_rules"))
        tl.validate_rules(time_rules, line_rules, self.config)
        return time_rules, line_rules

    def timeline(self) -> DataFrame:
        time_rules, line_rules = self.rules()
        return tl.batch_timeline(self.clean(), time_rules, line_rules, self.config)


WORKBOOK_SHEETS = ("sensor_tags", "sensor_desc")


@dataclass(frozen=True)
class RawPlantFiles(PlantInputs):
    """The same inputs read from raw files, with no prepared tables in between.

    ``data_dir`` has a folder for each input: ``sensor_tags`` and ``sensor_desc``
    hold workbooks, the others headed CSV files.  Columns are found by header
    name.  Rows are numbered by file path, then as they stand in the file, and
    that order decides which entry wins.  Empty cells and empty texts are null.
    """

    def table(self, name: str) -> DataFrame:
        read = read_workbooks if name in WORKBOOK_SHEETS else read_csv
        return blank_to_null(read(self.spark, os.path.join(self.data_dir, name), TABLES[name]))
