"""Hand-kept rule and lookup sheets, numbered in the order that decides which entry wins."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.schemas import TABLES
from batchlens.sources.files import read_csv

LOOKUP_SHEETS = ("name_overrides", "sensor_desc", "time_rules", "line_rules")


def read_lookup_sheets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """All data rows of the headed CSV files in ``paths`` (by sheet name): ``sheet, row_no, cells``.

    Cells are text in the order of the sheet's declared columns, whatever the
    order in the file; empty ones are null.  Rows are numbered from 1 as they
    stand, repeated and empty rows included.
    """
    sheets = []
    for sheet, path in paths.items():
        columns = [f.name for f in TABLES[sheet].fields if f.name != "ord"]
        schema = T.StructType([*[T.StructField(c, T.StringType()) for c in columns], T.StructField("ord", T.LongType())])
        cells = F.array(*[F.nullif(F.col(c), F.lit("")) for c in columns])
        sheets.append(read_csv(spark, path, schema).select(F.lit(sheet).alias("sheet"), "ord", cells.alias("cells")))
    row_no = F.row_number().over(Window.partitionBy("sheet").orderBy("ord")).cast("long")
    return reduce(DataFrame.unionByName, sheets).select("sheet", row_no.alias("row_no"), "cells")
