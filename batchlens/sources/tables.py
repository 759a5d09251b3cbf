"""Declared-schema scans of the Parquet tables the jobs consume."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Scans one table with its declared schema; filters and projections push into the scan."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the declared columns by name and gives them their declared types.

    A value that cannot be converted becomes null instead of failing the job,
    and a declared column the input lacks is added as nulls.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType:
            cols.append(F.col(f"`{f.name}`"))
        else:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)
