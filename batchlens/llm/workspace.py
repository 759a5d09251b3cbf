"""Intermediate tables in the cluster's shared folder, removed when a run no longer needs them."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.sources.store import remove_own_folder, scratch_folder


LOOKUP_ROWS = 1_000_000
"""Most rows of a table of a few numbers each that is sent to every task."""


class Workspace:
    """One run's folder for tables that are read more than once.

    Tables are Parquet in the folder that ``spark.checkpoint.dir`` names, so a
    lost executor costs only its running tasks.  :meth:`drop` removes tables
    that nothing will read again; what the returned result reads stays.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = scratch_folder(spark, job)
        # Holds the frames too, so that no other one gets the same id.
        self._tables: dict[int, tuple[DataFrame, str]] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}-{uuid.uuid4().hex[:8]}")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._tables[id(out)] = (out, path)
        return out

    def lookup(self, df: DataFrame, name: str) -> DataFrame:
        """Saves a table of ids; joins send it to every task if its counted size allows and shuffle it otherwise."""
        out = self.save(df, name)
        return F.broadcast(out) if out.count() <= LOOKUP_ROWS else out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            saved = self._tables.pop(id(table), None)
            if saved:
                remove_own_folder(self.spark, saved[1])
