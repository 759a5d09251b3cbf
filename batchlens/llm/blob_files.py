"""Binary files written by Spark tasks to any store that Spark can write to.

Spark's text writer copies a string's bytes as they are and ends each row with
a line feed.  With one row to a file it writes any binary format that allows,
or ignores, one more byte at its end, with the usual protection against failed
and repeated tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_FEED = b"\n"


def write_blobs(blobs: DataFrame, column: str, path: str) -> None:
    """Writes each value of a binary column, followed by a line feed, as a file of its own under ``path``."""
    text = blobs.select(F.col(column).cast("string"))
    text.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``: ``part`` and ``number`` give their written order, ``content`` their bytes."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)

    def piece(pattern: str) -> Column:
        return F.regexp_extract("path", pattern, 1).cast("int")

    return files.select(piece(r"part-(\d+)-[^/]*$").alias("part"), piece(r"-c(\d+)[^/]*$").alias("number"), "content")
