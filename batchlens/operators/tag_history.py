"""Versions of sensor tags across the dated tag sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ("id", "lVarId", "HMI", "desc")


def sensor_tag_history(tags: DataFrame) -> DataFrame:
    """One row per version of a tag, with the dates between which its values stood in the sheets.

    The sheet's date is the end of its file name, as in ``tags_2019-03-02.xlsx``;
    rows of other files and rows without a tag are left out.  On one date the
    first row in reading order counts.  A tag has at most one row a day after
    that, however often the sheets repeat it.
    """
    dated = tags.filter("sensor_tagname is not null").select(
        F.lower("sensor_tagname").alias("tag_lower"),
        F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})\.xlsx\z", 1).try_cast("date").alias("date"),
        "ord",
        *TRACKED,
    )
    first = F.row_number().over(Window.partitionBy("tag_lower", "date").orderBy("ord"))
    daily = dated.filter("date is not null").withColumn("place", first).filter("place = 1")

    by_date = Window.partitionBy("tag_lower").orderBy("date")
    values = F.struct(*TRACKED)
    changed = (~values.eqNullSafe(F.lag(values).over(by_date))).cast("int")
    versions = (
        daily.withColumn("changed", changed)
        .withColumn("version", F.sum("changed").over(by_date).cast("int"))
        .groupBy("tag_lower", "version", *TRACKED)
        .agg(F.min("date").alias("valid_from"), F.count("*").alias("snapshots"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("tag_lower").orderBy("version"))
    return versions.select("tag_lower", "version", *TRACKED, "valid_from", following.alias("valid_to"), "snapshots")
