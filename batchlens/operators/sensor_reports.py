"""Reports over the sensor sheets and the catalog: naming problems, drift and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.config import TAG_PARTS
from batchlens.operators.catalog import CATALOG_COLUMNS, override_table


def generic_name_collisions(catalog: DataFrame) -> DataFrame:
    """Generic names held by several catalog sensors, with their tags in code-point order."""
    return (
        catalog.filter(F.col("sensor_name").isNotNull())
        .groupBy("sensor_name")
        .agg(
            F.count(F.lit(1)).alias("sensors"),
            F.count_distinct("device_number").alias("devices"),
            F.sort_array(F.collect_list("sensor_tagname")).alias("tags"),
        )
        .filter(F.col("sensors") >= 2)
    )


def unparsed_relevant_tags(catalog: DataFrame) -> DataFrame:
    """Relevant catalog tags the grammar cannot split (all six parts null)."""
    none_parsed = F.lit(True)
    for p in TAG_PARTS:
        none_parsed = none_parsed & F.col(p).isNull()
    return catalog.filter(none_parsed).select("id", "sensor_tagname")


def case_duplicate_tags(sensor_tags: DataFrame) -> DataFrame:
    """Tags spelt in several cases, with the spelling and id of the first row in reading order.

    One aggregation pass, combined map-side, so a tag repeated in every
    snapshot never gathers its rows in one task.
    """
    first = F.min_by(F.struct("sensor_tagname", "id"), "ord")
    return (
        sensor_tags.filter(F.col("sensor_tagname").isNotNull())
        .groupBy(F.lower("sensor_tagname").alias("tag_lower"))
        .agg(
            F.count_distinct("sensor_tagname").alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
            first.alias("_first"),
        )
        .filter(F.col("spellings") >= 2)
        .select(
            "tag_lower", "spellings", "rows",
            F.col("_first.sensor_tagname").alias("kept_tagname"), F.col("_first.id").alias("kept_id"),
        )
    )


def tag_description_drift(sensor_tags: DataFrame) -> DataFrame:
    """Tags whose sheet text changed between snapshots, with the first and latest text."""
    return (
        sensor_tags.filter(F.col("sensor_tagname").isNotNull())
        .groupBy(F.lower("sensor_tagname").alias("tag_lower"))
        .agg(
            F.count_distinct("desc").alias("texts"),
            F.min_by(F.struct("desc"), "ord").alias("_first"),
            F.max_by(F.struct("desc"), "ord").alias("_last"),
        )
        .filter(F.col("texts") >= 2)
        .select("tag_lower", "texts", F.col("_first.desc").alias("first_desc"), F.col("_last.desc").alias("last_desc"))
    )


def unused_name_overrides(sensor_tags: DataFrame, overrides: DataFrame) -> DataFrame:
    """Effective override entries whose key matches no lower-cased tag."""
    # Distinct tags first (combined map-side), so the anti-join never moves every snapshot row.
    tags = (
        sensor_tags.select(F.lower("sensor_tagname").alias("sensor_tagname"))
        .filter(F.col("sensor_tagname").isNotNull())
        .distinct()
    )
    return override_table(overrides).join(tags, "sensor_tagname", "left_anti").select(
        "sensor_tagname", "sensor_name_edited", "ord"
    )


def description_coverage(described: DataFrame) -> DataFrame:
    """Per area: catalog sensors, those with a description, and the share."""
    return (
        described.groupBy("op_area_name")
        .agg(F.count(F.lit(1)).alias("sensors"), F.count("desc").alias("described"))
        .withColumn("share", (F.col("described") / F.col("sensors")).cast(T.DoubleType()))
    )


def catalog_device_summary(catalog: DataFrame) -> DataFrame:
    """Per area and device kind: sensors, distinct devices, named and renamed sensors."""
    return catalog.groupBy("op_area_name", "op_area_number", "device_kind").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.count_distinct("device_number").alias("devices"),
        F.count("sensor_name").alias("named"),
        F.count_if(~F.col("sensor_name_edited").eqNullSafe(F.col("sensor_tagname"))).alias("edited"),
    )


def column_width_profile(df: DataFrame, columns=CATALOG_COLUMNS) -> DataFrame:
    """Per column: the longest printed value or header, in characters; nulls ignored.

    One aggregation pass computes every column's maximum; the single result
    row is then turned into one row per column.
    """
    widths = df.agg(
        *[
            F.greatest(
                F.max(F.char_length(F.col(c).cast(T.StringType()))), F.lit(len(c))
            ).cast(T.IntegerType()).alias(c)
            for c in columns
        ]
    )
    return widths.unpivot([], list(columns), "column", "max_length")
