"""Sensor catalog operators: deduplication, parsing, overrides and descriptions.

The tag sheets repeat the same few thousand tags in every snapshot, so a hot
tag can hold a large share of all rows.  Deduplication therefore keeps one
row per tag with a group limit that runs map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.config import DEFAULT, PlantConfig
from batchlens.functions.columns import blank_to_null, lowercase_strings, to_number_or_null
from batchlens.functions.tags import generic_sensor_name, is_relevant_tag, parse_tag_columns

CATALOG_COLUMNS = (
    "id", "lVarId", "sensor_tagname", "sensor_name", "sensor_name_edited", "HMI",
    "prefix", "op_area_name", "op_area_number", "device_kind", "device_number", "suffix", "desc",
)
DESCRIBED_COLUMNS = (
    "id", "lVarId", "HMI", "op_area_name", "op_area_number", "device_kind", "device_number",
    "sensor_tagname", "sensor_name", "sensor_name_edited", "desc",
)


def _keep_one(df: DataFrame, key: str, order) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_keep", F.row_number().over(w)).filter(F.col("_keep") == 1).drop("_keep")


def dedupe_first(df: DataFrame, key: str, order_col: str = "ord") -> DataFrame:
    """Keeps the whole row with the smallest ``order_col`` per value of ``key``.

    Null keys form one group.  ``row_number() = 1`` makes Spark insert a
    partial group limit ahead of the shuffle, so each map task forwards at
    most one row per key: a tag repeated in every snapshot does not pile up
    in one reducer, and the table is scanned once.
    """
    return _keep_one(df, key, F.col(order_col).asc())


def dedupe_last(df: DataFrame, key: str, order_col: str = "ord") -> DataFrame:
    """Keeps the whole row with the largest ``order_col`` per value of ``key``."""
    return _keep_one(df, key, F.col(order_col).desc())


def dedupe_sensor_tags(sensor_tags: DataFrame) -> DataFrame:
    """One row per lower-cased tag (first in reading order), its tag lower-cased."""
    lowered = sensor_tags.withColumn("sensor_tagname", F.lower("sensor_tagname"))
    return dedupe_first(lowered, "sensor_tagname").select(*sensor_tags.columns)


def relevant_tags(df: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Rows whose tag contains one of the plant's area patterns; null and '' fail."""
    return df.filter(is_relevant_tag(F.col("sensor_tagname"), config.relevant_tag_patterns))


def with_tag_parts(df: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Adds the six tag parts parsed from ``sensor_tagname``."""
    return df.select("*", *parse_tag_columns(F.col("sensor_tagname"), config.tag_grammar))


def with_sensor_name(df: DataFrame) -> DataFrame:
    """Adds the generic sensor name built from the parsed parts."""
    return df.withColumn(
        "sensor_name",
        generic_sensor_name(
            F.col("prefix"), F.col("op_area_name"), F.col("op_area_number"),
            F.col("device_kind"), F.col("suffix"),
        ),
    )


def override_table(overrides: DataFrame) -> DataFrame:
    """Lower-cased overrides, null keys dropped, the largest ``ord`` winning per key."""
    lowered = lowercase_strings(overrides.select("sensor_tagname", "sensor_name_edited", "ord"))
    return dedupe_last(lowered.filter(F.col("sensor_tagname").isNotNull()), "sensor_tagname")


def apply_name_overrides(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Adds ``sensor_name_edited``: the override of the lower-cased tag, else the tag itself.

    One hop only, whole-value match.  The override sheet is hand-kept and
    small; the join is left as a plain equi-join so adaptive execution
    broadcasts it when its measured size allows.
    """
    table = override_table(overrides).select(
        F.col("sensor_tagname").alias("_key"), F.col("sensor_name_edited").alias("_edited")
    )
    return (
        df.join(table, F.col("sensor_tagname") == F.col("_key"), "left")
        .withColumn("sensor_name_edited", F.coalesce(F.col("_edited"), F.col("sensor_tagname")))
        .drop("_key", "_edited")
    )


def sensor_catalog(sensor_tags: DataFrame, overrides: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Raw tag rows to the catalog of distinct relevant tags, parsed, named and renamed.

    Order matters and follows the plant's procedure: lower-case, keep the first
    row per tag, blank strings to null, keep relevant tags, parse, name, rename.
    """
    first = dedupe_sensor_tags(sensor_tags.select("id", "lVarId", "sensor_tagname", "HMI", "desc", "ord"))
    kept = relevant_tags(blank_to_null(first), config)
    parsed = with_sensor_name(with_tag_parts(kept, config))
    return apply_name_overrides(parsed, overrides).select(*CATALOG_COLUMNS)


def description_table(descriptions: DataFrame) -> DataFrame:
    """First description per edited name, in sheet order; keys match case-sensitively."""
    return dedupe_first(descriptions, "sensor_name_edited").select(
        F.col("sensor_name_edited").alias("_desc_key"), F.col("desc")
    )


def attach_descriptions(catalog: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Replaces the catalog's own text by the hand-written description of its edited name.

    No match gives null; the row count never changes.
    """
    table = description_table(descriptions)
    return (
        catalog.drop("desc")
        .join(table, F.col("sensor_name_edited") == F.col("_desc_key"), "left")
        .select(*DESCRIBED_COLUMNS)
    )


def qualify_pipe_kind(kind, area, area_number, marker: str = "xx"):
    """Pipe kind ``xx`` becomes area name, unpadded area number, ``xx`` (cc, 01 -> cc1xx)."""
    number = to_number_or_null(area_number)
    integral = number.isNotNull() & (number == F.floor(number))
    qualified = F.when(
        integral, F.concat(area, number.cast(T.LongType()).cast(T.StringType()), F.lit(marker))
    )
    return F.when(kind == F.lit(marker), qualified).otherwise(kind)


def qualify_pipe_sensors(described: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Join keys of described sensors: numeric device number and area-qualified pipe kind."""
    return described.withColumns(
        {
            "device_kind": qualify_pipe_kind(
                F.col("device_kind"), F.col("op_area_name"), F.col("op_area_number"), config.pipe_marker
            ),
            "device_number": to_number_or_null("device_number"),
        }
    ).select(*DESCRIBED_COLUMNS)


def numeric_device_sensors(described: DataFrame) -> DataFrame:
    """Described sensors with a numeric device number and unqualified kinds."""
    return described.withColumn("device_number", to_number_or_null("device_number"))


def sorted_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog with ``pos``, its 1-based published position.

    Keys ascend with nulls last: screen, area, device kind, device number as
    text, suffix.  A global order needs one ordered pass; ``row_number`` over
    an unpartitioned window would funnel every row through one task, so the
    position is derived from a range-partitioned sort instead: each partition
    is numbered locally and offset by the sizes of the partitions before it.
    """
    keys = [
        F.col(c).asc_nulls_last()
        for c in ("HMI", "op_area_name", "device_kind", "device_number", "suffix")
    ]
    return global_position(catalog, keys, "pos")


def global_position(df: DataFrame, sort_keys, name: str) -> DataFrame:
    """Adds a 1-based position following ``sort_keys`` without a single-task window.

    The sorted rows are checkpointed once to the session's checkpoint folder,
    so partition boundaries and in-partition order are fixed; each row's
    position is then its index within its partition plus the sizes of the
    partitions before it (a table with one row per partition).
    """
    from pyspark.sql import Window

    from batchlens.sources.store import materialize

    ordered = materialize(df.orderBy(*sort_keys))
    tagged = ordered.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast(T.IntegerType()))
        .drop("_part", "_row", "_first", "_offset")
    )
