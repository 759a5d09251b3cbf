"""Existing tags that a misspelt one was probably meant for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_CHANGES = 2

SEGMENTS = MOST_CHANGES + 1


def _segments(tags: DataFrame) -> DataFrame:
    """A row per segment of texts of length ``size``: its number ``k``, where it begins, from 0, and its ``width``."""
    cut = tags.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))))
    base, shorter = F.floor(F.col("size") / SEGMENTS).cast("int"), SEGMENTS - F.col("size") % SEGMENTS
    begin = F.col("k") * base + F.greatest(F.lit(0), F.col("k") - shorter)
    return cut.withColumns({"begin": begin, "width": base + (F.col("k") >= shorter).cast("int")})


def suggest_tags(misspelt: DataFrame, known: DataFrame, column: str = "sensor_tagname") -> DataFrame:
    """The known tags at the least distance of each misspelt one, if at most two characters differ.

    Both tables hold distinct tags in ``column``.  The distance counts inserted,
    deleted and replaced characters.  Two changes leave one of three segments
    of a tag as it is, moved by two places at most; tags meet only where such a
    segment agrees, and the distance is worked out for those alone.  Returns
    ``column, suggested_tag, distance``.
    """
    part = F.substring("tag", F.col("begin") + 1, F.col("width")).alias("part")
    tags = known.select(F.col(column).alias("tag"), F.length(column).alias("size"))
    pieces = _segments(tags).select(F.col("tag").alias("suggested_tag"), "size", "k", part)

    changes = F.sequence(F.lit(-MOST_CHANGES), F.lit(MOST_CHANGES))
    sought = misspelt.select(F.col(column).alias("tag"), F.explode(changes).alias("longer"))
    sought = _segments(sought.withColumn("size", F.length("tag") + F.col("longer")).filter("size > 0"))
    sought = sought.withColumn("moved", F.explode(changes)).withColumn("begin", F.col("begin") + F.col("moved"))
    sought = sought.filter("begin >= 0 and begin + width <= length(tag)").select("tag", "size", "k", part).distinct()

    near = sought.join(pieces, ["size", "k", "part"]).select("tag", "suggested_tag").distinct()
    near = near.withColumn("distance", F.levenshtein("tag", "suggested_tag", MOST_CHANGES)).filter("distance > 0")
    least = near.groupBy("tag").agg(F.min("distance").alias("distance"))
    return near.join(least, ["tag", "distance"]).select(F.col("tag").alias(column), "suggested_tag", "distance")
