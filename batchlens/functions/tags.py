"""Sensor tag grammar: relevance test, parts and the generic sensor name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.config import DEFAULT, TAG_PARTS


def relevance_regex(patterns: Sequence[str]) -> str:
    """One case-insensitive (Unicode-aware) regex that finds any of ``patterns``."""
    return "(?iu)" + "|".join(patterns)


def is_relevant_tag(tag: Column, patterns: Sequence[str] = DEFAULT.relevant_tag_patterns) -> Column:
    """True when the tag contains one of the area patterns anywhere; null and '' fail."""
    return F.coalesce(tag.rlike(relevance_regex(patterns)), F.lit(False))


def parse_tag_columns(tag: Column, grammar: str = DEFAULT.tag_grammar) -> list[Column]:
    """The six tag parts of the lower-cased tag, each stripped of edge underscores.

    A null tag, or one that does not fit the grammar, gives six nulls.  An empty
    part stays an empty string.
    """
    lowered = F.lower(tag)
    fits = lowered.rlike(grammar)
    return [
        F.when(fits, F.btrim(F.regexp_extract(lowered, grammar, i + 1), F.lit("_"))).alias(name)
        for i, name in enumerate(TAG_PARTS)
    ]


def generic_sensor_name(
    prefix: Column, area: Column, area_number: Column, kind: Column, suffix: Column
) -> Column:
    """Upper-cased concatenation of the cleaned parts, leaving out the device number.

    A prefix that is exactly ``d`` is dropped, and every ``jdc`` with the
    whitespace around it is removed from the suffix.  Any null part gives null,
    so sibling devices share one name and unparsed tags get none.
    """
    clean_prefix = F.when(prefix == F.lit("d"), F.lit("")).otherwise(prefix)
    clean_suffix = F.regexp_replace(suffix, r"(?U)\s*jdc\s*", "")
    return F.upper(F.concat(clean_prefix, area, area_number, kind, clean_suffix))
