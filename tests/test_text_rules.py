"""Tag grammar and number parsing in Spark agree with plain Python on random text.

The strings are made up by the test: tag-like pieces (areas, digits, kinds,
underscores, the ASCII symbols between Z and a, spaces, 'jdc' markers)
joined at random.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as S
from pyspark.sql import functions as F

from batchlens.config import DEFAULT, TAG_PARTS
from batchlens.functions.columns import NUMBER_PATTERN, to_number_or_null
from batchlens.functions.tags import generic_sensor_name, is_relevant_tag, parse_tag_columns

PIECES = ["cc", "CC", "ps", "PS", "mr", "01", "02", "04", "12", "cv", "xx", "tk", "mp", "wd", "_", "[", "`",
          "d", "D_", "x", "1d", "ab", " ", "jdc", "_JDC", "temp", "9", "0"]

tags = S.lists(S.sampled_from(PIECES), min_size=0, max_size=8).map("".join)
numbers = S.one_of(
    S.lists(S.sampled_from(["1", "0", "3", " ", "+", "-", ".", "e", "E", "x", "d", "5"]), max_size=7).map("".join),
    S.floats(allow_nan=False, allow_infinity=False).map(str),
)


def py_parts(tag):
    if tag is None:
        return (None,) * 6
    m = re.match(DEFAULT.tag_grammar, tag.lower())
    return tuple(p.strip("_") for p in m.groups()) if m else (None,) * 6


def py_name(parts):
    prefix, area, number, kind, _device, suffix = parts
    if None in (prefix, area, number, kind, suffix):
        return None
    prefix = "" if prefix == "d" else prefix
    return (prefix + area + number + kind + re.sub(r"\s*jdc\s*", "", suffix)).upper()


def py_relevant(tag):
    return bool(tag) and re.search("|".join(DEFAULT.relevant_tag_patterns), tag, re.IGNORECASE) is not None


def py_number(text):
    if text is None or not re.match(NUMBER_PATTERN, text) or "\n" in text:
        return None
    return float(text.strip())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(S.lists(tags, min_size=1, max_size=60))
def test_tags_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    parts = parse_tag_columns(F.col("t"))
    out = df.select("t", *parts, is_relevant_tag(F.col("t")).alias("rel")).select(
        "*", generic_sensor_name(*[F.col(c) for c in ("prefix", "op_area_name", "op_area_number", "device_kind", "suffix")]).alias("name")
    ).collect()
    for r in out:
        want = py_parts(r["t"])
        assert tuple(r[c] for c in TAG_PARTS) == want, r["t"]
        assert r["name"] == py_name(want), r["t"]
        assert r["rel"] == py_relevant(r["t"]), r["t"]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(S.lists(numbers, min_size=1, max_size=60))
def test_numbers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for r in df.select("t", to_number_or_null("t").alias("n")).collect():
        assert r["n"] == py_number(r["t"]), r["t"]
