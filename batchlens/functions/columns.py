"""Generic column expressions shared by every job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional decimal point,
# optional exponent, surrounding whitespace allowed.  Anything else ("1d", "x",
# "NaN", "Infinity", "") is not a number, even where a cast would accept it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_MICROS_PER_HOUR = 3_600_000_000.0


def to_number_or_null(c: Column | str) -> Column:
    """Text to ``double``; text that is not a plain decimal number becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast(T.DoubleType()))


def micros_between(start: Column | str, finish: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``finish``; null if either is null."""
    start = F.col(start) if isinstance(start, str) else start
    finish = F.col(finish) if isinstance(finish, str) else finish
    # The difference of zone-free times knows no clock changes, in any session.
    gap = finish.cast(T.TimestampNTZType()) - start.cast(T.TimestampNTZType())
    part = {unit: F.extract(F.lit(unit), gap) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    minutes = (part["DAY"].cast("long") * 24 + part["HOUR"]) * 60 + part["MINUTE"]
    return minutes * 60_000_000 + (part["SECOND"] * 1_000_000).cast("long")


def duration_hours(start: Column | str, finish: Column | str) -> Column:
    """Signed fractional hours from ``start`` to ``finish``; null if either is null."""
    return micros_between(start, finish) / F.lit(_MICROS_PER_HOUR)


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()), ts)


def zone_free(c: dt.datetime) -> Column:
    """A zone-free timestamp literal, the same in every session and on every machine."""
    return F.lit(c.isoformat(sep=" ")).cast(T.TimestampNTZType())


def utc_now() -> dt.datetime:
    """The present time as a clock in UTC shows it, without a zone, as file times are."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def utc_time(instant: Column) -> Column:
    """An instant as the zone-free time that a clock in UTC shows."""
    seconds = (F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(18,0)")).cast("decimal(18,6)")
    return zone_free(dt.datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become null in every string column; blank-only text stays."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def lowercase_strings(df: DataFrame) -> DataFrame:
    """Lower-cases every string column and leaves the others untouched."""
    return df.select(
        *[
            F.lower(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
