"""Running totals over time for keys of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = "_day"


def _joined(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left`` with the other columns of ``right``, null keys matching each other."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, same, "left").drop(*[f"_r_{k}" for k in keys])


def running(
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    values: Mapping[str, tuple[Callable[[str], Column], str]],
    before: bool = False,
) -> DataFrame:
    """Adds running sums or maxima of each key's events, up to and including each one.

    ``values`` gives, for every new column, ``F.sum`` or ``F.max`` and the
    column that it runs over; with ``before`` the event itself is left out.
    A key may have one event at a time.  Each day of a key is summed on its own
    and only one row a day carries over, so that a key with much of the data is
    spread over as many tasks as it has days.
    """
    last = -1 if before else 0
    in_day = Window.partitionBy(*keys, _DAY).orderBy(at).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    dated = events.withColumn(_DAY, F.col(at).cast("date"))
    days = dated.groupBy(*keys, _DAY).agg(*[fn(column).alias(f"_{name}") for name, (fn, column) in values.items()])
    days = days.select(*keys, _DAY, *[fn(f"_{name}").over(earlier).alias(f"_{name}") for name, (fn, _) in values.items()])
    found = dated.select("*", *[fn(column).over(in_day).alias(name) for name, (fn, column) in values.items()])

    def both(name: str, fn: Callable) -> Column:
        if fn is F.max:
            return F.greatest(name, f"_{name}")
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))

    found = _joined(found, days, [*keys, _DAY])
    return found.select(*events.columns, *[both(name, fn).alias(name) for name, (fn, _) in values.items()])
