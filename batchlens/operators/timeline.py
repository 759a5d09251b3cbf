"""Wide batch view, pipe rules and the dense batch timeline.

Rule sheets are tiny configuration: they are read to the driver once
and folded into column expressions, so applying them is a
single projection over the wide view with no extra pass over the data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.config import DEFAULT, PlantConfig
from batchlens.functions.columns import NUMBER_PATTERN

_MEASURE_TYPES = {
    "device_number": T.DoubleType(),
    "start": T.TimestampNTZType(),
    "finish": T.TimestampNTZType(),
}


class RuleError(ValueError):
    """A rule sheet names a column that the wide view does not have, or is malformed."""


@dataclass(frozen=True)
class TimeRule:
    source: str
    target: str


@dataclass(frozen=True)
class LineRule:
    tested: str
    written: str
    devices: tuple[float, ...]
    line_number: int | None


def wide_columns(kinds: Sequence[str], measures: Sequence[str] = ("device_number", "start", "finish")) -> list[str]:
    return [f"{m}_{k}" for k in kinds for m in measures]


def wide_with_pipes_columns(config: PlantConfig = DEFAULT) -> list[str]:
    """Column order of the wide view with pipes: stage kinds, then start/finish/number per pipe."""
    return (
        ["batch_id"]
        + wide_columns(config.process_order)
        + [f"{m}_{p}" for p in config.pipes for m in ("start", "finish", "device_number")]
    )


def wide_column_type(name: str) -> T.DataType | None:
    for measure, dtype in _MEASURE_TYPES.items():
        if name.startswith(measure + "_"):
            return dtype
    return None


def pivot_stages(clean: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """One row per batch with ``<measure>_<kind>`` columns for every process kind.

    Rows of other kinds, and rows whose three measures are all null, are
    ignored; a batch left with no row vanishes.  All 21 columns are always
    present.  Clean stages hold one row per batch and kind, so each cell is a
    conditional maximum over one row; the aggregation is hash-based with
    map-side combine.
    """
    kinds = list(config.process_order)
    rows = clean.filter(
        F.col("device_kind").isin(kinds)
        & (F.col("device_number").isNotNull() | F.col("start").isNotNull() | F.col("finish").isNotNull())
    )
    cells = [
        F.max(F.when(F.col("device_kind") == F.lit(k), F.col(m))).alias(f"{m}_{k}")
        for k in kinds
        for m in ("device_number", "start", "finish")
    ]
    return rows.groupBy("batch_id").agg(*cells)


def _collect_rules(rules: DataFrame) -> list:
    return list(rules.orderBy("ord").toLocalIterator())


def parse_device_list(text: str | None) -> tuple[float, ...]:
    """Numbers of a comma list; items are trimmed and non-numeric items ignored."""
    if text is None:
        return ()
    out = []
    for item in text.split(","):
        if re.match(NUMBER_PATTERN, item):
            out.append(float(item.strip()))
    return tuple(out)


def load_time_rules(time_rules: DataFrame) -> list[TimeRule]:
    """Time rules in ``ord`` order."""
    return [TimeRule(r["from"], r["to"]) for r in _collect_rules(time_rules)]


def load_line_rules(line_rules: DataFrame) -> list[LineRule]:
    """Line rules in ``ord`` order, with their device lists parsed to numbers."""
    return [
        LineRule(r["col_a"], r["col_b"], parse_device_list(r["device_number"]), r["line_number"])
        for r in _collect_rules(line_rules)
    ]


def validate_rules(
    time_rules: Sequence[TimeRule], line_rules: Sequence[LineRule], config: PlantConfig = DEFAULT
) -> None:
    """Rejects rules that name a column the wide view with pipes does not have."""
    known = set(wide_with_pipes_columns(config)) - {"batch_id"}
    bad = []
    for r in time_rules:
        bad += [c for c in (r.source, r.target) if c not in known]
        if r.source in known and r.target in known and wide_column_type(r.source) != wide_column_type(r.target):
            raise RuleError(f"time rule copies {r.source!r} into {r.target!r} of another type")
    for r in line_rules:
        bad += [c for c in (r.tested, r.written) if c not in known]
    if bad:
        raise RuleError(f"rules name unknown columns: {sorted({str(b) for b in bad})}")


def add_pipe_columns(wide: DataFrame, config: PlantConfig = DEFAULT) -> DataFrame:
    """Adds typed null ``start_``, ``finish_`` and ``device_number_`` columns per pipe."""
    return wide.withColumns(
        {
            f"{m}_{p}": F.lit(None).cast(_MEASURE_TYPES[m])
            for p in config.pipes
            for m in ("start", "finish", "device_number")
        }
    )


def _apply_line_rules(wide: DataFrame, rules: Sequence[LineRule]) -> DataFrame:
    """Runs the rules over an array of the columns they name, so the plan grows with the rules alone."""
    if not rules:
        return wide
    names = sorted({c for r in rules for c in (r.tested, r.written)})
    steps = F.array(
        *[
            F.struct(
                F.lit(names.index(r.tested)).alias("tested"),
                F.lit(names.index(r.written)).alias("written"),
                F.array(*[F.lit(d) for d in r.devices]).alias("devices"),
                F.lit(r.line_number).cast(T.DoubleType()).alias("line"),
            )
            for r in rules
        ]
    )

    def step(values: Column, rule: Column) -> Column:
        def write(value: Column, place: Column) -> Column:
            return F.when(place == rule["written"], rule["line"]).otherwise(value)

        hit = F.array_contains(rule["devices"], F.get(values, rule["tested"]))
        return F.when(hit, F.transform(values, write)).otherwise(values)

    lined = wide.withColumn("_lines", F.aggregate(steps, F.array(*names), step))
    return lined.select(*[F.get("_lines", F.lit(names.index(c))).alias(c) if c in names else c for c in wide.columns])


def apply_rules(
    wide: DataFrame,
    time_rules: Sequence[TimeRule],
    line_rules: Sequence[LineRule],
    config: PlantConfig = DEFAULT,
) -> DataFrame:
    """Applies time rules, then line rules, in order, as one projection.

    A time rule copies column ``source`` over ``target``, nulls included; a
    line rule sets ``written`` to its line number where ``tested`` equals one
    of its devices, otherwise keeps the value, so the last matching rule wins.
    Later rules see earlier writes because the expressions are folded.
    """
    validate_rules(time_rules, line_rules, config)
    exprs: dict[str, Column] = {c: F.col(c) for c in wide.columns}
    for r in time_rules:
        exprs[r.target] = exprs[r.source]
    timed = wide.select(*[exprs[c].alias(c) for c in wide.columns])
    return _apply_line_rules(timed, [r for r in line_rules if r.devices])


def wide_with_pipes(
    clean: DataFrame,
    time_rules: Sequence[TimeRule],
    line_rules: Sequence[LineRule],
    config: PlantConfig = DEFAULT,
) -> DataFrame:
    """The wide view with pipe columns filled from the rules, in the published column order."""
    validate_rules(time_rules, line_rules, config)
    wide = add_pipe_columns(pivot_stages(clean, config), config)
    return apply_rules(wide, time_rules, line_rules, config).select(*wide_with_pipes_columns(config))


def unpivot_timeline(wide: DataFrame, kinds: Sequence[str], id_col: str = "batch_id") -> DataFrame:
    """Dense long form: one row per batch and kind, kept even when all three values are null."""
    entries = F.array(
        *[
            F.struct(
                F.lit(k).alias("device_kind"),
                F.col(f"device_number_{k}").alias("device_number"),
                F.col(f"start_{k}").alias("start"),
                F.col(f"finish_{k}").alias("finish"),
            )
            for k in kinds
        ]
    )
    return wide.select(id_col, F.inline(entries))


def batch_timeline(
    clean: DataFrame,
    time_rules: Sequence[TimeRule],
    line_rules: Sequence[LineRule],
    config: PlantConfig = DEFAULT,
) -> DataFrame:
    """Dense timeline of every batch: process kinds and pipes, nine rows per batch by default."""
    return unpivot_timeline(wide_with_pipes(clean, time_rules, line_rules, config), config.timeline_kinds)
