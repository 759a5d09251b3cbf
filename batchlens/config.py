"""Plant-specific settings, gathered in one frozen object.

Every operator takes its plant values (stage order, validity limits, tag
patterns, pipe names) from a :class:`PlantConfig`, so another plant or a
changed rule means a new config rather than new code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Device kinds in the order a batch moves through the plant.
PROCESS_ORDER = ("tk", "mp", "cv", "wd", "wc", "cd", "cr")

# Pipe kinds whose times and line numbers are inferred from the rule sheets.
PIPES = ("cc1xx", "ps1xx")

# Logger values that mark a stuck clock rather than a real finish time.
STUCK_FINISHES = (
    dt.datetime(2019, 2, 12, 12, 46, 0),
    dt.datetime(2019, 2, 12, 12, 47, 0),
)

# A tag belongs to a plant area of interest when it contains one of these
# (case-insensitive): a CC area with a cd/cr/cv/wc/wd/xx device, the MR02 or
# MR04 mixing rooms, or a PS01 mp/tk/xx device with a two-digit number.
RELEVANT_TAG_PATTERNS = (
    r"(cc\d\d(cd|cr|cv|wc|wd|xx))",
    r"(mr0[24])",
    r"(ps01(mp|tk|xx)\d\d)",
)

# Tag grammar: shortest prefix, two-letter area, two-digit area number,
# two-letter device kind, any two characters of device number, the rest.
# "Letter" is the ASCII range A..z, which also admits [ \ ] ^ _ and `.
TAG_GRAMMAR = r"^(.*?)([A-z][A-z])([0-9][0-9])([A-z][A-z])(..)(.*)$"
TAG_PARTS = ("prefix", "op_area_name", "op_area_number", "device_kind", "device_number", "suffix")


@dataclass(frozen=True)
class PlantConfig:
    """Values that describe one plant; the defaults describe the plant these jobs were built for."""

    process_order: tuple[str, ...] = PROCESS_ORDER
    pipes: tuple[str, ...] = PIPES
    valid_year: int = 2019
    stuck_finishes: tuple[dt.datetime, ...] = STUCK_FINISHES
    min_hours: float = 0.0
    max_hours: float = 15.0
    excluded_kinds: tuple[str, ...] = ("packing",)
    relevant_tag_patterns: tuple[str, ...] = RELEVANT_TAG_PATTERNS
    tag_grammar: str = TAG_GRAMMAR
    pipe_marker: str = "xx"
    deciles: int = 10
    # Quantile edges of approximate deciles are off by at most 1/accuracy of a rank.
    approx_accuracy: int = 10000
    # Relative standard deviation of approximate distinct counts.
    approx_rsd: float = 0.01
    measures: tuple[str, ...] = field(default=("device_number", "start", "finish"))

    @property
    def timeline_kinds(self) -> tuple[str, ...]:
        return self.process_order + self.pipes


DEFAULT = PlantConfig()
