"""Column-level building blocks: pure expressions that stay inside Spark's code generation."""

from batchlens.functions.columns import (
    blank_to_null,
    duration_hours,
    lowercase_strings,
    to_number_or_null,
    micros_since_epoch,
)
from batchlens.functions.tags import (
    generic_sensor_name,
    is_relevant_tag,
    parse_tag_columns,
)

__all__ = [
    "blank_to_null",
    "duration_hours",
    "lowercase_strings",
    "to_number_or_null",
    "micros_since_epoch",
    "generic_sensor_name",
    "is_relevant_tag",
    "parse_tag_columns",
]
