"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so a changed
export fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SENSOR_TAGS = _schema(
    ("id", _L), ("lVarId", _L), ("sensor_tagname", _S), ("HMI", _I),
    ("desc", _S), ("source_file", _S), ("ord", _L),
)
NAME_OVERRIDES = _schema(("sensor_tagname", _S), ("sensor_name_edited", _S), ("ord", _L))
SENSOR_DESC = _schema(("sensor_name_edited", _S), ("desc", _S), ("ord", _L))
TIME_RULES = _schema(("from", _S), ("to", _S), ("ord", _L))
LINE_RULES = _schema(
    ("col_a", _S), ("col_b", _S), ("device_number", _S), ("line_number", _I), ("ord", _L),
)
STAGE_LOG = _schema(
    ("id", _L), ("batchid", _L), ("stageid", _S), ("stage", _S),
    ("start", _TS), ("finish", _TS), ("exported_at", _TS),
)
LOAD_LOG = _schema(("logtime", _TS), ("tablename", _S))
SOURCE_FILES = _schema(
    ("path", _S), ("tablename", _S), ("modified_at", _TS), ("size_bytes", _L),
)
WORKBOOK_ROWS = _schema(
    ("path", _S), ("row_no", _L), ("fields", T.ArrayType(_schema(("name", _S), ("value", _S)))),
)

TABLES: dict[str, T.StructType] = {
    "sensor_tags": SENSOR_TAGS,
    "name_overrides": NAME_OVERRIDES,
    "sensor_desc": SENSOR_DESC,
    "time_rules": TIME_RULES,
    "line_rules": LINE_RULES,
    "stage_log": STAGE_LOG,
    "load_log": LOAD_LOG,
    "source_files": SOURCE_FILES,
    "workbook_rows": WORKBOOK_ROWS,
}
