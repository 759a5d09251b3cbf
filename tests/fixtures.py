"""Small hand-made plant tables with known answers.

Every row here is made up for the tests: tags, times and names only exercise
the rules (duplicates in another case, irrelevant areas, bare tags, packing,
missing ends, wrong years, stuck clocks, over-long stages, null batches).
"""

from __future__ import annotations

import datetime as dt

from batchlens import schemas

TAGS = [
    (1, "D_CC01CV03_TEMP"),
    (2, "d_cc01cv03_temp"),
    (3, "PS01TK01_LVL_JDC"),
    (4, "CC01XX01_FLOW"),
    (5, "PS01XX02_FLOW"),
    (6, "CC01WDAB_PH"),
    (7, "MR02"),
    (8, "ZZ09QQ01_X"),
    (9, None),
    (10, "X_PS01MP02"),
    (11, "MR04_T1D"),
]


def sensor_tags(spark):
    rows = [(i, 100 + i, tag, 1, "raw", "sheet.xlsx", i) for i, tag in TAGS]
    return spark.createDataFrame(rows, schemas.SENSOR_TAGS)


def name_overrides(spark):
    rows = [
        ("D_CC01CV03_TEMP", "Vat_Temp", 1),
        ("PS01TK01_LVL_JDC", None, 2),
        ("CC01XX01_FLOW", "Pipe_Flow", 3),
        ("PS01XX02_FLOW", "Pipe_Flow", 4),
    ]
    return spark.createDataFrame(rows, schemas.NAME_OVERRIDES)


def sensor_desc(spark):
    rows = [
        ("vat_temp", "Vat temperature", 1),
        ("vat_temp", "Ignored", 2),
        ("pipe_flow", "Pipe flow", 3),
        ("MR02", "Wrong case", 4),
    ]
    return spark.createDataFrame(rows, schemas.SENSOR_DESC)


def _t(text):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


STAGES = [
    # id, batchid, stageid, stage, start, finish
    (1, 1, "1", "TK", "2019-03-01 00:00", "2019-03-01 02:00"),
    (2, 1, "2", "MP", "2019-03-01 02:30", "2019-03-01 03:30"),
    (3, 1, "3", "CV", "2019-03-01 04:00", "2019-03-01 09:00"),
    (4, 1, "2", "CV", "2019-03-01 05:00", "2019-03-01 08:00"),
    (5, 1, "1", "Packing", "2019-03-01 10:00", "2019-03-01 11:00"),
    (6, 2, "1", "TK", "2019-03-02 00:00", "2019-03-02 15:00"),
    (7, 2, "2", "MP", "2019-03-02 14:00", "2019-03-02 16:00"),
    (8, 2, "3", "CV", "2019-03-02 17:00", None),
    (9, 2, "4", "WD", "2019-03-02 18:00", "2019-03-02 17:00"),
    (10, 3, "x", "TK", "2018-12-31 23:00", "2019-01-01 01:00"),
    (11, 4, "1", "TK", "2019-02-12 09:46", "2019-02-12 12:46"),
    (12, 4, "5", "CV", "2019-02-13 00:00", "2019-02-13 16:00"),
    (13, None, "1", "TK", "2019-03-03 00:00", "2019-03-03 01:00"),
]


def stage_log(spark):
    exported = dt.datetime(2019, 12, 31)
    rows = [(i, b, s, k, _t(a), _t(f), exported) for i, b, s, k, a, f in STAGES]
    return spark.createDataFrame(rows, schemas.STAGE_LOG)


def time_rules(spark):
    rows = [
        ("finish_tk", "start_ps1xx", 1),
        ("start_mp", "finish_ps1xx", 2),
        ("finish_mp", "start_cc1xx", 3),
        ("start_cv", "finish_cc1xx", 4),
    ]
    return spark.createDataFrame(rows, schemas.TIME_RULES)


def line_rules(spark):
    rows = [
        ("device_number_cv", "device_number_cc1xx", "3,5", 1, 1),
        ("device_number_cv", "device_number_cc1xx", "5,6", 2, 2),
        ("device_number_tk", "device_number_ps1xx", "1,2", 2, 3),
    ]
    return spark.createDataFrame(rows, schemas.LINE_RULES)
