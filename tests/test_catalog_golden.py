"""The sensor catalog on a hand-made tag sheet with known parts, names and descriptions."""

from __future__ import annotations

import fixtures

from batchlens.functions.columns import lowercase_strings
from batchlens.operators import catalog as cat


def _by_id(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def test_catalog_parts_names_and_overrides(spark):
    catalog = _by_id(cat.sensor_catalog(fixtures.sensor_tags(spark), fixtures.name_overrides(spark)))
    assert sorted(catalog) == [1, 3, 4, 5, 6, 7, 10, 11]
    expected = {
        1: ("d", "cc", "01", "cv", "03", "temp", "CC01CVTEMP", "vat_temp"),
        3: ("", "ps", "01", "tk", "01", "lvl_jdc", "PS01TKLVL_", "ps01tk01_lvl_jdc"),
        4: ("", "cc", "01", "xx", "01", "flow", "CC01XXFLOW", "pipe_flow"),
        5: ("", "ps", "01", "xx", "02", "flow", "PS01XXFLOW", "pipe_flow"),
        6: ("", "cc", "01", "wd", "ab", "ph", "CC01WDPH", "cc01wdab_ph"),
        7: (None, None, None, None, None, None, None, "mr02"),
        10: ("x", "ps", "01", "mp", "02", "", "XPS01MP", "x_ps01mp02"),
        11: ("", "mr", "04", "t", "1d", "", "MR04T", "mr04_t1d"),
    }
    for i, want in expected.items():
        row = catalog[i]
        got = tuple(
            row[c]
            for c in ("prefix", "op_area_name", "op_area_number", "device_kind", "device_number",
                      "suffix", "sensor_name", "sensor_name_edited")
        )
        assert got == want, i
    # The kept row of a case duplicate is the first in reading order, tag lower-cased.
    assert catalog[1]["sensor_tagname"] == "d_cc01cv03_temp"
    assert catalog[1]["lVarId"] == 101


def test_descriptions_first_row_case_sensitive(spark):
    catalog = cat.sensor_catalog(fixtures.sensor_tags(spark), fixtures.name_overrides(spark))
    described = _by_id(cat.attach_descriptions(catalog, fixtures.sensor_desc(spark)))
    assert described[1]["desc"] == "Vat temperature"
    assert described[4]["desc"] == "Pipe flow"
    assert described[5]["desc"] == "Pipe flow"
    assert described[7]["desc"] is None  # 'MR02' differs in case from 'mr02'
    assert described[3]["desc"] is None  # no fallback to the sheet's own text
    assert list(cat.DESCRIBED_COLUMNS) == list(cat.attach_descriptions(catalog, fixtures.sensor_desc(spark)).columns)


def test_pipe_kinds_are_area_qualified(spark):
    catalog = cat.sensor_catalog(fixtures.sensor_tags(spark), fixtures.name_overrides(spark))
    q = _by_id(cat.qualify_pipe_sensors(cat.attach_descriptions(catalog, fixtures.sensor_desc(spark))))
    assert q[4]["device_kind"] == "cc1xx" and q[4]["device_number"] == 1.0
    assert q[5]["device_kind"] == "ps1xx" and q[5]["device_number"] == 2.0
    assert q[6]["device_number"] is None  # 'ab' is not a number
    assert q[11]["device_number"] is None  # '1d' is not a number either


def test_sorted_catalog_positions(spark):
    catalog = cat.sensor_catalog(fixtures.sensor_tags(spark), fixtures.name_overrides(spark))
    pos = {r["sensor_tagname"]: r["pos"] for r in cat.sorted_catalog(catalog).collect()}
    assert sorted(pos.values()) == list(range(1, 9))
    # HMI ties, so the area decides first: cc < mr < ps < null.
    assert pos["mr02"] == 8
    assert max(pos[t] for t in ("cc01xx01_flow", "d_cc01cv03_temp", "cc01wdab_ph")) < pos["mr04_t1d"]


def test_overrides_in_any_case(spark):
    sheet = [("TK_1", "Tank ONE", 1), ("tk_1", "Tank TWO", 2), (None, "X", 3), ("tk_2", None, 4)]
    overrides = spark.createDataFrame(sheet, "sensor_tagname string, sensor_name_edited string, ord long")
    tags = spark.createDataFrame([("tk_1",), ("tk_2",), ("tk_3",)], "sensor_tagname string")
    got = {tuple(r) for r in cat.apply_name_overrides(tags, overrides).collect()}
    assert got == {("tk_1", "tank two"), ("tk_2", "tk_2"), ("tk_3", "tk_3")}
    mixed = spark.createDataFrame([("AbC", 1, None)], "a string, b int, c string")
    assert tuple(lowercase_strings(mixed).first()) == ("abc", 1, None)
