"""Stage cleaning, deciles, transfers, the timeline and matching on hand-made stages."""

from __future__ import annotations

import datetime as dt

import fixtures

from batchlens.operators import catalog as cat
from batchlens.operators import stages as st
from batchlens.operators import timeline as tl


def T(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def _clean(spark):
    return st.clean_stages(fixtures.stage_log(spark))


def test_mask_blanks_both_ends_and_keeps_rows(spark):
    masked = {r["id"]: r for r in st.masked_stages(fixtures.stage_log(spark)).collect()}
    assert 5 not in masked  # packing is removed
    assert len(masked) == 12
    for i in (8, 9, 10, 11, 12):
        assert masked[i]["invalid"] and masked[i]["start"] is None and masked[i]["finish"] is None
    assert masked[10]["device_number"] is None  # 'x' is not a number
    assert not masked[6]["invalid"]  # exactly 15 hours is allowed


def test_collapse_mixes_readings(spark):
    clean = {(r["batch_id"], r["device_kind"]): r for r in _clean(spark).collect()}
    assert len(clean) == 10
    cv = clean[(1, "cv")]
    assert (cv["device_number"], cv["start"], cv["finish"]) == (3.0, T("2019-03-01 05:00"), T("2019-03-01 09:00"))


def test_deciles(spark):
    hours = st.stage_hours(fixtures.stage_log(spark))
    got = {r["id"]: r["decile"] for r in st.quantile_bins(hours, "hours", "device_kind").collect()}
    assert got == {1: 2, 2: 0, 3: 4, 4: 0, 5: None, 6: 7, 7: 9, 8: None, 9: None,
                   10: 2, 11: 5, 12: 9, 13: 0}


def test_transfers_and_shares(spark):
    clean = _clean(spark)
    inbound = {(r["batch_id"], r["device_kind"]): r["hours"] for r in st.inbound_transfers(clean).collect()
               if r["hours"] is not None}
    outbound = {(r["batch_id"], r["device_kind"]): r["hours"] for r in st.outbound_transfers(clean).collect()
                if r["hours"] is not None}
    assert inbound == {(1, "mp"): 0.5, (1, "cv"): 1.5, (2, "mp"): -1.0}
    assert outbound == {(1, "tk"): 0.5, (1, "mp"): 1.5, (2, "tk"): -1.0}
    share = st.positive_gap_share(clean).collect()[0]
    assert share["pairs"] == 10 and share["inbound_share"] == 0.2 and share["outbound_share"] == 0.2


def _timeline(spark):
    rules_t = tl.load_time_rules(fixtures.time_rules(spark))
    rules_l = tl.load_line_rules(fixtures.line_rules(spark))
    return tl.batch_timeline(_clean(spark), rules_t, rules_l)


def test_timeline_pipes(spark):
    rows = {(r["batch_id"], r["device_kind"]): r for r in _timeline(spark).collect()}
    assert len(rows) == 27  # three batches, nine kinds each; batch 3 is all null
    assert {b for b, _ in rows} == {1, 2, 4}

    def pipe(b, k):
        r = rows[(b, k)]
        return r["device_number"], r["start"], r["finish"]

    assert pipe(1, "cc1xx") == (1.0, T("2019-03-01 03:30"), T("2019-03-01 05:00"))
    assert pipe(1, "ps1xx") == (2.0, T("2019-03-01 02:00"), T("2019-03-01 02:30"))
    assert pipe(2, "cc1xx") == (1.0, T("2019-03-02 16:00"), None)
    assert pipe(2, "ps1xx") == (2.0, T("2019-03-02 15:00"), T("2019-03-02 14:00"))
    assert pipe(4, "cc1xx") == (2.0, None, None)  # the last matching rule wins
    assert pipe(4, "ps1xx") == (2.0, None, None)


def test_unknown_rule_column_is_rejected(spark):
    bad = [tl.TimeRule("finish_tk", "start_zz9xx")]
    try:
        tl.validate_rules(bad, [])
    except tl.RuleError:
        return
    raise AssertionError("a rule naming an unknown column must fail")


def _sensors(spark):
    catalog = cat.sensor_catalog(fixtures.sensor_tags(spark), fixtures.name_overrides(spark))
    return cat.qualify_pipe_sensors(cat.attach_descriptions(catalog, fixtures.sensor_desc(spark)))
