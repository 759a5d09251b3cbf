"""Plain SQL statements of what the jobs return, for checking them on another engine.

Each constant is one self-contained DuckDB query over the input tables,
registered as views under their table names.  The SQL is written
independently of the Spark code (row_number instead of semi-joins, FILTER
clauses instead of folded expressions) so the two can disagree.  Queries
whose results depend on the ordered rule sheets are resolved with recursive
SQL over the rule tables.
"""

from __future__ import annotations

NUMBER = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
GRAMMAR = r"'^(.*?)([A-z][A-z])([0-9][0-9])([A-z][A-z])(..)(.*)$'"
RELEVANT = r"'(?i)(cc\d\d(cd|cr|cv|wc|wd|xx))|(mr0[24])|(ps01(mp|tk|xx)\d\d)'"
KINDS = ("tk", "mp", "cv", "wd", "wc", "cd", "cr")
PIPES = ("cc1xx", "ps1xx")


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, {NUMBER}) THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def _hours(a: str, b: str) -> str:
    return f"(date_diff('microsecond', {a}, {b}) / 3600000000.0)"


_RANK = "CASE device_kind " + " ".join(f"WHEN '{k}' THEN {i + 1}" for i, k in enumerate(KINDS)) + " END"

# Stage side ---------------------------------------------------------------

CURRENT_CTE = """
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) AS rn FROM stage_log)
  WHERE rn = 1),
typed AS (
  SELECT id, batchid AS batch_id, lower(stage) AS device_kind,
         """ + _num("stageid") + """ AS device_number,
         start, finish, exported_at, stage, batchid
  FROM current_rows)"""

MASKED_CTE = CURRENT_CTE + """,
flagged AS (
  SELECT *, NOT coalesce(start IS NOT NULL AND finish IS NOT NULL
      AND year(start) = 2019 AND year(finish) = 2019
      AND finish NOT IN (TIMESTAMP '2019-02-12 12:46:00', TIMESTAMP '2019-02-12 12:47:00')
      AND date_diff('microsecond', start, finish) BETWEEN 0 AND 54000000000, false) AS inv
  FROM typed WHERE device_kind IS DISTINCT FROM 'packing'),
masked AS (
  SELECT id, batch_id, device_kind, device_number,
         CASE WHEN NOT inv THEN start END AS start,
         CASE WHEN NOT inv THEN finish END AS finish, inv AS invalid
  FROM flagged)"""

CLEAN_CTE = MASKED_CTE + """,
clean AS (
  SELECT batch_id, device_kind, max(device_number) AS device_number,
         max(start) AS start, max(finish) AS finish
  FROM masked WHERE batch_id IS NOT NULL AND device_kind IS NOT NULL
  GROUP BY batch_id, device_kind)"""

ORDERED_CTE = CLEAN_CTE + """,
ranked AS (SELECT *, """ + _RANK + """ AS process_rank FROM clean),
ordered AS (
  SELECT *, row_number() OVER w AS seq,
         lag(finish) OVER w AS in_start, lag(device_kind) OVER w AS prev_kind,
         lead(start) OVER w AS out_finish
  FROM ranked
  WINDOW w AS (PARTITION BY batch_id ORDER BY process_rank ASC NULLS LAST, device_kind ASC))"""

WIDE_CTE = CLEAN_CTE + """,
wide AS (
  SELECT batch_id, """ + ",\n         ".join(
    f"max({m}) FILTER (WHERE device_kind = '{k}') AS {m}_{k}"
    for k in KINDS for m in ("device_number", "start", "finish")
) + """
  FROM clean
  WHERE device_kind IN (""" + ", ".join(f"'{k}'" for k in KINDS) + """)
    AND NOT (device_number IS NULL AND start IS NULL AND finish IS NULL)
  GROUP BY batch_id)"""

WIDE_COLUMNS = ", ".join(f"{m}_{k}" for k in KINDS for m in ("device_number", "start", "finish"))

# The wide view in long form, pipes added as nulls; time rules resolved to the
# original column each target finally copies, following earlier writers.
TIMELINE_CTE = WIDE_CTE + """,
long_values AS (
  SELECT batch_id, k.kind, k.measure,
         CASE k.measure """ + " ".join(
    f"WHEN '{m}' THEN CASE k.kind " + " ".join(f"WHEN '{kk}' THEN {m}_{kk}" for kk in KINDS) + " END"
    for m in ("start", "finish")
) + """ END AS ts_value,
         CASE WHEN k.measure = 'device_number' THEN CASE k.kind """ + " ".join(
    f"WHEN '{kk}' THEN device_number_{kk}" for kk in KINDS
) + """ END END AS num_value
  FROM wide CROSS JOIN (
    SELECT kind, measure FROM (VALUES """ + ", ".join(f"('{k}')" for k in KINDS + PIPES) + """) AS a(kind)
    CROSS JOIN (VALUES ('device_number'), ('start'), ('finish')) AS b(measure)) AS k),
trules AS (SELECT "from" AS src, "to" AS dst, ord FROM time_rules),
prev_writer AS (
  SELECT r.ord, r.src, r.dst,
         (SELECT max(p.ord) FROM trules p WHERE p.dst = r.src AND p.ord < r.ord) AS prev_ord
  FROM trules r),
chain(start_ord, cur_ord, base) AS (
  SELECT ord, prev_ord, src FROM prev_writer
  UNION ALL
  SELECT c.start_ord, p.prev_ord, p.src FROM chain c JOIN prev_writer p ON p.ord = c.cur_ord),
rule_source AS (SELECT start_ord AS ord, base FROM chain WHERE cur_ord IS NULL),
final_writer AS (
  SELECT r.dst, s.base FROM trules r JOIN rule_source s ON s.ord = r.ord
  WHERE r.ord = (SELECT max(ord) FROM trules q WHERE q.dst = r.dst)),
after_time AS (
  SELECT v.batch_id, v.kind, v.measure,
         CASE WHEN fw.base IS NULL THEN v.ts_value ELSE src.ts_value END AS ts_value,
         CASE WHEN fw.base IS NULL THEN v.num_value ELSE src.num_value END AS num_value
  FROM long_values v
  LEFT JOIN final_writer fw ON fw.dst = v.measure || '_' || v.kind
  LEFT JOIN long_values src ON src.batch_id = v.batch_id
       AND src.measure || '_' || src.kind = fw.base),
lrules AS (
  SELECT col_a, col_b, line_number, ord,
         list_filter(list_transform(string_split(coalesce(device_number, ''), ','),
                                    lambda x: """ + _num("x") + """), lambda x: x IS NOT NULL) AS devices
  FROM line_rules),
line_hits AS (
  SELECT t.batch_id, r.col_b, max_by(r.line_number, r.ord) AS line_number
  FROM lrules r JOIN after_time t ON t.measure || '_' || t.kind = r.col_a
  WHERE list_contains(r.devices, t.num_value)
  GROUP BY t.batch_id, r.col_b),
timeline AS (
  SELECT a.batch_id, a.kind AS device_kind,
         max(CASE WHEN a.measure = 'device_number' THEN
               CASE WHEN h.col_b IS NOT NULL THEN CAST(h.line_number AS DOUBLE) ELSE a.num_value END END) AS device_number,
         max(CASE WHEN a.measure = 'start' THEN a.ts_value END) AS start,
         max(CASE WHEN a.measure = 'finish' THEN a.ts_value END) AS finish
  FROM after_time a
  LEFT JOIN line_hits h ON h.batch_id = a.batch_id AND h.col_b = a.measure || '_' || a.kind
  GROUP BY a.batch_id, a.kind)"""

# Sensor side --------------------------------------------------------------

CATALOG_CTE = """
lowered AS (
  SELECT id, lVarId, lower(sensor_tagname) AS sensor_tagname, HMI, "desc", ord FROM sensor_tags),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_tagname ORDER BY ord) AS rn FROM lowered)
  WHERE rn = 1),
blanked AS (
  SELECT id, lVarId, nullif(sensor_tagname, '') AS sensor_tagname, HMI, nullif("desc", '') AS "desc"
  FROM firsts),
relevant AS (SELECT * FROM blanked WHERE coalesce(regexp_matches(sensor_tagname, """ + RELEVANT + """), false)),
parts AS (
  SELECT *,
    CASE WHEN regexp_matches(sensor_tagname, """ + GRAMMAR + """) THEN trim(regexp_extract(sensor_tagname, """ + GRAMMAR + """, 1), '_') END AS prefix,
    CASE WHEN regexp_matches(sensor_tagname, """ + GRAMMAR + """) THEN trim(regexp_extract(sensor_tagname, """ + GRAMMAR + """, 2), '_') END AS op_area_name,
    CASE WHEN regexp_matches(sensor_tagname, """ + GRAMMAR + """) THEN trim(regexp_extract(sensor_tagname, """ + GRAMMAR + """, 3), '_') END AS op_area_number,
    CASE WHEN regexp_matches(sensor_tagname, """ + GRAMMAR + """) THEN trim(regexp_extract(sensor_tagname, """ + GRAMMAR + """, 4), '_') END AS device_kind,
    CASE WHEN regexp_matches(sensor_tagname, """ + GRAMMAR + """) THEN trim(regexp_extract(sensor_tagname, """ + GRAMMAR + """, 5), '_') END AS device_number,
    CASE WHEN regexp_matches(sensor_tagname, """ + GRAMMAR + """) THEN trim(regexp_extract(sensor_tagname, """ + GRAMMAR + """, 6), '_') END AS suffix
  FROM relevant),
named AS (
  SELECT *, upper(
      (CASE WHEN prefix = 'd' THEN '' ELSE prefix END) || op_area_name || op_area_number || device_kind
      || regexp_replace(suffix, '\\s*jdc\\s*', '', 'g')) AS sensor_name
  FROM parts),
overrides AS (
  SELECT key, name FROM (
    SELECT lower(sensor_tagname) AS key, lower(sensor_name_edited) AS name,
           row_number() OVER (PARTITION BY lower(sensor_tagname) ORDER BY ord DESC) AS rn
    FROM name_overrides WHERE sensor_tagname IS NOT NULL)
  WHERE rn = 1),
catalog AS (
  SELECT n.id, n.lVarId, n.sensor_tagname, n.sensor_name,
         coalesce(o.name, n.sensor_tagname) AS sensor_name_edited, n.HMI, n.prefix, n.op_area_name,
         n.op_area_number, n.device_kind, n.device_number, n.suffix, n."desc"
  FROM named n LEFT JOIN overrides o ON o.key = n.sensor_tagname)"""

DESCRIBED_CTE = CATALOG_CTE + """,
descs AS (
  SELECT sensor_name_edited AS key, "desc" FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_name_edited ORDER BY ord) AS rn FROM sensor_desc)
  WHERE rn = 1),
described AS (
  SELECT c.id, c.lVarId, c.HMI, c.op_area_name, c.op_area_number, c.device_kind, c.device_number,
         c.sensor_tagname, c.sensor_name, c.sensor_name_edited, d."desc"
  FROM catalog c LEFT JOIN descs d ON d.key = c.sensor_name_edited)"""

QUALIFIED_CTE = DESCRIBED_CTE + """,
qualified AS (
  SELECT id, lVarId, HMI, op_area_name, op_area_number,
         CASE WHEN device_kind = 'xx' THEN
           CASE WHEN """ + _num("op_area_number") + """ = floor(""" + _num("op_area_number") + """)
                THEN op_area_name || CAST(CAST(""" + _num("op_area_number") + """ AS BIGINT) AS VARCHAR) || 'xx' END
         ELSE device_kind END AS device_kind,
         """ + _num("device_number") + """ AS device_number,
         sensor_tagname, sensor_name, sensor_name_edited, "desc"
  FROM described)"""

SENSOR_COLS = ("lVarId, HMI, op_area_name, op_area_number, device_kind, device_number, sensor_tagname, "
               "sensor_name, sensor_name_edited, \"desc\"")


def _with(cte: str, select: str) -> str:
    return "WITH RECURSIVE " + cte.strip() + "\n" + select.strip()


INGEST_STAGE_EXPORTS_SQL = _with(CURRENT_CTE, """
SELECT id, batch_id, device_kind, device_number, start, finish, exported_at
FROM typed WHERE batchid IS NOT NULL AND stage IS NOT NULL""")

MASK_INVALID_STAGES_SQL = _with(MASKED_CTE, "SELECT * FROM masked")

CLEAN_STAGES_SQL = _with(CLEAN_CTE, "SELECT * FROM clean")

STAGE_DURATION_DECILES_SQL = _with(CURRENT_CTE + """,
hours AS (SELECT id, device_kind, """ + _hours("start", "finish") + """ AS hours FROM typed),
edges AS (
  SELECT device_kind, list_distinct(quantile_cont(hours, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e
  FROM hours WHERE hours IS NOT NULL AND device_kind IS NOT NULL GROUP BY device_kind)""", """
SELECT h.id, h.device_kind, h.hours,
       CASE WHEN h.hours IS NOT NULL AND len(e.e) >= 2
            THEN CAST(greatest(len(list_filter(e.e, lambda x: x < h.hours)) - 1, 0) AS INTEGER) END AS decile
FROM hours h LEFT JOIN edges e ON e.device_kind = h.device_kind""")

PROCESS_ORDERED_STAGES_SQL = _with(ORDERED_CTE, """
SELECT batch_id, device_kind, CAST(process_rank AS INTEGER) AS process_rank, CAST(seq AS INTEGER) AS seq
FROM ordered""")

INBOUND_TRANSFERS_SQL = _with(ORDERED_CTE, f"""
SELECT batch_id, device_kind, in_start AS start, start AS finish, {_hours('in_start', 'start')} AS hours
FROM ordered""")

OUTBOUND_TRANSFERS_SQL = _with(ORDERED_CTE, f"""
SELECT batch_id, device_kind, finish AS start, out_finish AS finish, {_hours('finish', 'out_finish')} AS hours
FROM ordered""")

POSITIVE_GAP_SHARE_SQL = _with(ORDERED_CTE, f"""
SELECT count(*) AS pairs,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_hours('in_start', 'start')} > 0) / count(*) END AS inbound_share,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_hours('finish', 'out_finish')} > 0) / count(*) END AS outbound_share
FROM ordered""")

BATCH_WIDE_VIEW_SQL = _with(WIDE_CTE, f"SELECT batch_id, {WIDE_COLUMNS} FROM wide")

BATCH_WIDE_WITH_PIPES_SQL = _with(TIMELINE_CTE, """
SELECT batch_id, """ + ", ".join(
    f"max({m}) FILTER (WHERE device_kind = '{k}') AS {m}_{k}"
    for k in KINDS for m in ("device_number", "start", "finish")
) + ", " + ", ".join(
    f"max({m}) FILTER (WHERE device_kind = '{p}') AS {m}_{p}"
    for p in PIPES for m in ("start", "finish", "device_number")
) + """
FROM timeline GROUP BY batch_id""")

BATCH_TIMELINE_SQL = _with(TIMELINE_CTE, "SELECT * FROM timeline")

BLANK_TAGS_TO_NULL_SQL = """
SELECT id, lVarId, nullif(sensor_tagname, '') AS sensor_tagname, HMI, nullif("desc", '') AS "desc",
       nullif(source_file, '') AS source_file, ord
FROM sensor_tags"""

DEDUPE_SENSOR_TAGS_SQL = """
SELECT id, lVarId, sensor_tagname, HMI, "desc", source_file, ord FROM (
  SELECT id, lVarId, lower(sensor_tagname) AS sensor_tagname, HMI, "desc", source_file, ord,
         row_number() OVER (PARTITION BY lower(sensor_tagname) ORDER BY ord) AS rn
  FROM sensor_tags)
WHERE rn = 1"""

PARSE_SENSOR_TAGS_SQL = """
SELECT ord, sensor_tagname, """ + ",\n       ".join(
    f"CASE WHEN regexp_matches(lower(sensor_tagname), {GRAMMAR}) THEN trim(regexp_extract(lower(sensor_tagname), {GRAMMAR}, {i + 1}), '_') END AS {n}"
    for i, n in enumerate(("prefix", "op_area_name", "op_area_number", "device_kind", "device_number", "suffix"))
) + "\nFROM sensor_tags"

RELEVANT_SENSOR_TAGS_SQL = f"""
SELECT ord, sensor_tagname FROM sensor_tags
WHERE coalesce(regexp_matches(sensor_tagname, {RELEVANT}), false)"""

APPLY_NAME_OVERRIDES_SQL = """
WITH tags AS (
  SELECT DISTINCT lower(sensor_tagname) AS sensor_tagname FROM sensor_tags
  WHERE sensor_tagname IS NOT NULL AND sensor_tagname <> ''),
overrides AS (
  SELECT key, name FROM (
    SELECT lower(sensor_tagname) AS key, lower(sensor_name_edited) AS name,
           row_number() OVER (PARTITION BY lower(sensor_tagname) ORDER BY ord DESC) AS rn
    FROM name_overrides WHERE sensor_tagname IS NOT NULL)
  WHERE rn = 1)
SELECT t.sensor_tagname, coalesce(o.name, t.sensor_tagname) AS sensor_name_edited
FROM tags t LEFT JOIN overrides o ON o.key = t.sensor_tagname"""

BUILD_SENSOR_CATALOG_SQL = _with(CATALOG_CTE, "SELECT * FROM catalog")

DESCRIBE_SENSORS_SQL = _with(DESCRIBED_CTE, "SELECT * FROM described")

QUALIFY_PIPE_SENSORS_SQL = _with(QUALIFIED_CTE, "SELECT * FROM qualified")

MATCH_SENSORS_TO_BATCHES_SQL = _with(QUALIFIED_CTE + "," + TIMELINE_CTE.replace("current_rows AS", "current_rows AS", 1), f"""
SELECT q.lVarId, q.HMI, q.op_area_name, q.op_area_number, q.device_kind, q.device_number, q.sensor_tagname,
       q.sensor_name, q.sensor_name_edited, q."desc", t.batch_id, t.start, t.finish
FROM qualified q JOIN timeline t
  ON q.device_kind IS NOT DISTINCT FROM t.device_kind AND q.device_number IS NOT DISTINCT FROM t.device_number""")

MATCH_SENSORS_TO_BATCHES_STRICT_SQL = _with(QUALIFIED_CTE + "," + TIMELINE_CTE, f"""
SELECT q.lVarId, q.HMI, q.op_area_name, q.op_area_number, q.device_kind, q.device_number, q.sensor_tagname,
       q.sensor_name, q.sensor_name_edited, q."desc", t.batch_id, t.start, t.finish
FROM qualified q JOIN timeline t ON q.device_kind = t.device_kind AND q.device_number = t.device_number""")

UNMATCHED_SENSORS_SQL = _with(QUALIFIED_CTE + "," + TIMELINE_CTE, """
SELECT * FROM qualified q WHERE NOT EXISTS (
  SELECT 1 FROM timeline t
  WHERE q.device_kind IS NOT DISTINCT FROM t.device_kind AND q.device_number IS NOT DISTINCT FROM t.device_number)""")

UNMATCHED_SENSORS_STRICT_SQL = _with(QUALIFIED_CTE + "," + TIMELINE_CTE, """
SELECT * FROM qualified q WHERE NOT EXISTS (
  SELECT 1 FROM timeline t WHERE q.device_kind = t.device_kind AND q.device_number = t.device_number)""")

TIMED_ROWS = """
timed AS (
  SELECT * FROM clean
  WHERE device_kind IS NOT NULL AND device_number IS NOT NULL AND start IS NOT NULL AND finish IS NOT NULL)"""

STAGE_QUALITY_REPORT_SQL = _with(CURRENT_CTE, """
SELECT device_kind, count(*) AS readings,
       count(*) FILTER (WHERE device_kind = 'packing') AS packing,
       count(*) FILTER (WHERE start IS NULL OR finish IS NULL) AS missing_end,
       count(*) FILTER (WHERE start IS NOT NULL AND finish IS NOT NULL
                         AND (year(start) <> 2019 OR year(finish) <> 2019)) AS wrong_year,
       count(*) FILTER (WHERE finish IN (TIMESTAMP '2019-02-12 12:46:00', TIMESTAMP '2019-02-12 12:47:00')) AS stuck_finish,
       count(*) FILTER (WHERE finish < start) AS negative,
       count(*) FILTER (WHERE date_diff('microsecond', start, finish) > 54000000000) AS too_long,
       count(*) FILTER (WHERE device_kind IS DISTINCT FROM 'packing'
                         AND start IS NOT NULL AND finish IS NOT NULL
                         AND year(start) = 2019 AND year(finish) = 2019
                         AND finish NOT IN (TIMESTAMP '2019-02-12 12:46:00', TIMESTAMP '2019-02-12 12:47:00')
                         AND date_diff('microsecond', start, finish) BETWEEN 0 AND 54000000000) AS valid
FROM typed GROUP BY device_kind""")

MULTI_ROW_STAGE_GROUPS_SQL = _with(CLEAN_CTE, """
SELECT m.batch_id, m.device_kind, count(*) AS readings, count(DISTINCT m.device_number) AS devices,
       count(*) FILTER (WHERE NOT m.invalid) AS valid,
       NOT bool_or(m.device_number IS NOT DISTINCT FROM c.device_number
                   AND m.start IS NOT DISTINCT FROM c.start
                   AND m.finish IS NOT DISTINCT FROM c.finish) AS mixed
FROM masked m JOIN clean c ON c.batch_id = m.batch_id AND c.device_kind = m.device_kind
GROUP BY m.batch_id, m.device_kind HAVING count(*) > 1""")

BATCH_SPANS_SQL = _with(CLEAN_CTE, f"""
SELECT batch_id, count(*) AS kinds, min(start) AS first_start, max(finish) AS last_finish,
       {_hours('min(start)', 'max(finish)')} AS span_hours
FROM clean GROUP BY batch_id""")

TRANSITION_GAP_STATS_SQL = _with(ORDERED_CTE, f"""
SELECT prev_kind AS from_kind, device_kind AS to_kind, count(*) AS pairs,
       count({_hours('in_start', 'start')}) AS timed,
       count(*) FILTER (WHERE {_hours('in_start', 'start')} > 0) AS positive,
       count(*) FILTER (WHERE {_hours('in_start', 'start')} < 0) AS overlapping,
       min({_hours('in_start', 'start')}) AS min_hours, max({_hours('in_start', 'start')}) AS max_hours,
       avg({_hours('in_start', 'start')}) AS mean_hours
FROM ordered WHERE seq > 1 GROUP BY prev_kind, device_kind""")

DEVICE_BUSY_HOURS_SQL = _with(CLEAN_CTE + "," + TIMED_ROWS, f"""
SELECT device_kind, device_number, strftime(start, '%Y-%m') AS month, count(*) AS batches,
       sum({_hours('start', 'finish')}) AS hours
FROM timed GROUP BY ALL""")

DEVICE_DOUBLE_BOOKINGS_SQL = _with(CLEAN_CTE + "," + TIMED_ROWS, f"""
SELECT a.device_kind, a.device_number, a.batch_id AS batch_a, b.batch_id AS batch_b,
       greatest(a.start, b.start) AS overlap_start, least(a.finish, b.finish) AS overlap_end,
       {_hours('greatest(a.start, b.start)', 'least(a.finish, b.finish)')} AS overlap_hours
FROM timed a JOIN timed b
  ON a.device_kind = b.device_kind AND a.device_number = b.device_number AND a.batch_id < b.batch_id
WHERE a.finish > a.start AND b.finish > b.start AND a.start < b.finish AND b.start < a.finish""")

DEVICE_IDLE_GAPS_SQL = _with(CLEAN_CTE + "," + TIMED_ROWS, f"""
SELECT device_kind, device_number, batch_id, prev_batch_id, {_hours('prev_finish', 'start')} AS idle_hours
FROM (
  SELECT *, lag(batch_id) OVER w AS prev_batch_id, lag(finish) OVER w AS prev_finish
  FROM timed WINDOW w AS (PARTITION BY device_kind, device_number ORDER BY start, finish, batch_id))
WHERE prev_batch_id IS NOT NULL""")

PROCESS_ROUTE_COUNTS_SQL = _with(ORDERED_CTE, """
SELECT route, CAST(kinds AS INTEGER) AS kinds, count(*) AS batches FROM (
  SELECT batch_id, string_agg(device_kind, '>' ORDER BY seq) AS route, count(*) AS kinds
  FROM ordered GROUP BY batch_id)
GROUP BY route, kinds""")

STAGE_EXPORT_LAG_SQL = f"""
SELECT CAST(exported_at AS DATE) AS export_day, count(*) AS rows,
       count(*) FILTER (WHERE {_hours('coalesce(finish, start)', 'exported_at')} > 24) AS late,
       max({_hours('coalesce(finish, start)', 'exported_at')}) AS max_lag_hours
FROM stage_log GROUP BY ALL"""

STAGE_VERSION_AUDIT_SQL = """
WITH g AS (
  SELECT id, count(*) AS copies, count(DISTINCT exported_at) AS versions,
         min(exported_at) AS first_export, max(exported_at) AS last_export
  FROM stage_log GROUP BY id HAVING count(*) > 1),
f AS (SELECT DISTINCT id, exported_at, finish FROM stage_log)
SELECT g.id, g.copies, g.versions,
       a.finish IS DISTINCT FROM b.finish AS finish_changed, g.first_export, g.last_export
FROM g JOIN f a ON a.id = g.id AND a.exported_at = g.first_export
       JOIN f b ON b.id = g.id AND b.exported_at = g.last_export"""

PIPE_TRANSFER_DURATIONS_SQL = _with(TIMELINE_CTE, f"""
SELECT device_kind, device_number, count(*) AS batches,
       count(*) FILTER (WHERE start IS NOT NULL AND finish IS NOT NULL) AS timed,
       count(*) FILTER (WHERE finish < start) AS negative,
       min({_hours('start', 'finish')}) AS min_hours, max({_hours('start', 'finish')}) AS max_hours,
       avg({_hours('start', 'finish')}) AS mean_hours
FROM timeline WHERE device_kind IN ('cc1xx', 'ps1xx') GROUP BY ALL""")

GENERIC_NAME_COLLISIONS_SQL = _with(CATALOG_CTE, """
SELECT sensor_name, count(*) AS sensors, count(DISTINCT device_number) AS devices,
       list_sort(list(sensor_tagname)) AS tags
FROM catalog WHERE sensor_name IS NOT NULL GROUP BY sensor_name HAVING count(*) >= 2""")

UNPARSED_RELEVANT_TAGS_SQL = _with(CATALOG_CTE, """
SELECT id, sensor_tagname FROM catalog
WHERE prefix IS NULL AND op_area_name IS NULL AND op_area_number IS NULL
  AND device_kind IS NULL AND device_number IS NULL AND suffix IS NULL""")

CASE_DUPLICATE_TAGS_SQL = """
SELECT lower(sensor_tagname) AS tag_lower, count(DISTINCT sensor_tagname) AS spellings, count(*) AS rows,
       arg_min(sensor_tagname, ord) AS kept_tagname, arg_min(id, ord) AS kept_id
FROM sensor_tags WHERE sensor_tagname IS NOT NULL
GROUP BY lower(sensor_tagname) HAVING count(DISTINCT sensor_tagname) >= 2"""

TAG_DESCRIPTION_DRIFT_SQL = """
WITH r AS (SELECT lower(sensor_tagname) AS tag_lower, "desc", ord FROM sensor_tags WHERE sensor_tagname IS NOT NULL),
g AS (SELECT tag_lower, count(DISTINCT "desc") AS texts, min(ord) AS first_ord, max(ord) AS last_ord
      FROM r GROUP BY tag_lower HAVING count(DISTINCT "desc") >= 2)
SELECT g.tag_lower, g.texts, a."desc" AS first_desc, b."desc" AS last_desc
FROM g JOIN r a ON a.ord = g.first_ord JOIN r b ON b.ord = g.last_ord"""

UNUSED_NAME_OVERRIDES_SQL = """
WITH o AS (
  SELECT key AS sensor_tagname, name AS sensor_name_edited, ord FROM (
    SELECT lower(sensor_tagname) AS key, lower(sensor_name_edited) AS name, ord,
           row_number() OVER (PARTITION BY lower(sensor_tagname) ORDER BY ord DESC) AS rn
    FROM name_overrides WHERE sensor_tagname IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM o WHERE sensor_tagname NOT IN (
  SELECT lower(sensor_tagname) FROM sensor_tags WHERE sensor_tagname IS NOT NULL)"""

DESCRIPTION_COVERAGE_SQL = _with(DESCRIBED_CTE, """
SELECT op_area_name, count(*) AS sensors, count("desc") AS described, count("desc") / count(*) AS share
FROM described GROUP BY op_area_name""")

CATALOG_DEVICE_SUMMARY_SQL = _with(CATALOG_CTE, """
SELECT op_area_name, op_area_number, device_kind, count(*) AS sensors,
       count(DISTINCT device_number) AS devices, count(sensor_name) AS named,
       count(*) FILTER (WHERE sensor_name_edited IS DISTINCT FROM sensor_tagname) AS edited
FROM catalog GROUP BY ALL""")

COLUMN_WIDTH_PROFILE_SQL = _with(CATALOG_CTE, """
SELECT "column", CAST(greatest(max(length(val)), length("column")) AS INTEGER) AS max_length
FROM (
  SELECT * FROM (SELECT """ + ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}" for c in (
        "id", "lVarId", "sensor_tagname", "sensor_name", "sensor_name_edited", "HMI", "prefix",
        "op_area_name", "op_area_number", "device_kind", "device_number", "suffix", '"desc"')
) + """ FROM catalog)
  UNPIVOT INCLUDE NULLS (val FOR "column" IN (COLUMNS(*)))
  UNION ALL
  SELECT c, NULL FROM (VALUES ('id'), ('lVarId'), ('sensor_tagname'), ('sensor_name'), ('sensor_name_edited'),
    ('HMI'), ('prefix'), ('op_area_name'), ('op_area_number'), ('device_kind'), ('device_number'),
    ('suffix'), ('desc')) AS h(c))
GROUP BY "column\"""")

LATEST_LOAD_PER_TABLE_SQL = """
SELECT tablename, count(*) AS loads, max(logtime) AS last_loaded FROM load_log GROUP BY tablename"""

SOURCE_FILE_TIMES_SQL = """
SELECT tablename, count(*) AS files, sum(size_bytes) AS total_bytes, max(modified_at) AS last_modified
FROM source_files WHERE tablename IS NOT NULL GROUP BY tablename"""

STALE_SOURCES_SQL = """
WITH f AS (SELECT tablename, max(modified_at) AS last_modified FROM source_files
           WHERE tablename IS NOT NULL GROUP BY tablename),
l AS (SELECT tablename, max(logtime) AS last_loaded FROM load_log
      WHERE logtime IS NOT NULL AND tablename IS NOT NULL GROUP BY tablename)
SELECT f.tablename, f.last_modified, l.last_loaded
FROM f LEFT JOIN l ON l.tablename = f.tablename
WHERE l.last_loaded IS NULL OR f.last_modified > l.last_loaded"""

SENSOR_BATCH_COVERAGE_SQL = _with(QUALIFIED_CTE + "," + TIMELINE_CTE, f"""
SELECT q.sensor_tagname, count(t.batch_id) AS batches,
       coalesce(sum({_hours('t.start', 't.finish')}), 0.0) AS timed_hours,
       min(t.start) AS first_start, max(t.finish) AS last_finish
FROM qualified q LEFT JOIN timeline t
  ON q.device_kind IS NOT DISTINCT FROM t.device_kind AND q.device_number IS NOT DISTINCT FROM t.device_number
GROUP BY q.sensor_tagname""")

SENSORS_PER_BATCH_SQL = _with(QUALIFIED_CTE + "," + TIMELINE_CTE, """
SELECT t.batch_id, count(*) AS sensors, count(DISTINCT t.device_kind) AS kinds
FROM qualified q JOIN timeline t
  ON q.device_kind IS NOT DISTINCT FROM t.device_kind AND q.device_number IS NOT DISTINCT FROM t.device_number
GROUP BY t.batch_id""")

TRANSFER_ANALYSIS_SQL = _with(DESCRIBED_CTE + "," + CLEAN_CTE, """
SELECT s.id, s.lVarId, s.HMI, s.op_area_name, s.op_area_number, s.device_kind, s.device_number,
       s.sensor_tagname, s.sensor_name, s.sensor_name_edited, s."desc", c.batch_id, c.start, c.finish
FROM (SELECT * REPLACE (""" + _num("device_number") + """ AS device_number) FROM described) s
JOIN clean c ON s.device_kind IS NOT DISTINCT FROM c.device_kind
            AND s.device_number IS NOT DISTINCT FROM c.device_number""")

GENERIC_SENSOR_NAMES_SQL = """
WITH parts AS (
  SELECT ord, """ + ",\n         ".join(
    f"CASE WHEN regexp_matches(lower(sensor_tagname), {GRAMMAR}) THEN trim(regexp_extract(lower(sensor_tagname), {GRAMMAR}, {i + 1}), '_') END AS {n}"
    for i, n in enumerate(("prefix", "op_area_name", "op_area_number", "device_kind", "device_number", "suffix"))
) + """
  FROM sensor_tags)
SELECT ord, upper((CASE WHEN prefix = 'd' THEN '' ELSE prefix END) || op_area_name || op_area_number || device_kind
                  || regexp_replace(suffix, '\\s*jdc\\s*', '', 'g')) AS sensor_name
FROM parts"""

UNWATCHED_BATCH_STAGES_SQL = _with(QUALIFIED_CTE + "," + TIMELINE_CTE, """
SELECT t.batch_id, t.device_kind, t.device_number, t.start, t.finish
FROM timeline t
WHERE (t.device_number IS NOT NULL OR t.start IS NOT NULL OR t.finish IS NOT NULL)
  AND NOT EXISTS (
    SELECT 1 FROM qualified q
    WHERE q.device_kind IS NOT DISTINCT FROM t.device_kind AND q.device_number IS NOT DISTINCT FROM t.device_number)""")
