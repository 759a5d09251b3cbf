"""Jobs over the history of the logs and sheets, and the full rebuild of the reporting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators import rebuild, stage_history, tag_history
from batchlens.operators.publish import ParquetTarget
from batchlens.plans.expected_sql import MASKED_CTE
from batchlens.plans.inputs import PlantInputs
from batchlens.sources.store import materialize, scratch_folder
from batchlens.sources.tables import read_table


def month_close_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and hours per month and device kind, at month close and now."""
    p = PlantInputs(spark, data_dir)
    return stage_history.month_close_restatements(p.table("stage_log"), p.config)


def stages_since_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch stage with its device's last cleaning and the stages run since."""
    # Read three times; written once, the stage log is shuffled by id once.
    return stage_history.stages_since_cleaning(materialize(PlantInputs(spark, data_dir).masked()))


def sensor_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every sensor tag, with the dates of its validity."""
    return tag_history.sensor_tag_history(read_table(spark, data_dir, "sensor_tags"))


def rebuild_reporting_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilds all reporting tables under ``out_dir`` (a new shared folder if none is given)."""
    target = ParquetTarget(spark, out_dir or scratch_folder(spark, "reporting"))
    source_files = read_table(spark, data_dir, "source_files")
    return rebuild.rebuild_tables(source_files, read_table(spark, data_dir, "workbook_rows"), target)


MONTH_CLOSE_RESTATEMENTS_SQL = """
WITH months AS (
  SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2019-12-01', INTERVAL 1 MONTH)) AS m),
states AS (
  SELECT m, true AS closed, s.* FROM months JOIN stage_log s ON s.exported_at < m + INTERVAL 1 MONTH
  UNION ALL SELECT m, false, s.* FROM months CROSS JOIN stage_log s),
latest AS (
  SELECT *, lower(stage) AS device_kind, date_diff('microsecond', start, finish) AS micros FROM states
  QUALIFY row_number() OVER (PARTITION BY m, closed, id ORDER BY exported_at DESC) = 1)
SELECT strftime(m, '%Y-%m') AS month, device_kind,
       count(*) FILTER (WHERE closed) AS closed_readings,
       coalesce(sum(micros) FILTER (WHERE closed), 0) / 3600000000.0 AS closed_hours,
       count(*) FILTER (WHERE NOT closed) AS final_readings,
       coalesce(sum(micros) FILTER (WHERE NOT closed), 0) / 3600000000.0 AS final_hours
FROM latest
WHERE device_kind IS DISTINCT FROM 'packing' AND micros BETWEEN 0 AND 54000000000
  AND date_trunc('month', start) = m AND year(finish) = 2019
  AND finish NOT IN (TIMESTAMP '2019-02-12 12:46:00', TIMESTAMP '2019-02-12 12:47:00')
GROUP BY m, device_kind"""

_SAME_DEVICE = "o.device_kind = s.device_kind AND o.device_number = s.device_number"

STAGES_SINCE_CLEANING_SQL = f"""WITH {MASKED_CTE.strip()},
valid AS (
  SELECT * FROM masked
  WHERE NOT invalid AND batch_id IS NOT NULL AND device_kind IS NOT NULL AND device_number IS NOT NULL),
cleaned AS (
  SELECT s.id, s.batch_id, s.device_kind, s.device_number, s.start, max(o.finish) AS last_cleaned
  FROM valid s LEFT JOIN valid o ON {_SAME_DEVICE} AND o.batch_id = 0 AND o.finish <= s.start
  WHERE s.batch_id <> 0 GROUP BY ALL)
SELECT s.*, date_diff('microsecond', s.last_cleaned, s.start) / 3600000000.0 AS hours_since,
       count(o.id) AS stages_since
FROM cleaned s LEFT JOIN valid o
  ON {_SAME_DEVICE} AND o.batch_id <> 0 AND o.start < s.start
 AND o.start >= coalesce(s.last_cleaned, TIMESTAMP '1900-01-01')
GROUP BY ALL"""

SENSOR_TAG_HISTORY_SQL = r"""
WITH dated AS (
  SELECT lower(sensor_tagname) AS tag_lower, ord, id, lVarId, HMI, "desc",
         try_cast(nullif(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.xlsx$', 1), '') AS DATE) AS d
  FROM sensor_tags WHERE sensor_tagname IS NOT NULL),
daily AS (
  SELECT * FROM dated WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tag_lower, d ORDER BY ord) = 1),
marked AS (
  SELECT *, CASE WHEN lag(d) OVER w IS NULL OR id IS DISTINCT FROM lag(id) OVER w
                   OR lVarId IS DISTINCT FROM lag(lVarId) OVER w OR HMI IS DISTINCT FROM lag(HMI) OVER w
                   OR "desc" IS DISTINCT FROM lag("desc") OVER w THEN 1 ELSE 0 END AS changed
  FROM daily WINDOW w AS (PARTITION BY tag_lower ORDER BY d)),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY tag_lower ORDER BY d) AS version FROM marked),
versions AS (
  SELECT tag_lower, CAST(version AS INTEGER) AS version, any_value(id) AS id, any_value(lVarId) AS lVarId,
         any_value(HMI) AS HMI, any_value("desc") AS "desc", min(d) AS valid_from, count(*) AS snapshots
  FROM numbered GROUP BY tag_lower, version)
SELECT * EXCLUDE (snapshots), lead(valid_from) OVER (PARTITION BY tag_lower ORDER BY version) AS valid_to, snapshots
FROM versions"""

REBUILD_REPORTING_TABLES_SQL = """
WITH listed AS (
  SELECT tablename, path, row_no, fields FROM workbook_rows JOIN source_files USING (path)
  WHERE tablename IS NOT NULL),
totals AS (SELECT tablename, count(*) AS n FROM listed GROUP BY tablename),
cells AS (
  SELECT tablename, path, row_no, unnest(fields) AS f, generate_subscripts(fields, 1) AS place FROM listed),
named AS (
  SELECT tablename, lower(trim(f.name)) AS column_name, nullif(f.value, '') AS value FROM cells
  WHERE trim(f.name) <> ''
  QUALIFY row_number() OVER (PARTITION BY path, row_no, lower(trim(f.name)) ORDER BY place) = 1)
SELECT tablename, column_name, any_value(n) AS rows, count(value) AS filled,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM named JOIN totals USING (tablename) GROUP BY tablename, column_name"""
