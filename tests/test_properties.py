"""Laws the jobs must keep whatever the data: storage order, idempotence, partition of sensors."""

from __future__ import annotations

from compare import compare_rows, spark_rows
from pyspark.sql import functions as F

from batchlens.operators import catalog as cat
from batchlens.operators import stages as st
from batchlens.operators import timeline as tl
from batchlens.sources.tables import read_table


def _same(a, b):
    return not compare_rows(spark_rows(a)[1], spark_rows(b)[1])


def test_storage_order_does_not_matter(spark, small_dir):
    log = read_table(spark, small_dir, "stage_log")
    shuffled = log.orderBy(F.rand(7)).repartition(5)
    assert _same(st.clean_stages(log), st.clean_stages(shuffled))
    tags = read_table(spark, small_dir, "sensor_tags")
    overrides = read_table(spark, small_dir, "name_overrides")
    assert _same(cat.sensor_catalog(tags, overrides), cat.sensor_catalog(tags.orderBy(F.rand(3)).repartition(3), overrides))


def test_dedupe_is_idempotent(spark, small_dir):
    tags = read_table(spark, small_dir, "sensor_tags")
    once = cat.dedupe_sensor_tags(tags)
    assert _same(once, cat.dedupe_sensor_tags(once))


def test_tag_case_never_matters(spark, small_dir):
    tags = read_table(spark, small_dir, "sensor_tags")
    overrides = read_table(spark, small_dir, "name_overrides")
    upper = tags.withColumn("sensor_tagname", F.upper("sensor_tagname"))
    assert _same(cat.sensor_catalog(tags, overrides), cat.sensor_catalog(upper, overrides))


def test_overrides_and_descriptions_keep_row_count(spark, small_dir):
    catalog = cat.sensor_catalog(read_table(spark, small_dir, "sensor_tags"), read_table(spark, small_dir, "name_overrides"))
    n = catalog.count()
    assert cat.attach_descriptions(catalog, read_table(spark, small_dir, "sensor_desc")).count() == n
    assert catalog.select("sensor_tagname").distinct().count() == n


def _timeline(spark, small_dir):
    clean = st.clean_stages(read_table(spark, small_dir, "stage_log"))
    rules = tl.load_time_rules(read_table(spark, small_dir, "time_rules")), tl.load_line_rules(
        read_table(spark, small_dir, "line_rules")
    )
    return clean, rules


def test_timeline_pivots_back_to_wide_view(spark, small_dir):
    clean, (t_rules, l_rules) = _timeline(spark, small_dir)
    wide = tl.wide_with_pipes(clean, t_rules, l_rules)
    timeline = tl.unpivot_timeline(wide, tl.DEFAULT.timeline_kinds)
    cells = [
        F.max(F.when(F.col("device_kind") == k, F.col(m))).alias(f"{m}_{k}")
        for k in tl.DEFAULT.timeline_kinds
        for m in ("device_number", "start", "finish")
    ]
    back = timeline.groupBy("batch_id").agg(*cells).select(*wide.columns)
    assert _same(back, wide)
    assert timeline.count() == wide.count() * len(tl.DEFAULT.timeline_kinds)


def test_gap_shares_agree(spark, small_dir):
    share = st.positive_gap_share(st.clean_stages(read_table(spark, small_dir, "stage_log"))).first()
    assert share["inbound_share"] == share["outbound_share"]


def test_current_stage_table_skips_the_id_shuffle(spark, small_dir):
    from batchlens.plans.inputs import PlantInputs

    raw = PlantInputs(spark, small_dir)
    current = st.current_versions(read_table(spark, small_dir, "stage_log")).checkpoint()
    given = PlantInputs(spark, small_dir, current_stages=current)
    assert _same(raw.clean(), given.clean())
    assert _same(raw.hours(), given.hours())
    plan = given.clean()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" not in plan
