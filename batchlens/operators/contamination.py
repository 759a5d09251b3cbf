"""Which batches a contaminated device could have reached."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.columns import zone_free
from batchlens.sources.store import broadcast_if_small, rewrite

MAX_BROADCAST_GROUPS = 250_000


def contamination_trace(
    stages: DataFrame, device_kind: str, device_number: float, since: dt.datetime, until: dt.datetime
) -> DataFrame:
    """Batches reached from a device contaminated from ``since`` up to, not including, ``until``.

    ``stages`` are batch stages with their device's last cleaning.  A reached
    stage passes the contamination to every later start in its batch and on its
    device, until that is cleaned.  Stages on one device with the same last
    cleaning form a run, so both ways lead to later starts within a group, and
    only a group's first reached start matters.  Each step therefore sends one
    time per group to the stages not reached yet, never a pair of stages.
    Nothing before ``since`` can be reached, so earlier stages are left out.

    Returns ``batch_id``, ``reached_at`` (the first start among the batch's
    reached stages) and ``links`` (the fewest steps to any of them).
    """
    run = F.struct("device_kind", "device_number", "last_cleaned").alias("run")
    contaminated = (
        (F.col("device_kind") == device_kind)
        & (F.col("device_number") == device_number)
        & (F.col("start") >= zone_free(since))
        & (F.col("start") < zone_free(until))
    )
    exposed = stages.filter(F.col("start") >= zone_free(since))
    rows = rewrite(exposed.select("batch_id", run, "start", contaminated.alias("reached")), "contamination")
    steps = []
    while True:
        newest, rest = rows.filter("reached"), rows.filter("not reached")
        if newest.isEmpty():
            break
        steps.append(newest.groupBy("batch_id").agg(F.min("start").alias("reached_at")).withColumn("links", F.lit(len(steps))))
        groups = [
            broadcast_if_small(newest.groupBy(group).agg(F.min("start").alias(f"from_{group}")), MAX_BROADCAST_GROUPS)
            for group in ("batch_id", "run")
        ]
        later = F.coalesce(F.col("start") > F.least("from_batch_id", "from_run"), F.lit(False))
        spread = rest.join(groups[0], "batch_id", "left").join(groups[1], "run", "left")
        rows = rewrite(spread.select("batch_id", "run", "start", later.alias("reached")), "contamination")
    if not steps:
        return rows.select("batch_id", F.col("start").alias("reached_at"), F.lit(0).alias("links")).limit(0)
    found = reduce(DataFrame.unionByName, steps)
    return found.groupBy("batch_id").agg(F.min("reached_at").alias("reached_at"), F.min("links").alias("links"))
