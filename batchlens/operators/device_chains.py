"""Chains of devices that many batches pass through in the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.sources.store import broadcast_if_small, rewrite

MAX_BROADCAST_CHAINS = 250_000


def longer_chains(followed: DataFrame, visits: DataFrame) -> DataFrame:
    """Every way in which a batch follows a chain, ``batch_id, chain, end``, with each device it visits later added.

    A chain goes on with a device's first visit after its ``end``.  That is the
    one whose ``previous`` visit is not after the end, so nothing is grouped.
    """
    later = followed.join(visits, "batch_id").filter("start > end and (previous is null or previous <= end)")
    return later.select("batch_id", F.concat("chain", F.array("device")).alias("chain"), F.col("start").alias("end"))


def frequent_device_chains(stages: DataFrame, percent: float = 1.0) -> DataFrame:
    """Chains of two or more devices that at least ``percent`` of the batches follow: ``device_kinds, device_numbers, batches``.

    A batch follows a chain if it starts on each device later than on the one
    before; other stages may lie between.  Chains grow by one device at a time,
    and only frequent ones grow on, as no chain is more frequent than its
    beginning.  Of all ways in which a batch follows a chain only the one that
    ends first is kept, because whatever comes after another way also comes
    after this one.
    """
    device = F.struct("device_kind", "device_number").alias("device")
    same = Window.partitionBy("batch_id", "device").orderBy("start")
    visits = stages.select("batch_id", device, "start").distinct()
    visits = rewrite(visits.withColumn("previous", F.lag("start").over(same)), "device-chains")
    least = visits.select("batch_id").distinct().count() * percent / 100

    def frequent(followed: DataFrame, key: str) -> DataFrame:
        """Keys that enough batches have, one row per batch and key given."""
        return followed.groupBy(key).agg(F.count("*").alias("batches")).filter(F.col("batches") >= least)

    # Chains are lists of device ids: much cheaper to compare than kinds and numbers.
    common = frequent(visits.filter("previous is null"), "device").select("device", F.monotonically_increasing_id().alias("device_id"))
    common = broadcast_if_small(common, MAX_BROADCAST_CHAINS)
    visits = visits.join(common, "device").select("batch_id", F.col("device_id").alias("device"), "start", "previous")
    followed = visits.filter("previous is null").select("batch_id", F.array("device").alias("chain"), F.col("start").alias("end"))
    found = []
    while True:
        longer = longer_chains(followed, visits)
        if found:
            # A frequent chain is still frequent without its first device.
            rest = F.slice("chain", F.lit(2), F.size("chain") - 1)
            longer = longer.join(found[-1].select(F.col("chain").alias("rest")), rest == F.col("rest"), "left_semi")
        longer = rewrite(longer, "device-chains")
        chains = broadcast_if_small(frequent(longer, "chain"), MAX_BROADCAST_CHAINS)
        found.append(chains)
        if chains.isEmpty():
            break
        followed = longer.join(chains.select("chain"), "chain", "left_semi")
    steps = reduce(DataFrame.unionByName, found).select("chain", "batches", F.posexplode("chain").alias("place", "device_id"))
    named = steps.join(common, "device_id").groupBy("chain", "batches").agg(F.array_sort(F.collect_list(F.struct("place", "device"))).alias("steps"))
    return named.select(F.col("steps.device.device_kind").alias("device_kinds"), F.col("steps.device.device_number").alias("device_numbers"), "batches")
