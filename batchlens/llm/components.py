"""Connected components of a distributed link table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Labels every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``.  In each round every node takes
    the smallest node beside it as its label and the links move to the labels;
    links within one label vanish, so the table shrinks until none is left.
    Minima are combined before the shuffle, so a node with very many links is
    no bottleneck.  Returns ``node, component`` for the nodes that have a link
    to another one (no rows for an empty table).
    """
    links = work.save(links.filter("a != b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        labels = work.save(labels.select("node", F.least("node", "low").alias("label")), "labels")
        rounds.append(labels)
        moved = (
            links.join(labels.select(F.col("node").alias("a"), F.col("label").alias("to_a")), "a")
            .join(labels.select(F.col("node").alias("b"), F.col("label").alias("to_b")), "b")
            .filter("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        later = work.save(moved, "links")
        work.drop(links)
        links = later

    def step(found: DataFrame, labels: DataFrame) -> DataFrame:
        nexts = labels.select(F.col("node").alias("component"), "label")
        return found.join(nexts, "component", "left").select("node", F.coalesce("label", "component").alias("component"))

    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    first = rounds[0].select("node", F.col("label").alias("component"))
    found = work.save(reduce(step, rounds[1:], first), "components")
    work.drop(links, *rounds)
    return found
