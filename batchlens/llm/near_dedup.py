"""Near-duplicate documents by MinHash with tensored banding.

Each document gets two small collections of half keys, every half key made of
a few minhash values.  A table key joins one half key of the first collection
with one of the second, so ``m`` half keys a side serve ``m * m`` hash tables
while only ``2 * m`` of them are computed.  Documents that share a table key
are candidates; a link counts only after comparing their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.components import connected_components
from batchlens.llm.words import hash_words, mix, shingle_sets, text_slices
from batchlens.llm.workspace import Workspace


@dataclass(frozen=True)
class Banding:
    """Half keys a side and minhash values in each.

    Two documents of similarity ``s`` share no table key with probability of
    about ``2 * (1 - s ** values) ** halves``: 3 in 10,000 at 0.75 and under 1
    in 10,000 from 0.78 on with these defaults.
    """

    halves: int = 16
    values: int = 3
    seed: int = 20


SKETCH = ("sketch_0", "sketch_1", "sketch_2")
"""Two bits of every minhash value, to compare two documents roughly."""

SKETCH_BITS = 46
"""Most bits in which sketches of a candidate pair may differ: 24 are expected at a similarity of 0.75 and 48 at 0.5,
so a pair that reaches 0.75 is passed over with a probability of about 1 in 10,000."""

CENTRES = 8
"""Documents that each one is compared with before its group is known; the others follow once groups are."""

SIGNATURE = (
    "id long, n_shingles long, set_high long, set_low long, first array<long>, second array<long>, "
    + ", ".join(f"{s} long" for s in SKETCH)
)


def _signatures(banding: Banding):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(banding.seed)
        functions = 2 * banding.halves * banding.values
        factors = rng.integers(0, 1 << 32, functions, dtype=np.uint32) | np.uint32(1)
        masks = rng.integers(0, 1 << 32, functions, dtype=np.uint32)
        for batch in batches:
            for first, last, offsets, data in text_slices(batch.column(1)):
                sets = shingle_sets(*hash_words(offsets, data))
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(sets), 2 * banding.halves), np.uint64)
                prints = np.zeros((2, len(sets)), np.uint64)
                sketch = np.zeros((len(SKETCH), len(sets)), np.uint64)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    begins = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    prints[0, full] = np.add.reduceat(mix(flat), begins)
                    prints[1, full] = np.add.reduceat(mix(flat ^ np.uint64(0xA5A5A5A5A5A5A5A5)), begins)
                    short = (flat >> np.uint64(32)).astype(np.uint32)
                    for k in range(functions):
                        low = np.minimum.reduceat((short ^ masks[k]) * factors[k], begins).astype(np.uint64)
                        half = k // banding.values
                        keys[full, half] = mix(keys[full, half] * np.uint64(31) + low + np.uint64(half + 1))
                        sketch[k % len(SKETCH), full] = sketch[k % len(SKETCH), full] << np.uint64(2) | low & np.uint64(3)
                signed = keys.view(np.int64)
                ends = np.arange(0, len(sets) * banding.halves + 1, banding.halves, dtype=np.int32)
                halves = [
                    pa.ListArray.from_arrays(ends, np.ascontiguousarray(part).ravel())
                    for part in (signed[:, : banding.halves], signed[:, banding.halves :])
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(sizes),
                        *map(pa.array, prints.view(np.int64)),
                        *halves,
                        *map(pa.array, sketch.view(np.int64)),
                    ],
                    ["id", "n_shingles", "set_high", "set_low", "first", "second", *SKETCH],
                )

    return run


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, offsets, data in text_slices(batch.column(1)):
            sets = shingle_sets(*hash_words(offsets, data))
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(ends, values)], ["id", "shingles"]
            )


SAMPLED_DOCUMENTS = 4000
"""About how many documents tell which shingles are frequent; this only sets an order, any order finds all links."""


def _frequent_shingles(sets: DataFrame, ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles that several documents of a sample hold, and how many do."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, ids.count()))
    drawn = ids.filter(F.pmod(F.xxhash64("id", F.lit("order")), F.lit(1_000_003)) < share * 1_000_003)
    counts = sets.join(drawn, "id", "left_semi").select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().filter("count > 2").toPandas()
    counts = counts.sort_values("shingle")
    return counts["shingle"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)


def _rare_shingles(frequent: Broadcast, percent: int):
    """Each document's rarest shingles with their places, as many as must include one of any similar document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        known, counts = np.append(known, np.iinfo(np.int64).max), np.append(counts, 0)
        for batch in batches:
            for doc_id, shingles in zip(batch.column(0), batch.column(1)):
                mine = shingles.values.to_numpy()
                n = len(mine)
                at = np.searchsorted(known, mine)
                order = np.lexsort((mine, np.where(known[at] == mine, counts[at], 0)))
                size = n - -(-n * percent // 100) + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(size, doc_id.as_py(), np.int64)),
                        pa.array(mine[order[:size]]),
                        pa.array(np.arange(size, dtype=np.int32)),
                    ],
                    ["id", "shingle", "place"],
                )

    return run


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether set sizes and sketches of the aliased rows ``x`` and ``y`` allow the similarity."""
    sizes = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    differing = [F.bit_count(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}"))) for s in SKETCH]
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (sum(differing[1:], differing[0]) <= SKETCH_BITS)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity."""
    wanted = work.lookup(pairs.select("a").union(pairs.select("b")).distinct().toDF("id"), "wanted")
    sets = sets.join(wanted, "id", "left_semi")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    links = (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
        .filter(F.expr(f"100L * shared >= {percent}L * (sizes - shared)"))
        .select("a", "b")
    )
    return work.save(links, "confirmed")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 75,
    banding: Banding = Banding(),
) -> DataFrame:
    """Groups documents whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``id_col, n_shingles, component_id, kept``.
    A component is everything reachable over links; its smallest id names it
    and is the document to keep.

    Texts with equal sets collapse to one representative first.  Each
    representative is compared with a few of the smallest ids that share its
    table keys, which joins up even large groups with few comparisons.  Only
    documents whose table keys still hold several components are looked at
    again, and compared where they share one of their rarest shingles, as all
    similar documents do.  So no link between components is missed, while
    neither copies nor a passage that many documents share become all pairs.

    Null, empty and blank texts have no shingles and link with nothing.  Rows
    that repeat an id count as one document.  Rows without an id link with
    nothing and are kept, with a null component.  An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signatures = work.save(texts.mapInArrow(_signatures(banding), SIGNATURE), "signatures")
    same = ["set_high", "set_low"]
    full = signatures.filter("n_shingles > 0 and id is not null")
    classes = work.save(full.groupBy(*same).agg(F.min("id").alias("class_id")), "classes")

    heads = full.join(classes.select(F.col("class_id").alias("id"), *same), ["id", *same], "left_semi")
    heads = work.save(heads.drop(*same), "heads")
    rough = heads.select("id", "n_shingles", *SKETCH)

    # Half keys that one document alone has cannot make a shared table key.
    halves = heads.select("id", F.explode("first").alias("half"), F.lit(1).alias("side"))
    halves = halves.unionByName(heads.select("id", F.explode("second").alias("half"), F.lit(2).alias("side")))
    held = halves.groupBy("half").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    shared = halves.join(held.select("half"), "half").groupBy("id")
    sides = shared.agg(*[F.collect_list(F.when(F.col("side") == k, F.col("half"))).alias(f"side_{k}") for k in (1, 2)])
    keys = sides.select("id", F.explode("side_1").alias("half"), "side_2").select("id", "half", F.explode("side_2").alias("other"))
    keys = work.save(keys.select("id", F.xxhash64("half", "other").alias("key")), "keys")

    lows = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    lows = work.save(lows.select("key", "low"), "lows")
    crowded = work.save(keys.join(lows, "key"), "crowded")
    work.drop(keys, lows)
    near = work.lookup(crowded.select("id").distinct(), "near")
    sets = texts.join(near, "id", "left_semi").mapInArrow(_shingle_rows, "id long, shingles array<long>")
    sets = work.save(sets, "sets")

    centres = crowded.filter("id != low").groupBy("id").agg(F.collect_set("low").alias("lows"))
    pairs = centres.select(F.explode(F.slice(F.array_sort("lows"), 1, CENTRES)).alias("a"), F.col("id").alias("b"))
    x, y = rough.alias("x"), rough.alias("y")
    pairs = pairs.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
    pairs = work.save(pairs.filter(_alike("x", "y", percent)).select("a", "b"), "pairs")
    links = _confirmed(pairs, sets, percent, work)
    found = connected_components(links, work)

    placed = crowded.select("key", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    placed = work.save(placed.select("key", "id", F.coalesce("component", "id").alias("component")), "placed")
    work.drop(crowded)
    split = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    open_ids = work.lookup(placed.join(split.select("key"), "key", "left_semi").select("id", "component").distinct(), "open")
    work.drop(placed)
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(sets, open_ids.select("id")))
    rare = sets.join(open_ids, "id", "left_semi").mapInArrow(
        _rare_shingles(frequent, percent), "id long, shingle long, place int"
    )
    rare = work.save(rare.join(open_ids, "id").join(rough, "id"), "rare")
    # A pair shares so much of its smaller set that this one's part of the first common shingle is shorter still.
    least = F.ceil(2 * percent * F.col("n_shingles") / (100 + percent))
    x, y = rare.filter(F.col("place") <= F.col("n_shingles") - least).alias("x"), rare.alias("y")
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
    apart &= F.struct("x.n_shingles", "x.id") < F.struct("y.n_shingles", "y.id")
    # The first shingle that both have leaves room for all that they must share.
    needed = percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    for side in ("x", "y"):
        apart &= (100 + percent) * (F.col(f"{side}.n_shingles") - F.col(f"{side}.place")) >= needed
    rest = x.join(y, apart & _alike("x", "y", percent))
    rest = rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    rest = work.save(rest.distinct().join(pairs, ["a", "b"], "left_anti"), "rest")
    more = _confirmed(rest, sets, percent, work)
    if not more.isEmpty():
        found = connected_components(links.unionByName(more), work)

    named = classes.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        *same, F.coalesce("component", "class_id").alias("component_id")
    )
    out = signatures.select("id", "n_shingles", *same).join(named, same, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).when(F.col("id").isNotNull(), F.col("component_id"))
    result = out.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
    result = work.save(result, "result")
    work.drop(signatures, classes, heads, sets, pairs, links, found, rare, rest, more)
    return result


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
