"""Shards of nearly equal size, range-partitioned at sampled splitters, with DataFrame functions alone.

A sample of keys, drawn in proportion to the records' sizes, gives boundaries
that cut the data into many ranges of about the same size.  Ranges that turn
out overfull, because many records have one key, are subdivided.  Running sizes
inside these pieces then tell where each shard begins, to the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.workspace import Workspace

RANGES = 256
SAMPLED_KEYS = 100 * RANGES
"""About how many keys are drawn; they only choose boundaries, so a rough sample does."""

PIECE_BYTES = 128 << 20
"""Most bytes of a range, about, that one task puts in order."""


def _array(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values]).cast("array<long>")


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending splitters are not above the key, by binary search."""
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]

    def search(at: Column, step: Column) -> Column:
        return F.when(F.get(_array(splitters), (at + step - 1).cast("int")) <= key, at + step).otherwise(at)

    return F.aggregate(_array(steps), F.lit(0).cast("long"), search)


def shard_by_size(docs: DataFrame, size: Column, group: Column, shards: int = 8) -> DataFrame:
    """Adds ``shard`` and ``slot`` to the records: shards of nearly equal total ``size``, slots from 0 without a gap.

    A shard's total differs from the mean by less than its largest record.
    Records with an equal ``group`` stand side by side, so that they share a
    shard unless a boundary falls among them.  Null sizes, and those below 1,
    count as 1; null groups are one group; repeated records are placed each on
    its own.  Columns named ``shard`` or ``slot`` are replaced.  An empty table
    gives no rows.
    """
    work = Workspace(docs.sparkSession, "shards")
    size = F.greatest(F.coalesce(size.cast("long"), F.lit(1)), F.lit(1))
    key = F.xxhash64(group)
    sizes = work.save(docs.select(key.alias("key"), size.alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    drawn = sizes.filter(F.rand(11) * total < F.col("size") * SAMPLED_KEYS).select("key").collect()
    drawn = sorted(r["key"] for r in drawn)
    splitters = sorted({drawn[len(drawn) * k // RANGES] for k in range(1, RANGES)}) if drawn else []

    measured = sizes.groupBy(_range_of(F.col("key"), splitters).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    measured = {r["range"]: r for r in measured.collect()}
    work.drop(sizes)
    bytes_before, rows_before, pieces = [0], [0], []
    for k in range(len(splitters) + 1):
        mine = measured[k] if k in measured else {"size": 0, "rows": 0}
        pieces.append(max(1, round(mine["size"] / max(1, min(PIECE_BYTES, total / RANGES)))))
        bytes_before.append(bytes_before[-1] + mine["size"])
        rows_before.append(rows_before[-1] + mine["rows"])

    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("record")
    rows = docs.select(record, key.alias("key"), size.alias("size")).withColumn("range", _range_of(F.col("key"), splitters))
    rows = rows.withColumn("piece", F.floor(F.rand(12) * F.get(_array(pieces), F.col("range").cast("int"))))
    in_piece = Window.partitionBy("range", "piece").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", F.sum("size").over(in_piece).alias("upto"), F.count("*").over(in_piece).alias("number"))
    rows = work.save(rows.drop("key"), "records")

    earlier = Window.partitionBy("range").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    place = F.col("range").cast("int")
    offsets = offsets.select(
        "range",
        "piece",
        (F.get(_array(bytes_before), place) + F.coalesce(F.sum("bytes").over(earlier), F.lit(0))).alias("bytes_before"),
        (F.get(_array(rows_before), place) + F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("rows_before"),
    )
    # A record belongs to the shard that holds its middle byte.
    middle = 2 * (F.col("bytes_before") + F.col("upto")) - F.col("size")
    placed = rows.join(work.lookup(offsets, "offsets"), ["range", "piece"]).select(
        "record",
        F.least(F.floor(middle * shards / (2 * max(1, total))), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("number") - 1).alias("number"),
    )
    firsts = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("number").alias("first")).collect()}
    first = F.get(_array([firsts.get(k, 0) for k in range(shards)]), F.col("shard"))
    return placed.select("record.*", "shard", (F.col("number") - first).alias("slot"))


def sharded_documents(spark, data_dir: str) -> DataFrame:
    """The ``documents`` in 8 shards of nearly equal bytes, copies side by side; one more byte a text for its end."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return shard_by_size(docs, size, F.col("text"), 8).select(
        "doc_id",
        size.alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
