"""Length buckets with the least padding, and token-budget batches inside them.

A histogram of all lengths is the only global state: dynamic programming over
it picks the bucket boundaries, then every bucket is cut into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.token_files import count_tokens, default_tokenizer
from batchlens.llm.workspace import Workspace

FINE_BITS = 7
"""Lengths are told apart to this many leading bits, so the histogram has some thousand bins at any data size."""

SHARD_ROWS = 50_000
"""Rows that one task numbers at a time; larger buckets are cut into shards of about this size."""


@dataclass(frozen=True)
class Bucket:
    """Lengths from ``low`` to ``high``; every row is padded to ``high``."""

    low: int
    high: int
    rows: int


def length_bin(length: Column) -> Column:
    """The length with all but its leading bits cleared: exact up to 127, within 1 % beyond."""
    places = F.greatest(F.lit(0), F.length(F.bin(length)) - FINE_BITS)
    return F.call_function("shiftleft", F.call_function("shiftright", length, places), places)


def best_buckets(lows: np.ndarray, highs: np.ndarray, rows: np.ndarray, buckets: int) -> list[Bucket]:
    """Splits a histogram with ascending bins into at most ``buckets`` runs of least total padded length.

    ``best[j]`` is the least cost of the first ``j`` bins; each pass allows one
    bucket more.
    """
    n = len(rows)
    before = np.concatenate([[0], np.cumsum(rows, dtype=np.float64)])
    best = np.full(n + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        later, cut = best.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            costs = best[:j] + (before[j] - before[:j]) * highs[j - 1]
            i = int(costs.argmin())
            if costs[i] < later[j]:
                later[j], cut[j] = costs[i], i
        best = later
        cuts.append(cut)
    out, j = [], n
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            i = int(cut[j])
            out.append(Bucket(int(lows[i]), int(highs[j - 1]), int(before[j] - before[i])))
            j = i
    return out[::-1]


def pack_by_length(
    docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = 16, batch_tokens: int = 65536
) -> DataFrame:
    """Puts every row into a length bucket and a batch of at most ``batch_tokens`` padded tokens.

    Returns ``id_col, length, padded_length, batch_id, batch_rows``, one row
    per input row.  Rows longer than the budget are batches of their own.
    Null lengths count as 0; rows of length 0 are padded to 1, so that a batch
    of them is bounded too.  Repeated and null ids are packed like any other
    row.  An empty table gives no rows.
    """
    lengths = docs.select(F.col(id_col).alias("id"), F.coalesce(length.cast("long"), F.lit(0)).alias("length"))
    padded = F.greatest("length", F.lit(1))
    bins = lengths.groupBy(length_bin(padded).alias("bin")).agg(
        F.min(padded).alias("low"), F.max(padded).alias("high"), F.count("*").alias("rows")
    )
    histogram = bins.orderBy("bin").toPandas()
    found = best_buckets(*(histogram[c].to_numpy() for c in ("low", "high", "rows")), buckets)
    place = [F.struct(F.lit(0).alias("number"), F.lit(1).alias("high"), F.lit(1).alias("shards"))]
    for number, b in enumerate(found):
        shards = -(-b.rows // SHARD_ROWS)
        mine = F.struct(F.lit(number).alias("number"), F.lit(b.high).alias("high"), F.lit(shards).alias("shards"))
        place.append(F.when(padded <= b.high, mine))
    bucket = F.coalesce(*place[1:], place[0])
    rows = lengths.withColumn("bucket", bucket).select(
        "id",
        "length",
        F.col("bucket.number").alias("bucket"),
        F.col("bucket.high").cast("long").alias("padded_length"),
        F.pmod(F.xxhash64("id", "length"), F.col("bucket.shards")).alias("shard"),
    )
    in_shard = Window.partitionBy("bucket", "shard").orderBy("id", "length")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    numbered = rows.withColumn("number", F.floor((F.row_number().over(in_shard) - 1) / per_batch))
    together = Window.partitionBy("bucket", "shard", "number")
    return numbered.withColumn("batch_rows", F.count("*").over(together)).select(
        F.col("id").alias(id_col),
        "length",
        "padded_length",
        F.concat_ws("-", "bucket", "shard", "number").alias("batch_id"),
        "batch_rows",
    )


def packed_documents(spark, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents in length-bucketed batches, by their numbers of tokens with an end token each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = count_tokens(docs, tokenizer_path or default_tokenizer(), "doc_id", "text")
    # Kept, as the histogram and the batches both need the counts.
    return pack_by_length(Workspace(spark, "packing").save(counted, "counts"), F.col("n_tokens"))
