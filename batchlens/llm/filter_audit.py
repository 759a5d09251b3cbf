"""How quality filters overlap, for every order in which they could run.

Each document becomes a truth-table word: its bit ``s`` tells whether the
document survives the filters of subset ``s``.  Counting every bit over all
words gives the survivors of all subsets at once, and these answer what any
filter removes at any place of any order.  The bits are counted with carry-save
additions, which turn three words into two before any bit is looked at.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.words import CASED, hash_words, text_slices
from batchlens.llm.workspace import Workspace

MOST_FILTERS = 5
"""A word has a bit for each subset of as many filters."""

PARTS_AT_ONCE = 4096
"""Parts whose counts a task holds before it passes them on."""

COUNTS = ("survivors", "good", "toxic")

TEXT_FILTERS = "ABCDE"
"""Under 50 words; under 65 % distinct words; over 5 % capital letters; symbols of markup; copy of an earlier document."""

MIN_WORDS = 50
DISTINCT_PERCENT = 65
CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"


def survival_words(filters: int) -> np.ndarray:
    """The truth-table word of every set of failed filters, given as bits."""
    subsets = range(1 << filters)
    return np.array([sum(1 << s for s in subsets if not failed & s) for failed in subsets], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """For each of the 32 bits, how many of the words have it set."""
    total = np.zeros(32, np.int64)
    waiting = [(np.ascontiguousarray(words, "<u4"), 1)]
    while waiting:
        some, weight = waiting.pop()
        third = len(some) // 3
        if third >= 16:
            a, b, c = some[:third], some[third : 2 * third], some[2 * third : 3 * third]
            half = a ^ b
            waiting += [(half ^ c, weight), (a & b | half & c, 2 * weight)]
            some = some[3 * third :]
        total += weight * np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 32).sum(axis=0, dtype=np.int64)
    return total


def _count_survivors(filters: int):
    """Survivors of every subset in each part, for all documents, good ones and toxic ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = survival_words(filters)
        counts: dict[str, np.ndarray] = {}

        def close() -> pa.RecordBatch:
            rows = np.concatenate([c[:, : 1 << filters].T for c in counts.values()])
            parts = pa.array([part for part in counts for _ in range(1 << filters)], pa.string())
            subsets = np.tile(np.arange(1 << filters, dtype=np.int32), len(counts))
            return pa.RecordBatch.from_arrays([parts, pa.array(subsets), *map(pa.array, rows.T.copy())], ["part", "subset", *COUNTS])

        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            place = parts.indices.to_numpy()
            order = np.argsort(place, kind="stable")
            words = words_of[batch.column(1).to_numpy()[order]]
            labelled = [np.ones(len(batch), bool), *(batch.column(k).to_numpy(zero_copy_only=False)[order] for k in (2, 3))]
            ends = np.searchsorted(place[order], np.arange(len(parts.dictionary) + 1))
            for part, a, b in zip(parts.dictionary.to_pylist(), ends[:-1], ends[1:]):
                mine = counts.setdefault(part, np.zeros((len(COUNTS), 32), np.int64))
                for k, flags in enumerate(labelled):
                    mine[k] += bit_counts(words[a:b][flags[a:b]])
            if len(counts) >= PARTS_AT_ONCE:
                yield close()
                counts = {}
        if counts:
            yield close()

    return run


def _steps(filters: str) -> Column:
    """Every step of every order: the subset before it, the one after it and the filter's place."""
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            steps.append({"filter_order": "".join(filters[i] for i in order), "step": step, "filter": k, "before": before, "after": after})
            before = after
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: int, before: int, after: int>>")


def filter_interactions(documents: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of each order in which the filters can run.

    ``documents`` has ``part``, ``failed`` (bit ``k`` for the ``k``-th letter of
    ``filters``), ``good`` and ``toxic``.  Returns a row per part, order and
    step, zeros included: ``part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley``.  ``redundant`` fail the
    filter but are gone already, ``unique_fails`` fail no other one, and
    ``shapley`` is what the filter removes, summed over all orders.

    Null parts count as the empty one, null flags as false and null ``failed``
    as no failure.  An empty table gives no rows.
    """
    n = len(filters)
    if n > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited together")
    rows = documents.select(
        F.coalesce("part", F.lit("")).alias("part"),
        F.coalesce(F.col("failed").cast("int"), F.lit(0)).alias("failed"),
        *[F.coalesce(F.col(c).cast("boolean"), F.lit(False)).alias(c) for c in ("good", "toxic")],
    )
    counted = rows.mapInArrow(_count_survivors(n), "part string, subset int, survivors long, good long, toxic long")
    counted = counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in COUNTS])
    by_subset = F.array_sort(F.collect_list(F.struct("subset", *COUNTS)))
    parts = counted.groupBy("part").agg(by_subset.alias("of")).select("part", *[F.col(f"of.{c}").alias(c) for c in COUNTS])

    full = (1 << n) - 1

    def shapley(k: int) -> Column:
        # As many orders put exactly the filters of a subset before this one as both sides can be arranged.
        gains = [
            (F.get("survivors", F.lit(s)) - F.get("survivors", F.lit(s | 1 << k))) * (factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()))
            for s in range(full + 1)
            if not s & 1 << k
        ]
        return sum(gains[1:], gains[0])

    def gone(counts: str) -> Column:
        return F.get(counts, F.col("before")) - F.get(counts, F.col("after"))

    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    fails = F.get("survivors", F.lit(0)) - F.get("survivors", bit)
    parts = parts.withColumn("shares", F.array(*[shapley(k) for k in range(n)]))
    return parts.select("*", F.inline(_steps(filters))).select(
        "part",
        "filter_order",
        "step",
        F.get("survivors", F.col("after")).alias("kept"),
        gone("survivors").alias("removed"),
        (fails - gone("survivors")).alias("redundant"),
        (F.get("survivors", F.lit(full) - bit) - F.get("survivors", F.lit(full))).alias("unique_fails"),
        gone("good").alias("good_lost"),
        gone("toxic").alias("toxic_lost"),
        F.get("shares", F.col("filter")).alias("shapley"),
    )


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the filters that look at a text alone."""
    byte = np.arange(256)
    counted = np.stack([(byte >= 65) & (byte <= 90), np.isin(byte, list(SYMBOLS)), byte & 0xC0 != 0x80])
    for batch in batches:
        failed = np.zeros(len(batch), np.int32)
        for first, last, offsets, data in text_slices(batch.column(0)):
            hashes, bounds = hash_words(offsets, data, CASED)
            words = np.diff(bounds)
            distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])], np.int64)
            capitals, symbols, letters = (
                np.diff(np.concatenate([[0], np.cumsum(flags[data])])[offsets]) for flags in counted
            )
            fails = [
                words < MIN_WORDS,
                100 * distinct < DISTINCT_PERCENT * words,
                100 * capitals > CAPITALS_PERCENT * letters,
                symbols > 0,
            ]
            failed[first:last] = sum(flags.astype(np.int32) << k for k, flags in enumerate(fails))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(failed)], [*batch.schema.names[1:], "failed"])


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Which of the five text filters each document fails: ``id, part, failed``, a bit per letter of ``TEXT_FILTERS``.

    Whole texts are read; null ones count as empty.  A copy is a document whose
    text equals that of one with a smaller id, in any part.  Rows without an id
    are never copies, and neither are rows that repeat the smallest id.
    Further columns are ignored; an empty table stays empty.
    """
    work = Workspace(docs.sparkSession, "filter-audit")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        text.alias("text"),
        F.col(id_col).cast("long").alias("id"),
        F.col(part_col).cast("string").alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marked = work.save(rows.mapInArrow(_mark, "id long, part string, digest binary, failed int"), "marked")
    # Found by id and not by text, so that a text with very many copies is not gathered anywhere.
    firsts = marked.groupBy("digest").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first"))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    failed = F.col("failed") + F.when(copy, 1 << TEXT_FILTERS.index("E")).otherwise(0)
    return marked.join(firsts, "id", "left").select("id", "part", failed.alias("failed"))


def audited_documents(spark, data_dir: str) -> DataFrame:
    """Interaction of the five text filters over ``documents``, per source, with the good and toxic ones among ``labels``."""
    failed = failed_filters(spark.read.parquet(f"{data_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy(F.col("doc_id").cast("long").alias("id"))
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_interactions(failed.join(labels, "id", "left"), TEXT_FILTERS)
