"""Clustering, sharding and the filter audit against brute force on small tables."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.llm.centroid_clusters import cluster_vectors, squared_distances
from batchlens.llm.filter_audit import TEXT_FILTERS, bit_counts, failed_filters, filter_interactions
from batchlens.llm.sharding import shard_by_size

VECTORS = "id long, v array<long>, cluster string, gap double"


def plain_k_means(rows, clusters, rounds):
    order = sorted(rows, key=lambda r: sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        near = assign()
        for k in range(len(centroids)):
            mine = [v for (_, v), (_, own) in zip(rows, near) if own == k]
            if mine:
                centroids[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (k, d) for (i, _), (d, k) in zip(rows, assign())}, centroids


@pytest.mark.parametrize("spread", [2, 300, 1 << 26])
def test_clusters_equal_plain_k_means(spark, spread):
    rng = np.random.default_rng(spread)
    rows = [(i, rng.integers(-spread, spread, 5).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]
    odd = [(2000, None), (2001, [1, None, 1, 1, 1]), (2002, [1]), (2003, [])]
    table = spark.createDataFrame([(*r, "x", 0.0) for r in rows + odd], VECTORS)
    found = cluster_vectors(table, "id", "v", 5, clusters=6, rounds=7)
    want, centroids = plain_k_means(rows, 6, 7)
    assert {r.id: (r.cluster, r.distance) for r in found.vectors.collect()} == want
    assert found.centroids == centroids


def test_clusters_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (1, [1, 2]), (None, [5, 5])], "id long, v array<long>")
    found = cluster_vectors(table, "id", "v", 2)
    assert sorted(r.distance for r in found.vectors.collect()) == [0, 0, 0]
    none = cluster_vectors(table.limit(0), "id", "v", 2)
    assert none.vectors.count() == 0 and none.centroids == []
    with pytest.raises(ValueError):
        squared_distances(np.array([[1 << 28]]), np.array([[0]]))


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(5)
    texts = [f"text {k} " * rng.choice([1, 3, 40]) for k in range(1500)] + ["copy " * 20] * 900 + [None] * 100
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "id long, text string, shard string").repartition(5)
    rows = shard_by_size(docs, F.octet_length("text"), F.col("text"), 8).collect()
    assert sorted(r.id for r in rows) == list(range(len(texts)))
    assert all(r.text == texts[r.id] for r in rows)
    sizes, slots = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        sizes[r.shard] += max(1, len(r.text or ""))
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) <= 2 * max(len(t or "") for t in texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    # Copies share shards: 900 of them fill 1.5 shards or so.
    assert len({r.shard for r in rows if r.text == texts[1500]}) <= 4


def test_shards_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id long, text string")
    rows = shard_by_size(docs, F.octet_length("text"), F.col("text"), 2).collect()
    assert len(rows) == 3 and {r.shard for r in rows} == {0, 1}
    one = shard_by_size(docs.filter("id is null"), F.lit(5), F.col("text"), 8).collect()
    assert [(r.id, r.slot) for r in one] == [(None, 0)]
    assert shard_by_size(docs.limit(0), F.lit(1), F.col("text"), 2).count() == 0


def test_bit_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 47, 48, 1000, 12345):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint64).astype(np.uint32)
        assert bit_counts(words).tolist() == [int((words >> k & 1).sum()) for k in range(32)]


def plainly_failed(docs):
    failed = {}
    for k, text in docs.items():
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed[k] = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any(o < k and (t or "") == text for o, t in docs.items()),
        }
    return failed


def test_filter_audit_by_replaying_every_order(spark, prose):
    rng = random.Random(9)
    docs = {k: prose(rng.choice([20, 49, 50, 51, 90]), rng.randrange(60)) for k in range(150)}
    for k in rng.sample(range(150), 60):
        docs[k] += rng.choice([" 50%", " ÉÀ" * 30, " ABC" * 9, " Abc abc ABC", " x", "\x0b|"])
    docs |= {150: None, 151: "", 152: " \n"}
    parts = {k: rng.choice(["a", "b", None, ""]) for k in docs}
    labels = {k: (rng.random() < 0.5, rng.random() < 0.2) for k in docs if k % 3}
    table = spark.createDataFrame([(k, t, parts[k], "x") for k, t in docs.items()], "doc_id long, text string, source string, failed string")
    marked = failed_filters(table)
    fails = plainly_failed(docs)
    letters = {r.id: {f: bool(r.failed >> k & 1) for k, f in enumerate(TEXT_FILTERS)} for r in marked.collect()}
    assert letters == fails

    flags = spark.createDataFrame([(k, *f) for k, f in labels.items()], "id long, good boolean, toxic boolean")
    rows = filter_interactions(marked.join(flags, "id", "left"), TEXT_FILTERS).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) == 3 * 600
    removed_by = {}
    want = {}
    for part in ("a", "b", ""):
        ids = [k for k in docs if (parts[k] or "") == part]
        for order in map("".join, permutations(TEXT_FILTERS)):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if fails[k][f]}
                left -= gone
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
                want[part, order, step] = (
                    len(left),
                    len(gone),
                    sum(fails[k][f] for k in ids) - len(gone),
                    sum(fails[k][f] and sum(fails[k].values()) == 1 for k in ids),
                    sum(labels.get(k, (0, 0))[0] for k in gone),
                    sum(labels.get(k, (0, 0))[1] for k in gone),
                )
    assert got == {(p, o, s): (*v, removed_by[p, o[s - 1]]) for (p, o, s), v in want.items()}


def test_filter_audit_of_odd_tables(spark):
    schema = "part string, failed int, good boolean, toxic boolean"
    rows = filter_interactions(spark.createDataFrame([(None, None, None, None), ("", 1, True, None)], schema), "XY").collect()
    assert {(r.part, r.filter_order, r.step, r.kept, r.removed, r.good_lost) for r in rows} == {
        ("", "XY", 1, 1, 1, 1), ("", "XY", 2, 1, 0, 0), ("", "YX", 1, 2, 0, 0), ("", "YX", 2, 1, 1, 1),
    }
    assert filter_interactions(spark.createDataFrame([], schema), "XY").count() == 0
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (2, "a")], "doc_id long, text string").withColumn("source", F.lit(None))
    copies = sorted((r.id or 0, r.failed >> 4) for r in failed_filters(docs).collect())
    assert copies == [(0, 0), (1, 0), (1, 0), (2, 1)]
