"""Benchmark passages inside documents, verbatim or reworded, by latent semantic retrieval.

A randomised singular value decomposition of the benchmark's TF-IDF passages,
computed in distributed passes, gives a latent space with far fewer dimensions
than passages.  Windows of every document that lie near a benchmark item in it,
or hold one of its rarest word sequences, are compared word by word: a long
common subsequence settles verbatim copies, and the item's answer, or its
rarest words, must also appear where the wording has changed more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.words import UNPUNCTUATED, hash_words, mix, text_slices
from batchlens.llm.workspace import Workspace


@dataclass(frozen=True)
class Retrieval:
    """Settings of the search.

    Windows are two steps of ``step`` words.  An item is a candidate from
    ``cosine`` on.  It counts as leaked if its longest common subsequence with
    the document is ``copied`` of its words, or ``reworded`` of them together
    with ``answered`` of its answer or, if none is given, ``reworded`` of its
    rarest words.  The latent space has ``rank`` dimensions, and fewer than
    passages.  One pass over the documents looks for about
    ``passages_per_pass`` benchmark passages, which bounds what a task holds.
    """

    step: int = 16
    cosine: float = 0.25
    copied: float = 0.75
    reworded: float = 0.6
    answered: float = 0.9
    rank: int = 128
    passages_per_pass: int = 4096
    seed: int = 3


TERM_BITS = 20
PIECE_WORDS = 48
SVD_TASKS = 4
SEQUENCE_WORDS = 3


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _hashed(texts: list[str | None]) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for _, _, offsets, data in text_slices(pa.array(texts, pa.string())):
        words, bounds = hash_words(offsets, data, UNPUNCTUATED)
        out += [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def word_places(item: np.ndarray) -> dict[int, int]:
    """Each word's places in the item, as the bits of an integer."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    return places


def subsequence_length(size: int, places: dict[int, int], words: np.ndarray) -> int:
    """Length of the longest common subsequence of an item of ``size`` words and ``words``.

    A whole row of the usual table is kept in the bits of one integer.
    """
    full = (1 << size) - 1
    row = full
    for word in words.tolist():
        match = places.get(word)
        if match:
            both = row & match
            row = (row + both | row - both) & full
    return size - row.bit_count()


def _sequences(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SEQUENCE_WORDS`` words."""
    rolled = np.zeros(max(0, len(words) - SEQUENCE_WORDS + 1), np.uint64)
    for k in range(SEQUENCE_WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(rolled)]
    return mix(rolled)


def rare_sequences(item: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The half of an item's word sequences that are made of its rarest words."""
    found = _sequences(item)
    rarity = np.convolve(weight, np.ones(SEQUENCE_WORDS), "valid") if len(found) else np.empty(0)
    return np.unique(found[np.argsort(-rarity, kind="stable")[: -(-len(found) // 2)]])


@dataclass(frozen=True)
class _Index:
    """What the search needs of the benchmark items of one pass."""

    item_ids: np.ndarray
    items: list[np.ndarray]
    answers: list[np.ndarray]
    answer_shares: list[float]
    piece_item: np.ndarray
    pieces: np.ndarray
    place: np.ndarray
    weight: np.ndarray
    basis: np.ndarray
    sequences: np.ndarray
    sequence_item: np.ndarray


def _document_counts(place: np.ndarray, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = np.zeros(size, np.int64), 0
        for batch in batches:
            for first, last, offsets, data in text_slices(batch.column(0)):
                words, bounds = hash_words(offsets, data, UNPUNCTUATED)
                term = place[_terms(words)]
                known = np.flatnonzero(term >= 0)
                owner = np.searchsorted(bounds, known, side="right")
                both = np.unique(owner * np.int64(size) + term[known])
                counts += np.bincount(both % size, minlength=size)
                docs += last - first
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(counts[used], docs))], ["term", "n"]
        )

    return run


def _weighted_rows(pieces: list[list[int]], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse TF-IDF rows of unit length: row number, term and value of every entry."""
    rows = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    terms = np.array([t for p in pieces for t in p], np.int64)
    values = weight[terms].astype(np.float64)
    dense = np.zeros((len(pieces), len(weight)))
    np.add.at(dense, (rows, terms), values)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    rows, terms = np.nonzero(dense)
    return rows, terms, dense[rows, terms]


def _summed(pieces: DataFrame, weight: np.ndarray, right: np.ndarray, inner: bool) -> np.ndarray:
    """Sum over all passages of ``row' (row right)``, or of ``(row right)' (row right)`` if ``inner``."""
    shape = (right.shape[1] if inner else right.shape[0], right.shape[1])
    given = pieces.sparkSession.sparkContext.broadcast((weight, right))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, right = given.value
        total = np.zeros(shape)
        for batch in batches:
            for begin in range(0, len(batch), 64):
                rows, terms, values = _weighted_rows(batch.column(0).slice(begin, 64).to_pylist(), weight)
                moved = np.zeros((min(64, len(batch) - begin), right.shape[1]))
                np.add.at(moved, rows, values[:, None] * right[terms])
                if inner:
                    total += moved.T @ moved
                else:
                    np.add.at(total, terms, values[:, None] * moved[rows])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    total = np.zeros(shape)
    for row in pieces.mapInArrow(run, "part binary").toLocalIterator():
        total += np.frombuffer(row["part"]).reshape(shape)
    given.destroy()
    return total


def latent_basis(pieces: DataFrame, weight: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """The ``rank`` leading right singular vectors of the passages' TF-IDF matrix, by randomised range finding.

    Each step is one distributed pass that sums small matrices over all passages.
    """
    width = min(rank + 8, len(weight))
    spread = np.random.default_rng(seed).standard_normal((len(weight), width))
    for _ in range(2):
        spread, _ = np.linalg.qr(_summed(pieces, weight, spread, inner=False))
    values, turn = np.linalg.eigh(_summed(pieces, weight, spread, inner=True))
    return (spread @ turn[:, np.argsort(-values)[:rank]]).astype(np.float32)


def rarest_words(item: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The fifth of the item's words with the greatest weights, three at least, in the item's order."""
    return item[np.sort(np.argsort(-weight, kind="stable")[: max(3, -(-len(item) // 5))])]


def _summed_rows(rows: np.ndarray, term: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Sums of the rows of the known terms in the ``wanted`` steps, some steps at a time; 0 for other steps."""
    out = np.zeros((len(starts), rows.shape[1]), np.float32)
    known = term[term >= 0]
    bounds = np.append(0, np.cumsum(term >= 0))[np.append(starts, len(term))]
    sizes = np.diff(bounds) * wanted
    # Steps with the most known terms first, so that those with a k-th one are always a prefix.
    order = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    for begin in range(0, len(order), 256):
        mine = order[begin : begin + 256]
        total = rows.take(known[bounds[mine]], axis=0)
        for k in range(1, sizes[mine[0]]):
            longer = mine[: np.count_nonzero(sizes[mine] > k)]
            total[: len(longer)] += rows.take(known[bounds[longer] + k], axis=0)
        out[mine] = total
    return out


def _search(shared, settings: Retrieval):
    step = settings.step

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: _Index = shared.value
        items = [(len(i), word_places(i)) for i in index.items]
        answers = [(len(a), word_places(a)) for a in index.answers]
        least = min(settings.copied, settings.reworded) - 1e-9
        rare = float(index.weight.max()) ** 2
        scaled = index.weight[:, None] * index.basis
        square = np.append(index.weight.astype(np.float32) ** 2, np.float32(0))
        for batch in batches:
            found: dict[tuple[int, int], tuple] = {}
            for first, _, offsets, data in text_slices(batch.column(1)):
                words, bounds = hash_words(offsets, data, UNPUNCTUATED)
                sizes = np.diff(bounds)
                steps = np.maximum(1, -(-sizes // step)) * (sizes > 0)
                owner = np.repeat(np.arange(len(sizes)), steps)
                if not len(owner):
                    continue
                before = np.cumsum(steps) - steps
                starts = bounds[owner] + (np.arange(len(owner)) - np.repeat(before, steps)) * step
                term = index.place[_terms(words)]
                known = np.add.reduceat(square[term], starts)
                total = known + rare * np.add.reduceat((term < 0).astype(np.float32), starts)
                # A window is this step and the next one of the same text.
                paired = np.append(owner[1:] == owner[:-1], False)
                known[:-1] += np.where(paired[:-1], known[1:], 0)
                total[:-1] += np.where(paired[:-1], total[1:], 0)
                # The known words bound the cosine from above.
                near = np.flatnonzero((known > 0) & (known >= settings.cosine**2 * total))
                candidates: dict[tuple[int, int], float] = {}
                if len(near):
                    wanted = np.zeros(len(starts), bool)
                    wanted[near] = True
                    wanted[1:] |= wanted[:-1] & paired[:-1]
                    latent = _summed_rows(scaled, term, starts, wanted)
                    latent[:-1] += latent[1:] * paired[:-1, None]
                    for at in range(0, len(near), 1024):
                        mine = near[at : at + 1024]
                        cosines = latent[mine] @ index.pieces.T / np.sqrt(total[mine])[:, None]
                        place, piece = np.nonzero(cosines >= settings.cosine)
                        pairs = zip(mine[place].tolist(), index.piece_item[piece].tolist())
                        for pair, cosine in zip(pairs, cosines[place, piece].tolist()):
                            candidates[pair] = max(cosine, candidates.get(pair, 0.0))
                # Rare sequences find copies that a window full of other words hides.
                inside = np.flatnonzero((term[:-2] >= 0) & (term[1:-1] >= 0) & (term[2:] >= 0))
                if len(inside) and len(index.sequences):
                    hashes = _sequences(words)[inside]
                    at = np.searchsorted(index.sequences, hashes)
                    upto = np.searchsorted(index.sequences, hashes, side="right")
                    for hit in np.flatnonzero(upto > at).tolist():
                        text = int(np.searchsorted(bounds, inside[hit], side="right")) - 1
                        w = int(before[text] + (inside[hit] - bounds[text]) // step)
                        for k in index.sequence_item[at[hit] : upto[hit]].tolist():
                            candidates.setdefault((w, k), 0.0)
                for (w, k), cosine in candidates.items():
                    row = first + int(owner[w])
                    best = found.get((row, k))
                    if best and best[0] >= 1.0:
                        continue
                    size, places = items[k]
                    text, text_end = bounds[owner[w]], bounds[owner[w] + 1]
                    here = slice(max(text, starts[w] - size), min(text_end, starts[w] + 2 * step + size))
                    near_words = words[here][term[here] >= 0]
                    # Words that are missing here cannot be part of a common subsequence.
                    if len(places.keys() - near_words.tolist()) > (1 - least) * size:
                        continue
                    share = subsequence_length(size, places, near_words) / size
                    leaked = share >= settings.copied
                    if not leaked and share >= settings.reworded and answers[k][0]:
                        # An answer may have words that no item has.
                        leaked = subsequence_length(*answers[k], words[here]) >= index.answer_shares[k] * answers[k][0] - 1e-9
                    if leaked and (not best or share > best[0]):
                        found[row, k] = (share, cosine, int(starts[w] - text))
            rows = np.array([row for row, _ in found], np.int64)
            columns = list(zip(*found.values())) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array([int(index.item_ids[k]) for _, k in found], pa.int64()),
                    pa.array(columns[0], pa.float64()),
                    pa.array(columns[1], pa.float64()),
                    pa.array(columns[2], pa.int64()),
                ],
                ["doc_id", "item_id", "common_share", "cosine", "first_word"],
            )

    return run


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: Retrieval = Retrieval(),
) -> DataFrame:
    """Documents that hold benchmark items: ``id_col, item_id, common_share, cosine, first_word``.

    ``benchmark`` has ``item_id, text`` and optionally ``answer``; without one
    an item's rarest words stand for its answer.  Whole documents are read,
    and each document id and item gives one row, that of the closest place.
    Null and blank texts match nothing, on either side; items without an id
    are ignored; repeated documents and items give one row; an empty table or
    benchmark gives no rows.  Further columns are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "leaks")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
    items = items.filter(r"item_id is not null and text rlike '[\\p{L}\\p{N}]'").distinct()
    passages = F.ceil(F.size(F.split("text", r"\s+")) / PIECE_WORDS)
    passes = items.agg(F.sum(passages)).first()[0] or 0
    passes = -(-passes // settings.passages_per_pass)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(text_col).alias("text"))
    schema = "doc_id long, item_id long, common_share double, cosine double, first_word long"
    results = []
    for number in range(passes):
        mine = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id", "text").collect()
        if mine:
            index = _build_index(texts, mine, settings, work)
            results.append(work.save(texts.mapInArrow(_search(spark.sparkContext.broadcast(index), settings), schema), "found"))
    if not results:
        return spark.createDataFrame([], schema).withColumnRenamed("doc_id", id_col)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    closest = F.max(F.struct("common_share", "cosine", "first_word")).alias("best")
    return found.groupBy(F.col("doc_id").alias(id_col), "item_id").agg(closest).select(id_col, "item_id", "best.*")


def _build_index(texts: DataFrame, rows: list, settings: Retrieval, work: Workspace) -> _Index:
    items = _hashed([r["text"].lower() for r in rows])
    terms = np.unique(_terms(np.concatenate(items)))
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    counted = texts.select("text").mapInArrow(_document_counts(place, len(terms)), "term long, n long")
    counts = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    held = np.array([counts.get(t, 0) for t in range(len(terms))], np.float64)
    weight = np.log((counts.get(-1, 0) + 1) / (held + 1)) + 1e-3

    pieces, owner = [], []
    for k, words in enumerate(items):
        count = -(-len(words) // PIECE_WORDS)
        for part in np.array_split(place[_terms(words)], count):
            pieces.append(part.tolist())
            owner.append(k)
    table = work.spark.createDataFrame([(p,) for p in pieces], "terms array<int>").repartition(SVD_TASKS)
    table = work.save(table, "passages")
    basis = latent_basis(table, weight, max(1, min(settings.rank, len(pieces) - 1)), settings.seed)
    latent = np.zeros((len(pieces), basis.shape[1]), np.float32)
    for begin in range(0, len(pieces), 64):
        rows_, terms_, values = _weighted_rows(pieces[begin : begin + 64], weight)
        np.add.at(latent, begin + rows_, values[:, None].astype(np.float32) * basis[terms_])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-6)
    work.drop(table)
    answers = _hashed([(r["answer"] or "").lower() for r in rows])
    shares = [settings.answered if len(a) else settings.reworded for a in answers]
    answers = [a if len(a) else rarest_words(i, weight[place[_terms(i)]]) for a, i in zip(answers, items)]
    ids = np.array([r["item_id"] for r in rows])
    sequences = [rare_sequences(i, weight[place[_terms(i)]]) for i in items]
    holder = np.repeat(np.arange(len(items)), [len(q) for q in sequences])
    sequences = np.concatenate(sequences)
    order = np.argsort(sequences, kind="stable")
    index = _Index(ids, items, answers, shares, np.array(owner), latent, place, weight.astype(np.float32), basis, sequences[order], holder[order])
    return index


def leaked_documents(spark, data_dir: str) -> DataFrame:
    """Documents that hold passages of the ``benchmark`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
