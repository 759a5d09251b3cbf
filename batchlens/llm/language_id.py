"""Language identification: multinomial naive Bayes over hashed character n-grams.

A bounded sample of labelled texts gives n-gram counts per language; the
matrix of log probabilities is small, goes to every task once, and whole Arrow
batches are scored against it in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
"""Prediction for texts without a letter."""

SLICE_CHARS = 1 << 17
ROWS_AT_ONCE = 256
ORDERS = (1, 2, 3)


@dataclass(frozen=True)
class Settings:
    """Bounds of the model.

    ``sample_rows`` is about how many labelled texts a language learns from,
    chosen by a hash of the id; ``buckets`` is the number of hashed n-grams and
    ``smoothing`` the count that each of them starts with.  The matrix has at
    most ``cells`` entries: with very many languages more n-grams share a
    bucket, and no language is left out.
    """

    sample_rows: int = 2000
    buckets: int = 1 << 16
    cells: int = 1 << 25
    smoothing: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Language codes, log prior and the (bucket, language) matrix of log probabilities."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def _code_points(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    ascii_mark = (points < 128) & ((points < 97) | (points > 122))
    points[ascii_mark] = 32
    return points


def _buckets(points: np.ndarray, buckets: int) -> Iterator[np.ndarray]:
    """Hashed buckets of all n-grams of each order, by starting character."""
    rolled = np.zeros(len(points), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        rolled = rolled[: len(points) - order + 1] * np.uint32(0x01000193) + points[order - 1 :] + np.uint32(order)
        if order in ORDERS:
            spread = rolled * np.uint32(0x9E3779B1)
            yield (spread ^ (spread >> np.uint32(15))) & np.uint32(buckets - 1)


def _text_buckets(text: str, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text between spaces, some characters at a time.

    A piece reads on for as long as the n-grams that start in it.
    """
    text = f" {text} "
    for begin in range(0, len(text), SLICE_CHARS):
        for found in _buckets(_code_points(text[begin : begin + SLICE_CHARS + max(ORDERS) - 1]), buckets):
            yield found[:SLICE_CHARS]


def _count_rows(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                mine = counts.setdefault(lang, np.zeros(buckets, np.int64))
                for found in _text_buckets(text.as_py() or "", buckets):
                    mine += np.bincount(found, minlength=buckets)
        for lang, mine in counts.items():
            used = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(mine[used])],
                ["lang", "bucket", "n"],
            )

    return run


def train(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, settings: Settings = Settings()) -> LanguageModel:
    """Learns from the rows that have a language; the model's size depends on ``settings`` alone."""
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy(F.col(lang_col).alias("lang")).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.empty(0), np.empty((settings.buckets, 0), np.float32))
    buckets = min(settings.buckets, 1 << (settings.cells // len(languages)).bit_length() - 1)
    share = F.element_at(
        F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, settings.sample_rows / n))]), F.col(lang_col)
    )
    drawn = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003
    sample = rows.filter(drawn).select(F.col(lang_col).alias("lang"), F.lower(text_col).alias("text"))
    counted = sample.mapInArrow(_count_rows(buckets), "lang string, bucket int, n long")
    counted = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()

    counts = np.full((buckets, len(languages)), settings.smoothing)
    place = {lang: k for k, lang in enumerate(languages)}
    counts[counted["bucket"].to_numpy(), counted["lang"].map(place).to_numpy()] += counted["n"].to_numpy()
    weights = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    total = sum(sizes.values())
    return LanguageModel(languages, np.log([sizes[k] / total for k in languages]), weights)


def score_texts(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Log probability of each (text, language), for texts in lower case; texts do not influence each other."""
    out = np.tile(model.prior, (len(texts), 1))
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and (end == begin or size + len(texts[end]) + 2 <= SLICE_CHARS):
            size += len(texts[end]) + 2
            end += 1
        if size > SLICE_CHARS:
            for found in _text_buckets(texts[begin], len(model.weights)):
                out[begin] += model.weights[found].sum(axis=0, dtype=np.float64)
        else:
            points = _code_points("".join(f" {t} " for t in texts[begin:end]))
            ends = np.cumsum([len(t) + 2 for t in texts[begin:end]])
            for order, found in zip(ORDERS, _buckets(points, len(model.weights))):
                known = model.weights[found]
                for k in range(1, order):
                    known[ends[:-1] - k] = 0  # n-grams that reach into the next text
                out[begin:end] += np.add.reduceat(known, np.append(0, ends[:-1]), axis=0, dtype=np.float64)
        begin = end
    return out


def _classify(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for whole in batches:
            for begin in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(begin, ROWS_AT_ONCE)
                lettered = np.array([flag.as_py() and bool(model.languages) for flag in batch.column(1)], bool)
                best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
                if lettered.any():
                    logs = score_texts(batch.column(0).filter(pa.array(lettered)).to_pylist(), model)
                    logs -= logs.max(axis=1, keepdims=True)
                    best[lettered], score[lettered] = logs.argmax(axis=1), 1 / np.exp(logs).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[2:], pa.array(names[best], pa.string()), pa.array(score)],
                    [*batch.schema.names[2:], "lang_pred", "score"],
                )

    return run


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    settings: Settings = Settings(),
) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``docs``, learned from the ``labelled`` rows.

    Whole texts are read.  Null texts and texts without a letter get ``und``
    and score 0, as does everything if no row has a language.  Columns of
    ``docs`` with the names of the two new ones are replaced; repeated rows
    get equal results; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(labelled, id_col, text_col, lang_col, settings))
    others = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    text = F.col(text_col)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    source = docs.select(F.lower(text).alias("_lower"), lettered.alias("_lettered"), *[F.col(f"`{f.name}`") for f in others])
    added = StructType.fromDDL("lang_pred string, score double").fields
    return source.mapInArrow(_classify(shared), StructType([*others, *added]))


HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 4) = 2"
"""A quarter of the ids, never learned from."""


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` marks those the model has not seen."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")
    known = identify_languages(docs.select("doc_id", "text", held_out), docs.filter(~held_out))
    return known.select("doc_id", "held_out", "lang_pred", "score")
