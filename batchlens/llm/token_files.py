"""Corpora as files of token ids: tokenised, in document order, range coded, and read back."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.blob_files import read_blobs, write_blobs
from batchlens.llm.id_coder import Frame, read_frame, write_frame
from batchlens.llm.workspace import Workspace

FRAME_IDS = 1 << 22
"""A frame, and so a file, is closed after this many ids; a longer document makes a longer frame."""

CACHED_PIECES = 1_000_000
"""Pieces that a Python worker remembers, the first ones it meets, which are mostly the frequent ones."""

ROWS_AT_ONCE = 4096

SPACE_BYTE = "\u0120"
"""How byte-level vocabularies write a space."""

WORDS_AT_ONCE = 512

CUT = "\x00"
_VISIBLE = r"[\p{L}\p{N}!-/:-@\[-`{-~]"
CUTS = (
    (r"(\p{L})([.,;:!?])", rf"\1{CUT}\2"),
    (rf"({_VISIBLE}\n)(\p{{L}})", rf"\1{CUT}\2"),
)
"""Places where byte-level BPE tokenizers always part a text, besides those before a space and a visible character: between
a letter and a mark that ends a phrase, and between a single line break and a letter."""


def _cut_at_spaces(texts: pa.Array) -> pa.Array:
    """Marks every space before a visible character."""
    plain = pc.replace_substring(texts, " ", f"{CUT} ")
    # Only texts with runs of spaces, or spaces before rarer characters, need the slower search.
    odd = pc.match_substring_regex(texts, rf" (?:[^{_VISIBLE[1:-1]}]|$)")
    if not pc.any(odd).as_py():
        return plain
    found = pc.replace_substring_regex(texts.filter(odd), pattern=rf"( {_VISIBLE})", replacement=rf"{CUT}\1")
    return pc.replace_with_mask(plain, odd, found)


class CachedTokenizer:
    """Encodes with a byte-level BPE tokenizer, looking up pieces that it has met before.

    Texts are cut where the tokenizer never joins what stands on both sides, and
    only new pieces are encoded.  Whole columns are cut and looked up at once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[k for token, k in vocabulary.items() if token.startswith(SPACE_BYTE)]] = True
        self.known: dict[str, int] = {}
        self.begins, self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint16)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each one has."""
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter(chain.from_iterable(coded), np.uint16, sizes.sum()), sizes

    def _learn(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where each of the distinct pieces stands among the known ones."""
        new = [piece for piece in pieces if piece not in self.known]
        # Words after a space are encoded many at a time, as each one's first token alone has the space.
        words, rest = [], []
        for piece in new:
            (words if piece[:1] == " " and piece[1:].isalpha() else rest).append(piece)
        lines = ["".join(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]
        if words:
            ids = self._encoded(lines)[0]
            starts = np.flatnonzero(self.opens[ids])
            self._learn(words, ids, np.diff(np.append(starts, len(ids))))
        if rest:
            self._learn(rest, *self._encoded(rest))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _trim(self) -> None:
        while len(self.known) > CACHED_PIECES:
            self.known.popitem()
        kept = len(self.known)
        if kept < len(self.sizes):
            self.ids = self.ids[: self.begins[kept]].copy()
            self.begins, self.sizes = self.begins[:kept].copy(), self.sizes[:kept].copy()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; nulls have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if pc.any(pc.match_substring(texts, CUT)).as_py():
            coded = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            return [np.array(e.ids, np.uint16) for e in coded]
        texts = _cut_at_spaces(texts)
        for pattern, cut in CUTS:
            texts = pc.replace_substring_regex(texts, pattern=pattern, replacement=cut)
        pieces = pc.split_pattern(texts, CUT)
        distinct = pieces.flatten().dictionary_encode()
        place = self._places(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())[distinct.indices.to_numpy()]
        sizes = self.sizes[place]
        upto = np.append(0, np.cumsum(sizes))
        found = self.ids[np.repeat(self.begins[place] - upto[:-1], sizes) + np.arange(upto[-1])]
        self._trim()
        bounds = upto[np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy()))]
        return [found[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


@lru_cache(maxsize=1)
def _worker_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return CachedTokenizer(path)


def _frames(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _worker_tokenizer(tokenizer_path)
        end = np.array([end_id], np.uint16)
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        size = 0

        def close() -> pa.RecordBatch:
            lengths = np.array([len(i) for i in ids], np.int64)
            data = write_frame(Frame(np.array(doc_ids, np.int64), lengths, np.concatenate(ids)))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["frame"])

        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(begin, ROWS_AT_ONCE)
                coded = tokenizer.encode(part.column(1))
                for doc_id, mine in zip(part.column(0).to_pylist(), coded):
                    doc_ids.append(doc_id)
                    ids.append(np.concatenate([mine, end]))
                    size += len(mine) + 1
                    if size >= FRAME_IDS:
                        yield close()
                        doc_ids, ids, size = [], [], 0
        if ids:
            yield close()

    return run


def _counted(tokenizer_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _worker_tokenizer(tokenizer_path)
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(begin, ROWS_AT_ONCE)
                sizes = pa.array([len(ids) + 1 for ids in tokenizer.encode(part.column(1))], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes], ["id", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str) -> DataFrame:
    """``id_col, n_tokens`` of every row, an end token included; null and empty texts have that one alone."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(_counted(tokenizer_path), f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str, text_col: str, end_id: int = 0) -> None:
    """Writes the token ids of all texts, each with ``end_id`` after it, in ascending document order.

    Null and empty texts hold the end id alone; rows without an id are left
    out; repeated ids stand side by side.  Further columns are ignored.  Needs a
    vocabulary of at most 65,536 ids, and the tokenizer file on every machine.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    write_blobs(ordered.mapInArrow(_frames(tokenizer_path, end_id), "frame binary"), "frame", path)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, number, content in zip(batch.column(0), batch.column(1), batch.column(2)):
            frame = read_frame(memoryview(content.as_buffer()))
            ends = np.cumsum(frame.lengths)
            checks = [zlib.crc32(frame.ids[a:b].astype("<u4")) for a, b in zip((ends - frame.lengths).tolist(), ends.tolist())]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, part.as_py(), np.int32)),
                    pa.array(np.full(n, number.as_py(), np.int32)),
                    pa.array(frame.doc_ids),
                    pa.array(ends),
                    pa.array(frame.lengths),
                    pa.array(checks, pa.int64()),
                ],
                ["part", "number", "doc_id", "upto", "n_tokens", "ids_crc32"],
            )


def describe_token_files(spark, path: str) -> DataFrame:
    """Reads token files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before; the checksum is that of
    the ids as little-endian 32-bit integers.  No files give no rows.
    """
    work = Workspace(spark, "token-files")
    schema = "part int, number int, doc_id long, upto long, n_tokens long, ids_crc32 long"
    rows = work.save(read_blobs(spark, path).mapInArrow(_described, schema), "described")
    # One row per file: offsets inside a part first, then those of the parts, of which there are as many as tasks.
    files = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    sizes = files.groupBy("part").agg(F.sum("size").alias("size")).toPandas().sort_values("part")
    sizes["before"] = sizes["size"].cumsum() - sizes["size"]
    parts = spark.createDataFrame([(int(p), int(b)) for p, b in zip(sizes["part"], sizes["before"])], "part int, before long")
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "number", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("inside"))
    placed = rows.join(files.join(parts, "part"), ["part", "number"])
    start = F.col("before") + F.col("inside") + F.col("upto") - F.col("n_tokens")
    return placed.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes the ``documents`` table as token files and describes what they hold."""
    tokenizer_path = tokenizer_path or default_tokenizer()
    path = Workspace(spark, "token-corpus").path("ids")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_path, "doc_id", "text")
    return describe_token_files(spark, path)
