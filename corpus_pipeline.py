"""From raw documents to training batches: language, duplicates, benchmark leaks, personal data, packing.

Each stage reads what the one before it kept and is written to the shared
folder before the next one starts.  Run it with :func:`run`, or the stages one
by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.decontamination import find_leaks
from batchlens.llm.language_id import identify_languages
from batchlens.llm.near_dedup import near_duplicates
from batchlens.llm.packing import pack_by_length
from batchlens.llm.personal_data import find_personal_data
from batchlens.llm.workspace import Workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter and fills in missing language codes.

    Where no document has a code to learn from, the missing ones become ``und``.
    """
    known = identify_languages(docs.filter(F.col("text").rlike(r"\p{L}")), docs)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    extra = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    extra = Workspace(spark, "near-duplicates").lookup(extra, "extra")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaked = Workspace(spark, "leaks").lookup(leaks.select("doc_id").distinct(), "documents")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    masked = find_personal_data(docs, masked=True)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts all documents into length-bucketed batches for a model over UTF-8 bytes."""
    return pack_by_length(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 1)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the packed documents."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = work.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
        work.drop(docs)
        docs = kept
    return docs
