"""Prepare a corpus for training: keep good documents once, without benchmark passages, and pack them.

Each stage takes all documents that the one before it kept, written as Parquet and read
again, so a lost executor never reaches back beyond the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.llm.decontamination import drop_contaminated_texts
from shopscope.llm.exact_dedup import drop_equal_texts
from shopscope.llm.near_dedup import drop_near_texts
from shopscope.llm.packing import pack_documents
from shopscope.llm.quality import drop_bad_texts, held_out, train
from shopscope.llm.tables import benchmark, default_tokenizer, documents, labels
from shopscope.session import shared_dir


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the classifier rejects; it learns from the labels that are not held out."""
    return drop_bad_texts(docs, train(docs, labels(spark, tables).where(~held_out())))


def exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first of documents that are equal but for white space."""
    return drop_equal_texts(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first of each group of documents with fingerprints at most 4 bits apart."""
    return drop_near_texts(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that share at least one word in twenty with benchmark items."""
    return drop_contaminated_texts(docs, benchmark(spark, tables))


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of all documents left, packed into sequences of 1024."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over all documents; the result of the last one."""
    docs = documents(spark, tables)
    for name, stage in STAGES[:-1]:
        stored = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return STAGES[-1][1](spark, docs, tables)
