"""Readers of the corpus tables, and the tokenizer that jobs use unless told otherwise."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` of all documents."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def labels(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id`` with its ``quality`` and ``toxic`` mark, for some documents."""
    return spark.read.parquet(f"{tables}/labels.parquet")


def benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """``item_id`` and ``text`` of all benchmark items."""
    return spark.read.parquet(f"{tables}/benchmark.parquet")


def conversations(spark: SparkSession, tables: str) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of all chat turns."""
    return spark.read.parquet(f"{tables}/conversations.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def new_name(name: str, table: DataFrame) -> str:
    """``name``, made longer until no column of the table has it."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_keys() -> list[Column]:
    """Two hashes of ``doc_id`` and ``text`` that tell all rows apart but true copies; nulls are values like others."""
    return [F.xxhash64("doc_id", "text").alias("key"), F.hash("text", "doc_id").alias("check")]


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_keys`` are in ``chosen`` (``key``, ``check``), one of each set of true copies."""
    key, check = new_name("key", docs), new_name("check", docs)
    names = [f"`{column}`" for column in docs.columns]
    keys = [column.alias(name) for column, name in zip(row_keys(), (key, check), strict=True)]
    chosen = chosen.select(F.col("key").alias(key), F.col("check").alias(check)).distinct()
    return docs.select(*names, *keys).join(chosen, [key, check]).dropDuplicates([key, check]).select(*names)
