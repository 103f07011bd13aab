"""Find passages of benchmark items in documents by winnowing.

Of the 5-word grams in a window of 13 words, the one with the smallest hash is the window's
fingerprint, in documents and benchmark items alike.  The fingerprints of both are joined, so
every passage of 13 shared words is found, and each hit is extended to its full window and
compared word by word.  A fingerprint that very many documents share is dealt to several tasks.

A bitmap of the benchmark's fingerprints, of a fixed size, first drops windows that can't be
joined, so that hardly anything of a clean document is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.llm.spans import NOT_ALPHANUMERIC, Words, blocks, byte_table, find_words, mix, sliding_min
from shopscope.llm.tables import benchmark, documents, new_name, row_keys
from shopscope.operators.joins import join_lookup
from shopscope.session import shared_dir

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: Bits of the map of fingerprints: 8 MB however large the benchmark is.
MAP_BITS = 1 << 26
#: Tasks that a frequent fingerprint is dealt to.
SPLITS = 16
WINDOW = "size int, print long, words string"


def lower_words(texts: list[bytes]) -> Words:
    """Runs of ASCII letters, digits and characters of other scripts, with A-Z in lower case."""
    return find_words([t.lower() for t in texts], byte_table(NOT_ALPHANUMERIC))


def fingerprints(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window of ``size`` words that stays within one text, and the window's fingerprint."""
    gram = min(GRAM_WORDS, size)
    first, _ = words.grams(hashes, size)
    every = np.zeros(max(0, len(hashes) - gram + 1), np.uint64)
    for step in range(gram):
        every = every * np.uint64(0x100000001B3) + hashes[step : step + len(every)]
    return first, mix(sliding_min(mix(every), size - gram + 1)[first] + np.uint64(size))


def map_places(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each fingerprint in the map."""
    return (prints % np.uint64(MAP_BITS)).astype(np.int64), (prints >> np.uint64(38)).astype(np.int64)


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of all items (``size``, ``print``, ``words``) with the ``items`` that have them.

    An item with fewer words than a window is one window itself.  Null ids count as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in blocks(batch.column(1)):
                words = lower_words(texts)
                hashes, counts = words.hashes(), np.minimum(words.counts(), window)
                owner = np.repeat(np.arange(len(texts)), words.counts())
                for size in np.unique(counts[counts > 0]).tolist():
                    first, prints = fingerprints(words, hashes, size)
                    own = counts[owner[first]] == size
                    first, prints = first[own], prints[own]
                    said = [words.text(i, i + size).decode("utf-8", "replace") for i in first.tolist()]
                    ids = batch.column(0).take(pa.array(row + owner[first]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), size, np.int32)), pa.array(prints.view(np.int64)), pa.array(said, pa.string()), ids], names=["size", "print", "words", "item"])

    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string"))
    return rows.mapInArrow(cut, f"{WINDOW}, item string").groupBy("size", "print", "words").agg(F.collect_set("item").alias("items"))


def fingerprint_map(windows: DataFrame) -> np.ndarray:
    """The bits of all fingerprints, as bytes; only this map passes through the driver."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(np.concatenate(map_places(batch.column(0).to_numpy().view(np.uint64))))
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 3), pa.array(1 << (bits & 7))], names=["byte", "bit"])

    found = windows.select("print").mapInArrow(places, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").cast("int").alias("bits")).toArrow()
    out = np.zeros(MAP_BITS // 8, np.uint8)
    out[found.column("byte").to_numpy()] = found.column("bits").to_numpy()
    return out


def _candidates(docs: DataFrame, sizes: list[int], known: np.ndarray) -> DataFrame:
    """``docs`` with ``n_words`` and the windows whose fingerprint is in the map, each with its first word."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(known)
    kind = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("windows", T.ArrayType(T.StructType([
        T.StructField("first", T.IntegerType()), T.StructField("size", T.IntegerType()), T.StructField("print", T.LongType()), T.StructField("words", T.StringType()),
    ])))])
    arrow = pa.struct([("n_words", pa.int64()), ("windows", pa.list_(pa.struct([("first", pa.int32()), ("size", pa.int32()), ("print", pa.int64()), ("words", pa.string())])))])

    @F.arrow_udf(kind)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for _, rows in blocks(texts):
            words = lower_words(rows)
            hashes = words.hashes()
            found = [{"n_words": count, "windows": []} for count in words.counts().tolist()]
            for size in sizes:
                first, prints = fingerprints(words, hashes, size)
                some = np.ones(len(first), bool)
                for bits in map_places(prints):
                    some &= shared.value[bits >> 3] >> (bits & 7) & 1 == 1
                first, prints = first[some], prints[some].view(np.int64)
                owner = np.searchsorted(words.firsts, first, side="right") - 1
                for row, at, mark in zip(owner.tolist(), first.tolist(), prints.tolist(), strict=True):
                    said = words.text(at, at + size).decode("utf-8", "replace")
                    found[row]["windows"].append({"first": at - int(words.firsts[row]), "size": size, "print": mark, "words": said})
            out += found
        return pa.array(out, arrow)

    return docs.withColumn("_scan", scan("_text")).drop("_text").select("*", "_scan.*").drop("_scan")


def _merge():
    """Word ranges that windows cover together, and the number of words in them."""
    ranges = T.StructType([T.StructField("n_hit", T.LongType()), *(T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("firsts", "ends"))])

    @F.udf(ranges)
    def merge(spans):
        firsts, ends = [], []
        for first, end in sorted(spans):
            if ends and first <= ends[-1]:
                ends[-1] = max(ends[-1], end)
            else:
                firsts.append(first)
                ends.append(end)
        return sum(ends) - sum(firsts), firsts, ends

    return merge


def _search(docs: DataFrame, items: DataFrame, window: int, splits: int) -> DataFrame:
    """``doc_id``, the row's ``key`` and ``check``, ``n_words``, and what the row shares with items (null for nothing)."""
    spark = docs.sparkSession
    stored = shared_dir(spark, "windows")
    item_windows(items, window).write.parquet(f"{stored}/items")
    wanted = spark.read.parquet(f"{stored}/items")
    sizes = sorted(row.size_ for row in wanted.select(F.col("size").alias("size_")).distinct().collect())
    keyed = docs.select("doc_id", *row_keys(), F.col("text").cast("string").alias("_text"))
    _candidates(keyed, sizes, fingerprint_map(wanted)).write.parquet(f"{stored}/documents")
    rows = spark.read.parquet(f"{stored}/documents")
    hits = rows.where(F.size("windows") > 0).dropDuplicates(["key", "check"]).select("key", "check", F.inline("windows"))
    hits = hits.withColumn("split", F.pmod(F.hash("key", "first"), F.lit(splits)))
    dealt = wanted.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    spans = hits.join(dealt, ["print", "split", "size", "words"]).groupBy("key", "check").agg(
        F.collect_list(F.struct("first", (F.col("first") + F.col("size")).alias("end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    spans = spans.select("key", "check", _merge()("spans").alias("covered"), "items")
    return rows.drop("windows").join(spans, ["key", "check"], "left")


def find_contamination(docs: DataFrame, items: DataFrame, column: str = "found", window: int = WINDOW_WORDS, splits: int = SPLITS) -> DataFrame:
    """``doc_id`` of each row of ``docs`` with a struct of what its ``text`` shares with the texts of ``items``.

    ``n_words`` counts the text's words, ``n_hit`` those inside any window of an item, ``items``
    lists the ids of items with such windows, and word ranges from ``firsts`` up to ``ends`` are
    the hits.  Null texts have no words, null item ids count as empty, and repeated rows or items
    change nothing else.  Other columns are ignored.
    """
    none = F.array()
    found = F.struct(
        "n_words",
        F.coalesce("covered.n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none.cast("array<string>")).alias("items"),
        *(F.coalesce(f"covered.{name}", none.cast("array<int>")).alias(name) for name in ("firsts", "ends")),
    )
    return _search(docs, items, window, splits).select("doc_id", found.alias(column))


def is_contaminated(column: str = "found") -> Column:
    """At least one word in twenty is shared with the benchmark."""
    return (F.col(f"{column}.n_hit") > 0) & (20 * F.col(f"{column}.n_hit") >= F.col(f"{column}.n_words"))


def drop_contaminated_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; copies of a row share its fate."""
    key, check = new_name("key", docs), new_name("check", docs)
    hit = _search(docs, items, WINDOW_WORDS, SPLITS).where((F.col("covered.n_hit") > 0) & (20 * F.col("covered.n_hit") >= F.col("n_words")))
    hit = hit.select(F.col("key").alias(key), F.col("check").alias(check)).distinct()
    keys = dict(zip((key, check), row_keys(), strict=True))
    return join_lookup(docs.withColumns(keys), hit, [key, check], "left_anti").drop(key, check)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_contamination(documents(spark, tables).select("doc_id", "text"), benchmark(spark, tables))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
