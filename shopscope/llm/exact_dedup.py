"""Find equal texts with an index of live digests that is looked up through a cuckoo filter.

The index is a table of shards.  A shard holds a cuckoo filter with one short mark per
live digest, and the digests themselves in the order of the filter's slots.  A digest
whose mark is missing is new for certain; a mark that is found is verified against the
digest stored in that slot.  Digests are removed when their last text is; a shard that
overflows is rebuilt at twice the size from its stored digests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.tables import documents, keep_rows, row_keys
from shopscope.session import shared_dir

#: Texts per shard when an index is made.
SHARD_ROWS = 10_000
#: Parts in which equal digests are counted before they meet in their shard.
PARTS = 64
SLOTS = 4
#: Stands for a null id, which comes after all others.
NO_ID = 2**63 - 1
MAX_MOVES = 200
INDEX = "shard long, filter binary, digests array<binary>, firsts array<struct<id: bigint, row: bigint>>, counts array<bigint>"
CHANGES = "shard long, digest binary, first struct<id: bigint, row: bigint>, count long"


class CuckooShard:
    """A cuckoo filter whose slots also lead to the digest, the first text and the number of texts.

    A digest has two buckets; its mark and the first bucket give the second and the other way
    round, so marks can move between their buckets without the digest.
    """

    def __init__(self, buckets: int = 64):
        self.buckets = buckets
        self.marks = [0] * (buckets * SLOTS)
        self.stored: list[list | None] = [None] * (buckets * SLOTS)
        self.random = random.Random(buckets)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") % self.buckets
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % self.buckets)

    def _find(self, digest: bytes) -> int:
        """The slot of a live digest, or -1."""
        mark, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.stored[slot][0] == digest:
                    return slot
        return -1

    def add(self, digest: bytes, first: tuple, count: int) -> None:
        """Count texts of a digest in, or out with a negative ``count``; the smallest ``first`` is kept."""
        slot = self._find(digest)
        if slot < 0:
            if count > 0:
                self._insert([digest, first, count])
            return
        entry = self.stored[slot]
        entry[2] += count
        if entry[2] <= 0:
            self.marks[slot], self.stored[slot] = 0, None
        elif count > 0:
            entry[1] = min(entry[1], first)

    def _insert(self, entry: list) -> None:
        mark, bucket, other = self._places(entry[0])
        for _ in range(MAX_MOVES):
            for place in (bucket, other):
                for slot in range(place * SLOTS, place * SLOTS + SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.stored[slot] = mark, entry
                        return
            slot = bucket * SLOTS + self.random.randrange(SLOTS)
            self.marks[slot], mark = mark, self.marks[slot]
            self.stored[slot], entry = entry, self.stored[slot]
            bucket = other = self._other(bucket, mark)
        live = [e for e in self.stored if e is not None]
        self.__init__(self.buckets * 2)
        for e in [*live, entry]:
            self._insert(e)

    def live(self) -> list[list]:
        return [e for e in self.stored if e is not None]


def _restore(row: dict) -> CuckooShard:
    marks = np.frombuffer(row["filter"], np.uint16).tolist()
    shard = CuckooShard(len(marks) // SLOTS)
    entries = iter(zip(row["digests"], ((f["id"], f["row"]) for f in row["firsts"]), row["counts"], strict=True))
    shard.marks = marks
    shard.stored = [list(next(entries)) if mark else None for mark in marks]
    return shard


def _update(shards: pa.Table, changes: pa.Table) -> pa.Table:
    key = (shards if shards.num_rows else changes).column("shard")[0].as_py()
    shard = _restore(shards.to_pylist()[0]) if shards.num_rows else CuckooShard()
    digests, firsts, counts = (changes.column(n).to_pylist() for n in ("digest", "first", "count"))
    for digest, first, count in zip(digests, firsts, counts, strict=True):
        shard.add(digest, (first["id"], first["row"]), count)
    live = shard.live()
    first = pa.array([{"id": e[1][0], "row": e[1][1]} for e in live], pa.struct([("id", pa.int64()), ("row", pa.int64())]))
    return pa.table({
        "shard": pa.array([key], pa.int64()),
        "filter": pa.array([np.array(shard.marks, np.uint16).tobytes()]),
        "digests": pa.array([[e[0] for e in live]], pa.list_(pa.binary())),
        "firsts": pa.ListArray.from_arrays(pa.array([0, len(live)], pa.int32()), first),
        "counts": pa.array([[e[2] for e in live]], pa.list_(pa.int64())),
    })


def update_index(index: DataFrame | None, texts: DataFrame, shards: int, remove: bool = False) -> DataFrame:
    """The index with ``texts`` (``digest``, ``id``, ``row``) added or removed.

    An index keeps the number of shards that it was made with.  Equal digests are counted in
    parts first, so a text with very many copies reaches its shard as a few rows.  Removing the
    first of several equal texts leaves its id on the index.  Removing an unknown digest does nothing.
    """
    counted = texts.groupBy("digest", F.pmod("row", F.lit(PARTS)).alias("_part")).agg(
        F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("count")
    )
    changes = counted.select(
        F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"), "digest", "first", (-F.col("count") if remove else F.col("count")).alias("count")
    )
    if index is None:
        index = texts.sparkSession.createDataFrame([], INDEX)
    return index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_update, INDEX)


def live_digests(index: DataFrame) -> DataFrame:
    """One row per live digest: ``digest``, its ``first`` text (``id``, ``row``) and the ``count`` of its texts."""
    entries = F.explode(F.arrays_zip("digests", "firsts", "counts"))
    return index.select(entries.alias("e")).select(F.col("e.digests").alias("digest"), F.col("e.firsts").alias("first"), F.col("e.counts").alias("count"))


def normalized(text: str = "text") -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _grouped(docs: DataFrame) -> DataFrame:
    """The stored digests of ``docs`` with the first text and the size of their group."""
    spark = docs.sparkSession
    stored = shared_dir(spark, "digests")
    docs.select(
        "doc_id",
        *row_keys(),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(normalized().cast("binary"), 256)).alias("digest"),
    ).write.parquet(stored)
    texts = spark.read.parquet(stored)
    index = update_index(None, texts.select("digest", "id", "row"), max(1, texts.count() // SHARD_ROWS))
    return texts.join(live_digests(index), "digest")


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the ``keep_id`` of its group, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest ``doc_id`` is kept.  Null ids come last; of rows that
    repeat the smallest id only one is kept.  Columns beside ``doc_id`` and ``text`` are ignored.
    """
    return _grouped(docs).select(
        "doc_id",
        F.when(F.col("first.id") < NO_ID, F.col("first.id")).cast(docs.schema["doc_id"].dataType).alias("keep_id"),
        F.col("count").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as ``group_equal_texts`` does."""
    return keep_rows(docs, _grouped(docs).where(F.col("row") == F.col("first.row")))


def equal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return group_equal_texts(documents(spark, tables))
