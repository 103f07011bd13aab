"""Find near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints at most ``2 r`` bits apart have a variant in common that is at most ``r``
bits from both.  So each fingerprint stands for all its variants within ``r`` bits, and
fingerprints that meet in a variant are linked.  Variants are dealt out by some of their
bits; all variants of a fingerprint with the same bits travel as the fingerprint itself
and are spelled out where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from shopscope.llm.components import connect
from shopscope.llm.spans import WHITE_SPACE, blocks, byte_table, find_words
from shopscope.llm.tables import documents, keep_rows, row_keys
from shopscope.session import shared_dir

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
#: Tasks that share the fingerprints of one component.
PARTS = 32
#: Variants that are compared at once in one task.
VARIANTS = 4_000_000


def simhash(texts: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text from its runs of ``size`` words, with A-Z in lower case.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = find_words([b" ".join(t.lower().split()) for t in texts], byte_table(WHITE_SPACE))
    counts = words.counts()
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    before = np.cumsum(shingles) - shingles
    first = np.repeat(words.firsts[:-1] - before, shingles) + np.arange(shingles.sum())
    last = first + np.repeat(np.minimum(counts, size), shingles) - 1
    data = words.data
    hashes = np.array(
        [xxh64_intdigest(data[a:b], SEED) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist(), strict=True)], "<u8"
    )
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, before[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > shingles[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The SimHash of each text as a signed number; null counts as empty."""
    return pa.array(np.concatenate([np.zeros(0, np.uint64), *(simhash(rows) for _, rows in blocks(texts))]).view(np.int64))


@lru_cache(64)
def masks(positions: tuple[int, ...], radius: int) -> np.ndarray:
    """All ways to flip at most ``radius`` of the bits at ``positions``."""
    return np.array([sum(1 << p for p in some) for n in range(radius + 1) for some in combinations(positions, n)], np.uint64)


def _spread(bits: int) -> tuple[int, ...]:
    """``bits`` positions spread over a fingerprint."""
    return tuple(i * 64 // bits for i in range(bits))


def deal(prints: np.ndarray, positions: tuple[int, ...], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that variants of each fingerprint fall in (their bits at ``positions``), and the fingerprint."""
    flips = masks(positions, radius)
    at = np.uint64(sum(1 << p for p in positions))
    return (((prints & at)[:, None]) ^ flips).ravel(), np.repeat(prints, len(flips))


def link_variants(prints: np.ndarray, positions: tuple[int, ...], bucket: int, radius: int) -> Iterator[np.ndarray]:
    """Pairs of fingerprints that share a variant in a bucket; a full bucket is worked on in halves."""
    at = np.uint64(sum(1 << p for p in positions))
    flips = (prints & at) ^ np.uint64(bucket)
    used = np.bitwise_count(flips)
    prints, flips, used = (x[used <= radius] for x in (prints, flips, used))
    rest = tuple(p for p in range(64) if p not in positions)
    free = [masks(rest, radius - n) for n in range(radius + 1)]
    if len(prints) < 2:
        return
    if rest and sum(len(free[n]) for n in used.tolist()) > VARIANTS:
        prints = prints.copy()
        for bit in (0, 1 << rest[0]):
            yield from link_variants(prints, (*positions, rest[0]), bucket | bit, radius)
        return
    order = [np.flatnonzero(used == n) for n in range(radius + 1)]
    variants = np.concatenate([((prints[o] ^ flips[o])[:, None] ^ free[n]).ravel() for n, o in enumerate(order)])
    owners = np.concatenate([np.repeat(o, len(free[n])) for n, o in enumerate(order)])
    by = np.argsort(variants)
    variants, owners = variants[by], owners[by]
    same = np.flatnonzero(variants[1:] == variants[:-1])
    pairs = np.unique(owners[same].astype(np.uint64) << np.uint64(32) | owners[same + 1].astype(np.uint64))
    yield np.column_stack([prints[pairs >> np.uint64(32)], prints[pairs & np.uint64(0xFFFFFFFF)]])


def _contract(pairs: np.ndarray) -> np.ndarray:
    """The same components with one link per fingerprint, to the smallest of its component."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    ends = ends.reshape(-1, 2)
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[ends[:, 0]], root[ends[:, 1]])
        after = root.copy()
        for side in (0, 1):
            np.minimum.at(after, ends[:, side], least)
            np.minimum.at(after, root[ends[:, side]], least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    moved = root != np.arange(len(nodes))
    return np.column_stack([nodes[moved], nodes[root[moved]]])


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints in ``print`` that connect all at most ``distance`` bits apart.

    Fingerprints that share a variant are all within ``distance`` of each other, so a chain of
    them replaces all their pairs.  ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError("the distance must be even: both fingerprints reach half of it")
    radius = distance // 2
    needed = prints.count() * len(masks(tuple(range(64)), radius)) / VARIANTS
    positions = _spread(min(32, max(7, int(np.ceil(np.log2(max(1, needed)))))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, owner = deal(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), positions, radius)
            order = np.argsort(bucket, kind="stable")
            keys, first = np.unique(bucket[order], return_index=True)
            packed = [part.tobytes() for part in np.split(owner[order], first[1:])] if len(keys) else []
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(packed, pa.binary())], names=["bucket", "prints"])

    def meet(key: tuple, rows: pa.Table) -> pa.Table:
        here = np.unique(np.frombuffer(b"".join(rows.column("prints").to_pylist()), np.uint64))
        pairs = np.concatenate([np.zeros((0, 2), np.uint64), *link_variants(here, positions, key[0].as_py() % (1 << 64), radius)])
        pairs = pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= distance]
        links = _contract(pairs).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return prints.select("print").mapInArrow(send, "bucket long, prints binary").groupBy("bucket").applyInArrow(meet, "a long, b long")


def _grouped(docs: DataFrame, distance: int) -> DataFrame:
    """The stored fingerprints of ``docs`` with the smallest fingerprint and ``doc_id`` of their component."""
    spark = docs.sparkSession
    stored = shared_dir(spark, "fingerprints")
    docs.select("doc_id", *row_keys(), fingerprint(F.col("text").cast("string")).alias("print")).write.parquet(stored)
    prints = spark.read.parquet(stored)
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = firsts.join(connect(link_fingerprints(firsts, distance)), F.col("print") == F.col("a")).select("print", "first", F.col("b").alias("root"))
    # One component may hold most fingerprints, so its smallest id goes to them in several tasks.
    least = linked.groupBy("root").agg(F.min("first").alias("least")).join(firsts, F.col("root") == F.col("print"))
    least = least.select("root", F.least("least", "first").alias("component_id"))
    dealt = least.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    members = linked.withColumn("part", F.pmod(F.hash("print"), F.lit(PARTS)).cast("int")).join(dealt, ["root", "part"])
    grouped = members.select("print", "root", "component_id").union(least.select(F.col("root").alias("print"), "root", "component_id"))
    every = firsts.join(grouped, "print", "left").select("print", F.coalesce("root", "print").alias("root"), F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(every, "print")


def group_near_texts(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are linked when their fingerprints differ in at most ``distance`` bits; the component's id is
    the smallest ``doc_id`` reachable over links.  Null and wordless texts have fingerprint 0 and
    are linked like others.  Null ids are passed over for the smallest id, repeated rows share
    their component, and columns beside ``doc_id`` and ``text`` are ignored.
    """
    return _grouped(docs, distance).select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_texts(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest ``doc_id``, null ids last."""
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "check")
    first = _grouped(docs, distance).groupBy("root").agg(F.min(order).alias("row"))
    return keep_rows(docs, first.select("row.key", "row.check"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates that it belongs to."""
    return group_near_texts(documents(spark, tables))
