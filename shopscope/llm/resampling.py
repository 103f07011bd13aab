"""Draw documents that resemble a target set, by importance weights over hashed runs of words.

A text is put into its plain form (lower case, words joined by one space) and read once,
with the CRC-32 of everything up to each word's end written down.  The CRC of any run of
words follows from two of these: the one before the run is moved on by the run's length,
a linear map over GF(2), and cancels out of the one at its end.  No run is ever spelled out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.llm.spans import NOT_ALPHANUMERIC, blocks
from shopscope.llm.tables import benchmark, documents
from shopscope.operators.ordering import rank_rows
from shopscope.session import shared_dir

RUN_WORDS = 3
BUCKETS = 10_000
SEED = 42
#: Texts with fewer words are never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 5
#: Lengths up to this have a table of their own; longer ones are made of powers of two.
SHORT = 64

#: Every separator becomes a space and A-Z lower case.
PLAIN = bytes(0x20 if b in NOT_ALPHANUMERIC and not 0x41 <= b <= 0x5A else b for b in range(256)).lower()
_STEP = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def _look_up(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Apply a linear map, given what it makes of each byte in each of the four places."""
    out = table[0][crcs & np.uint32(0xFF)]
    for place in range(1, 4):
        out = out ^ table[place][(crcs >> np.uint32(8 * place)) & np.uint32(0xFF)]
    return out


def _zero_byte(crcs: np.ndarray) -> np.ndarray:
    return _STEP[crcs & np.uint32(0xFF)] ^ (crcs >> np.uint32(8))


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Maps that move a CRC on by 0 to ``SHORT`` - 1 bytes, and by ``SHORT`` times each power of two."""
    tables = [(np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None])]
    for _ in range(SHORT):
        tables.append(_zero_byte(tables[-1]))
    long = [tables.pop()]
    for _ in range(25):
        long.append(_look_up(long[-1], long[-1]))
    return np.stack(tables), long


_SHORT_SHIFTS, _LONG_SHIFTS = _shift_tables()


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved on by so many bytes: ``crc(a + b) == shift(crc(a), len(b)) ^ crc(b)``."""
    short = (lengths % SHORT) * 1024
    flat = _SHORT_SHIFTS.ravel()
    out = flat[short + (crcs & np.uint32(0xFF))]
    for place in range(1, 4):
        out ^= flat[short + 256 * place + ((crcs >> np.uint32(8 * place)) & np.uint32(0xFF))]
    rest = lengths // SHORT
    for table in _LONG_SHIFTS:
        if not rest.any():
            break
        odd = np.flatnonzero(rest & 1)
        out[odd] = _look_up(table, out[odd])
        rest = rest >> 1
    return out


def run_crcs(texts: list[bytes], longest: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of each run of 1 to ``longest`` words joined by one space, the text it is from, and words per text."""
    split = [text.translate(PLAIN).split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    words = [word for some in split for word in some]
    ends = np.array(list(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0)), np.uint32)
    places = np.cumsum([0, *(len(word) + 1 for word in words)])
    before = ~_zero_byte(~ends ^ np.uint32(0x20))
    owner = np.repeat(np.arange(len(texts)), counts)
    text_end = np.repeat(np.cumsum(counts), counts)
    crcs, owners = [], []
    for size in range(1, longest + 1):
        first = np.flatnonzero(np.arange(len(words)) + size <= text_end)
        last = first + size
        crcs.append(ends[last] ^ shift(before[first], places[last] - places[first] - 1))
        owners.append(owner[first])
    return np.concatenate(crcs), np.concatenate(owners), counts


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all rows' ``text`` fall in each bucket; only these totals leave the tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, rows in blocks(batch.column(0)):
                found += np.bincount(run_crcs(rows)[0] % buckets, minlength=buckets)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(found[some])], names=["bucket", "runs"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket int, runs long").groupBy("bucket").agg(F.sum("runs"))
    out = np.zeros(buckets, np.int64)
    for bucket, runs in rows.collect():
        out[bucket] = runs
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """In thousandths, how much likelier each bucket is in the target than in the source, with one run added to each."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of gains over all runs of the text."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight"))])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in blocks(batch.column(1)):
                crcs, owner, words = run_crcs(rows)
                features = np.bincount(owner, minlength=len(rows))
                # Sums of whole numbers below 2 ** 53 are exact in doubles.
                weight = np.bincount(owner, gains[crcs % len(gains)], minlength=len(rows)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array(words), pa.array(features), pa.array(weight)], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(add_up, schema)


def gumbel_noise(seed: int = SEED) -> Column:
    """Noise in thousandths that depends on ``doc_id`` only; adding it to log weights makes the top rows a weighted draw."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(drawn)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the texts with ``least_words`` or more are drawn without replacement, more likely
    the more their runs of words resemble the texts of ``target``.  Drawn rows are ranked from 1 by
    score, ties to the smaller ``doc_id`` (null last); all others have a null rank.  Null texts have
    no words and weight 0, repeated rows are drawn one by one, and columns beside ``doc_id`` and
    ``text`` are ignored.  Empty tables are fine on either side.
    """
    spark = docs.sparkSession
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    stored = shared_dir(spark, "weights")
    weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)).write.parquet(stored)
    rows = spark.read.parquet(stored)
    able = F.col("n_words") >= least_words
    # A sketch gives a score that surely lies below the last drawn one, so that only the rows above it are sorted.
    found = rows.where(able).agg(F.count("*"), F.percentile_approx("score", max(0.0, 1 - percent / 100 - 0.001), 10_000)).first()
    drawn, cut = found[0] * percent // 100, found[1]
    if not drawn:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    high = able & (F.col("score") >= cut)
    ranked = rank_rows(rows.where(high), [(F.col("score"), False), F.col("doc_id").isNull(), "doc_id"])
    place = F.when(F.col("rank") < drawn, F.col("rank") + 1).cast("long")
    return ranked.withColumn("rank", place).unionByName(rows.where(~high).withColumn("rank", F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The importance weight of every document for the benchmark's language, and the twentieth that is drawn."""
    return resample(documents(spark, tables), benchmark(spark, tables)).select("doc_id", "n_features", "weight", "score", "rank")
