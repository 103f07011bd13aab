"""Remove passages of 50 words and more that an earlier document has already.

Each window of 50 words has a minimiser, the smallest hash of its 8-word grams.
Consecutive windows that share one travel as a single packed string (a super-k-mer) to
the minimiser's bucket, where sorting the windows counts each exactly.  Equal windows have
equal minimisers, so only strings whose minimiser occurs in several documents travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopscope.llm.spans import WHITE_SPACE, Words, blocks, byte_table, find_words, mix, sliding_min, span_hashes
from shopscope.llm.tables import documents
from shopscope.session import shared_dir

WINDOW_WORDS = 50
GRAM_WORDS = 8
#: Strings of one minimiser that are sorted together; more are dealt into parts whose smallest then meet.
PART_STRINGS = 2_000
#: Strings in a bucket on average.
BUCKET_STRINGS = 5_000
RUNS = "doc long, content long, minimiser long, first int, windows int"
STRINGS = "bucket long, doc long, content long, minimiser long, first int, split boolean, packed binary"
KEPT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])
REMOVED = "doc long, content long, first int, end int, minimiser long, window long"


def words_of(texts: list[bytes]) -> Words:
    return find_words(texts, byte_table(WHITE_SPACE))


def super_kmers(words: Words, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: their text, minimiser, first word in the text and number of windows."""
    first, grams = words.grams(words.hashes(), gram)
    reach = window - gram + 1
    least = sliding_min(grams, reach)
    whole = first[reach - 1 :] - first[: len(least)] == reach - 1
    starts, least = first[: len(least)][whole], least[whole]
    text = np.searchsorted(words.firsts, starts, side="right") - 1
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    return text[begins], least[begins], starts[begins] - words.firsts[text[begins]], np.diff(np.append(begins, len(starts)))


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in blocks(batch.column("text")):
            text, least, first, windows = super_kmers(words_of(texts))
            at = pa.array(text + row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(at), batch.column("content").take(at), pa.array(least.view(np.int64)), pa.array(first, pa.int32()), pa.array(windows, pa.int32())],
                names=["doc", "content", "minimiser", "first", "windows"],
            )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in blocks(batch.column("text")):
            words = words_of(texts)
            runs = batch.column("runs").slice(row, len(texts))
            flat, owner = runs.flatten(), np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy())
            bucket, minimiser, first, windows, split = (flat.field(n) for n in ("bucket", "minimiser", "first", "windows", "split"))
            begin = words.firsts[owner] + first.to_numpy()
            end = begin + windows.to_numpy() + WINDOW_WORDS - 2
            packed = [words.data[a:b] for a, b in zip(words.starts[begin].tolist(), words.ends[end].tolist(), strict=True)]
            at = pa.array(owner + row)
            yield pa.RecordBatch.from_arrays(
                [bucket, batch.column("doc").take(at), batch.column("content").take(at), minimiser, first, split, pa.array(packed, pa.binary())],
                names=["bucket", "doc", "content", "minimiser", "first", "split", "packed"],
            )


def _count_windows(rows: pa.Table) -> pa.Table:
    """Windows that a smaller document of the bucket has too; of split minimisers also the smallest of each window."""
    rows = rows.combine_chunks()
    doc, content, minimiser, first, split = (rows.column(n).to_numpy() for n in ("doc", "content", "minimiser", "first", "split"))
    words = words_of([p.as_py() for p in rows.column("packed")])
    counts = words.counts() - WINDOW_WORDS + 1
    owner = np.repeat(np.arange(len(doc)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = words.firsts[owner] + within
    windows = span_hashes(words.hashes(), starts, starts + WINDOW_WORDS) ^ mix(minimiser.view(np.uint64))[owner]
    order = np.lexsort((doc[owner], windows))
    ordered, docs = windows[order], doc[owner][order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    smallest = np.empty(len(order), np.int64)
    smallest[order] = docs[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else docs
    repeats = smallest < doc[owner]
    # Successive repeated windows of one string become one range of words.
    joined = np.zeros(len(owner), bool)
    joined[1:] = repeats[1:] & repeats[:-1] & (owner[1:] == owner[:-1])
    begins = np.flatnonzero(repeats & ~joined)
    ends = np.flatnonzero(repeats & ~np.append(joined[1:], False))
    open_ = np.flatnonzero(~repeats & split[owner])
    at = np.concatenate([begins, open_])
    last = np.concatenate([ends, open_])
    decided = np.arange(len(at)) < len(begins)
    return pa.table({
        "doc": doc[owner[at]],
        "content": content[owner[at]],
        "first": pa.array(first[owner[at]] + within[at], pa.int32()),
        "end": pa.array(first[owner[at]] + within[last] + WINDOW_WORDS, pa.int32()),
        "minimiser": minimiser[owner[at]],
        "window": pa.array(windows[at].view(np.int64), mask=decided),
    })


@F.arrow_udf(KEPT)
def _remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    out = []
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    for row, some in blocks(texts):
        words = words_of(some)
        found = []
        for text, count in enumerate(words.counts().tolist()):
            begin = int(words.firsts[text])
            keep = np.ones(count, bool)
            for part in ranges[row + text].as_py() or ():
                keep[part["first"] : part["end"]] = False
            kept = some[text].split() if keep.all() else [words.data[words.starts[i] : words.ends[i]] for i in (begin + np.flatnonzero(keep)).tolist()]
            found.append({"n_words": count, "n_removed": count - len(kept), "kept": b" ".join(kept).decode("utf-8", "replace")})
        out.append(pa.array(found, kind))
    return pa.concat_arrays(out) if out else pa.array([], kind)


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Ranges of words (``first`` up to ``end``) whose windows all start in a smaller ``doc`` too.

    ``texts`` has ``doc``, ``content`` (a hash that tells rows of equal ``doc`` apart) and ``text``.
    """
    spark = texts.sparkSession
    stored = shared_dir(spark, "runs")
    texts.mapInArrow(_find_runs, RUNS).write.parquet(stored)
    runs = spark.read.parquet(stored)
    shared = runs.groupBy("minimiser").agg(F.min("doc").alias("least"), F.max("doc").alias("most"), F.count("*").alias("strings")).where("least < most")
    total = shared.agg(F.sum("strings")).first()[0] or 0
    parts = F.ceil(F.col("strings") / PART_STRINGS)
    part = F.pmod(F.xxhash64("doc", "content"), parts)
    bucket = F.pmod(F.xxhash64("minimiser", part), F.lit(max(64, total // BUCKET_STRINGS)))
    travelling = (
        runs.join(shared.select("minimiser", "strings"), "minimiser")
        .groupBy("doc", "content")
        .agg(F.collect_list(F.struct(bucket.alias("bucket"), "minimiser", "first", "windows", (parts > 1).alias("split"))).alias("runs"))
    )
    strings = travelling.join(texts, ["doc", "content"]).select("doc", "content", "text", "runs").mapInArrow(_pack, STRINGS)
    stored = shared_dir(spark, "ranges")
    strings.groupBy("bucket").applyInArrow(_count_windows, REMOVED).write.parquet(stored)
    found = spark.read.parquet(stored)
    between = found.where("window is not null").withColumn("least", F.min("doc").over(Window.partitionBy("window", "minimiser"))).where("doc > least")
    return found.where("window is null").select("doc", "content", "first", "end").union(between.select("doc", "content", "first", "end"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words joined by one space.

    A word goes when a window of 50 words around it starts in a document with a smaller ``doc_id`` too;
    windows are judged on the texts as they came.  Null texts have no words, null ids come
    last, and rows of equal id never remove words of each other.  Other columns are ignored.
    """
    text = F.col("text").cast("string")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64(text).alias("content"), text.alias("text"))
    ranges = repeated_ranges(texts.drop("doc_id")).groupBy("doc", "content").agg(F.collect_set(F.struct("first", "end")).alias("ranges"))
    left = texts.join(ranges, ["doc", "content"], "left").select("doc_id", _remove("text", "ranges").alias("found"))
    return left.select("doc_id", "found.*")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document an earlier one has already, and the digest of those that stay."""
    left = remove_repeats(documents(spark, tables))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
