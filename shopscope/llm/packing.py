"""Pack tokenized documents into sequences of a fixed length by bulk-synchronous best fit.

Lengths are whole numbers up to the sequence length, so the sorted documents and the
sorted gaps are each a list of at most that many runs.  A round takes the longest run
not yet placed, finds its successor among the gaps (the smallest that it fits in), gives
the gaps to its documents by rank, updates the gaps, and repeats until all runs are placed.
Rounds go over run sizes; the documents themselves are ranked and moved by Spark once.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.llm.bpe import encoder, vocabulary
from shopscope.llm.runs import Segment, place_by_rank, with_place
from shopscope.llm.spans import blocks
from shopscope.llm.tables import default_tokenizer, documents
from shopscope.session import shared_dir

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def match_runs(counts: dict[int, int], capacity: int) -> Iterator[Segment]:
    """Best fit, longest first: which ranks of each length go to which sequences, and where in them."""
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    opened = 0

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left // (capacity // length))
                add(capacity, opened, number)
                opened += number
                continue
            gap = sizes[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(at)
            taken = min(left, number)
            yield length, rank, taken, first, capacity - gap
            add(gap, first + taken, number - taken)
            add(gap - length, first, taken)
            rank, left = rank + taken, left - taken


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece lies in one sequence, without gaps from 0.

    ``pieces`` is a stored table with lengths from 1 to ``capacity``.  ``order`` names columns that
    tell pieces apart; rows equal in them may swap places.  An empty table stays empty.  Columns
    named ``sequence_id`` or ``offset`` give way.
    """
    placed = place_by_rank(pieces, F.col(length), order, lambda counts: match_runs(counts, capacity))
    return with_place(placed, pieces, "sequence_id", ("offset", "long"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """The token ids of each text and an end mark, cut into pieces of ``capacity`` tokens; the first may be shorter.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit numbers) and, if asked for, ``ids``.
    """
    words = vocabulary(tokenizer)
    fields = [("doc_id", docs.schema["doc_id"].dataType), ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType())]
    schema = T.StructType([T.StructField(*f) for f in fields + [("ids", T.ArrayType(T.IntegerType()))] * with_ids])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(words)
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                rows, found, pieces = [], [], []
                for row, ids in enumerate(encode.ids([t.decode("utf-8", "replace") for t in texts])):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity) if piece else 0
                        rows.append(first + row)
                        found.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                        if with_ids:
                            pieces.append(ids[start:end])
                numbers = np.array(found, np.int64)
                arrays = [batch.column(0).take(pa.array(rows)), *(pa.array(numbers[:, i], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64(), pa.int64())))]
                if with_ids:
                    offsets = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pieces).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """All documents packed into few sequences of at most ``capacity`` tokens, one row per piece.

    Only documents longer than a sequence are cut.  A null text counts as empty and is packed
    as its end mark alone.  Null ids and repeated rows are packed like others; columns beside
    ``doc_id`` and ``text`` are ignored.  The pieces are written once to the shared folder, so
    a lost executor never changes their ranks.
    """
    spark = docs.sparkSession
    stored = shared_dir(spark, "pieces")
    token_pieces(docs, tokenizer, capacity, with_ids).write.parquet(stored)
    return pack(spark.read.parquet(stored), ["doc_id", "piece", "ids_crc32"], capacity=capacity)


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_documents(documents(spark, tables), tokenizer or default_tokenizer(), with_ids=False)
