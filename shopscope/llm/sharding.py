"""Deal rows into shards with a consistent-hash ring of virtual nodes and bounded loads.

Every shard owns many arcs of a ring, and a row belongs to the arc its key falls in.
A shard takes no more than its share; rows beyond it go on clockwise to the next shard
with room.  Shares differ by one row at most, so the shards are equal in size whatever
the keys are, and most rows stay where they are when a shard is added.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.llm.runs import Segment, place_by_rank, with_place
from shopscope.llm.spans import mix
from shopscope.llm.tables import documents
from shopscope.session import shared_dir

#: Arcs of each shard.  More arcs even out the ring, so fewer rows overflow.
VIRTUAL_NODES = 128


def ring(shards: int, nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """The sorted end points of all arcs on the ring of signed 64-bit numbers, and the shard of each."""
    owner = np.repeat(np.arange(shards), nodes)
    points = mix(np.arange(shards * nodes, dtype=np.uint64) % np.uint64(nodes) + (owner.astype(np.uint64) + np.uint64(1) << np.uint64(32))).view(np.int64)
    order = np.argsort(points)
    return points[order], owner[order]


def fill_shards(owner: np.ndarray, shards: int, counts: dict[int, int]) -> Iterator[Segment]:
    """Each arc's rows go to its shard while there is room, then clockwise to the next shard with room."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    over: dict[int, tuple[int, int]] = {}

    def take(shard: int, rows: int) -> tuple[int, int]:
        slot, taken = filled[shard], min(rows, room[shard] - filled[shard])
        filled[shard] += taken
        return slot, taken

    for arc, rows in sorted(counts.items()):
        shard = int(owner[arc])
        slot, taken = take(shard, rows)
        yield arc, 0, taken, slot, shard
        if taken < rows:
            over[arc] = (taken, rows - taken)
    carried: deque[tuple[int, int, int]] = deque()
    for arc in [*range(len(owner))] * 2:
        if arc in over:
            carried.append((arc, *over.pop(arc)))
        shard = int(owner[arc])
        while carried and filled[shard] < room[shard]:
            source, first, rows = carried.popleft()
            slot, taken = take(shard, rows)
            yield source, first, taken, slot, shard
            if taken < rows:
                carried.appendleft((source, first + taken, rows - taken))


def assign_shards(rows: DataFrame, key: str, shards: int, nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place in it from 0.

    Shards differ by one row at most.  Rows with null or repeated keys fall in one arc and
    overflow like others.  ``rows`` is a stored table; an empty one stays empty.  Its own columns
    ``shard`` and ``slot``, if any, give way.
    """
    points, owner = ring(shards, nodes)

    @F.arrow_udf(T.LongType())
    def arc(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(points, hashes.to_numpy(zero_copy_only=False)) % len(points), pa.int64())

    placed = place_by_rank(rows, arc(F.xxhash64(key)), rows.columns, partial(fill_shards, owner, shards))
    return with_place(placed, rows, "slot", ("shard", "int"))


def document_shards(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """All documents dealt into 40 shards with equal numbers of rows.

    A document's size is its text's UTF-8 bytes plus 16; a null text has none.  ``law`` says what
    is equal between shards; ``grown_shard`` is null because that law may move any row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    stored = shared_dir(spark, "sizes")
    documents(spark, tables).select("doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")).write.parquet(stored)
    dealt = assign_shards(spark.read.parquet(stored), "doc_id", shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
