"""Give rows their place by rank: rows of one run are interchangeable, so only run sizes are planned.

A run is all rows with the same whole number (a length, an arc of a ring).  A planner
sees how many rows each run has and answers with segments: rows ``first`` to ``first +
size - 1`` of a run go to such a place.  Rows then find their segment by their own rank,
which Spark computes in parallel, also within one very large run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a run is dealt into at least while it is ranked.
PARTS = 256
#: Rows of a part at most, were all rows in one run; a part is one task's work.
PART_ROWS = 1_000_000

#: (run, first rank, rows, number that the first row gets, number that all its rows share)
Segment = tuple[int, int, int, int, int]


def place_by_rank(rows: DataFrame, run: Column, order: list[str], plan: Callable[[dict[int, int]], Iterable[Segment]], part_rows: int = PART_ROWS) -> DataFrame:
    """Each row as a struct ``row`` with its ``number``, counted up within its segment, and ``shared``, the segment's own.

    ``rows`` must give the same rows each time it is read (a stored table).  The number of
    runs must be bounded by a parameter, not by the data; the plan is then bounded too,
    and only it passes through the driver.  Columns of any name are kept inside ``row``.
    """
    parts = max(PARTS, -(-rows.count() // part_rows))
    part = F.pmod(F.xxhash64(*(F.col(f"`{name}`") for name in order)), F.lit(parts))
    rows = rows.select(F.struct("*").alias("row"), run.cast("long").alias("run"), part.alias("part"))
    sizes = rows.groupBy("run", "part").agg(F.count("*").alias("rows"))
    counts = {r[0]: r[1] for r in sizes.groupBy("run").agg(F.sum("rows")).collect()}
    segments = rows.sparkSession.createDataFrame(list(plan(counts)), "run long, first long, size long, start long, shared long")
    before = Window.partitionBy("run").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("run", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("run", "part").orderBy(*(F.col("row").getField(name) for name in order))
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["run", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    r, s = ranked.alias("r"), F.broadcast(segments).alias("s")
    inside = (F.col("r.run") == F.col("s.run")) & (F.col("r.rank") >= F.col("s.first")) & (F.col("r.rank") < F.col("s.first") + F.col("s.size"))
    return r.join(s, inside).select("r.row", (F.col("s.start") + F.col("r.rank") - F.col("s.first")).alias("number"), "s.shared")


def with_place(placed: DataFrame, rows: DataFrame, number: str, shared: tuple[str, str]) -> DataFrame:
    """The columns of ``rows`` with ``number`` and ``shared`` (name and type) under these names; columns that had these names give way."""
    new = {number.lower(): F.col("number").alias(number), shared[0].lower(): F.col("shared").cast(shared[1]).alias(shared[0])}
    kept = [F.col("row").getField(name).alias(name) for name in rows.columns if name.lower() not in new]
    return placed.select(*kept, *new.values())
