"""Joins with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only when it is proven small.

    The lookup is counted first (a cheap job on a small table); above
    ``max_rows`` the join is left to the planner, which shuffles both sides.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def join_dealt(big: DataFrame, small: DataFrame, on: list[str], spread: Column, parts: int = 16) -> DataFrame:
    """Inner join in which the rows of one key may be worked on by ``parts`` tasks.

    ``spread`` is a hash that tells the rows of a key in ``big`` apart; ``small`` has few rows per key and is repeated.
    """
    dealt = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return big.withColumn("_part", F.pmod(spread, F.lit(parts)).cast("int")).join(dealt, [*on, "_part"]).drop("_part")
