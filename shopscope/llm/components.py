"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.session import shared_dir


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written to the shared folder, and what tells two sets of links apart."""
    spark = links.sparkSession
    path = shared_dir(spark, "links")
    links.write.parquet(path)
    links = spark.read.parquet(path)
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())


def _pull(links: DataFrame, smaller: bool) -> DataFrame:
    """Link the larger neighbours of each node (or the smaller ones and itself) to its smallest neighbour."""
    if not smaller:
        links = links.union(links.select("b", "a"))
    least = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = links.join(least, F.col("a") == F.col("node"))
    moved = joined.where(F.col("b") != F.col("least") if smaller else F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.union(least.select("node", "least")) if smaller else moved).where("a > b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """One row per linked node ``a`` but the smallest of its component, which is ``b``.

    ``links`` holds pairs of numbers ``a`` and ``b``.  Each round links neighbours of a node to its
    smallest one, first the larger and then the smaller neighbours, until nothing changes; the
    number of rounds grows with the logarithm of the longest chain.  A node with very many
    links only ever meets its minimum, so its links can be split between tasks.
    """
    links, state = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        links, after = _stored(_pull(_pull(links, smaller=False), smaller=True))
        if after == state:
            return links
        state = after
