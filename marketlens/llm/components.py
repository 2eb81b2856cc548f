"""Connected components of a link table, by alternating star contraction.

Each pass links every node to the smallest node it can see: first its larger
neighbours (large star), then its smaller ones (small star). The passes end
with one star per component whose centre is the smallest member. Neighbour
lists are never gathered: each pass is a partial aggregation and a join, so a
node with very many links costs no task more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workspace import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from the larger node ``a`` to the smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = (links.join(least, "a").where("b > m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return least.select("a", F.col("m").alias("b")).unionAll(moved).distinct()


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``links`` has two columns of node ids; the result has one row
    ``(node, component)`` for each linked node, where ``component`` is the
    smallest node of its component. Loops and repeated links are harmless;
    nodes without links have no row."""
    a, b = links.columns[:2]
    current = work.save(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), f"{name}-0")
    seen, step = None, 0
    while True:
        # Equal counts and sums before and after a pass mean that no link moved.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen, step = state, step + 1
        current = work.save(_small_star(_large_star(current)), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
