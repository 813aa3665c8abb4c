"""Connected groups of a graph whose links are rows, in a few rounds of joins.

Each round links every node and its larger neighbours to the smallest neighbour, then
every node and its smaller neighbours likewise.  Links turn into stars around the
smallest member, in a number of rounds that grows with the logarithm of a group's size.
No round sends rows to the driver, and each is a written table, so a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.plans.output import cut


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "near") if larger else links.toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    joined = both.join(least, "node").withColumn("least", F.least("least", "node"))
    moved = joined.where("near > node" if larger else "near != least").select(F.col("near").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(joined.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, of one type).

    The component is the smallest node that can be reached.  Links from a node to itself
    and repeated links change nothing; a node without links is not in the result.
    """
    links = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = cut(_star(_star(links, larger=True), larger=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
