"""Connected components of a graph given as a table of links.

Large-star and small-star steps in turn hang every node on smaller and smaller
neighbours until each hangs on the smallest node it can reach.  A step sends
each link on once, whatever the size of a component, and every round is
checkpointed, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or other) neighbours on its smallest one."""
    if large:
        pairs = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = pairs.join(least, "a")
    if large:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
    return hung.where("a <> b").distinct()


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has a link
    to another; null ends and links of a node to itself say nothing."""
    ensure_checkpoint_dir(links.sparkSession)
    now = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        now = _star(_star(now, large=True), large=False).checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
