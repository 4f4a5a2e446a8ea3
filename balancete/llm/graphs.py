"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.session import reliable_checkpoint


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges (a, b), two long columns; a root is its component's least node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on its least neighbour. The edges become
    stars after a number of passes that grows with the logarithm of the largest component. Nothing but a checksum
    reaches the driver, and each pass is written to the shared checkpoint folder.
    """
    edges = edges.filter("a != b").distinct()
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("a"), F.min("b")).alias("least"))
        down = both.join(least, F.col("a") == F.col("of")).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = down.distinct()
        least = down.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        rest = down.join(least, F.col("a") == F.col("of")).filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = reliable_checkpoint(rest.union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
