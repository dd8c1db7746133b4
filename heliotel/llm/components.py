"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.llm.texts import stored


def _star(links: DataFrame, small: bool) -> DataFrame:
    """One round of stars: neighbours of a node are tied to the least of them.

    The small star looks at lower neighbours only and keeps the node itself tied; the
    large star moves the higher neighbours.  Minima are aggregated before the shuffle.
    """
    around = links if small else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m"))
    if small:
        moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    else:
        moved = around.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component, the least node reachable from it, for every node in links (a, b).

    Alternates large and small stars until nothing changes; every round is written to the
    shared checkpoint folder.  Nodes without links don't appear.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    before = None
    while (now := mark(links)) != before:
        before = now
        links = stored(_star(_star(links, small=False), small=True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
