"""Connected components of a link table, by alternating star contractions.

Each turn links every node to the smallest node among its neighbours, first for
the larger neighbours, then for the smaller ones.  Both steps keep the components
and the links soon form one star around each component's smallest node.  Links
stay in tables; the driver sees one count and one checksum a turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from presence.llm.common import shuffled_anew, written


def _large_star(links: DataFrame) -> DataFrame:
    """(high, low): every larger neighbour of a node, linked to the node's smallest."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = shuffled_anew(least.withColumn("least", F.least("node", "least")), "node")
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """(high, low): a node and its smaller neighbours, linked to the smallest of them."""
    least = shuffled_anew(links.groupBy("high").agg(F.min("low").alias("least")), "high")
    moved = links.join(least, "high").filter("low > least").select(F.col("low").alias("high"),
                                                                   F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two integer columns, any names).

    ``component`` is the smallest node reachable.  Links to oneself, repeated links
    and links given both ways do no harm; rows with a null end are left out.  An
    empty table gives an empty table.
    """
    a, b = links.columns
    current = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(
        f"`{a}` is not null and `{b}` is not null and high > low").distinct()
    before = None
    while True:
        seen = Observation()
        current = written(current.observe(
            seen, F.count(F.lit(1)).alias("links"),
            F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("checksum")), "links")
        now = (seen.get["links"], seen.get["checksum"])
        if now == before or not now[0]:
            break
        before, current = now, _small_star(_large_star(current))
    stars = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(current.select(F.col("low").alias("node"),
                                            F.col("low").alias("component")).distinct())
