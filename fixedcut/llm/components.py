"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixedcut.llm.rows import staged


def connected_components(links: DataFrame) -> DataFrame:
    """node, root: the smallest node reachable from each node in ``links``.

    ``links`` has long columns src and dst. Every round hangs the larger
    neighbours of each node, then the smaller ones, onto the smallest
    neighbour, until the links are stars around the roots. A node's neighbours
    are only ever reduced to their minimum, never gathered. Each round is
    written to the shared folder, so no plan grows with the rounds.
    """
    links = staged(links.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("dst"), F.col("src")))
        least = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        hung = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        low = hung.groupBy("src").agg(F.min("dst").alias("low"))
        joined = hung.join(low, "src")
        down = joined.where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links = staged(down.union(low.select("src", F.col("low").alias("dst"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
