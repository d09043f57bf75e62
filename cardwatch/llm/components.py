"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of the links (a, b) reaches.

    Every round takes the smallest root among a node's neighbours and then that root's
    own root, so long chains shrink fast.  Rounds are stored in the checkpoint folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node").checkpoint()
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near")))
        lower = (roots.join(near, roots["node"] == near["a"])
                 .select("node", "root", F.least("root", "near").alias("low")))
        jump = roots.select(F.col("node").alias("low"), F.col("root").alias("far"))
        new = (lower.join(jump, "low", "left")
               .select("node", F.col("root").alias("old"), F.least("low", "far").alias("root")).checkpoint())
        roots = new.select("node", "root")
        if new.where("old <> root").isEmpty():
            return roots
