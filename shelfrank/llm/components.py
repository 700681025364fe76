"""Connected components of a link table, by repeated contraction.

In each round every node is merged into its smallest neighbour, and the links are redrawn
between what the nodes were merged into. Links within one merged node disappear, so the
table shrinks until none is left. Nodes are compared by a hash of their value, which makes
long chains of ascending values contract as fast as any others.

Only tables are exchanged between rounds, each written to the shared checkpoint folder, so
no round depends on files of an executor that may be lost. Whether links are left is all
the Spark driver learns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.session import checkpoint_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, root): one row per linked node; nodes share a root exactly if a path joins them.

    Node values are integers. Repeated links, links in both directions and links from a
    node to itself are allowed; links with a null end are ignored. ``root`` is one of the
    nodes of the component, not necessarily the smallest.
    """
    checkpoint_dir(links.sparkSession)
    node = F.struct(F.xxhash64("value").alias("order"), F.col("value"))
    ends = links.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b"))
    links = ends.where("a <> b").distinct().checkpoint()
    merged = None
    while merged is None or not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = (both.select("a", F.col("b").alias("value")).groupBy("a").agg(F.min(node).alias("low"))
                   .select("a", F.least("low", F.struct(F.xxhash64("a").alias("order"),
                                                        F.col("a").alias("value")))
                           .getField("value").alias("into")).checkpoint())
        if merged is None:
            merged = nearest.select(F.col("a").alias("node"), F.col("into").alias("root"))
        else:
            merged = (merged.join(nearest, merged["root"] == nearest["a"], "left")
                      .select("node", F.coalesce("into", "root").alias("root")).checkpoint())
        to = nearest.select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        links = (links.join(nearest, "a").join(to, "b").where("into <> into_b")
                 .select(F.col("into").alias("a"), F.col("into_b").alias("b"))
                 .distinct().checkpoint())
    return merged
