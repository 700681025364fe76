"""A Merkle manifest of a table: digests of its records, rolled up to one root.

Records are grouped into trees (one per language, say) and ordered by id. Up to eight
consecutive nodes become one node above them until a single one is left, the tree's top. The
tops, ordered by group, are rolled up likewise to the root of the whole table.

Every node is labelled with the interval of leaf ranks it covers. A node lies below another
exactly if its interval is inside the other's, so ancestors are found by joining on
containment. At one level all intervals start at multiples of the same width, which gives an
equality to join on and at most eight rows per key, however large a group is. What a parent
covers apart from the child's own interval are the child's siblings: the digests that a reader
needs, level by level, to compute the root from one record alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbering import dense_number
from shelfrank.session import job_dir

FANOUT = 8
BROADCAST_TREES = 100_000    # larger tables of trees are joined with a shuffle
NO_STEPS = "array<struct<before:array<string>,after:array<string>>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as ``-`` if null, else its bytes' number, a colon, and itself."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _roll_up(leaves: DataFrame, largest: int, folder: str) -> list[DataFrame]:
    """All levels of the trees, leaves first; those above the leaves are stored in ``folder``.

    A node has its ``tree``, interval (``lo``, ``hi``), the tree's ``size`` and its ``digest``;
    above the leaves also its children. ``largest`` is the largest tree's number of leaves.
    """
    levels, width = [leaves], 1
    while width < largest:
        child = F.struct("lo", "hi", "digest")
        path = f"{folder}/{len(levels)}"
        (levels[-1].where(F.col("size") > width)
         .groupBy("tree", F.floor(F.col("lo") / (width * FANOUT)).alias("_run"))
         .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.first("size").alias("size"),
              F.sort_array(F.collect_list(child)).alias("children"))
         .withColumn("digest", F.sha2(F.array_join(F.col("children.digest"), ""), 256))
         .drop("_run").write.parquet(path))
        levels.append(leaves.sparkSession.read.parquet(path))
        width *= FANOUT
    return levels


def _whole(nodes: DataFrame) -> DataFrame:
    """The tops of trees among the nodes of a level."""
    return nodes.where("hi - lo = size")


def _attach_ancestors(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``steps`` up to the root, and what ``tops`` has for their tree.

    ``tops`` has one row per tree, with the steps from its top onwards.
    """
    known = [c for c in tops.columns if c not in ("tree", "steps")]
    above = None
    for height in range(len(levels) - 1, -1, -1):
        nodes = levels[height]
        here = _whole(nodes).join(tops, "tree")
        if above is not None:
            parents = above.select(*known, *[F.col(c).alias(f"_{c}") for c in ("tree", "lo", "hi", "children", "steps")])
            run = lambda lo: F.floor(F.col(lo) / FANOUT ** (height + 1))
            beside = lambda holds: F.transform(F.filter("_children", holds), lambda c: c["digest"])
            step = F.struct(beside(lambda c: c["hi"] <= F.col("lo")).alias("before"),
                            beside(lambda c: c["lo"] >= F.col("hi")).alias("after"))
            inner = (nodes.where("hi - lo < size")
                     .join(parents, (F.col("tree") == F.col("_tree")) & (run("lo") == run("_lo"))
                           & (F.col("_lo") <= F.col("lo")) & (F.col("hi") <= F.col("_hi")))
                     .withColumn("steps", F.concat(F.array(step), "_steps")))
            here = here.unionByName(inner.select(*here.columns))
        above = here
    return above


def manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang",
             keep: tuple[str, ...] = (), folder: str | None = None) -> DataFrame:
    """Every record's digest and its way to the root.

    Returns the id, the columns ``keep``, ``leaf`` (the digest of ``columns``), ``subroot`` (the
    top of the group's tree), ``root``, and ``steps``: per level the digests ``before`` and
    ``after`` the node in its run. ``fold`` computes the root from a leaf and its steps. The trees'
    nodes are stored in ``folder``, by default a new one below the session's checkpoint folder.

    Null groups and null ids come first. Rows with equal ids are ordered by their digests; equal
    rows are leaves of their own. An empty table has no rows and no root.
    """
    folder = folder or job_dir(docs.sparkSession, "merkle")
    rows = docs.select(F.col(id_col).alias("_id"), F.col(group_col).alias("_group"),
                       record_digest(*[F.col(c) for c in columns]).alias("digest"),
                       *[F.col(c).alias(f"_keep_{c}") for c in keep])
    ranked = dense_number(rows, [F.col("_group").asc_nulls_first(), F.col("_id").asc_nulls_first(), "digest"], "_rank")
    trees = dense_number(ranked.groupBy("_group").agg(F.min("_rank").alias("_first"), F.count("*").alias("size")),
                         [F.col("_group").asc_nulls_first()], "tree").withColumnRenamed("_group", "_of")
    n_trees, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves = (ranked.join(F.broadcast(trees) if n_trees <= BROADCAST_TREES else trees,
                          F.col("_group").eqNullSafe(F.col("_of")))
              .withColumn("lo", F.col("_rank") - F.col("_first")).withColumn("hi", F.col("lo") + 1)
              .drop("_rank", "_first", "_group", "_of"))
    levels = _roll_up(leaves, largest, f"{folder}/groups")

    # The trees' tops are the leaves of one more tree. They are stored, as every level joins them.
    spark = docs.sparkSession
    tops = reduce(DataFrame.unionAll, [_whole(nodes).select("tree", "digest") for nodes in levels])
    (tops.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("lo"), F.col("tree").alias("hi"),
                 F.lit(n_trees).cast("long").alias("size"), "digest").write.parquet(f"{folder}/table/0"))
    upper = _roll_up(spark.read.parquet(f"{folder}/table/0"), n_trees, f"{folder}/table")
    root = _whole(upper[-1]).select("tree", F.col("digest").alias("root"), F.array().cast(NO_STEPS).alias("steps"))
    (_attach_ancestors(upper, root).select(F.col("hi").alias("tree"), F.col("digest").alias("subroot"), "root", "steps")
     .write.parquet(f"{folder}/tops"))
    tops = spark.read.parquet(f"{folder}/tops")
    return _attach_ancestors(levels, tops).select(
        F.col("_id").alias(id_col), *[F.col(f"_keep_{c}").alias(c) for c in keep],
        F.col("digest").alias("leaf"), "subroot", "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to by the given steps."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(
        F.array_join(step["before"], ""), node, F.array_join(step["after"], "")), 256))


def siblings(steps: Column) -> Column:
    """All digests of the steps, from the leaf's level up and from left to right."""
    return F.flatten(F.transform(steps, lambda step: F.concat(step["before"], step["after"])))
