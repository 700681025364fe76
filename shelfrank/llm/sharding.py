"""Assigning documents to shards by jump consistent hashing.

A key walks through ever larger shard numbers: from shard b it jumps to floor((b + 1) / r),
where r is the next draw of a random sequence that the key itself seeds, and it stays on the
last shard below the shard count. No ring or table is needed, every shard gets an equal
share, and appending a shard moves only the keys that now land on it.

Everything is a column expression. A document's place within its shard is counted in blocks
of the shard, so no shard has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 1 << 16     # over all shards; their row counts are what is broadcast
FEW_JUMPS = 64       # a walk is almost never longer; the rare rest is followed to its end


def jump_shard(key: Column, shards: int) -> Column:
    """Shard number, from 0 to ``shards - 1``, of a key of any type. Null is a key like others."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def walk(steps: int) -> Column:
        def jump(at: Column, step: Column) -> Column:
            draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + F.lit(1)) / F.lit(float(1 << 53))
            to = F.least((at["next"] + 1) / draw, F.lit(float(shards))).cast("int")
            return F.when(at["next"] < shards, F.struct(
                at["next"].alias("shard"), to.alias("next"))).otherwise(at)

        start = F.struct(F.lit(0).alias("shard"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump,
                           lambda at: F.when(at["next"] >= shards, at["shard"]))

    # Every jump goes up by one shard at least, so ``shards`` jumps always reach the end.
    if shards <= FEW_JUMPS:
        return walk(shards)
    return F.coalesce(walk(FEW_JUMPS), walk(shards))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Each document's shard, its slot there, and its shard if one more were appended.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law``
    (always ``key``: the id and the shard count alone decide), ``shard``, ``slot`` (0, 1, 2, ...
    without gaps in every shard) and ``grown_shard``.

    A null text has size 1 and the checksum of an empty text. Rows with a null id share one
    shard, as do all rows of a repeated id; each row has a slot of its own.
    """
    blocks = max(1, BLOCKS // shards)
    key = F.col(id_col)
    place = [jump_shard(key, shards).alias("shard"),
             F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).cast("int").alias("_block")]
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = (docs.select(*place).groupBy("shard", "_block").count()
             .select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    within = Window.partitionBy("shard", "_block").orderBy(id_col, "size", "text_crc32")
    # At most one row per block, so its size is bounded by the number of blocks.
    return (docs.select(id_col, (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), *place,
                        jump_shard(key, shards + 1).alias("grown_shard"))
            .withColumn("_row", F.row_number().over(within))
            .join(F.broadcast(first), ["shard", "_block"])
            .select(id_col, "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("_first") + F.col("_row") - 1).alias("slot"), "grown_shard"))
