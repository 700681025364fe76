"""Dense 1..n numbering of a large DataFrame in a global order, without one partition.

``row_number().over(Window.orderBy(...))`` moves every row into a single task. Here
the rows are range-partitioned on the sort keys and sorted inside each partition, a
within-partition index is taken from ``monotonically_increasing_id`` (its low 33 bits),
and each partition's offset is the running total of the partition sizes before it.
The tagged rows are checkpointed to the shared checkpoint folder first, so that the
sampled range bounds and the indexes stay fixed if a task or executor is lost and its
work is redone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _sort_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dense_number(df: DataFrame, order_by: list, id_col: str,
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1, 2, ... in the order of ``order_by``.

    ``order_by`` holds column names or sort expressions (``F.col(x).desc()``). Rows equal
    on every key get distinct numbers in an arbitrary order. The result is fixed once
    computed: it is read back from a reliable checkpoint.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [_sort_column(c) for c in order_by]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
              .checkpoint(eager=True))
    # One row per partition: a bounded table, so a single-task window is cheap here.
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_size").over(Window.orderBy("_part").rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_part", "_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_part", "_local", "_offset"))
