"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fixed fold number per document."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")),
                  F.lit(modulus))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    id_col: str = "doc_id") -> tuple[DataFrame, dict[int, int]]:
    """At most ``per_class`` documents of each label, and how many each label has in all.

    The rows of a class with the smallest hash of their id are taken, so reruns agree.
    Labels other than 0 and 1, and labels of unknown documents, are left out. The sample
    has the columns of ``docs`` and ``_label``.
    """
    usable = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")))
    counts = {r["_label"]: r["count"] for r in usable.groupBy("_label").count().collect()}
    picked = reduce(DataFrame.unionAll, [
        usable.where(F.col("_label") == c).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        for c in (0, 1)])
    # At most 2 * per_class ids, so the small side can always be broadcast.
    return docs.join(F.broadcast(picked), F.col(id_col) == F.col("_id")).drop("_id"), counts
