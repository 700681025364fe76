"""Training data from labelled search examples.

Within one search query, every exact-match (E) product relates to every other product
of the query: an E target is a substitute, other labels carry over. Products with
enough complement and substitute edges become training topics, with their edges as
judgments.

The pair table is quadratic in a query's size. Counting edges does not need it:
for reference product ``p`` in query ``q`` with ``e`` E rows, the edges of type ``t``
number ``e * (T_t(q) - t(q, p))``, where ``T_t(q)`` counts the query's rows of type
``t`` and ``t(q, p)`` those of ``p`` itself. ``relationship_counts`` uses that, so it
stays linear; only the edges of the selected training items are ever paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbering import dense_number
from shelfrank.operators.pairs import BLOCK_ROWS, group_pair_join
from shelfrank.session import checkpoint_dir

PIVOT_LABELS = ["C", "E", "I", "S"]
# Relation types in their declared order: irrelevant, substitute, complement.
RELATION_ORDER = ["I", "S", "C"]
MIN_COMPLEMENTS = 5
MIN_SUBSTITUTES = 5


def usable_examples(examples: DataFrame, valid_ids: DataFrame, locale: str = "us") -> DataFrame:
    """Examples of one locale (exact match) whose product is a valid id; repeats stay."""
    return (examples.where(F.col("product_locale") == locale)
            .join(valid_ids, examples["product_id"] == valid_ids["asin"], "left_semi"))


def query_label_counts(usable: DataFrame) -> DataFrame:
    """One row per (query_id, query) with the count of each label; absent labels NULL."""
    wide = (usable.groupBy("query_id", "query")
            .pivot("esci_label", PIVOT_LABELS)
            .agg(F.count(F.lit(1))))
    return wide.select("query_id", "query",
                       *[F.col(c).cast("bigint").alias(c) for c in PIVOT_LABELS])


def _relation_of(label: Column) -> Column:
    return F.when(label == "E", F.lit("S")).otherwise(label)


def mine_relationships(usable: DataFrame, refs: DataFrame | None = None,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges (ref_asin, tgt_asin, rel_type) as a bag, one per pairing.

    ``refs`` optionally restricts the reference products (column ``ref_asin``) before
    pairing, which is how the training judgments avoid the full pair table. A query
    with more than ``block_rows`` rows on a side is paired block by block.
    """
    # Stored once: the pairing's two sides and its per-query row counts read it.
    checkpoint_dir(usable.sparkSession)
    rows = usable.select("query_id", "product_id", "esci_label").checkpoint(eager=True)
    exact = rows.where(F.col("esci_label") == "E").select(
        "query_id", F.col("product_id").alias("ref_asin"))
    if refs is not None:
        exact = exact.join(refs.select("ref_asin"), "ref_asin", "left_semi")
    targets = rows.select("query_id", F.col("product_id").alias("tgt_asin"),
                          _relation_of(F.col("esci_label")).alias("rel_type"))
    return (group_pair_join(exact, targets, "query_id", block_rows)
            .where(F.col("ref_asin") != F.col("tgt_asin"))
            .select("ref_asin", "tgt_asin", "rel_type"))


def relationship_counts(usable: DataFrame) -> DataFrame:
    """Edge counts per reference product and type (I, S, C), repeats counted, 0 if absent."""
    rel = _relation_of(F.col("esci_label"))
    per_product = (usable.groupBy("query_id", "product_id")
                   .agg(F.count_if(F.col("esci_label") == "E").alias("e"),
                        *[F.count_if(rel == t).alias(f"own_{t}") for t in RELATION_ORDER]))
    per_query = (usable.groupBy("query_id")
                 .agg(*[F.count_if(rel == t).alias(f"all_{t}") for t in RELATION_ORDER]))
    refs = per_product.where(F.col("e") > 0).join(per_query, "query_id")
    counts = refs.groupBy(F.col("product_id").alias("ref_asin")).agg(
        *[F.sum(F.col("e") * (F.col(f"all_{t}") - F.col(f"own_{t}"))).alias(t)
          for t in RELATION_ORDER])
    has_edge = F.col("I") + F.col("S") + F.col("C") > 0
    return counts.where(has_edge).select(
        "ref_asin", *[F.col(t).cast("bigint").alias(t) for t in RELATION_ORDER])


def training_items(counts: DataFrame, min_c: int = MIN_COMPLEMENTS,
                   min_s: int = MIN_SUBSTITUTES) -> DataFrame:
    """Products with at least ``min_c`` C and ``min_s`` S edges, numbered by ASIN."""
    kept = counts.where((F.col("C") >= min_c) & (F.col("S") >= min_s))
    numbered = dense_number(kept, ["ref_asin"], "q_id")
    return numbered.select("q_id", "ref_asin", "C", "S", "I")


def training_queries(items: DataFrame) -> DataFrame:
    """Topic rows ``<q_id>S`` then ``<q_id>C`` for the edge types each item has.

    ``sort_key`` numbers the file order: by q_id, substitute before complement.
    """
    topics = (items.select("q_id", "ref_asin", F.explode(F.array(
        F.struct(F.lit("S").alias("t"), F.lit(0).alias("o"), F.col("S").alias("n")),
        F.struct(F.lit("C").alias("t"), F.lit(1).alias("o"), F.col("C").alias("n"))))
        .alias("x"))
        .where(F.col("x.n") > 0)
        .select(F.concat(F.col("q_id").cast("string"), F.col("x.t")).alias("qno"),
                "ref_asin", "q_id", F.col("x.o").alias("o"))
        .distinct())
    numbered = dense_number(topics, ["q_id", "o"], "sort_key")
    return numbered.select("qno", "ref_asin", "sort_key")


def training_qrels(items: DataFrame, usable: DataFrame) -> DataFrame:
    """Each training item's edges under its ``C`` and ``S`` topics; rel 1 if the type matches.

    Only the items' own edges are paired. Extra columns ``q_id``, ``suffix_order`` and
    ``rel_order`` give the file order: C topics, then S topics, each by numeric q_id,
    then relation type and target.
    """
    edges = mine_relationships(usable, items.select("ref_asin"))
    joined = edges.join(items.select("ref_asin", "q_id"), "ref_asin")
    suffix = F.explode(F.array(F.struct(F.lit("C").alias("t"), F.lit(0).alias("o")),
                               F.struct(F.lit("S").alias("t"), F.lit(1).alias("o"))))
    rows = joined.select("q_id", "tgt_asin", "rel_type", suffix.alias("x"))
    return rows.select(
        F.concat(F.col("q_id").cast("string"), F.col("x.t")).alias("qno"),
        F.lit(0).alias("iter"), "tgt_asin",
        F.when(F.col("rel_type") == F.col("x.t"), 1).otherwise(0).alias("rel"),
        "q_id", F.col("x.o").alias("suffix_order"),
        F.array_position(F.array(*[F.lit(t) for t in RELATION_ORDER]), F.col("rel_type"))
        .alias("rel_order"))


TRAINING_QRELS_FILE_ORDER = ["suffix_order", "q_id", "rel_order", "tgt_asin"]
