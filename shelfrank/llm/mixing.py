"""Mixing the documents of several sources to target weights.

Each source gets a target number of words. A document is expected in the mix as often as its
source's target exceeds its source's words: once or more for sources that are repeated, with
some probability for the rest. The whole part of that number is certain and allocated first.
The remainder is filled by Pareto order sampling: every document draws a uniform number, its
odds are divided by the odds of the document's inclusion, and documents are taken in
ascending order of the quotient until the source has its words. Unlike independent draws,
this fixes the size of the sample; unlike a plain top-n, inclusion probabilities are kept.

Draws are hashes of the id, so reruns agree. To find where a source's order is cut, its words
are first counted by slices of the order, and single documents are compared only within the
slice that reaches the target: a source of any size is spread over all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbering import dense_number
from shelfrank.session import checkpoint_dir

SLICES = 4096                # of each source's order
BROADCAST_SOURCES = 100_000  # larger source tables are joined with a shuffle


@dataclass
class MixingPlan:
    """One row per source: its words, target, certain copies, and the end of its order."""

    sources: DataFrame
    small: bool          # few enough sources for a broadcast
    seed: int
    id_col: str
    source_col: str

    def join(self, docs: DataFrame, source_col: str) -> DataFrame:
        """Rows with what the plan has for their source."""
        sources = F.broadcast(self.sources) if self.small else self.sources
        return docs.join(sources, docs[source_col].eqNullSafe(sources["_of"]))


def uniform(key: Column, seed: int) -> Column:
    """A number between 0 and 1 that a key always draws again."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(1 << 53)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to (``_source``, ``source_size``, ``_n``), where ``_n`` counts from 1.

    The weights repeat over the sources in order. Together the targets make up ``share``
    times all words; what a source would get beyond ``most`` times its own words goes to the
    others by weight. Only two totals at a time reach the Spark driver.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("_weight", F.get(cycle, ((F.col("_n") - 1) % len(weights)).cast("int")))
    limit = F.lit(float(most)) * F.col("source_size")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        over = limit <= F.col("_weight") * F.lit(level)
        row = sources.agg(F.count_if(over).alias("full"), F.sum(F.when(over, limit)).alias("used"),
                          F.sum(F.when(~over, F.col("_weight"))).alias("weight")).first()
        if row["full"] == full or not row["weight"]:
            break
        full, level = row["full"], (total - (row["used"] or 0.0)) / row["weight"]
    return sources.withColumn("target", F.least(limit, F.col("_weight") * F.lit(level)))


def pareto_rank(draw: Column, inclusion: Column) -> Column:
    """Odds of the draw over the odds of inclusion, as a number from 0 to 1 (1: never)."""
    mine, odds = draw * (1 - inclusion), inclusion * (1 - draw)
    return F.when(inclusion > 0, mine / (mine + odds)).otherwise(1.0)


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 7, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> MixingPlan:
    """Targets of all sources, and where the order of each is cut to meet them."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(source_col).alias("_source"), word_count(F.col(text_col)).alias("_size"),
                       uniform(F.col(id_col), seed).alias("_draw")).checkpoint()
    sources = dense_number(rows.groupBy("_source").agg(F.sum("_size").alias("source_size")),
                           [F.col("_source").asc_nulls_last()], "_n")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (source_targets(sources, weights, share, most)
               .select(F.col("_source").alias("_of"), "source_size", "target",
                       F.floor(expected).cast("int").alias("_whole"), (expected - F.floor(expected)).alias("_part"))
               .checkpoint())
    plan = MixingPlan(sources, sources.count() <= BROADCAST_SOURCES, seed, id_col, source_col)

    # Words by slice of the order, and the slice in which the source reaches its words.
    need = F.col("target") - F.col("_whole") * F.col("source_size")
    ranked = (plan.join(rows, "_source").where("_part > 0")
              .select("_of", "_size", need.alias("_need"), pareto_rank(F.col("_draw"), F.col("_part")).alias("_rank"))
              .withColumn("_slice", F.floor(F.col("_rank") * SLICES)))
    upto = Window.partitionBy("_of").orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = (ranked.groupBy("_of", "_slice").agg(F.sum("_size").alias("_words"), F.first("_need").alias("_need"))
               .withColumn("_upto", F.sum("_words").over(upto))
               .where((F.col("_upto") >= F.col("_need")) & (F.col("_upto") - F.col("_words") < F.col("_need")))
               .select(F.col("_of").alias("_to"), F.col("_slice").alias("_last"),
                       (F.col("_need") - F.col("_upto") + F.col("_words")).alias("_left")))
    # Within that slice, the last document that brings the source closer to its words.
    upto = Window.partitionBy("_of").orderBy("_rank")
    cuts = (ranked.join(F.broadcast(reached) if plan.small else reached,
                        F.col("_of").eqNullSafe(F.col("_to")) & (F.col("_slice") == F.col("_last")))
            .groupBy("_of", "_rank").agg(F.sum("_size").alias("_size"), F.first("_left").alias("_left"))
            .withColumn("_upto", F.sum("_size").over(upto))
            .groupBy("_of", "_left").agg(
                F.max(F.when(F.col("_upto") - F.col("_size") / 2 < F.col("_left"), F.col("_rank"))).alias("_in"),
                F.min("_rank").alias("_lowest"))
            # If none of the slice is taken, the order is cut just before it.
            .select(F.col("_of").alias("_to"), F.coalesce("_in", F.col("_lowest") - 1e-12).alias("_cut")))
    plan.sources = (sources.join(cuts, F.col("_of").eqNullSafe(F.col("_to")), "left")
                    .drop("_to").withColumn("_cut", F.coalesce("_cut", F.lit(-1.0))).checkpoint())
    return plan


def mix_sources(docs: DataFrame, plan: MixingPlan, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the document. A source's taken words differ from its
    target by half a document at most. Documents are not moved: each is decided where it is
    read, by its source's place in the plan.

    A null source is a source of its own. Null and empty texts have no words and are taken as
    the order has it. Rows with equal ids draw the same number and are taken alike.
    """
    # Renamed, as the documents may have columns named like those of the plan.
    kept = docs.select(*[F.col(name).alias(f"_keep_{i}") for i, name in enumerate(keep)],
                       F.col(plan.id_col).alias("_id"), F.col(plan.source_col).alias("_source"))
    rank = pareto_rank(uniform(F.col("_id"), plan.seed), F.col("_part"))
    return plan.join(kept, "_source").select(
        *[F.col(f"_keep_{i}").alias(name) for i, name in enumerate(keep)], "source_size", "target",
        (F.col("_whole") + ((F.col("_part") > 0) & (rank <= F.col("_cut"))).cast("int")).alias("copies"))
