"""Ranking evaluation of many runs at once, keyed by list (``run_id, qid`` by default).

One ranked-and-judged table serves every measure: each run's hits keep their best score per
document, get their judgment (the best grade per pair), and are ranked by score descending then
doc_id descending. A measure is a sum over the hits of a list, divided by a sum over all
judgments of its query, so any number of measures takes one aggregation of either table.

Definitions: relevant means ``rel >= 1``; a zero denominator gives 0. nDCG uses the gain
``max(rel, 0)`` unless a gain map is given; the ideal list is the top k of all the query's
judgments. infAP follows the estimate of Yilmaz and Aslam (2006) with ``eps = 1e-5``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import checkpoint_dir

LIST_KEYS = ["run_id", "qid"]
EPS = 1e-5
STANDARD_MEASURES = ["ndcg_cut_10", "ndcg_cut_100", "recall_10", "recall_100", "infAP"]
# Task-completion gains for grades 0..3.
TASK_COMPLETION_GAINS = {0: 0.0, 1: 1.0, 2: 3.0, 3: 7.0}


def best_judgments(qrels: DataFrame) -> DataFrame:
    """(qid, doc_id, rel): the highest grade per judged pair."""
    return qrels.groupBy("qid", "doc_id").agg(F.max("rel").alias("rel"))


def judged_hits(run: DataFrame, judgments: DataFrame, list_keys=LIST_KEYS) -> DataFrame:
    """Hits of judged queries with ``rank`` (1-based) and ``rel`` (NULL if unjudged).

    A document listed twice keeps its highest score (NULL lowest). Only lists whose qid has
    judgments are kept. ``relevant_above``, ``rejected_above`` and ``unjudged_above`` count the
    hits of grade 1 or more, 0 and -1 at smaller ranks.
    """
    hits = run.groupBy(*list_keys, "doc_id").agg(F.max("score").alias("score"))
    judged_qids = judgments.select("qid").distinct()
    hits = hits.join(judged_qids, "qid", "left_semi").join(judgments, ["qid", "doc_id"], "left")
    order = Window.partitionBy(*list_keys).orderBy(F.col("score").desc_nulls_last(), F.col("doc_id").desc())
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    count = lambda grade: F.count(F.when(grade, 1)).over(above)
    return hits.select("*", F.row_number().over(order).alias("rank"), count(F.col("rel") >= 1).alias("relevant_above"),
                       count(F.col("rel") == 0).alias("rejected_above"), count(F.col("rel") == -1).alias("unjudged_above"))


@dataclass(frozen=True)
class Measure:
    """``found``, summed over a list's hits, over ``possible``, summed over its query's judgments.

    ``found`` may use the columns of ``judged_hits``, ``possible`` a judgment's ``rel`` and its
    ``rank`` among the query's judgments, best first.
    """

    name: str
    found: Column
    possible: Column


def _flag(condition: Column) -> Column:
    return F.coalesce(condition.cast("int"), F.lit(0))


def ndcg(k: int, name: str = "ndcg_cut_{}", gains: dict | None = None) -> Measure:
    """Normalised discounted cumulative gain; ``gains`` must not fall with the grade."""
    gain = F.greatest(F.col("rel"), F.lit(0)).cast("double")
    if gains is not None:
        gain = F.element_at(F.create_map(*[F.lit(x) for pair in gains.items() for x in pair]), F.col("rel"))
    discounted = F.when(F.col("rank") <= k, F.coalesce(gain, F.lit(0.0)) / F.log2(F.col("rank") + 1)).otherwise(0.0)
    return Measure(name.format(k), discounted, discounted)


def task_completion_ndcg(k: int = 10) -> Measure:
    """nDCG with gains that stress essential products."""
    return ndcg(k, "tc_ndcg_{}", TASK_COMPLETION_GAINS)


def recall(k: int) -> Measure:
    """Share of the query's relevant judgments found in the top k."""
    return Measure(f"recall_{k}", _flag((F.col("rank") <= k) & (F.col("rel") >= 1)), _flag(F.col("rel") >= 1))


def essential_recall(k: int = 10) -> Measure:
    """Share of the query's grade-3 judgments found in the top k."""
    return Measure(f"essential_recall_{k}", _flag((F.col("rank") <= k) & (F.col("rel") == 3)), _flag(F.col("rel") == 3))


def average_precision() -> Measure:
    """Average precision over the whole list; unjudged hits count as non-relevant."""
    precision = F.when(F.col("rel") >= 1, (F.col("relevant_above") + 1) / F.col("rank")).otherwise(0.0)
    return Measure("map", precision, _flag(F.col("rel") >= 1))


def inferred_ap() -> Measure:
    """Inferred AP from incomplete judgments (``rel = -1`` marks pooled, unjudged)."""
    relevant, rejected, unjudged = (F.col(f"{c}_above") for c in ("relevant", "rejected", "unjudged"))
    expected = ((relevant + rejected + unjudged) / F.col("rank")) * (relevant + EPS) / (relevant + rejected + 2 * EPS)
    return Measure("infAP", F.when(F.col("rel") >= 1, 1 / F.col("rank") + expected).otherwise(0.0), _flag(F.col("rel") >= 1))


def standard_measures() -> list[Measure]:
    """The measures named in ``STANDARD_MEASURES``."""
    return [ndcg(10), ndcg(100), recall(10), recall(100), inferred_ap()]


def task_measures() -> list[Measure]:
    """Measures of how well a list lets its reader complete the query's task."""
    return [task_completion_ndcg(), essential_recall(), average_precision()]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0)).cast("double")


def list_values(hits: DataFrame, judgments: DataFrame, measures: list[Measure], list_keys=LIST_KEYS,
                also: tuple[Column, ...] = ()) -> DataFrame:
    """One row per list with a column for each measure, and the aggregates ``also`` of its hits."""
    found = hits.groupBy(*list_keys).agg(*[F.sum(m.found).alias(m.name) for m in measures], *also)
    best = Window.partitionBy("qid").orderBy(F.col("rel").desc())
    possible = (judgments.select("qid", "rel", F.row_number().over(best).alias("rank"))
                .groupBy("qid").agg(*[F.sum(m.possible).alias(f"{m.name} possible") for m in measures]))
    other = [c for c in found.columns if c not in list_keys and c not in {m.name for m in measures}]
    return found.join(possible, "qid").select(
        *list_keys, *[_ratio(F.col(m.name), F.col(f"{m.name} possible")).alias(m.name) for m in measures], *other)


def by_measure(values: DataFrame, list_keys=LIST_KEYS) -> DataFrame:
    """(list keys, measure, value) from one column per measure."""
    return values.unpivot(list_keys, [c for c in values.columns if c not in list_keys], "measure", "value")


def score_lists(hits: DataFrame, judgments: DataFrame, measures: list[Measure], list_keys=LIST_KEYS) -> DataFrame:
    """(list keys, measure, value) of every list."""
    return by_measure(list_values(hits, judgments, measures, list_keys), list_keys)


def evaluate_run(per_query: DataFrame, runs: DataFrame,
                 measures=STANDARD_MEASURES) -> DataFrame:
    """Mean of each measure over each run's evaluated queries; 0.0 for a run without any.

    ``runs`` lists the run ids to report (column ``run_id``).
    """
    grid = runs.select("run_id").distinct().select(
        "run_id", F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))
    means = per_query.groupBy("run_id", "measure").agg(
        F.avg("value").alias("value"), F.count_distinct("qid").alias("n_queries"))
    return (grid.join(means, ["run_id", "measure"], "left")
            .select("run_id", "measure",
                    F.coalesce(F.col("value"), F.lit(0.0)).cast("double").alias("value"),
                    F.coalesce(F.col("n_queries"), F.lit(0)).cast("bigint").alias("n_queries")))


def fill_missing_queries(per_query: DataFrame, evaluated: DataFrame, run_id: str,
                         measures=STANDARD_MEASURES) -> DataFrame:
    """Per-query values of one run for every evaluated qid; queries without hits get 0."""
    grid = evaluated.select("qid").distinct().select(
        F.lit(run_id).alias("run_id"), "qid",
        F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))
    return (grid.join(per_query, ["run_id", "qid", "measure"], "left")
            .select("run_id", "qid", "measure",
                    F.coalesce(F.col("value"), F.lit(0.0)).alias("value")))


def best_reformulation(run: DataFrame, qrels: DataFrame) -> DataFrame:
    """Per (run_id, qid), the reformulation (``iter``) with the best task-completion nDCG.

    Each (run_id, qid, iter) is scored on its own rows; ties go to the smallest iter.
    Values are compared at 12 decimals, so equal values summed in another order tie.
    """
    judgments, keys = best_judgments(qrels), [*LIST_KEYS, "iter"]
    measure = task_completion_ndcg()
    values = list_values(judged_hits(run, judgments, keys), judgments, [measure], keys)
    return (best_variants(values, "iter", F.round(measure.name, 12))
            .select(*LIST_KEYS, F.col("iter").alias("reformulated"), F.col(measure.name).alias("value")))


def best_variants(values: DataFrame, variant: str, value: Column) -> DataFrame:
    """The row of highest ``value`` for each (run_id, qid), ties to the smallest ``variant``."""
    rest = [c for c in values.columns if c not in LIST_KEYS]
    best = values.groupBy(*LIST_KEYS).agg(
        F.min_by(F.struct(*rest), F.struct(-value, F.col(variant))).alias("_best"))
    return best.select(*LIST_KEYS, "_best.*")


def _covered(hits: DataFrame, counted: Column, known: DataFrame, needed: DataFrame, on: list[str], name: str,
             k: int, list_keys: list[str]) -> DataFrame:
    """Distinct values that the top ``k`` has in ``known``, over the distinct values of ``needed`` per query.

    Only hits that are ``counted`` add values. Every list has a row, as every list has a hit at rank 1.
    """
    got = (hits.where(F.col("rank") <= k).join(known, on, "left")
           .groupBy(*list_keys).agg(F.count_distinct(F.when(counted, F.col("value"))).alias("_got")))
    need = needed.groupBy("qid").agg(F.count_distinct("value").alias("_need"))
    return got.join(need, "qid", "left").select(
        *list_keys, F.lit(f"{name}_{k}").alias("measure"), _ratio(F.col("_got"), F.col("_need")).alias("value"))


def product_coverage(hits: DataFrame, aspects: DataFrame, k: int = 10, list_keys=LIST_KEYS) -> DataFrame:
    """Share of each query's aspects that some top-``k`` hit meets; 0 for queries without aspects.

    ``aspects`` is ``(qid, doc_id, aspect)``: the document meets that requirement of the query.
    """
    aspects = aspects.select("qid", "doc_id", F.col("aspect").alias("value"))
    return _covered(hits, F.lit(True), aspects, aspects, ["qid", "doc_id"], "coverage", k, list_keys)


def category_diversity(hits: DataFrame, judgments: DataFrame, doc_categories: DataFrame, k: int = 10,
                       list_keys=LIST_KEYS) -> DataFrame:
    """Share of the categories of a query's relevant products that relevant top-``k`` hits have.

    ``doc_categories`` is ``(doc_id, category)``; documents without a category count for none.
    """
    known = doc_categories.select("doc_id", F.col("category").alias("value"))
    needed = judgments.where("rel >= 1").join(known, "doc_id")
    return _covered(hits, F.col("rel") >= 1, known, needed, ["doc_id"], "diversity", k, list_keys)


def best_reformulations_by_task(runs: DataFrame, judgments: DataFrame, aspects: DataFrame,
                                doc_categories: DataFrame, variant: str = "reformulated_query") -> DataFrame:
    """Per (run_id, qid), the variant with the best task-completion nDCG and its values on five task measures.

    Every variant is ranked and scored on its own rows, in one pass for all measures. The pass also
    takes along each variant's top 10, so that coverage and diversity are computed for the chosen
    variants without ranking again. Values are compared at 9 decimals, ties go to the smallest
    variant.
    """
    keys, k = [*LIST_KEYS, variant], 10
    top = F.collect_list(F.when(F.col("rank") <= k, F.struct("rank", "doc_id", "rel"))).alias("_top")
    values = list_values(judged_hits(runs, judgments, keys), judgments, task_measures(), keys, also=(top,))
    checkpoint_dir(runs.sparkSession)
    best = best_variants(values, variant, F.round(task_completion_ndcg(k).name, 9)).checkpoint()
    hits = best.select(*LIST_KEYS, F.inline("_top"))
    coverage = product_coverage(hits, aspects, k).select(*LIST_KEYS, F.col("value").alias(f"coverage_{k}"))
    diversity = category_diversity(hits, judgments, doc_categories, k).select(
        *LIST_KEYS, F.col("value").alias(f"diversity_{k}"))
    return best.drop("_top").join(coverage, LIST_KEYS).join(diversity, LIST_KEYS)


def hard_queries(per_query: DataFrame, measure: str = "ndcg_cut_10",
                 threshold: float = 0.1) -> DataFrame:
    """Queries whose value of ``measure`` is below ``threshold``."""
    return (per_query.where((F.col("measure") == measure) & (F.col("value") < threshold))
            .select("qid", "value"))
