"""Recommendation runs: list normalisation, rule checks, pooling and list scores.

A recommendation run holds three lists per topic: related items (``<topic>R``, iter
C or S naming the predicted relation), complements (``<topic>C``) and substitutes
(``<topic>S``). A list is ``(run_id, qid)``. Lists are normalised once: per document
the first row by rank is kept, and positions follow rank, then score descending, then
doc_id.

Assessor codes are a letter and a grade (C0..C2, S0..S2), or NR / UA. The gain of a
code is its digit plus one (NR and UA gain 0); a pair judged twice keeps the code of
highest gain. The gain map is an assumption of this library and is a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.text import drop_last_char, last_char
from shelfrank.operators.pairs import BLOCK_ROWS, group_pair_join
from shelfrank.operators.taxonomy import path_levels

LIST_SUFFIXES = ("R", "C", "S")
CODE_GAINS = {"C0": 1, "C1": 2, "C2": 3, "S0": 1, "S1": 2, "S2": 3, "NR": 0, "UA": 0}
WRONG_RELATION_FACTOR = 0.5
LIST_DEPTH = 10
R_LIST_SIZE = 100
CS_LIST_SIZE = 10
SEARCH_RUN_MAX = 100


def code_gain(code: Column, gains: dict = CODE_GAINS) -> Column:
    expr = F.lit(0)
    for c, g in gains.items():
        expr = F.when(code == c, F.lit(g)).otherwise(expr)
    return expr


def rec_rows(run: DataFrame, topics: DataFrame) -> DataFrame:
    """Run rows whose qid is a topic id plus R, C or S, with ``topic`` and ``list_type``."""
    tagged = run.withColumn("topic", drop_last_char(F.col("qid"))).withColumn(
        "list_type", last_char(F.col("qid")))
    return (tagged.where(F.col("list_type").isin(*LIST_SUFFIXES))
            .join(topics.select(F.col("qid").alias("topic")), "topic", "left_semi"))


def normalise_lists(rows: DataFrame) -> DataFrame:
    """One row per (run_id, qid, doc_id) (its first by rank) with a 1-based ``position``."""
    neg_score = F.coalesce(-F.col("score"), F.lit(float("inf")))
    first = rows.groupBy("run_id", "qid", "topic", "list_type", "doc_id").agg(
        F.min(F.struct(F.col("rank").alias("rank"), neg_score.alias("ns"),
                       F.col("iter").alias("iter"), F.col("score").alias("score"))).alias("_f"))
    flat = first.select("run_id", "qid", "topic", "list_type", "doc_id",
                        F.col("_f.rank").alias("rank"), F.col("_f.iter").alias("iter"),
                        F.col("_f.score").alias("score"))
    w = Window.partitionBy("run_id", "qid").orderBy(
        F.col("rank"), F.col("score").desc_nulls_last(), F.col("doc_id"))
    return flat.withColumn("position", F.row_number().over(w))


def rec_lists(run: DataFrame, topics: DataFrame) -> DataFrame:
    return normalise_lists(rec_rows(run, topics))


def coded_judgments(judgments: DataFrame, gains: dict = CODE_GAINS) -> DataFrame:
    """(topic, doc_id, code, letter, gain): the highest-gain code per judged pair.

    Equal gains are settled by the smaller code, so the choice is deterministic.
    """
    g = judgments.select(F.col("qid").alias("topic"), F.col("asin").alias("doc_id"), "code",
                         code_gain(F.col("code"), gains).alias("gain"))
    best = g.groupBy("topic", "doc_id").agg(
        F.min(F.struct((-F.col("gain")).alias("ng"), F.col("code"), F.col("gain"))).alias("_b"))
    flat = best.select("topic", "doc_id", F.col("_b.code").alias("code"),
                       F.col("_b.gain").alias("gain"))
    letter = F.when(F.col("code").isin("C0", "C1", "C2"), F.lit("C")).when(
        F.col("code").isin("S0", "S1", "S2"), F.lit("S"))
    return flat.withColumn("letter", letter)


def _ideal(judged: DataFrame, by: list[str], gain: Column, k: int) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(gain.desc())
    ranked = judged.withColumn("_g", gain).withColumn("_p", F.row_number().over(w))
    return ranked.where(F.col("_p") <= k).groupBy(*by).agg(
        F.sum(F.col("_g") / F.log2(F.col("_p") + 1)).alias("idcg"))


def relation_ndcg(lists: DataFrame, judged: DataFrame, k: int = LIST_DEPTH) -> DataFrame:
    """nDCG@k of C and S lists whose topic has judgments; only codes of the list's letter gain."""
    cs = lists.where(F.col("list_type").isin("C", "S"))
    ideal = (judged.select("topic", "letter", F.col("gain").cast("double").alias("g"))
             .where(F.col("letter").isNotNull()))
    ideal = _ideal(ideal, ["topic", "letter"], F.col("g"), k).withColumnRenamed("letter",
                                                                                "list_type")
    hits = (cs.where(F.col("position") <= k)
            .join(judged.select("topic", "doc_id", "letter", "gain"), ["topic", "doc_id"], "left"))
    g = F.when(F.col("letter") == F.col("list_type"), F.col("gain")).otherwise(0).cast("double")
    dcg = hits.groupBy("run_id", "qid", "topic", "list_type").agg(
        F.sum(g / F.log2(F.col("position") + 1)).alias("dcg"))
    with_topic = dcg.join(judged.select("topic").distinct(), "topic", "left_semi")
    joined = with_topic.join(ideal, ["topic", "list_type"], "left")
    value = F.when(F.coalesce(F.col("idcg"), F.lit(0.0)) > 0, F.col("dcg") / F.col("idcg")) \
        .otherwise(F.lit(0.0))
    return joined.select("run_id", "qid", value.cast("double").alias("value"))


def average_ndcg(relation_scores: DataFrame, lists: DataFrame) -> DataFrame:
    """Per run: mean C nDCG, mean S nDCG, mean over both, and the rank of that mean."""
    typed = relation_scores.withColumn("list_type", last_char(F.col("qid")))
    per_run = typed.groupBy("run_id").agg(
        F.avg(F.when(F.col("list_type") == "C", F.col("value"))).alias("complement"),
        F.avg(F.when(F.col("list_type") == "S", F.col("value"))).alias("substitute"),
        F.avg("value").alias("average"))
    # One row per run: a bounded table, so the single-task window is cheap. Systems
    # are ordered at 12 decimals, so equal means summed in another order still tie.
    w = Window.orderBy(F.round(F.col("average"), 12).desc())
    return per_run.withColumn("position", F.rank().over(w).cast("int")).select(
        "run_id", F.col("complement").cast("double"), F.col("substitute").cast("double"),
        F.col("average").cast("double"), "position")


def pool_ndcg(lists: DataFrame, judged: DataFrame, k: int = LIST_DEPTH,
              wrong_factor: float = WRONG_RELATION_FACTOR) -> DataFrame:
    """nDCG@k of each R list; an item labelled with the wrong relation earns part of its gain."""
    r = lists.where(F.col("list_type") == "R")
    ideal = _ideal(judged.select("topic", F.col("gain").cast("double").alias("g")),
                   ["topic"], F.col("g"), k)
    hits = (r.where(F.col("position") <= k)
            .join(judged.select("topic", "doc_id", "letter", "gain"), ["topic", "doc_id"], "left"))
    g = (F.when(F.col("letter").isNull(), F.lit(0.0))
         .when(F.col("iter") == F.col("letter"), F.col("gain").cast("double"))
         .otherwise(F.col("gain") * wrong_factor))
    dcg = hits.groupBy("run_id", "qid", "topic").agg(
        F.sum(g / F.log2(F.col("position") + 1)).alias("dcg"))
    all_lists = r.select("run_id", "qid", "topic").distinct()
    joined = all_lists.join(dcg, ["run_id", "qid", "topic"], "left").join(ideal, "topic", "left")
    value = F.when(F.coalesce(F.col("idcg"), F.lit(0.0)) > 0,
                   F.coalesce(F.col("dcg"), F.lit(0.0)) / F.col("idcg")).otherwise(F.lit(0.0))
    return joined.select("run_id", "qid", value.cast("double").alias("value"))


def gain_ndcg(lists: DataFrame, judged: DataFrame, topics: DataFrame, k: int = LIST_DEPTH) -> DataFrame:
    """nDCG@k of every judged topic from the ``gain`` of its ranked products; 0 for topics without a list."""
    ideal = _ideal(judged.select("topic", F.col("gain").cast("double").alias("g")), ["topic"], F.col("g"), k)
    dcg = lists.where(F.col("rank") <= k).groupBy("qid").agg(
        F.sum(F.col("gain") / F.log2(F.col("rank") + 1)).alias("dcg"))
    value = F.when(F.col("idcg") > 0, F.coalesce("dcg", F.lit(0.0)) / F.col("idcg")).otherwise(0.0)
    return (topics.select("qid").join(ideal.withColumnRenamed("topic", "qid"), "qid").join(dcg, "qid", "left")
            .select("qid", value.alias("value")))


def label_agreement(lists: DataFrame, judged: DataFrame) -> DataFrame:
    """Cohen's kappa of each R list's C/S labels against the assessors' code letters."""
    r = lists.where(F.col("list_type") == "R")
    items = (r.where(F.col("iter").isin("C", "S"))
             .join(judged.where(F.col("letter").isNotNull())
                   .select("topic", "doc_id", "letter"), ["topic", "doc_id"]))
    counts = items.groupBy("run_id", "qid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("iter") == F.col("letter")).alias("agree"),
        F.count_if(F.col("iter") == "C").alias("pc"),
        F.count_if(F.col("letter") == "C").alias("ac"))
    n = F.col("n").cast("double")
    po = F.col("agree") / n
    pe = (F.col("pc") / n) * (F.col("ac") / n) + ((n - F.col("pc")) / n) * ((n - F.col("ac")) / n)
    kappa = F.when((n > 0) & (pe != 1.0), (po - pe) / (1 - pe))
    all_lists = r.select("run_id", "qid").distinct()
    joined = all_lists.join(counts.select("run_id", "qid", "n", kappa.alias("kappa")),
                            ["run_id", "qid"], "left")
    return joined.select("run_id", "qid", F.col("kappa").cast("double"),
                         F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_items"))


def list_diversity(lists: DataFrame, products: DataFrame, k: int = LIST_DEPTH) -> DataFrame:
    """Mean pairwise category similarity ``1 - fdistance/2`` of each C and S list's top k.

    Pairs sharing no category name (or lacking a path) have similarity 0. Lists with
    fewer than two items give NULL. Only the top ``k`` items are paired, so a list
    contributes at most k(k-1)/2 pairs.
    """
    top = lists.where(F.col("list_type").isin("C", "S") & (F.col("position") <= k)).select(
        "run_id", "qid", "doc_id", "position")
    listed = top.select("doc_id").distinct()
    paths = products.select(F.col("asin").alias("doc_id"), "cat_list").join(
        listed, "doc_id", "left_semi")
    item_levels = top.join(path_levels(paths, "doc_id"), "doc_id")
    a = item_levels.select("run_id", "qid", "category", F.col("position").alias("p1"),
                           F.col("rfrac").alias("f1"))
    b = item_levels.select("run_id", "qid", "category", F.col("position").alias("p2"),
                           F.col("rfrac").alias("f2"))
    pairs = (a.join(b, ["run_id", "qid", "category"]).where(F.col("p1") < F.col("p2"))
             .groupBy("run_id", "qid", "p1", "p2")
             .agg(F.min(F.col("f1") + F.col("f2")).alias("fd")))
    sims = pairs.groupBy("run_id", "qid").agg(F.sum(1 - F.col("fd") / 2).alias("_sum"))
    sizes = top.groupBy("run_id", "qid").agg(F.count(F.lit(1)).alias("_n"))
    joined = sizes.join(sims, ["run_id", "qid"], "left")
    n_pairs = F.col("_n") * (F.col("_n") - 1) / 2
    value = F.when(F.col("_n") >= 2, F.coalesce(F.col("_sum"), F.lit(0.0)) / n_pairs)
    return joined.select("run_id", "qid", value.cast("double").alias("value"))


def pool_runs(lists: DataFrame, depth: int = 100) -> DataFrame:
    """Distinct (topic, doc_id) to assess across runs, with run count and best rank."""
    return (lists.where(F.col("rank") <= depth)
            .groupBy(F.col("topic").alias("qid"), "doc_id")
            .agg(F.count_distinct("run_id").cast("bigint").alias("n_runs"),
                 F.min("rank").cast("int").alias("best_rank")))


def _rank_order_broken(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Lists whose ranks are not exactly 1..n or whose score rises with rank, missing scores aside."""
    w = Window.partitionBy(*keys).orderBy("rank", F.col("score").desc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev = rows.withColumn("_prev", F.last("score", ignorenulls=True).over(before))
    per = prev.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.count_distinct("rank").alias("nd"),
        F.count_if(F.col("score") > F.col("_prev")).alias("rises"))
    bad = (F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("nd") != F.col("n")) | \
        (F.col("rises") > 0)
    return per.where(bad).select(*keys, F.lit("rank_order").alias("rule"))


def validate_runs(run: DataFrame, rec_topics: DataFrame, search_topics: DataFrame) -> DataFrame:
    """(run_id, qid, rule) for every broken submission rule.

    Recommendation lists: r_size, c_size, s_size, r_label, repeat, missing_list,
    rank_order. Search lists: too_long, repeat, rank_order. Other qids: unknown_qid.
    """
    keys = ["run_id", "qid"]
    rec = rec_rows(run, rec_topics)
    search = run.join(search_topics.select("qid"), "qid", "left_semi")
    rec_qids = rec.select(*keys).distinct()
    search_qids = search.select(*keys).distinct()
    unknown = (run.select(*keys).distinct().join(rec_qids, keys, "left_anti")
               .join(search_qids, keys, "left_anti")
               .select(*keys, F.lit("unknown_qid").alias("rule")))

    rec_stats = rec.groupBy(*keys, "list_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.coalesce(F.col("iter").isin("C", "S"), F.lit(False))).alias("bad_label"),
        (F.count(F.lit(1)) - F.count_distinct("doc_id")).alias("dups"))
    size_rule = (F.when((F.col("list_type") == "R") & (F.col("n") != R_LIST_SIZE), "r_size")
                 .when((F.col("list_type") == "C") & (F.col("n") != CS_LIST_SIZE), "c_size")
                 .when((F.col("list_type") == "S") & (F.col("n") != CS_LIST_SIZE), "s_size"))
    sizes = rec_stats.select(*keys, size_rule.alias("rule")).where(F.col("rule").isNotNull())
    labels = rec_stats.where((F.col("list_type") == "R") & (F.col("bad_label") > 0)).select(
        *keys, F.lit("r_label").alias("rule"))
    rec_repeat = rec_stats.where(F.col("dups") > 0).select(*keys, F.lit("repeat").alias("rule"))

    present = rec.select("run_id", "topic", "list_type").distinct()
    expected = present.select("run_id", "topic").distinct().select(
        "run_id", "topic", F.explode(F.array(*[F.lit(s) for s in LIST_SUFFIXES])).alias("list_type"))
    missing = (expected.join(present, ["run_id", "topic", "list_type"], "left_anti")
               .select("run_id", F.concat("topic", "list_type").alias("qid"),
                       F.lit("missing_list").alias("rule")))

    search_stats = search.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count(F.lit(1)) - F.count_distinct("doc_id")).alias("dups"))
    too_long = search_stats.where(F.col("n") > SEARCH_RUN_MAX).select(
        *keys, F.lit("too_long").alias("rule"))
    search_repeat = search_stats.where(F.col("dups") > 0).select(
        *keys, F.lit("repeat").alias("rule"))
    order = _rank_order_broken(rec.select(*keys, "rank", "score").unionByName(
        search.select(*keys, "rank", "score")), keys)

    parts = [unknown, sizes, labels, rec_repeat, missing, too_long, search_repeat, order]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def recommendation_lists(scored: DataFrame, run_id: str, related_depth: int = R_LIST_SIZE,
                         list_depth: int = CS_LIST_SIZE) -> DataFrame:
    """Run rows from scored candidates ``(topic, asin, relation, score)``.

    ``relation`` is C or S. Per topic: the ``related_depth`` best candidates of either
    relation as ``<topic>R`` with the relation in ``iter``, and the ``list_depth`` best
    of each relation as ``<topic>C`` and ``<topic>S`` with iter ``0``. A candidate
    scored for both relations enters the R list once, with its better relation.
    Ties go to the smaller asin.
    """
    best = scored.groupBy("topic", "asin").agg(
        F.max_by(F.struct("relation", "score"), F.col("score")).alias("_b"))
    related = best.select("topic", "asin", F.col("_b.relation").alias("iter"),
                          F.col("_b.score").alias("score"))
    w_r = Window.partitionBy("topic").orderBy(F.col("score").desc(), F.col("asin"))
    r = (related.withColumn("rank", F.row_number().over(w_r)).where(F.col("rank") <= related_depth)
         .select(F.concat("topic", F.lit("R")).alias("qid"), "iter", "asin", "rank", "score"))
    w_cs = Window.partitionBy("topic", "relation").orderBy(F.col("score").desc(), F.col("asin"))
    cs = (scored.withColumn("rank", F.row_number().over(w_cs)).where(F.col("rank") <= list_depth)
          .select(F.concat("topic", "relation").alias("qid"), F.lit("0").alias("iter"), "asin",
                  "rank", "score"))
    return r.unionByName(cs).select(
        F.lit(run_id).alias("run_id"), "qid", "iter", F.col("asin").alias("doc_id"),
        F.col("rank").cast("int"), F.col("score").cast("double"))


def corated_products(raters: DataFrame, queries: DataFrame, candidates: DataFrame, k: int = R_LIST_SIZE,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` candidates that share most raters with each query product: (query_asin, rank, asin, n_shared, score).

    ``raters`` is ``(user_id, asin)`` without repeated rows, as a stored table; ``queries`` and
    ``candidates`` are distinct ``query_asin`` and ``asin`` values. ``score`` is the shared raters over
    all users who rated either product. Ties go to the smaller asin.

    Only raters of a query product are followed to their other products. Very active users are
    split into blocks, and shared raters are added up before the shuffle.
    """
    known = raters.join(queries.withColumnRenamed("query_asin", "asin").union(candidates.select("asin")).distinct(),
                        "asin", "left_semi")
    n_raters = known.groupBy("asin").agg(F.count("*").alias("n"))
    asked = raters.join(queries, raters["asin"] == queries["query_asin"]).select("user_id", "query_asin")
    shared = (group_pair_join(asked, raters.join(candidates, "asin", "left_semi"), "user_id", block_rows)
              .where("asin <> query_asin").groupBy("query_asin", "asin").agg(F.count("*").alias("n_shared")))
    either = F.col("n_query") + F.col("n") - F.col("n_shared")
    best = Window.partitionBy("query_asin").orderBy(F.col("score").desc(), "asin")
    return (shared.join(n_raters, "asin")
            .join(n_raters.select(F.col("asin").alias("query_asin"), F.col("n").alias("n_query")), "query_asin")
            .withColumn("score", F.col("n_shared") / either)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_asin", "rank", "asin", "n_shared", "score"))
