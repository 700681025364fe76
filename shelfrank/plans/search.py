"""Search jobs: topics, index, BM25 retrieval, ranking measures and reformulation.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Measures of
submitted runs read ``run_rows`` (every run; lists of unjudged qids drop out); the
baseline jobs evaluate their own BM25 run. The index is written once per job under a
folder of the shared checkpoint location and read back for every search.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.text import ENGLISH, PLAIN, Analyser, analyze
from shelfrank.operators import evaluation as ev
from shelfrank.operators import reformulation as rf
from shelfrank.operators import retrieval as rt
from shelfrank.session import free_shuffles, job_dir
from shelfrank.sources import files, sinks
from shelfrank.sources.tables import Tables
from shelfrank.sources.text_files import search_topics as parse_topics

BASELINE_RUN_ID = "bm25"


def read_qrels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judgments of both tasks, exported as judgment files and parsed from there.

    The files separate fields by white space, so judgments with an empty field or white space
    in one go to ``<out_dir>/rejects`` instead.
    """
    t, out_dir = Tables(spark, data_dir), out_dir or job_dir(spark, "read_qrels")
    rejects = []
    for task, rows, fields in [("search", t.search_judgments, ["qid", "iter", "doc_id", "rel"]),
                               ("recommendation", t.rec_judgments, ["qid", "iter", "asin", "code"])]:
        rows = rows.select(*[F.col(f).cast("string").alias(f) for f in fields])
        fits = F.forall(F.array(*fields), lambda f: F.coalesce(f.rlike(r"^[^ \t-\r]+\z"), F.lit(False)))
        sinks.write_tsv_lines(rows.where(fits), f"{out_dir}/{task}", fields)
        rejects.append(rows.where(~fits).toDF("qid", "iter", "doc_id", "label").withColumn("task", F.lit(task)))
    sinks.write_parquet(rejects[0].unionByName(rejects[1]), f"{out_dir}/rejects")
    graded = files.read_qrels(spark, f"{out_dir}/search")
    coded = files.read_qrels(spark, f"{out_dir}/recommendation", coded=True)
    return (graded.select(F.lit("search").alias("task"), "qid", "doc_id", "rel", F.lit(None).cast("string").alias("code"))
            .unionByName(coded.select(F.lit("recommendation").alias("task"), "qid", F.col("asin").alias("doc_id"),
                                      F.lit(None).cast("int").alias("rel"), "code")))


READ_QRELS_SQL = """
SELECT 'search' AS task, qid, doc_id, rel::INT AS rel, NULL::VARCHAR AS code FROM search_judgments
WHERE qid <> '' AND doc_id <> '' AND iter::VARCHAR <> ''
  AND NOT regexp_matches(concat(qid, doc_id, iter), '[ \\t-\\r]')
UNION ALL
SELECT 'recommendation', qid, asin, NULL, code FROM rec_judgments
WHERE qid <> '' AND asin <> '' AND code <> '' AND iter::VARCHAR <> ''
  AND NOT regexp_matches(concat(qid, asin, code, iter), '[ \\t-\\r]')
"""


def _topics(t: Tables) -> DataFrame:
    return parse_topics(t.topic_lines)[0]


def search_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topics ``(qid, query)``; lines without a tab go to ``<out_dir>/quarantine``."""
    out_dir = out_dir or job_dir(spark, "search_topics")
    topics, quarantine = parse_topics(Tables(spark, data_dir).topic_lines)
    sinks.write_parquet(quarantine, f"{out_dir}/quarantine")
    return topics


def index_collection(spark: SparkSession, docs: DataFrame, path: str, analyser: Analyser = PLAIN) -> rt.Index:
    """Build postings, terms and totals of ``docs`` once, store them and read them back."""
    rt.write_index(spark, docs, path, analyser=analyser)
    return rt.Index(spark, path, analyser=analyser)


def build_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings (term, doc_id, tf, dl) of the collection; terms and totals are written too."""
    out_dir = out_dir or job_dir(spark, "build_index")
    index = index_collection(spark, Tables(spark, data_dir).collection_docs, f"{out_dir}/index")
    return index.postings.select("term", "doc_id", "tf", "dl")


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.document_vectors(Tables(spark, data_dir).collection_docs)


def _bm25_run(spark: SparkSession, t: Tables, topics: DataFrame, out_dir: str,
              k: int = rt.DEPTH, analyser: Analyser = PLAIN) -> DataFrame:
    index = index_collection(spark, t.collection_docs, f"{out_dir}/index", analyser)
    return rt.bm25_search(index, topics, k)


def bm25_search(spark: SparkSession, data_dir: str, k: int = rt.DEPTH,
                out_dir: str | None = None) -> DataFrame:
    """Top ``k`` documents per topic by BM25: (qid, doc_id, rank, score)."""
    out_dir = out_dir or job_dir(spark, "bm25_search")
    t = Tables(spark, data_dir)
    return _bm25_run(spark, t, _topics(t), out_dir, k)


def _judged(t: Tables, list_keys=ev.LIST_KEYS):
    judgments = ev.best_judgments(t.search_judgments)
    return ev.judged_hits(t.run_rows, judgments, list_keys), judgments


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_lists(*_judged(Tables(spark, data_dir)), [ev.ndcg(10), ev.ndcg(100)])


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_lists(*_judged(Tables(spark, data_dir)), [ev.recall(10), ev.recall(100)])


def inferred_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_lists(*_judged(Tables(spark, data_dir)), [ev.inferred_ap()])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_lists(*_judged(Tables(spark, data_dir)), [ev.average_precision()])


def task_completion_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_lists(*_judged(Tables(spark, data_dir)), [ev.task_completion_ndcg()])


def essential_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_lists(*_judged(Tables(spark, data_dir)), [ev.essential_recall()])


def evaluate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each standard measure over every run's evaluated queries."""
    t = Tables(spark, data_dir)
    per_query = ev.score_lists(*_judged(t), ev.standard_measures())
    return ev.evaluate_run(per_query, t.run_rows)


def best_reformulation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ev.best_reformulation(t.run_rows, t.search_judgments)


def evaluate_search_run(run: DataFrame, topics: DataFrame, qrels: DataFrame, run_id: str = BASELINE_RUN_ID,
                        measures: list[ev.Measure] | None = None) -> DataFrame:
    """Values per query of one run of ``(qid, doc_id, rank, score)`` rows.

    Evaluated queries are the topics with judgments; one without hits scores 0 on every measure.
    """
    judgments, measures = ev.best_judgments(qrels), measures or ev.standard_measures()
    # Dealt out by topic once, hits stay where they are for every later step of a topic's list.
    hits = ev.judged_hits(run.repartition("qid").withColumn("run_id", F.lit(run_id)), judgments)
    evaluated = topics.select("qid").join(judgments.select("qid").distinct(), "qid", "left_semi")
    return ev.fill_missing_queries(ev.score_lists(hits, judgments, measures), evaluated, run_id,
                                   [m.name for m in measures])


def mean_values(per_query: DataFrame) -> DataFrame:
    """One row per standard measure with its mean, 0.0 when no query was evaluated."""
    grid = F.explode(F.array(*[F.lit(m) for m in ev.STANDARD_MEASURES]))
    measures = per_query.sparkSession.range(1).select(grid.alias("measure"))
    means = per_query.groupBy("measure").agg(F.avg("value").alias("value"))
    return measures.join(means, "measure", "left").select(
        "measure", F.coalesce(F.col("value"), F.lit(0.0)).cast("double").alias("value"))


def _search_job(spark: SparkSession, t: Tables, topics: DataFrame, out_dir: str, run_id: str,
                analyser: Analyser = PLAIN) -> DataFrame:
    run = _bm25_run(spark, t, topics, out_dir, analyser=analyser)
    with free_shuffles(spark):
        sinks.write_parquet(run, f"{out_dir}/run_table")
        run = spark.read.parquet(f"{out_dir}/run_table")
        tagged = run.select("qid", F.lit("Q0").alias("iter"), "doc_id", "rank", "score",
                            F.lit(run_id).alias("run_id"))
        sinks.write_run_files(tagged, f"{out_dir}/run", compress=True)
        sinks.write_parquet(evaluate_search_run(run, topics, t.search_judgments, run_id), f"{out_dir}/per_query")
    return mean_values(spark.read.parquet(f"{out_dir}/per_query"))


def search_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole search job: topics, index, BM25 top 100 and the mean of each measure.

    Writes under ``out_dir``: ``quarantine`` (malformed topic lines), ``index``,
    ``run`` (six-column TSV, gzip), ``run_table`` and ``per_query`` (Parquet).
    """
    out_dir = out_dir or job_dir(spark, "search_baseline")
    t = Tables(spark, data_dir)
    topics, quarantine = parse_topics(t.topic_lines)
    sinks.write_parquet(quarantine, f"{out_dir}/quarantine")
    return _search_job(spark, t, topics, out_dir, BASELINE_RUN_ID)


def analyser_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Means of the BM25 baseline with the plain and the English analyser, one row per measure.

    Each run's index, hits and values per topic are written under ``<out_dir>/plain`` and
    ``<out_dir>/english``.
    """
    out_dir = out_dir or job_dir(spark, "analyser_comparison")
    t = Tables(spark, data_dir)
    plain, english = (
        _search_job(spark, t, _topics(t), f"{out_dir}/{name}", f"bm25-{name}", analyser).withColumnRenamed("value", name)
        for name, analyser in [("plain", PLAIN), ("english", ENGLISH)])
    return plain.join(english, "measure")


def search_run_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Submitted reformulations scored by the best one of each topic: the five task measures per run.

    Writes ``per_topic`` (the chosen reformulation and its values) and ``over_limit`` (topics with
    more reformulations than a run may have) under ``out_dir``.
    """
    out_dir = out_dir or job_dir(spark, "search_run_scoring")
    t = Tables(spark, data_dir)
    runs = t.search_submissions
    over = (runs.groupBy(*ev.LIST_KEYS).agg(F.count_distinct("reformulated_query").alias("n_reformulations"))
            .where(F.col("n_reformulations") > rf.MOST_REFORMULATIONS))
    sinks.write_parquet(over, f"{out_dir}/over_limit")
    chosen = ev.best_reformulations_by_task(runs, ev.best_judgments(t.search_judgments), t.search_aspects,
                                            t.collection_categories)
    sinks.write_parquet(chosen, f"{out_dir}/per_topic")
    per_topic = spark.read.parquet(f"{out_dir}/per_topic").drop("reformulated_query")
    measures = [c for c in per_topic.columns if c not in ev.LIST_KEYS]
    return ev.evaluate_run(ev.by_measure(per_topic), runs, measures)


def reformulation_limits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per submitted run: how many reformulations its topics have, and the variation this makes it.

    Topics with more than the allowed number are written to ``<out_dir>/over_limit``.
    """
    out_dir = out_dir or job_dir(spark, "reformulation_limits")
    t = Tables(spark, data_dir)
    per_topic = rf.reformulations_per_topic(t.search_submissions, _topics(t))
    sinks.write_parquet(per_topic.where(F.col("n_reformulations") > rf.MOST_REFORMULATIONS), f"{out_dir}/over_limit")
    return rf.run_variations(per_topic, t.search_submissions, _topics(t))


def hard_queries(spark: SparkSession, data_dir: str, measure: str = "ndcg_cut_10",
                 threshold: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Judged topics whose BM25 baseline value of ``measure`` is below ``threshold``."""
    out_dir = out_dir or job_dir(spark, "hard_queries")
    t = Tables(spark, data_dir)
    topics = _topics(t)
    wanted = [m for m in (*ev.standard_measures(), *ev.task_measures()) if m.name == measure]
    if not wanted:
        raise ValueError(f"unknown measure {measure}")
    per_query = evaluate_search_run(_bm25_run(spark, t, topics, out_dir), topics, t.search_judgments, measures=wanted)
    return ev.hard_queries(per_query, measure, threshold)


def normalised_terms(query: Column) -> Column:
    """Default expansion: the query's analysed terms, lower-cased, once each, in order."""
    return F.array_join(F.array_distinct(analyze(query)), " ")


def reformulate_queries(spark: SparkSession, data_dir: str,
                        expander: Callable[[Column], Column] = normalised_terms) -> DataFrame:
    """(qid, query, expansion, reformulated) of every search topic.

    ``expander`` maps the query column to the expansion column and runs inside the
    JVM; pass your own to try another reformulation.
    """
    return rf.reformulate_queries(_topics(Tables(spark, data_dir)), expander)


def reformulated_search_baseline(spark: SparkSession, data_dir: str,
                                 expander: Callable[[Column], Column] = normalised_terms,
                                 expansions: DataFrame | None = None,
                                 out_dir: str | None = None) -> DataFrame:
    """Expanded-search job: reformulate, retrieve top 100 by BM25, evaluate.

    ``expansions`` (qid, expansion), such as generated ones, wins over ``expander``.
    The reformulated topics are written once and read back, so sampled expansions are
    not drawn again when Spark recomputes. Returns the summary (measure, value) with
    ``run_id`` ``bm25-reformulated``.
    """
    out_dir = out_dir or job_dir(spark, "reformulated_search_baseline")
    t = Tables(spark, data_dir)
    topics = _topics(t)
    if expansions is not None:
        reformulated = rf.reformulate_with_expansions(topics, expansions)
    else:
        reformulated = rf.reformulate_queries(topics, expander)
    sinks.write_parquet(reformulated, f"{out_dir}/reformulated")
    reformulated = spark.read.parquet(f"{out_dir}/reformulated")
    searched = reformulated.select("qid", F.col("reformulated").alias("query"))
    return _search_job(spark, t, searched, out_dir, "bm25-reformulated")


def product_coverage(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Share of the requirements of each judged query's task that the run's top ``k`` meets."""
    t = Tables(spark, data_dir)
    return ev.product_coverage(_judged(t)[0], t.search_aspects, k)


def category_diversity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Share of the categories of a query's relevant documents hit in the top ``k``.

    Documents without a category count for none.
    """
    t = Tables(spark, data_dir)
    return ev.category_diversity(*_judged(t), t.collection_categories, k)


def llm_expand_queries(spark: SparkSession, data_dir: str, generator_factory,
                       system_prompt: str = rf.SYSTEM_PROMPT) -> DataFrame:
    """(qid, expansion) of every topic from the user's text generator, run in batches."""
    return rf.llm_expand_queries(_topics(Tables(spark, data_dir)), generator_factory,
                                 system_prompt)


# Reference SQL (DuckDB, tables registered as views under their names). Tests compare
# the Spark jobs above with these statements.
TOPICS_SQL = r"""
WITH stripped AS (
  SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM topic_lines),
parsed AS (
  SELECT line_no, substr(s, 1, instr(s, chr(9)) - 1) AS qid, substr(s, instr(s, chr(9)) + 1) AS query
  FROM stripped WHERE s <> '' AND instr(s, chr(9)) > 0),
topics AS (SELECT qid, arg_max(query, line_no) AS query FROM parsed GROUP BY qid)
"""

INDEX_SQL = r""",
doc_tokens AS (
  SELECT doc_id, coalesce(title, '') || ' ' || coalesce(contents, '') AS raw,
         regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(contents, '')),
                            '[\p{L}\p{N}]+') AS t
  FROM collection_docs),
postings AS (
  SELECT term, doc_id, CAST(count(*) AS INTEGER) AS tf, CAST(any_value(dl) AS INTEGER) AS dl
  FROM (SELECT doc_id, len(t) AS dl, unnest(t) AS term FROM doc_tokens) GROUP BY term, doc_id),
terms AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
totals AS (
  SELECT (SELECT count(*) FROM collection_docs) AS n_docs,
         (SELECT coalesce(sum(tf), 0) FROM postings) / (SELECT count(*) FROM collection_docs) AS avgdl)
"""

BM25_SQL = r""",
qterms AS (
  SELECT qid, term, count(*) AS qtf
  FROM (SELECT qid, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS term FROM topics)
  GROUP BY qid, term),
scored AS (
  SELECT q.qid, p.doc_id,
         sum(q.qtf * ln(1 + (x.n_docs - t.df + 0.5) / (t.df + 0.5))
             * p.tf / (p.tf + 0.9 * (1 - 0.4 + 0.4 * p.dl / x.avgdl))) AS score
  FROM qterms q JOIN terms t USING (term) JOIN postings p USING (term) CROSS JOIN totals x
  GROUP BY q.qid, p.doc_id),
bm25 AS (
  SELECT qid, doc_id,
         CAST(row_number() OVER (PARTITION BY qid ORDER BY round(score, 9) DESC, doc_id) AS INTEGER)
           AS rank, round(score, 9) AS score
  FROM scored QUALIFY rank <= 100)
"""

SEARCH_TOPICS_SQL = TOPICS_SQL + "SELECT * FROM topics"
BUILD_INDEX_SQL = "WITH x AS (SELECT 1)" + INDEX_SQL + "SELECT * FROM postings"
BM25_SEARCH_SQL = TOPICS_SQL + INDEX_SQL + BM25_SQL + "SELECT * FROM bm25"

DOCUMENT_VECTORS_SQL = "WITH x AS (SELECT 1)" + INDEX_SQL + r""",
tok AS (SELECT doc_id, unnest(t) AS term, unnest(range(0, len(t))) AS pos FROM doc_tokens),
pt AS (
  SELECT doc_id, term, CAST(count(*) AS INTEGER) AS tf,
         list(CAST(pos AS INTEGER) ORDER BY pos) AS positions
  FROM tok GROUP BY doc_id, term),
vec AS (
  SELECT doc_id, list({'term': term, 'tf': tf, 'positions': positions} ORDER BY term) AS terms,
         CAST(sum(tf) AS INTEGER) AS n_tokens
  FROM pt GROUP BY doc_id)
SELECT d.doc_id, d.raw, CAST(coalesce(v.n_tokens, 0) AS INTEGER) AS n_tokens,
       coalesce(v.terms, []) AS terms
FROM doc_tokens d LEFT JOIN vec v USING (doc_id)
"""


def _measures_sql(runs: str, keys: str = "run_id, qid") -> str:
    """Per-list measures of the hits of ``runs`` (run_id, qid, doc_id, score[, iter])."""
    return f""",
judg AS (SELECT qid, doc_id, max(rel) AS rel FROM search_judgments GROUP BY qid, doc_id),
hits0 AS (
  SELECT {keys}, doc_id, max(score) AS score FROM {runs}
  WHERE qid IN (SELECT qid FROM judg) GROUP BY {keys}, doc_id),
hits AS (
  SELECT h.*, row_number() OVER (PARTITION BY {keys} ORDER BY score DESC NULLS LAST,
                                 doc_id DESC) AS rank, j.rel
  FROM hits0 h LEFT JOIN judg j USING (qid, doc_id)),
ideal AS (
  SELECT qid, greatest(rel, 0) AS g,
         CASE rel WHEN 1 THEN 1.0 WHEN 2 THEN 3.0 WHEN 3 THEN 7.0 ELSE 0.0 END AS tg,
         row_number() OVER (PARTITION BY qid ORDER BY greatest(rel, 0) DESC) AS pos
  FROM judg),
qstats AS (
  SELECT j.qid, count_if(j.rel >= 1) AS R, count_if(j.rel = 3) AS R3,
         (SELECT coalesce(sum(g / log2(pos + 1)), 0) FROM ideal i WHERE i.qid = j.qid AND pos <= 10)
           AS idcg_10,
         (SELECT coalesce(sum(g / log2(pos + 1)), 0) FROM ideal i WHERE i.qid = j.qid AND pos <= 100)
           AS idcg_100,
         (SELECT coalesce(sum(tg / log2(pos + 1)), 0) FROM ideal i WHERE i.qid = j.qid AND pos <= 10)
           AS tidcg_10
  FROM judg j GROUP BY j.qid),
running AS (
  SELECT *, coalesce(sum(CASE WHEN rel >= 1 THEN 1 ELSE 0 END) OVER w, 0) AS r_above,
         coalesce(sum(CASE WHEN rel = 0 THEN 1 ELSE 0 END) OVER w, 0) AS n_above,
         coalesce(sum(CASE WHEN rel = -1 THEN 1 ELSE 0 END) OVER w, 0) AS u_above,
         sum(CASE WHEN rel >= 1 THEN 1 ELSE 0 END) OVER (
           PARTITION BY {keys} ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS r_upto
  FROM hits
  WINDOW w AS (PARTITION BY {keys} ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
per_list AS (
  SELECT {keys},
    sum(CASE WHEN rank <= 10 THEN greatest(coalesce(rel, 0), 0) / log2(rank + 1) ELSE 0 END) AS dcg_10,
    sum(CASE WHEN rank <= 100 THEN greatest(coalesce(rel, 0), 0) / log2(rank + 1) ELSE 0 END) AS dcg_100,
    sum(CASE WHEN rank <= 10 THEN (CASE rel WHEN 1 THEN 1.0 WHEN 2 THEN 3.0 WHEN 3 THEN 7.0 ELSE 0.0 END)
             / log2(rank + 1) ELSE 0 END) AS tdcg_10,
    count_if(rank <= 10 AND rel >= 1) AS hit_10, count_if(rank <= 100 AND rel >= 1) AS hit_100,
    count_if(rank <= 10 AND rel = 3) AS ess_10,
    sum(CASE WHEN rel >= 1 THEN 1.0 / rank + ((r_above + n_above + u_above) / rank)
                                * (r_above + 1e-5) / (r_above + n_above + 2e-5) ELSE 0 END) AS iap,
    sum(CASE WHEN rel >= 1 THEN r_upto / rank ELSE 0 END) AS ap
  FROM running GROUP BY {keys}),
scores AS (
  SELECT {keys},
    CASE WHEN idcg_10 > 0 THEN dcg_10 / idcg_10 ELSE 0 END AS ndcg_cut_10,
    CASE WHEN idcg_100 > 0 THEN dcg_100 / idcg_100 ELSE 0 END AS ndcg_cut_100,
    CASE WHEN R > 0 THEN hit_10 / R ELSE 0 END AS recall_10,
    CASE WHEN R > 0 THEN hit_100 / R ELSE 0 END AS recall_100,
    CASE WHEN R > 0 THEN iap / R ELSE 0 END AS "infAP",
    CASE WHEN R > 0 THEN ap / R ELSE 0 END AS map,
    CASE WHEN tidcg_10 > 0 THEN tdcg_10 / tidcg_10 ELSE 0 END AS tc_ndcg_10,
    CASE WHEN R3 > 0 THEN ess_10 / R3 ELSE 0 END AS essential_recall_10
  FROM per_list JOIN qstats USING (qid)),
long AS (
  UNPIVOT scores ON ndcg_cut_10, ndcg_cut_100, recall_10, recall_100, "infAP", map, tc_ndcg_10,
                    essential_recall_10
  INTO NAME measure VALUE value)
"""


RUN_MEASURES_SQL = "WITH x AS (SELECT 1)" + _measures_sql("run_rows")


def _one_measure(*names: str) -> str:
    listed = ", ".join(f"'{n}'" for n in names)
    return RUN_MEASURES_SQL + f"SELECT run_id, qid, measure, CAST(value AS DOUBLE) AS value " \
                              f"FROM long WHERE measure IN ({listed})"


NDCG_AT_K_SQL = _one_measure("ndcg_cut_10", "ndcg_cut_100")
RECALL_AT_K_SQL = _one_measure("recall_10", "recall_100")
INFERRED_AP_SQL = _one_measure("infAP")
AVERAGE_PRECISION_SQL = _one_measure("map")
TASK_COMPLETION_NDCG_SQL = _one_measure("tc_ndcg_10")
ESSENTIAL_RECALL_SQL = _one_measure("essential_recall_10")

_STANDARD = "('ndcg_cut_10', 'ndcg_cut_100', 'recall_10', 'recall_100', 'infAP')"

EVALUATE_RUN_SQL = RUN_MEASURES_SQL + f"""
SELECT r.run_id, m.measure, CAST(coalesce(avg(l.value), 0.0) AS DOUBLE) AS value,
       CAST(count(DISTINCT l.qid) AS BIGINT) AS n_queries
FROM (SELECT DISTINCT run_id FROM run_rows) r
CROSS JOIN (SELECT unnest(['ndcg_cut_10', 'ndcg_cut_100', 'recall_10', 'recall_100', 'infAP'])
            AS measure) m
LEFT JOIN long l ON l.run_id = r.run_id AND l.measure = m.measure
GROUP BY r.run_id, m.measure
"""

BEST_REFORMULATION_SQL = "WITH x AS (SELECT 1)" + _measures_sql(
    "run_rows", "run_id, qid, iter") + """
SELECT run_id, qid, iter AS reformulated, CAST(value AS DOUBLE) AS value FROM long
WHERE measure = 'tc_ndcg_10'
QUALIFY row_number() OVER (PARTITION BY run_id, qid ORDER BY round(value, 12) DESC, iter) = 1
"""

_BASELINE_RUN = TOPICS_SQL + INDEX_SQL + BM25_SQL + """,
run AS (SELECT 'bm25' AS run_id, qid, doc_id, score FROM bm25)""" + _measures_sql("run") + f""",
evaluated AS (SELECT qid FROM topics WHERE qid IN (SELECT qid FROM judg)),
filled AS (
  SELECT e.qid, m.measure, coalesce(l.value, 0.0) AS value
  FROM evaluated e CROSS JOIN (SELECT unnest(['ndcg_cut_10', 'ndcg_cut_100', 'recall_10',
                                              'recall_100', 'infAP']) AS measure) m
  LEFT JOIN long l ON l.qid = e.qid AND l.measure = m.measure)
"""

SEARCH_BASELINE_SQL = _BASELINE_RUN + """
SELECT m.measure, CAST(coalesce(avg(f.value), 0.0) AS DOUBLE) AS value
FROM (SELECT unnest(['ndcg_cut_10', 'ndcg_cut_100', 'recall_10', 'recall_100', 'infAP'])
      AS measure) m LEFT JOIN filled f USING (measure)
GROUP BY m.measure
"""

HARD_QUERIES_SQL = _BASELINE_RUN + """
SELECT qid, CAST(value AS DOUBLE) AS value FROM filled
WHERE measure = 'ndcg_cut_10' AND value < 0.1
"""

SEARCH_RUN_SCORING_SQL = "WITH x AS (SELECT 1)" + _measures_sql(
    "search_submissions", "run_id, qid, reformulated_query") + """,
chosen AS (
  SELECT * FROM scores
  QUALIFY row_number() OVER (PARTITION BY run_id, qid ORDER BY round(tc_ndcg_10, 9) DESC, reformulated_query) = 1),
top AS (SELECT h.* FROM hits h JOIN chosen USING (run_id, qid, reformulated_query) WHERE rank <= 10),
covered AS (
  SELECT run_id, qid, count(DISTINCT aspect) AS n FROM top JOIN search_aspects USING (qid, doc_id) GROUP BY run_id, qid),
aspects AS (SELECT qid, count(DISTINCT aspect) AS n FROM search_aspects GROUP BY qid),
found AS (
  SELECT run_id, qid, count(DISTINCT category) AS n FROM top JOIN collection_categories USING (doc_id)
  WHERE rel >= 1 GROUP BY run_id, qid),
categories AS (
  SELECT qid, count(DISTINCT category) AS n FROM judg JOIN collection_categories USING (doc_id)
  WHERE rel >= 1 GROUP BY qid),
wide AS (
  SELECT c.run_id, c.qid, tc_ndcg_10, essential_recall_10, map, coalesce(v.n / a.n, 0) AS coverage_10,
         CASE WHEN g.n > 0 THEN coalesce(f.n / g.n, 0) ELSE 0 END AS diversity_10
  FROM chosen c LEFT JOIN covered v USING (run_id, qid) LEFT JOIN aspects a ON a.qid = c.qid
  LEFT JOIN found f ON f.run_id = c.run_id AND f.qid = c.qid LEFT JOIN categories g ON g.qid = c.qid),
task AS (
  UNPIVOT wide ON tc_ndcg_10, essential_recall_10, map, coverage_10, diversity_10 INTO NAME measure VALUE value)
SELECT r.run_id, m.measure, CAST(coalesce(avg(t.value), 0) AS DOUBLE) AS value, count(t.qid) AS n_queries
FROM (SELECT DISTINCT run_id FROM search_submissions) r
CROSS JOIN (SELECT unnest(['tc_ndcg_10', 'essential_recall_10', 'map', 'coverage_10', 'diversity_10']) AS measure) m
LEFT JOIN task t ON t.run_id = r.run_id AND t.measure = m.measure
GROUP BY r.run_id, m.measure
"""

REFORMULATION_LIMITS_SQL = TOPICS_SQL + """,
counts AS (
  SELECT run_id, qid, count(DISTINCT reformulated_query) AS n FROM search_submissions
  WHERE qid IN (SELECT qid FROM topics) GROUP BY run_id, qid),
runs AS (
  SELECT r.run_id, count(c.qid) AS n_topics, coalesce(max(c.n), 0) AS most, count_if(c.n > 4) AS n_over
  FROM (SELECT DISTINCT run_id FROM search_submissions) r LEFT JOIN counts c USING (run_id) GROUP BY r.run_id)
SELECT run_id, n_topics, (SELECT count(*) FROM topics) - n_topics AS n_missing, most, CAST(n_over AS BIGINT) AS n_over,
       CASE WHEN most = 1 THEN 'automatic' WHEN most BETWEEN 2 AND 4 THEN 'interactive' ELSE 'invalid' END AS variation
FROM runs
"""

_EVALUATED_TOP = RUN_MEASURES_SQL + """,
top AS (SELECT * FROM hits WHERE rank <= 10),
evaluated AS (SELECT DISTINCT run_id, qid FROM hits),
"""

PRODUCT_COVERAGE_SQL = _EVALUATED_TOP + """
met AS (SELECT run_id, qid, count(DISTINCT aspect) AS n FROM top JOIN search_aspects USING (qid, doc_id) GROUP BY ALL),
needed AS (SELECT qid, count(DISTINCT aspect) AS n FROM search_aspects GROUP BY qid)
SELECT e.run_id, e.qid, 'coverage_10' AS measure, CAST(coalesce(m.n / d.n, 0) AS DOUBLE) AS value
FROM evaluated e LEFT JOIN met m USING (run_id, qid) LEFT JOIN needed d ON d.qid = e.qid
"""

CATEGORY_DIVERSITY_SQL = _EVALUATED_TOP + """
met AS (
  SELECT run_id, qid, count(DISTINCT category) AS n FROM top JOIN collection_categories USING (doc_id)
  WHERE rel >= 1 GROUP BY ALL),
needed AS (
  SELECT qid, count(DISTINCT category) AS n FROM judg JOIN collection_categories USING (doc_id) WHERE rel >= 1 GROUP BY qid)
SELECT e.run_id, e.qid, 'diversity_10' AS measure,
       CAST(CASE WHEN d.n > 0 THEN coalesce(m.n / d.n, 0) ELSE 0 END AS DOUBLE) AS value
FROM evaluated e LEFT JOIN met m USING (run_id, qid) LEFT JOIN needed d ON d.qid = e.qid
"""
