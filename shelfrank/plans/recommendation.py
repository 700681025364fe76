"""Recommendation-run jobs: rule checks, pooling, list scores and run files.

Every measure reads the submitted runs in ``run_rows`` and normalises the lists once
(see ``shelfrank.operators.recommendation``). ``recommendation_lists`` builds a run of
its own: BM25 over the corpus titles retrieves candidates for each topic's product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import catalog as cat
from shelfrank.operators import recommendation as rec
from shelfrank.operators import retrieval as rt
from shelfrank.plans.catalog import CORPUS_SQL, corpus_of
from shelfrank.plans.search import index_collection
from shelfrank.session import job_dir
from shelfrank.sources import files, sinks
from shelfrank.sources.named_files import csv_field, write_lines_by_name
from shelfrank.sources.tables import Tables
from shelfrank.sources.text_files import search_topics as parse_topics

METRIC_NAMES = {"relation": "nDCG_10", "pool": "PoolNDCG_10", "agreement": "agreement",
                "diversity": "diversity"}


def _lists(t: Tables) -> DataFrame:
    return rec.rec_lists(t.run_rows, t.rec_topics)


def _judged(t: Tables) -> DataFrame:
    return rec.coded_judgments(t.rec_judgments)


def validate_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Broken submission rules (run_id, qid, rule); the report is written to ``out_dir``."""
    out_dir = out_dir or job_dir(spark, "validate_runs")
    t = Tables(spark, data_dir)
    report = rec.validate_runs(t.run_rows, t.rec_topics, parse_topics(t.topic_lines)[0])
    sinks.write_parquet(report, f"{out_dir}/invalid_runs")
    return spark.read.parquet(f"{out_dir}/invalid_runs")


def pool_runs(spark: SparkSession, data_dir: str, depth: int = 100) -> DataFrame:
    return rec.pool_runs(_lists(Tables(spark, data_dir)), depth)


def relation_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rec.relation_ndcg(_lists(t), _judged(t))


def average_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lists = _lists(t)
    return rec.average_ndcg(rec.relation_ndcg(lists, _judged(t)), lists)


def pool_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rec.pool_ndcg(_lists(t), _judged(t))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rec.label_agreement(_lists(t), _judged(t))


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lists = _lists(t)
    return rec.list_diversity(lists, _listed_products(t, lists))


def _listed_products(t: Tables, lists: DataFrame) -> DataFrame:
    """Latest catalog rows of the products that appear in some list."""
    return cat.latest_products(t.product_meta, lists.select(F.col("doc_id").alias("asin")))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfrank.operators.analysis import label_distribution as distribution
    return distribution(Tables(spark, data_dir).rec_judgments)


def list_metrics(lists: DataFrame, judged: DataFrame, products: DataFrame) -> DataFrame:
    """(run_id, qid, metric, value) for every list, plus each run's ``all`` means."""
    kappa = rec.label_agreement(lists, judged).where(F.col("kappa").isNotNull()).select(
        "run_id", "qid", F.col("kappa").alias("value"))
    parts = [
        rec.relation_ndcg(lists, judged).withColumn("metric", F.lit(METRIC_NAMES["relation"])),
        rec.pool_ndcg(lists, judged).withColumn("metric", F.lit(METRIC_NAMES["pool"])),
        kappa.withColumn("metric", F.lit(METRIC_NAMES["agreement"])),
        rec.list_diversity(lists, products).where(F.col("value").isNotNull())
        .withColumn("metric", F.lit(METRIC_NAMES["diversity"])),
    ]
    per_list = parts[0]
    for p in parts[1:]:
        per_list = per_list.unionByName(p)
    return per_list.select("run_id", "qid", "metric", F.col("value").cast("double"))


def with_run_means(per_list: DataFrame) -> DataFrame:
    means = per_list.groupBy("run_id", "metric").agg(F.avg("value").alias("value")).select(
        "run_id", F.lit("all").alias("qid"), "metric", F.col("value").cast("double"))
    return per_list.unionByName(means)


def rec_run_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole recommendation evaluation: validation report, then every list's scores.

    Writes under ``out_dir``: ``invalid_runs`` (the rule report), ``lists``, ``list_scores`` and
    ``list_metrics`` (the returned table, Parquet).
    """
    out_dir = out_dir or job_dir(spark, "rec_run_scoring")
    t = Tables(spark, data_dir)
    report = rec.validate_runs(t.run_rows, t.rec_topics, parse_topics(t.topic_lines)[0])
    sinks.write_parquet(report, f"{out_dir}/invalid_runs")
    sinks.write_parquet(rec.rec_lists(t.run_rows, t.rec_topics), f"{out_dir}/lists")
    lists = spark.read.parquet(f"{out_dir}/lists")
    # The means are taken from the stored scores, so no list is scored twice.
    sinks.write_parquet(list_metrics(lists, _judged(t), _listed_products(t, lists)), f"{out_dir}/list_scores")
    sinks.write_parquet(with_run_means(spark.read.parquet(f"{out_dir}/list_scores")), f"{out_dir}/list_metrics")
    return spark.read.parquet(f"{out_dir}/list_metrics")


def run_file_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Write every run as one six-column TSV file and read them back."""
    out_dir = out_dir or job_dir(spark, "run_file_roundtrip")
    sinks.write_run_files(Tables(spark, data_dir).run_rows, f"{out_dir}/runs")
    return sinks.read_run_files(spark, f"{out_dir}/runs")


def read_rec_queries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommendation topics, exported as a query file with and without a header row and parsed from there.

    Raises ValueError if the two files do not give the same topics.
    """
    t, out_dir = Tables(spark, data_dir), out_dir or job_dir(spark, "read_rec_queries")
    line = F.concat_ws("\t", *[csv_field(F.col(c), sep="\t") for c in t.rec_topics.columns])
    lines = t.rec_topics.select(F.lit("queries.tsv").alias("name"), line.alias("value"), "qid")
    parsed = []
    for folder, header in [("with_header", "\t".join(files.TOPIC_HEADER)), ("without_header", None)]:
        write_lines_by_name(lines, f"{out_dir}/{folder}", ("qid",), header)
        parsed.append(files.read_rec_topics(spark, f"{out_dir}/{folder}/queries.tsv"))
    if not parsed[0].exceptAll(parsed[1]).isEmpty() or parsed[0].count() != parsed[1].count():
        raise ValueError("the query file reads differently with and without its header")
    return parsed[0]


def title_candidates(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Scored candidates (topic, asin, relation, score), enough for every topic's lists.

    Corpus products are scored by BM25 of the topic product's title over their titles and
    descriptions. A product whose leaf category equals the topic product's is a substitute (S), any
    other a complement (C); the topic product itself is no candidate.

    One search finds the best products within the topic's leaf category and the best of all others,
    as many of each as the related list may take.
    """
    corpus = corpus_of(t).where(F.col("id").isNotNull())
    docs = corpus.select(F.col("id").alias("doc_id"), "title",
                         F.coalesce(F.col("desc"), F.lit("")).alias("contents")).distinct()
    index = index_collection(spark, docs, f"{out_dir}/title_index")
    sinks.write_parquet(cat.latest_products(t.product_meta).select(
        F.col("asin").alias("doc_id"), F.try_element_at(F.col("cat_list"), F.lit(-1)).alias("group")), f"{out_dir}/leaves")
    leaves = spark.read.parquet(f"{out_dir}/leaves")
    topics = (t.rec_topics.select("qid", F.col("product_title").alias("query"), "query_asin")
              .join(leaves.withColumnRenamed("doc_id", "query_asin"), "query_asin", "left"))

    # One hit more than the list holds, as the topic product may be among them.
    hits = rt.bm25_search(index, topics, rec.R_LIST_SIZE + 1, doc_groups=leaves)
    return (hits.join(topics.select("qid", "query_asin"), "qid").where("doc_id <> query_asin")
            .select(F.col("qid").alias("topic"), F.col("doc_id").alias("asin"),
                    F.when(F.col("same_group"), "S").otherwise("C").alias("relation"), "score"))


def recommendation_lists(spark: SparkSession, data_dir: str, run_id: str = "bm25-title",
                         out_dir: str | None = None) -> DataFrame:
    """Run rows (R, C and S lists per topic) from BM25 title candidates."""
    out_dir = out_dir or job_dir(spark, "recommendation_lists")
    t = Tables(spark, data_dir)
    return rec.recommendation_lists(title_candidates(spark, t, out_dir), run_id)


def corating_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per recommendation topic, the 100 corpus products that share most raters with its product.

    Returns the lists with each product's judged gain. Writes ``raters`` (distinct users per product),
    ``lists`` (the returned table) and ``ndcg`` (nDCG at 10 of every judged topic; 0 without a list)
    under ``out_dir``.
    """
    out_dir = out_dir or job_dir(spark, "corating_baseline")
    t = Tables(spark, data_dir)
    sinks.write_parquet(t.item_ratings.select("user_id", F.col("parent_asin").alias("asin")).distinct(), f"{out_dir}/raters")
    products = rec.corated_products(spark.read.parquet(f"{out_dir}/raters"), t.rec_topics.select("query_asin").distinct(),
                                    cat.valid_product_ids(corpus_of(t)))
    judged = _judged(t)
    gains = judged.select(F.col("topic").alias("qid"), F.col("doc_id").alias("asin"), "gain")
    lists = (t.rec_topics.select("qid", "query_asin").join(products, "query_asin").join(gains, ["qid", "asin"], "left")
             .select("qid", F.col("rank").cast("int").alias("rank"), "asin", "n_shared", "score",
                     F.coalesce("gain", F.lit(0)).cast("int").alias("gain")))
    sinks.write_parquet(lists, f"{out_dir}/lists")
    lists = spark.read.parquet(f"{out_dir}/lists")
    sinks.write_parquet(rec.gain_ndcg(lists, judged, t.rec_topics), f"{out_dir}/ndcg")
    return lists


# Reference SQL (DuckDB, tables registered as views under their names). Tests compare
# the Spark jobs above with these statements.
LISTS_SQL = """
WITH tagged AS (
  SELECT *, substr(qid, 1, length(qid) - 1) AS topic, right(qid, 1) AS list_type FROM run_rows
  WHERE right(qid, 1) IN ('R', 'C', 'S')
    AND substr(qid, 1, length(qid) - 1) IN (SELECT qid FROM rec_topics)),
firsts AS (
  SELECT * FROM tagged
  QUALIFY row_number() OVER (PARTITION BY run_id, qid, doc_id
                             ORDER BY rank, score DESC NULLS LAST, iter) = 1),
lists AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, qid
                               ORDER BY rank, score DESC NULLS LAST, doc_id) AS position
  FROM firsts),
judged AS (
  SELECT qid AS topic, asin AS doc_id, code, gain,
         CASE WHEN code IN ('C0', 'C1', 'C2') THEN 'C' WHEN code IN ('S0', 'S1', 'S2') THEN 'S'
         END AS letter
  FROM (SELECT *, CASE code WHEN 'C0' THEN 1 WHEN 'C1' THEN 2 WHEN 'C2' THEN 3 WHEN 'S0' THEN 1
                            WHEN 'S1' THEN 2 WHEN 'S2' THEN 3 ELSE 0 END AS gain
        FROM rec_judgments)
  QUALIFY row_number() OVER (PARTITION BY qid, asin ORDER BY gain DESC, code) = 1),
relation AS (
  SELECT d.run_id, d.qid,
         CASE WHEN coalesce(i.idcg, 0) > 0 THEN d.dcg / i.idcg ELSE 0.0 END AS value
  FROM (SELECT l.run_id, l.qid, l.topic, l.list_type,
               sum(CASE WHEN j.letter = l.list_type THEN j.gain ELSE 0 END / log2(l.position + 1))
                 AS dcg
        FROM lists l LEFT JOIN judged j ON j.topic = l.topic AND j.doc_id = l.doc_id
        WHERE l.list_type IN ('C', 'S') AND l.position <= 10
          AND l.topic IN (SELECT topic FROM judged)
        GROUP BY ALL) d
  LEFT JOIN (SELECT topic, letter, sum(gain / log2(p + 1)) AS idcg
             FROM (SELECT topic, letter, gain,
                          row_number() OVER (PARTITION BY topic, letter ORDER BY gain DESC) AS p
                   FROM judged WHERE letter IS NOT NULL)
             WHERE p <= 10 GROUP BY ALL) i
    ON i.topic = d.topic AND i.letter = d.list_type),
pool AS (
  SELECT d.run_id, d.qid,
         CASE WHEN coalesce(i.idcg, 0) > 0 THEN coalesce(d.dcg, 0) / i.idcg ELSE 0.0 END AS value
  FROM (SELECT l.run_id, l.qid, l.topic,
               sum(CASE WHEN j.letter IS NULL THEN 0.0 WHEN l.iter = j.letter THEN j.gain
                        ELSE j.gain * 0.5 END / log2(l.position + 1)) AS dcg
        FROM lists l LEFT JOIN judged j ON j.topic = l.topic AND j.doc_id = l.doc_id
        WHERE l.list_type = 'R' AND l.position <= 10 GROUP BY ALL) d
  LEFT JOIN (SELECT topic, sum(gain / log2(p + 1)) AS idcg
             FROM (SELECT topic, gain,
                          row_number() OVER (PARTITION BY topic ORDER BY gain DESC) AS p
                   FROM judged)
             WHERE p <= 10 GROUP BY ALL) i ON i.topic = d.topic),
agreement AS (
  SELECT r.run_id, r.qid,
         CASE WHEN c.n > 0 AND c.pe <> 1 THEN (c.po - c.pe) / (1 - c.pe) END AS kappa,
         CAST(coalesce(c.n, 0) AS BIGINT) AS n_items
  FROM (SELECT DISTINCT run_id, qid FROM lists WHERE list_type = 'R') r
  LEFT JOIN (
    SELECT run_id, qid, n, agree / n AS po,
           (pc / n) * (ac / n) + ((n - pc) / n) * ((n - ac) / n) AS pe
    FROM (SELECT l.run_id, l.qid, count(*) AS n, count_if(l.iter = j.letter) AS agree,
                 count_if(l.iter = 'C') AS pc, count_if(j.letter = 'C') AS ac
          FROM lists l JOIN judged j ON j.topic = l.topic AND j.doc_id = l.doc_id
          WHERE l.list_type = 'R' AND l.iter IN ('C', 'S') AND j.letter IS NOT NULL
          GROUP BY ALL)) c USING (run_id, qid))
"""

_PRODUCT_LEVELS_SQL = """,
top AS (SELECT run_id, qid, doc_id, position FROM lists
        WHERE list_type IN ('C', 'S') AND position <= 10),
lv AS (
  SELECT asin, cat_list[i] AS category, (len(cat_list) - i) / len(cat_list) AS rfrac
  FROM (SELECT asin, cat_list, generate_subscripts(cat_list, 1) AS i FROM products
        WHERE cat_list IS NOT NULL)),
il AS (SELECT t.run_id, t.qid, t.position, lv.category, lv.rfrac
       FROM top t JOIN lv ON lv.asin = t.doc_id),
diversity AS (
  SELECT z.run_id, z.qid,
         CASE WHEN z.n >= 2 THEN coalesce(s.s, 0) / (z.n * (z.n - 1) / 2) END AS value
  FROM (SELECT run_id, qid, count(*) AS n FROM top GROUP BY ALL) z
  LEFT JOIN (SELECT run_id, qid, sum(1 - fd / 2) AS s
             FROM (SELECT a.run_id, a.qid, a.position, b.position, min(a.rfrac + b.rfrac) AS fd
                   FROM il a JOIN il b ON a.run_id = b.run_id AND a.qid = b.qid
                     AND a.category = b.category AND a.position < b.position
                   GROUP BY ALL)
             GROUP BY ALL) s USING (run_id, qid))
"""


def _with_products(sql: str) -> str:
    from shelfrank.plans.catalog import PRODUCTS_SQL
    return PRODUCTS_SQL + ", " + sql.strip()[len("WITH "):]


POOL_RUNS_SQL = LISTS_SQL + """
SELECT topic AS qid, doc_id, CAST(count(DISTINCT run_id) AS BIGINT) AS n_runs,
       CAST(min(rank) AS INTEGER) AS best_rank
FROM lists WHERE rank <= 100 GROUP BY topic, doc_id
"""
RELATION_NDCG_SQL = LISTS_SQL + "SELECT * FROM relation"
AVERAGE_NDCG_SQL = LISTS_SQL + """
SELECT run_id, avg(value) FILTER (WHERE right(qid, 1) = 'C') AS complement,
       avg(value) FILTER (WHERE right(qid, 1) = 'S') AS substitute, avg(value) AS average,
       CAST(rank() OVER (ORDER BY round(avg(value), 12) DESC) AS INTEGER) AS position
FROM relation GROUP BY run_id
"""
POOL_NDCG_SQL = LISTS_SQL + "SELECT * FROM pool"
LABEL_AGREEMENT_SQL = LISTS_SQL + "SELECT * FROM agreement"
LIST_DIVERSITY_SQL = _with_products(LISTS_SQL + _PRODUCT_LEVELS_SQL + "SELECT * FROM diversity")
LABEL_DISTRIBUTION_SQL = """
SELECT code, count(*) AS n_pairs, count(*) / sum(count(*)) OVER () AS frac_pairs
FROM rec_judgments GROUP BY code
"""
REC_RUN_SCORING_SQL = _with_products(LISTS_SQL + _PRODUCT_LEVELS_SQL + """,
per_list AS (
  SELECT run_id, qid, 'nDCG_10' AS metric, value FROM relation
  UNION ALL SELECT run_id, qid, 'PoolNDCG_10', value FROM pool
  UNION ALL SELECT run_id, qid, 'agreement', kappa FROM agreement WHERE kappa IS NOT NULL
  UNION ALL SELECT run_id, qid, 'diversity', value FROM diversity WHERE value IS NOT NULL)
SELECT run_id, qid, metric, CAST(value AS DOUBLE) AS value FROM per_list
UNION ALL
SELECT run_id, 'all', metric, CAST(avg(value) AS DOUBLE) FROM per_list GROUP BY run_id, metric
""")
RUN_FILE_ROUNDTRIP_SQL = "SELECT run_id, qid, iter, doc_id, rank, score FROM run_rows"

VALIDATE_RUNS_SQL = LISTS_SQL.replace("WITH tagged AS", """WITH stopics AS (
  SELECT DISTINCT substr(s, 1, instr(s, chr(9)) - 1) AS qid
  FROM (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM topic_lines)
  WHERE s <> '' AND instr(s, chr(9)) > 0),
tagged AS""", 1) + """,
search AS (SELECT * FROM run_rows WHERE qid IN (SELECT qid FROM stopics)),
rec_stats AS (
  SELECT run_id, qid, list_type, count(*) AS n,
         count_if(iter NOT IN ('C', 'S')) AS bad_label, count(*) - count(DISTINCT doc_id) AS dups
  FROM tagged GROUP BY ALL),
present AS (SELECT DISTINCT run_id, topic, list_type FROM tagged),
both_lists AS (SELECT run_id, qid, rank, score FROM tagged
               UNION ALL SELECT run_id, qid, rank, score FROM search),
order_stats AS (
  SELECT run_id, qid, count(*) AS n, min(rank) AS lo, max(rank) AS hi,
         count(DISTINCT rank) AS nd, count_if(score > prev) AS rises
  FROM (SELECT *, lag(score IGNORE NULLS) OVER (PARTITION BY run_id, qid ORDER BY rank, score DESC NULLS LAST)
                    AS prev FROM both_lists)
  GROUP BY ALL),
rules AS (
  SELECT DISTINCT run_id, qid, 'unknown_qid' AS rule FROM run_rows
  WHERE (run_id, qid) NOT IN (SELECT (run_id, qid) FROM tagged)
    AND (run_id, qid) NOT IN (SELECT (run_id, qid) FROM search)
  UNION ALL
  SELECT run_id, qid, CASE list_type WHEN 'R' THEN 'r_size' WHEN 'C' THEN 'c_size'
                      ELSE 's_size' END
  FROM rec_stats WHERE n <> CASE list_type WHEN 'R' THEN 100 ELSE 10 END
  UNION ALL SELECT run_id, qid, 'r_label' FROM rec_stats WHERE list_type = 'R' AND bad_label > 0
  UNION ALL SELECT run_id, qid, 'repeat' FROM rec_stats WHERE dups > 0
  UNION ALL
  SELECT e.run_id, e.topic || e.list_type, 'missing_list'
  FROM (SELECT DISTINCT run_id, topic, unnest(['R', 'C', 'S']) AS list_type FROM present) e
  WHERE (e.run_id, e.topic, e.list_type) NOT IN (SELECT (run_id, topic, list_type) FROM present)
  UNION ALL
  SELECT run_id, qid, 'too_long' FROM search GROUP BY ALL HAVING count(*) > 100
  UNION ALL
  SELECT run_id, qid, 'repeat' FROM search GROUP BY ALL
  HAVING count(*) - count(DISTINCT doc_id) > 0
  UNION ALL
  SELECT run_id, qid, 'rank_order' FROM order_stats
  WHERE lo <> 1 OR hi <> n OR nd <> n OR rises > 0)
SELECT DISTINCT run_id, qid, rule FROM rules
"""

READ_REC_QUERIES_SQL = "SELECT qid, query_asin, description, product_title FROM rec_topics"

_CORATING_BASELINE = CORPUS_SQL + """,
raters AS (SELECT DISTINCT parent_asin AS asin, user_id FROM item_ratings),
sizes AS (SELECT asin, count(*) AS n FROM raters GROUP BY asin),
shared AS (
  SELECT q.asin AS query_asin, a.asin, count(*) AS n_shared
  FROM raters q JOIN raters a USING (user_id)
  WHERE q.asin IN (SELECT query_asin FROM rec_topics) AND a.asin IN (SELECT id FROM corpus) AND a.asin <> q.asin
  GROUP BY ALL),
ranked AS (
  SELECT s.*, n_shared / (x.n + y.n - n_shared) AS score,
         row_number() OVER (PARTITION BY query_asin ORDER BY n_shared / (x.n + y.n - n_shared) DESC, s.asin) AS rank
  FROM shared s JOIN sizes x ON x.asin = s.asin JOIN sizes y ON y.asin = s.query_asin),
gains AS (
  SELECT qid, asin, max(CASE WHEN code IN ('NR', 'UA') THEN 0 ELSE CAST(right(code, 1) AS INTEGER) + 1 END) AS gain
  FROM rec_judgments GROUP BY ALL),
listed AS (
  SELECT t.qid, CAST(rank AS INTEGER) AS rank, r.asin, n_shared, score, coalesce(gain, 0) AS gain
  FROM rec_topics t JOIN ranked r USING (query_asin) LEFT JOIN gains g ON g.qid = t.qid AND g.asin = r.asin
  WHERE rank <= 100)
"""
CORATING_BASELINE_SQL = _CORATING_BASELINE + "SELECT * FROM listed"
CORATING_NDCG_SQL = _CORATING_BASELINE + """,
ideal AS (
  SELECT qid, sum(gain / log2(p + 1)) AS idcg
  FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY gain DESC) AS p FROM gains) WHERE p <= 10 GROUP BY qid)
SELECT i.qid, CASE WHEN idcg > 0 THEN coalesce(sum(gain / log2(rank + 1)) FILTER (WHERE rank <= 10), 0) / idcg
              ELSE 0 END AS value
FROM ideal i LEFT JOIN listed l USING (qid) WHERE i.qid IN (SELECT qid FROM rec_topics) GROUP BY i.qid, idcg
"""
