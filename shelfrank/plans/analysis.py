"""Run-analysis jobs over the per-query evaluation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import analysis as an
from shelfrank.operators import catalog as cat
from shelfrank.session import job_dir
from shelfrank.sources import sinks
from shelfrank.sources.tables import Tables
from shelfrank.sources.text_files import run_metric_lines as parse_metric_lines


def _lines(t: Tables) -> DataFrame:
    return parse_metric_lines(t.eval_reports)


def run_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(Tables(spark, data_dir))


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.pivot_metrics(_lines(Tables(spark, data_dir)))


def metric_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.metric_names(_lines(Tables(spark, data_dir)))


def select_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.select_metric(_lines(Tables(spark, data_dir)))


def _topic_products(t: Tables) -> DataFrame:
    """Latest catalog rows of the topics' reference products."""
    return cat.latest_products(t.product_meta, t.rec_topics.selectExpr("query_asin AS asin"))


def _ndcg_by_category(t: Tables) -> DataFrame:
    return an.ndcg_by_category(an.select_metric(_lines(t)), t.rec_topics, _topic_products(t))


def ndcg_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ndcg_by_category(Tables(spark, data_dir))


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.metric_summary(an.select_metric(_lines(Tables(spark, data_dir))))


def compare_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean difference, wins and significance for every two teams, per metric and version."""
    return an.compare_systems(_lines(Tables(spark, data_dir)))


def run_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole run-analysis job; returns the bootstrap summary read back from its table.

    Writes under ``out_dir`` (Parquet): ``label_distribution``, ``metric_names``,
    ``pivot_metrics``, ``ndcg_by_category``, ``category_summary`` (NDCG means by
    category, team and ranking) and ``metric_summary``. The parsed lines are written
    once and every table reads them back.
    """
    out_dir = out_dir or job_dir(spark, "run_analysis")
    t = Tables(spark, data_dir)
    sinks.write_parquet(an.label_distribution(t.rec_judgments), f"{out_dir}/label_distribution")
    sinks.write_parquet(_lines(t), f"{out_dir}/metric_lines")
    lines = spark.read.parquet(f"{out_dir}/metric_lines")
    sinks.write_parquet(an.metric_names(lines), f"{out_dir}/metric_names")
    sinks.write_parquet(an.pivot_metrics(lines), f"{out_dir}/pivot_metrics")
    selected = an.select_metric(lines)
    by_category = an.ndcg_by_category(selected, t.rec_topics, _topic_products(t))
    sinks.write_parquet(by_category, f"{out_dir}/ndcg_by_category")
    by_category = spark.read.parquet(f"{out_dir}/ndcg_by_category")
    category_values = by_category.selectExpr("line_id", "'NDCG' AS measure", "category", "team",
                                             "Ranking", "NDCG AS value")
    sinks.write_parquet(an.metric_summary(category_values, ["category"]),
                        f"{out_dir}/category_summary")
    sinks.write_parquet(an.metric_summary(selected), f"{out_dir}/metric_summary")
    return spark.read.parquet(f"{out_dir}/metric_summary")


# Reference SQL (DuckDB, tables registered as views under their names). Tests compare
# the Spark jobs above with these statements. The bootstrap bounds are random, so
# only n and the mean of the summaries have exact statements.
METRIC_LINES_SQL = r"""
WITH fields AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM eval_reports WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''),
metric_lines AS (
  SELECT line_id, f[1] AS team, f[2] AS version, f[3] AS query, f[4] AS metric,
         TRY_CAST(f[5] AS DOUBLE) AS value
  FROM fields WHERE len(f) = 5),
selected AS (
  SELECT line_id, team, CASE WHEN version = 'related' THEN 'pool' ELSE version END AS "Ranking",
         query,
         CASE WHEN metric IN ('PoolNDCG_10', 'nDCG_10') THEN 'NDCG'
              WHEN metric = 'agreement' THEN 'Kappa' WHEN metric = 'diversity' THEN 'ILS' END
           AS measure, value
  FROM metric_lines
  WHERE query <> 'all' AND metric IN ('PoolNDCG_10', 'nDCG_10', 'agreement', 'diversity'))
"""

RUN_METRIC_LINES_SQL = METRIC_LINES_SQL + "SELECT * FROM metric_lines"
PIVOT_METRICS_SQL = METRIC_LINES_SQL + """
SELECT team, version, query,
       max(value) FILTER (WHERE metric = 'PoolNDCG_10') AS "PoolNDCG_10",
       max(value) FILTER (WHERE metric = 'agreement') AS agreement,
       max(value) FILTER (WHERE metric = 'nDCG_10') AS "nDCG_10",
       max(value) FILTER (WHERE metric = 'diversity') AS diversity
FROM metric_lines WHERE query <> 'all' GROUP BY team, version, query
"""
METRIC_NAMES_SQL = METRIC_LINES_SQL + "SELECT DISTINCT metric FROM metric_lines"
SELECT_METRIC_SQL = METRIC_LINES_SQL + """
SELECT line_id, team, "Ranking", query, measure, value FROM selected
"""


def _with_products(sql: str) -> str:
    from shelfrank.plans.catalog import PRODUCTS_SQL
    return PRODUCTS_SQL + ", " + sql.strip()[len("WITH "):]


NDCG_BY_CATEGORY_SQL = _with_products(METRIC_LINES_SQL + """
SELECT s.line_id, p.category, s.team, s."Ranking", s.query, s.value AS "NDCG"
FROM selected s
JOIN rec_topics t ON t.qid = substr(s.query, 1, length(s.query) - 1)
JOIN products p ON p.asin = t.query_asin
WHERE s.measure = 'NDCG' AND p.category IS NOT NULL
""")
METRIC_SUMMARY_MEANS_SQL = METRIC_LINES_SQL + """
SELECT measure, team, CASE WHEN measure = 'Kappa' THEN NULL ELSE "Ranking" END AS "Ranking",
       count(value) AS n, avg(value) AS mean,
       stddev_pop(value) AS sd
FROM selected WHERE value IS NOT NULL GROUP BY ALL
"""

# All but the p-value, for which the database has no distribution.
COMPARE_SYSTEMS_SQL = METRIC_LINES_SQL + """,
cells AS (
  SELECT metric, version, query, team, max(value) AS value FROM metric_lines
  WHERE query <> 'all' AND metric IN ('PoolNDCG_10', 'nDCG_10', 'agreement', 'diversity')
  GROUP BY ALL HAVING isfinite(max(value)))
SELECT a.metric, a.version, a.team AS team_a, b.team AS team_b, count(*) AS n, avg(a.value - b.value) AS mean_diff,
       count(*) FILTER (WHERE a.value > b.value) AS higher_a, count(*) FILTER (WHERE a.value < b.value) AS higher_b
FROM cells a JOIN cells b USING (metric, version, query) WHERE a.team < b.team
GROUP BY a.metric, a.version, a.team, b.team
"""
