"""Training-data jobs: usable examples, relationship edges, training topics and judgments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import catalog as cat
from shelfrank.operators import training as tr
from shelfrank.plans.catalog import corpus_of
from shelfrank.session import checkpoint_dir, job_dir
from shelfrank.sources import sinks
from shelfrank.sources.tables import Tables


def _usable(t: Tables) -> DataFrame:
    return tr.usable_examples(t.query_examples, cat.valid_product_ids(corpus_of(t)))


def _items(t: Tables, min_c: int = tr.MIN_COMPLEMENTS, min_s: int = tr.MIN_SUBSTITUTES):
    return tr.training_items(tr.relationship_counts(_usable(t)), min_c, min_s)


def valid_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.valid_product_ids(corpus_of(Tables(spark, data_dir)))


def usable_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _usable(Tables(spark, data_dir))


def query_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.query_label_counts(_usable(Tables(spark, data_dir)))


def mine_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.mine_relationships(_usable(Tables(spark, data_dir)))


def relationship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.relationship_counts(_usable(Tables(spark, data_dir)))


def training_items(spark: SparkSession, data_dir: str, min_c: int = tr.MIN_COMPLEMENTS,
                   min_s: int = tr.MIN_SUBSTITUTES) -> DataFrame:
    return _items(Tables(spark, data_dir), min_c, min_s)


def training_queries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training topics, also written to ``<out_dir>/queries.tsv.gz`` as lines without a header."""
    checkpoint_dir(spark)
    queries = tr.training_queries(_items(Tables(spark, data_dir))).checkpoint()
    sinks.write_tsv_lines(queries, f"{out_dir or job_dir(spark, 'training_queries')}/queries.tsv.gz",
                          ["qno", "ref_asin"], ["sort_key"])
    return queries


def training_qrels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training judgments, also written to ``<out_dir>/qrels.tsv.gz`` as lines without a header."""
    checkpoint_dir(spark)
    out_dir = out_dir or job_dir(spark, "training_qrels")
    # Stored, as they come from the whole corpus curation and are read for the items and the edges.
    sinks.write_parquet(_usable(Tables(spark, data_dir)), f"{out_dir}/usable_examples")
    usable = spark.read.parquet(f"{out_dir}/usable_examples")
    qrels = tr.training_qrels(tr.training_items(tr.relationship_counts(usable)), usable).checkpoint()
    sinks.write_tsv_lines(qrels, f"{out_dir}/qrels.tsv.gz",
                          ["qno", "iter", "tgt_asin", "rel"], tr.TRAINING_QRELS_FILE_ORDER)
    return qrels.select("qno", "iter", "tgt_asin", "rel")


def training_data_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        min_c: int = tr.MIN_COMPLEMENTS,
                        min_s: int = tr.MIN_SUBSTITUTES) -> DataFrame:
    """Whole training-data job; returns the training items read back from their table.

    Writes under ``out_dir``: ``items`` (Parquet), ``queries.tsv.gz`` (qno, ref_asin;
    sorted), ``qrels.tsv.gz`` (qno, iter, tgt_asin, rel; C topics then S topics by
    numeric id), ``usable_examples`` and ``label_counts`` (Parquet) and
    ``example_count`` (rows of the examples table, repeats counted). Outputs are
    replaced on rerun.
    """
    out_dir = out_dir or job_dir(spark, "training_data_build")
    t = Tables(spark, data_dir)
    examples = t.query_examples
    example_count = examples.agg(F.count(F.lit(1)).cast("bigint").alias("n_examples"))
    sinks.write_parquet(example_count, f"{out_dir}/example_count")
    # The usable examples come from the whole corpus curation; they are stored once
    # and every later step reads them back.
    sinks.write_parquet(_usable(t), f"{out_dir}/usable_examples")
    usable = spark.read.parquet(f"{out_dir}/usable_examples")
    items = tr.training_items(tr.relationship_counts(usable), min_c, min_s)
    sinks.write_parquet(tr.query_label_counts(usable), f"{out_dir}/label_counts")
    sinks.write_parquet(items, f"{out_dir}/items")
    items = spark.read.parquet(f"{out_dir}/items")
    sinks.write_tsv_lines(tr.training_queries(items), f"{out_dir}/queries.tsv.gz",
                          ["qno", "ref_asin"], ["sort_key"])
    sinks.write_tsv_lines(tr.training_qrels(items, usable), f"{out_dir}/qrels.tsv.gz",
                          ["qno", "iter", "tgt_asin", "rel"], tr.TRAINING_QRELS_FILE_ORDER)
    return items.select("q_id", "ref_asin", "C", "S", "I")


# Reference SQL (DuckDB, tables registered as views under their names). Tests compare
# the Spark jobs above with these statements.
def _with_corpus(sql: str) -> str:
    from shelfrank.plans.catalog import CORPUS_SQL
    return CORPUS_SQL + sql


USABLE_SQL = """,
usable AS (
  SELECT * FROM query_examples
  WHERE product_locale = 'us' AND product_id IN (SELECT id FROM corpus WHERE id IS NOT NULL))
"""

VALID_PRODUCT_IDS_SQL = _with_corpus(
    "SELECT DISTINCT id AS asin FROM corpus WHERE id IS NOT NULL")
USABLE_EXAMPLES_SQL = _with_corpus(USABLE_SQL + "SELECT * FROM usable")
QUERY_LABEL_COUNTS_SQL = _with_corpus(USABLE_SQL + """
SELECT query_id, query,
       nullif(count_if(esci_label = 'C'), 0) AS C, nullif(count_if(esci_label = 'E'), 0) AS E,
       nullif(count_if(esci_label = 'I'), 0) AS I, nullif(count_if(esci_label = 'S'), 0) AS S
FROM usable GROUP BY query_id, query
""")
