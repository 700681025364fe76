"""Readers for the Parquet tables the jobs start from.

A data folder holds one ``<name>.parquet`` per table. Reads name their columns so
that Parquet scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "product_meta": ["line_seq", "source_file", "parent_asin", "title", "categories",
                     "description", "features", "rating_number", "images", "details"],
    "labeled_catalog": ["product_id", "product_title", "product_description",
                        "product_bullet_point", "product_brand", "product_locale"],
    "market_catalog": ["id", "title", "desc", "brand", "locale"],
    "query_examples": ["example_id", "query_id", "query", "product_id", "product_locale",
                       "esci_label"],
    "item_ratings": ["user_id", "parent_asin", "rating", "timestamp", "source_file"],
    "collection_docs": ["doc_id", "title", "contents"],
    "collection_categories": ["doc_id", "category"],
    "topic_lines": ["line_no", "line"],
    "search_judgments": ["qid", "iter", "doc_id", "rel"],
    "search_aspects": ["qid", "doc_id", "aspect"],
    "search_submissions": ["run_id", "qid", "reformulated_query", "doc_id", "rank", "score"],
    "rec_topics": ["qid", "query_asin", "description", "product_title"],
    "rec_judgments": ["qid", "iter", "asin", "code"],
    "run_rows": ["run_id", "qid", "iter", "doc_id", "rank", "score"],
    "eval_reports": ["line_id", "file_name", "line"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its known columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).product_meta``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
