"""Catalog and corpus jobs over a folder of tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; whole jobs also take
an output folder (default: a new folder under the shared checkpoint folder) and
publish their side outputs there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import catalog as cat
from shelfrank.session import job_dir
from shelfrank.sources import files, sinks
from shelfrank.sources.named_files import csv_field, write_lines_by_name
from shelfrank.sources.tables import Tables


def corpus_of(t: Tables) -> DataFrame:
    return cat.corpus_rows(t.product_meta, t.labeled_catalog, t.market_catalog)


def products_of(t: Tables) -> DataFrame:
    """Latest record per product, numbered by ASIN."""
    return cat.assign_product_ids(t.product_meta)


def read_product_meta(spark: SparkSession, data_dir: str, categories=None) -> DataFrame:
    return cat.read_product_meta(Tables(spark, data_dir).product_meta, categories)


def validated_meta_records(spark: SparkSession, data_dir: str, strict: bool = False,
                           out_dir: str | None = None) -> DataFrame:
    """Valid metadata records; rejects are written to ``<out_dir>/rejects``."""
    out_dir = out_dir or job_dir(spark, "validated_meta_records")
    valid, rejects = cat.validated_meta_records(Tables(spark, data_dir).product_meta, strict)
    sinks.write_parquet(rejects, f"{out_dir}/rejects")
    return valid


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.build_catalog(Tables(spark, data_dir).product_meta)


def check_constraints(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.check_constraints(t.product_meta, t.query_examples, t.rec_judgments, strict)


def assign_product_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numbered products, written to ``<out_dir>/catalog`` by category and read back."""
    path = f"{out_dir or job_dir(spark, 'assign_product_ids')}/catalog"
    products = products_of(Tables(spark, data_dir))
    sinks.write_parquet(products, path, partition_by=["category"])
    return spark.read.schema(products.schema).parquet(path).select(products.columns)


def read_source_catalogs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both source catalogs, all locales, exported to their exchange formats and read from there.

    The labelled catalog is exchanged as Parquet, the market catalog as zstd-compressed CSV.
    """
    t, out_dir = Tables(spark, data_dir), out_dir or job_dir(spark, "read_source_catalogs")
    sinks.write_parquet(t.labeled_catalog, f"{out_dir}/labeled")
    columns = ["id", "title", "desc", "brand", "locale"]
    line = F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])
    write_lines_by_name(t.market_catalog.select(F.lit("market.csv.zst").alias("name"), line.alias("value")),
                        f"{out_dir}/market", header=",".join(columns), compression="zstd")
    return cat.source_catalogs(spark.read.schema(t.labeled_catalog.schema).parquet(f"{out_dir}/labeled"),
                               files.read_zstd_csv(spark, f"{out_dir}/market", columns))


def align_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.align_catalogs(t.labeled_catalog, t.market_catalog)


def merge_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.merge_catalogs(cat.align_catalogs(t.labeled_catalog, t.market_catalog))


def filter_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    merged = cat.merge_catalogs(cat.align_catalogs(t.labeled_catalog, t.market_catalog))
    return cat.filter_corpus(merged, t.product_meta)


def collect_product_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct product ids, written to ``<out_dir>/product_ids`` in ASIN order and read back."""
    path = f"{out_dir or job_dir(spark, 'collect_product_ids')}/product_ids"
    sinks.write_parquet(cat.collect_product_ids(Tables(spark, data_dir).product_meta).orderBy("asin"), path)
    return spark.read.parquet(path)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_stats(cat.build_catalog(Tables(spark, data_dir).product_meta))


def latest_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.latest_product_records(t.product_meta, corpus_of(t))


def number_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    candidates = t.rec_topics.select(F.col("query_asin").alias("asin"),
                                     F.col("description").alias("product_type"))
    return cat.number_queries(candidates, corpus_of(t))


def corpus_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole corpus curation; returns the published corpus read back from its file.

    Writes under ``out_dir``: ``catalog`` (products with prod_id, Parquet partitioned by
    category), ``product_ids`` (zstd Parquet sorted by asin), ``constraints`` (the
    report, non-strict) and ``corpus`` (gzip JSON lines keeping NULL fields). Every
    output is replaced on rerun.
    """
    out_dir = out_dir or job_dir(spark, "corpus_build")
    t = Tables(spark, data_dir)
    meta = t.product_meta
    sinks.write_parquet(cat.assign_product_ids(meta), f"{out_dir}/catalog",
                        partition_by=["category"])
    sinks.write_parquet(cat.collect_product_ids(meta).orderBy("asin"), f"{out_dir}/product_ids")
    sinks.write_parquet(cat.check_constraints(meta, t.query_examples, t.rec_judgments),
                        f"{out_dir}/constraints")
    corpus = corpus_of(t)
    sinks.write_json_lines(corpus, f"{out_dir}/corpus")
    return spark.read.schema(", ".join(f"`{c}` string" for c in cat.CORPUS_COLUMNS)).json(
        f"{out_dir}/corpus")


# Reference SQL (DuckDB, tables registered as views under their names). Tests compare
# the Spark jobs above with these statements.
CATALOG_ROWS_SQL = """
WITH catalog AS (
  SELECT DISTINCT regexp_extract(source_file, '^meta_(.*)\\.jsonl\\.zst$', 1) AS category,
         parent_asin AS asin, title, categories AS cat_list,
         CAST(len(description) AS INTEGER) AS n_desc_entries,
         CAST(length(description[1]) AS INTEGER) AS desc_len,
         rating_number AS rating_count
  FROM product_meta WHERE parent_asin IS NOT NULL)
"""

BUILD_CATALOG_SQL = CATALOG_ROWS_SQL + "SELECT * FROM catalog"

PRODUCTS_SQL = """
WITH latest AS (
  SELECT * FROM product_meta WHERE parent_asin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY line_seq DESC) = 1),
products AS (
  SELECT row_number() OVER (ORDER BY parent_asin) AS prod_id, parent_asin AS asin,
         regexp_extract(source_file, '^meta_(.*)\\.jsonl\\.zst$', 1) AS category, title,
         categories AS cat_list, CAST(len(description) AS INTEGER) AS n_desc_entries,
         CAST(length(description[1]) AS INTEGER) AS desc_len, rating_number AS rating_count
  FROM latest)
"""

ASSIGN_PRODUCT_IDS_SQL = PRODUCTS_SQL + "SELECT * FROM products"

ALIGNED_SQL = """
WITH aligned AS (
  SELECT 'labeled' AS source, product_id AS id, product_title AS title,
         product_description AS "desc", product_brand AS brand, product_bullet_point
  FROM labeled_catalog WHERE product_locale = 'us'
  UNION ALL
  SELECT 'market', id, title, "desc", brand, CAST(NULL AS VARCHAR)
  FROM market_catalog WHERE locale = 'US'),
merged AS (
  SELECT * FROM aligned WHERE id IS NOT NULL AND source = 'labeled'
  UNION ALL
  SELECT * FROM aligned m WHERE id IS NOT NULL AND source = 'market'
    AND NOT EXISTS (SELECT 1 FROM aligned l WHERE l.source = 'labeled' AND l.id = m.id))
"""

READ_SOURCE_CATALOGS_SQL = """
SELECT 'labeled' AS source, product_id AS id, product_title AS title, product_description AS "desc",
       product_brand AS brand, product_bullet_point, product_locale AS locale
FROM labeled_catalog
UNION ALL
SELECT 'market', id, title, "desc", brand, NULL, locale FROM market_catalog
"""
ALIGN_CATALOGS_SQL = ALIGNED_SQL + "SELECT * FROM aligned"
MERGE_CATALOGS_SQL = ALIGNED_SQL + "SELECT * FROM merged"

CORPUS_SQL = ALIGNED_SQL + """,
catalog AS (
  SELECT regexp_extract(source_file, '^meta_(.*)\\.jsonl\\.zst$', 1) AS category,
         parent_asin AS asin, length(description[1]) AS desc_len
  FROM product_meta WHERE parent_asin IS NOT NULL),
filtered AS (
  SELECT * FROM merged WHERE id IN (
    SELECT asin FROM catalog
    WHERE category IN ('Electronics', 'Home_and_Kitchen', 'Sports_and_Outdoors')
      AND desc_len > 50)),
corpus AS (SELECT id, title, "desc", brand, product_bullet_point FROM filtered)
"""

FILTER_CORPUS_SQL = CORPUS_SQL + "SELECT * FROM filtered"
CORPUS_BUILD_SQL = CORPUS_SQL + "SELECT * FROM corpus"

COLLECT_PRODUCT_IDS_SQL = """
SELECT DISTINCT regexp_extract(source_file, '^meta_(.*)\\.jsonl\\.zst$', 1) AS category,
       parent_asin AS asin, rating_number AS rating_count
FROM product_meta WHERE parent_asin IS NOT NULL
"""

CATEGORY_STATS_SQL = CATALOG_ROWS_SQL + """
SELECT category, count(asin) AS n_products, median(n_desc_entries)::DOUBLE AS dc,
       median(coalesce(desc_len, 0))::DOUBLE AS dlen, median(rating_count)::DOUBLE AS med_ratings
FROM catalog GROUP BY category
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'asin_null' AS rule, count_if(parent_asin IS NULL) AS n_violations FROM product_meta
UNION ALL SELECT 'title_null', count_if(title IS NULL) FROM product_meta
UNION ALL SELECT 'asin_repeated', count(*) FROM (
  SELECT parent_asin FROM product_meta WHERE parent_asin IS NOT NULL
  GROUP BY parent_asin HAVING count(*) > 1)
UNION ALL SELECT 'asin_multi_category', count(*) FROM (
  SELECT parent_asin FROM product_meta WHERE parent_asin IS NOT NULL
  GROUP BY parent_asin HAVING count(DISTINCT source_file) > 1)
UNION ALL SELECT 'esci_label_domain',
  count_if(esci_label IS NULL OR esci_label NOT IN ('E', 'S', 'C', 'I')) FROM query_examples
UNION ALL SELECT 'code_domain',
  count_if(code IS NULL OR code NOT IN ('C0', 'C1', 'C2', 'S0', 'S1', 'S2', 'NR', 'UA'))
  FROM rec_judgments
"""

READ_PRODUCT_META_SQL = """
SELECT line_seq, regexp_extract(source_file, '^meta_(.*)\\.jsonl\\.zst$', 1) AS category,
       parent_asin, title, rating_number
FROM product_meta
"""

VALIDATED_META_RECORDS_SQL = """
SELECT line_seq, parent_asin, title,
       CAST(len(coalesce(description, [])) AS INTEGER) AS n_description,
       CAST(len(coalesce(features, [])) AS INTEGER) AS n_features,
       CAST(len(coalesce(categories, [])) AS INTEGER) AS n_categories,
       CAST(len(coalesce(images, [])) AS INTEGER) AS n_images,
       CAST(len(json_keys(coalesce(details, '{}'))) AS INTEGER) AS n_details
FROM product_meta WHERE parent_asin IS NOT NULL AND title IS NOT NULL
"""

LATEST_PRODUCT_RECORDS_SQL = CORPUS_SQL + """
SELECT parent_asin, line_seq, title,
       regexp_extract(source_file, '^meta_(.*)\\.jsonl\\.zst$', 1) AS category,
       CAST(len(coalesce(features, [])) AS INTEGER) AS n_features
FROM product_meta
WHERE parent_asin IS NOT NULL
  AND source_file IN ('meta_Electronics.jsonl.zst', 'meta_Home_and_Kitchen.jsonl.zst',
                      'meta_Sports_and_Outdoors.jsonl.zst')
  AND parent_asin IN (SELECT id FROM corpus)
QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY line_seq DESC) = 1
"""

NUMBER_QUERIES_SQL = CORPUS_SQL + """
SELECT row_number() OVER (ORDER BY t.query_asin) AS qid, t.query_asin AS asin,
       t.description AS product_type, c.title
FROM rec_topics t JOIN corpus c ON c.id = t.query_asin
"""
