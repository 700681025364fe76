"""Catalog curation: metadata records to catalog rows, source catalogs to the corpus.

The metadata table has one row per source record (``line_seq`` orders records, later
wins). The catalog is one row per distinct record; the product table keeps each
product's latest record and numbers the products by ASIN. The corpus is the merge of
two product catalogs, kept where the catalog shows a long description in a target
category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbering import dense_number
from shelfrank.functions.text import category_of_meta_file, meta_file_of_category

# Categories whose products may enter the corpus.
CORPUS_CATEGORIES = ("Electronics", "Home_and_Kitchen", "Sports_and_Outdoors")
# Minimum length (exclusive) of the first description paragraph for the corpus.
CORPUS_DESC_OVER = 50
# The labelled examples' label alphabet and the assessors' judgment codes.
ESCI_LABELS = ("E", "S", "C", "I")
JUDGMENT_CODES = ("C0", "C1", "C2", "S0", "S1", "S2", "NR", "UA")

CATALOG_COLUMNS = ["category", "asin", "title", "cat_list", "n_desc_entries", "desc_len",
                   "rating_count"]
CORPUS_COLUMNS = ["id", "title", "desc", "brand", "product_bullet_point"]


def read_product_meta(meta: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Metadata rows of all, or of the named, categories with the category column.

    The category filter is written on ``source_file`` so that it reaches the scan.
    """
    if categories is not None:
        meta = meta.where(F.col("source_file").isin(
            [meta_file_of_category(c) for c in categories]))
    return meta.select("line_seq", category_of_meta_file(F.col("source_file")).alias("category"),
                       "parent_asin", "title", "rating_number")


def validated_meta_records(meta: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split metadata records into valid rows and rejects.

    A record needs an id and a title. Missing optional lists default to empty, missing
    details to the empty object, and the counts are taken after defaulting. Returns
    ``(valid, rejects)``; rejects carry ``line_seq`` and ``reason``. In strict mode the
    valid rows fail the job at the first invalid record they meet.
    """
    reason = (F.when(F.col("parent_asin").isNull(), F.lit("parent_asin_null"))
              .when(F.col("title").isNull(), F.lit("title_null")))
    tagged = meta.withColumn("_reason", reason)
    empty = F.array().cast("array<string>")
    details = F.coalesce(F.col("details"), F.lit("{}"))
    valid = tagged
    if strict:
        valid = valid.withColumn("_check", F.when(
            F.col("_reason").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid metadata record at line_seq "),
                                   F.col("line_seq").cast("string"), F.lit(": "),
                                   F.col("_reason")))))
        valid = valid.where(F.col("_check").isNull())
    valid = valid.where(F.col("_reason").isNull()).select(
        "line_seq", "parent_asin", "title",
        F.size(F.coalesce("description", empty)).alias("n_description"),
        F.size(F.coalesce("features", empty)).alias("n_features"),
        F.size(F.coalesce("categories", empty)).alias("n_categories"),
        F.size(F.coalesce("images", F.array().cast(meta.schema["images"].dataType)))
        .alias("n_images"),
        F.coalesce(F.size(F.json_object_keys(details)), F.lit(0)).alias("n_details"))
    rejects = tagged.where(F.col("_reason").isNotNull()).select(
        "line_seq", F.col("_reason").alias("reason"))
    return valid, rejects


CATALOG_COLUMNS = ["category", "asin", "title", "cat_list", "n_desc_entries", "desc_len",
                   "rating_count"]


def _catalog_projection() -> list[Column]:
    desc = F.col("description")
    return [category_of_meta_file(F.col("source_file")).alias("category"),
            F.col("parent_asin").alias("asin"),
            F.col("title"),
            F.col("categories").alias("cat_list"),
            F.when(desc.isNotNull(), F.size(desc)).alias("n_desc_entries"),
            F.char_length(F.try_element_at(desc, F.lit(1))).alias("desc_len"),
            F.col("rating_number").alias("rating_count")]


def build_catalog(meta: DataFrame) -> DataFrame:
    """One row per distinct catalog record (records without an id are left out)."""
    return (meta.where(F.col("parent_asin").isNotNull())
            .select(*_catalog_projection())
            .distinct())


def latest_records(meta: DataFrame, key: str = "parent_asin") -> DataFrame:
    """The record with the largest ``line_seq`` per non-NULL ``key``.

    ``max_by`` aggregates map-side, so a product with very many records never lands
    whole in one task.
    """
    cols = [c for c in meta.columns if c != key]
    picked = (meta.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.col("line_seq")).alias("_r")))
    return picked.select(key, *[F.col("_r")[c].alias(c) for c in cols])


def latest_products(meta: DataFrame, asins: DataFrame | None = None) -> DataFrame:
    """Catalog rows of each product's latest record, without numbering.

    ``asins`` (column ``asin``) restricts the products before the aggregation, so only
    their records are grouped.
    """
    if asins is not None:
        meta = meta.join(asins.select(F.col("asin").alias("parent_asin")), "parent_asin",
                         "left_semi")
    # The projection reads one record only, so it is applied before the aggregation:
    # descriptions, images and details never cross the shuffle.
    narrow = meta.select("line_seq", *_catalog_projection())
    return latest_records(narrow, key="asin").select(*CATALOG_COLUMNS)


def assign_product_ids(meta: DataFrame) -> DataFrame:
    """Products (latest record per ASIN) numbered 1..n by ASIN as ``prod_id``."""
    latest = latest_products(meta)
    numbered = dense_number(latest, ["asin"], "prod_id")
    return numbered.select("prod_id", "asin", "category", "title", "cat_list",
                           "n_desc_entries", "desc_len", "rating_count")


def collect_product_ids(meta: DataFrame) -> DataFrame:
    """Distinct (category, asin, rating_count) triples of records with an id."""
    return (meta.where(F.col("parent_asin").isNotNull())
            .select(category_of_meta_file(F.col("source_file")).alias("category"),
                    F.col("parent_asin").alias("asin"),
                    F.col("rating_number").alias("rating_count"))
            .distinct())


def check_constraints(meta: DataFrame, examples: DataFrame, judgments: DataFrame,
                      strict: bool = False) -> DataFrame:
    """Violation counts of the catalog and label constraints, one row per rule.

    Rules: ``asin_null``, ``title_null``, ``asin_repeated`` (ids on several records),
    ``asin_multi_category`` (ids under several files), ``esci_label_domain`` and
    ``code_domain``. Strict mode raises when any count is above zero.
    """
    # One scan of the metadata serves all four record rules; records without an id form
    # one group, which partial aggregation combines before the shuffle.
    has_id = F.col("parent_asin").isNotNull()
    record_rules = (meta.groupBy("parent_asin")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.count_distinct("source_file").alias("n_files"),
                         F.count_if(F.col("title").isNull()).alias("n_untitled"))
                    .agg(F.sum(F.when(~has_id, F.col("n"))).alias("asin_null"),
                         F.sum("n_untitled").alias("title_null"),
                         F.count_if(has_id & (F.col("n") > 1)).alias("asin_repeated"),
                         F.count_if(has_id & (F.col("n_files") > 1))
                         .alias("asin_multi_category")))
    label_rule = examples.agg(F.count_if(~F.coalesce(
        F.col("esci_label").isin(*ESCI_LABELS), F.lit(False))).alias("esci_label_domain"))
    code_rule = judgments.agg(F.count_if(~F.coalesce(
        F.col("code").isin(*JUDGMENT_CODES), F.lit(False))).alias("code_domain"))

    def long(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "rule", "n_violations").select(
            "rule", F.coalesce(F.col("n_violations"), F.lit(0)).cast("bigint")
            .alias("n_violations"))

    report = (long(record_rules).unionByName(long(label_rule))
              .unionByName(long(code_rule)))
    if strict:
        broken = [r["rule"] for r in report.where(F.col("n_violations") > 0).collect()]
        if broken:
            raise ValueError(f"constraint violations: {', '.join(sorted(broken))}")
    return report


def source_catalogs(labeled: DataFrame, market: DataFrame) -> DataFrame:
    """Both source catalogs on the corpus columns, tagged by source, with their locale.

    Columns are mapped by name; the market catalog has no bullet points.
    """
    lab = labeled.select(
        F.lit("labeled").alias("source"), F.col("product_id").alias("id"),
        F.col("product_title").alias("title"), F.col("product_description").alias("desc"),
        F.col("product_brand").alias("brand"), "product_bullet_point",
        F.col("product_locale").alias("locale"))
    mkt = market.select(
        F.lit("market").alias("source"), "id", "title", "desc", "brand",
        F.lit(None).cast("string").alias("product_bullet_point"), "locale")
    return lab.unionByName(mkt)


def align_catalogs(labeled: DataFrame, market: DataFrame, labeled_locale: str = "us",
                   market_locale: str = "US") -> DataFrame:
    """The US rows of both source catalogs on the corpus columns."""
    return source_catalogs(labeled.where(F.col("product_locale") == labeled_locale),
                           market.where(F.col("locale") == market_locale)).drop("locale")


def merge_catalogs(aligned: DataFrame) -> DataFrame:
    """All labelled rows plus the market rows whose id the labelled set lacks."""
    rows = aligned.where(F.col("id").isNotNull())
    labeled = rows.where(F.col("source") == "labeled")
    market = rows.where(F.col("source") == "market")
    extra = market.join(labeled.select("id"), "id", "left_anti")
    return labeled.unionByName(extra.select(*labeled.columns))


def described_product_ids(meta: DataFrame, categories=CORPUS_CATEGORIES,
                          desc_over: int = CORPUS_DESC_OVER) -> DataFrame:
    """Ids of metadata records in the categories with a long first description (may repeat)."""
    files = [meta_file_of_category(c) for c in categories]
    return (meta.where(F.col("source_file").isin(files)
                       & (F.char_length(F.try_element_at("description", F.lit(1))) > desc_over))
            .select(F.col("parent_asin").alias("asin")))


def filter_corpus(merged: DataFrame, meta: DataFrame, categories=CORPUS_CATEGORIES,
                  desc_over: int = CORPUS_DESC_OVER) -> DataFrame:
    """Merged rows whose id has a metadata record in a target category with a long description."""
    eligible = described_product_ids(meta, categories, desc_over)
    return merged.join(eligible, merged["id"] == eligible["asin"], "left_semi")


def corpus_rows(meta: DataFrame, labeled: DataFrame, market: DataFrame) -> DataFrame:
    """The published corpus: filtered merged rows without the source column."""
    merged = merge_catalogs(align_catalogs(labeled, market))
    return filter_corpus(merged, meta).select(*CORPUS_COLUMNS)


def valid_product_ids(corpus: DataFrame) -> DataFrame:
    """Distinct non-NULL corpus ids, the products training examples may use."""
    return corpus.where(F.col("id").isNotNull()).select(F.col("id").alias("asin")).distinct()


def category_stats(catalog: DataFrame) -> DataFrame:
    """Per category: product count and exact medians of the description statistics.

    ``median`` keeps a count per distinct value, and these are small integers, so the
    aggregation stays small however large a category is.
    """
    return (catalog.groupBy("category")
            .agg(F.count("asin").alias("n_products"),
                 F.median("n_desc_entries").alias("dc"),
                 F.median(F.coalesce(F.col("desc_len"), F.lit(0))).alias("dlen"),
                 F.median("rating_count").alias("med_ratings"))
            .select("category", F.col("n_products").cast("bigint"),
                    F.col("dc").cast("double"), F.col("dlen").cast("double"),
                    F.col("med_ratings").cast("double")))


def latest_corpus_records(meta: DataFrame, corpus: DataFrame,
                          categories=CORPUS_CATEGORIES) -> DataFrame:
    """Latest metadata record per corpus product, from the corpus category files only."""
    files = [meta_file_of_category(c) for c in categories]
    ids = valid_product_ids(corpus)
    rows = (meta.where(F.col("source_file").isin(files) & F.col("parent_asin").isNotNull())
            .join(ids, meta["parent_asin"] == ids["asin"], "left_semi"))
    return latest_records(rows)


def latest_product_records(meta: DataFrame, corpus: DataFrame) -> DataFrame:
    """Summary of each corpus product's latest record."""
    latest = latest_corpus_records(
        meta.select("parent_asin", "line_seq", "title", "source_file", "features"), corpus)
    return latest.select("parent_asin", "line_seq", "title",
                         category_of_meta_file(F.col("source_file")).alias("category"),
                         F.size(F.coalesce("features", F.array().cast("array<string>")))
                         .alias("n_features"))


def number_queries(candidates: DataFrame, corpus: DataFrame) -> DataFrame:
    """Candidate topic products found in the corpus, numbered 1..n by ASIN as ``qid``.

    ``candidates`` has ``asin`` and ``product_type``; one output row per matching
    corpus row.
    """
    matched = candidates.join(corpus.select(F.col("id").alias("asin"), "title"), "asin")
    numbered = dense_number(matched, ["asin"], "qid")
    return numbered.select("qid", "asin", "product_type", "title")
