"""Product screening and co-rating counts.

Screening keeps products of eight categories that the labelled set knows, with enough
ratings and a long description. Co-ratings count, for each ordered pair of screened
products, the pairs of rating rows by one user.

Ratings are first reduced to (user, product, n). A pair of products rated by one user
then contributes ``n1 * n2``. Only one triangle (prod1 < prod2) is joined and summed,
and the result is mirrored. A user with very many products is paired block by block
across many tasks; no user is capped, so counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.pairs import BLOCK_ROWS, group_pair_join
from shelfrank.session import checkpoint_dir

# Categories considered for screening.
SCREEN_CATEGORIES = ("Electronics", "Health_and_Household", "Home_and_Kitchen",
                     "Cell_Phones_and_Accessories", "Office_Products", "Patio_Lawn_and_Garden",
                     "Sports_and_Outdoors", "Tools_and_Home_Improvement")
MIN_RATINGS = 10
DESC_OVER = 50


def screen_products(products: DataFrame, labeled: DataFrame, categories=SCREEN_CATEGORIES,
                    min_ratings: int = MIN_RATINGS, desc_over: int = DESC_OVER) -> DataFrame:
    """(prod_id, asin) of products passing every screen; NULLs fail."""
    known = labeled.where(F.col("product_id").isNotNull()).select("product_id")
    kept = products.where(F.col("category").isin(*categories)
                          & (F.col("rating_count") >= min_ratings)
                          & (F.col("desc_len") > desc_over))
    return (kept.join(known, kept["asin"] == known["product_id"], "left_semi")
            .select("prod_id", "asin"))


def screened_products(products: DataFrame, screened: DataFrame) -> DataFrame:
    """(category, asin) of the screened products."""
    return products.join(screened.select("prod_id"), "prod_id").select("category", "asin")


def _size_rank(df: DataFrame) -> DataFrame:
    # One row per category: a bounded table, so the single-task window is cheap.
    w = Window.orderBy(F.col("n_products").desc(), F.col("category"))
    return df.withColumn("rank_by_size", F.row_number().over(w))


def screened_category_stats(products: DataFrame, screened: DataFrame) -> DataFrame:
    """Per category: screened count, exact medians of description length and ratings."""
    rows = products.join(screened.select("prod_id"), "prod_id")
    stats = rows.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_products"),
        F.median(F.coalesce(F.col("desc_len"), F.lit(0))).cast("double").alias("desc_len"),
        F.median("rating_count").cast("double").alias("med_ratings"))
    return _size_rank(stats).select("category", "n_products", "desc_len", "med_ratings",
                                    "rank_by_size")


def user_product_counts(ratings: DataFrame, screened: DataFrame) -> DataFrame:
    """(user_id, prod_id, n): rating rows per user and screened product.

    The aggregation shuffles on both columns, so one very active user's ratings are
    spread over many tasks rather than sent to one.
    """
    joined = ratings.select("user_id", "parent_asin").join(
        screened.select("prod_id", F.col("asin").alias("parent_asin")), "parent_asin")
    return joined.groupBy("user_id", "prod_id").agg(F.count(F.lit(1)).alias("n"))


def corating_pairs_from_counts(counts: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Symmetric (prod1, prod2, n_corates) from (user_id, prod_id, n) rows.

    The counts are checkpointed once: both sides of the pairing and the count of
    each user's products read the stored table. Users with more than ``block_rows``
    products are paired block by block (``group_pair_join``).
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    a = counts.select("user_id", F.col("prod_id").alias("prod1"), F.col("n").alias("n1"))
    b = counts.select("user_id", F.col("prod_id").alias("prod2"), F.col("n").alias("n2"))
    upper = (group_pair_join(a, b, "user_id", block_rows)
             .where(F.col("prod1") < F.col("prod2"))
             .groupBy("prod1", "prod2")
             .agg(F.sum(F.col("n1") * F.col("n2")).alias("n_corates")))
    # Both orientations from one pass over the triangle (a union would compute it twice).
    both = F.explode(F.array(
        F.struct(F.col("prod1").alias("p1"), F.col("prod2").alias("p2")),
        F.struct(F.col("prod2").alias("p1"), F.col("prod1").alias("p2"))))
    return upper.select(both.alias("_o"), "n_corates").select(
        F.col("_o.p1").cast("bigint").alias("prod1"), F.col("_o.p2").cast("bigint").alias("prod2"),
        F.col("n_corates").cast("bigint"))


def corating_counts(ratings: DataFrame, screened: DataFrame) -> DataFrame:
    """Same-user rating pairs per ordered pair of different screened products."""
    return corating_pairs_from_counts(user_product_counts(ratings, screened))


def corating_category_stats(products: DataFrame, screened: DataFrame,
                            corates: DataFrame) -> DataFrame:
    """Screened category profile plus the median number of co-rated neighbours.

    Products without a neighbour stay out of that median.
    """
    neighbours = corates.groupBy(F.col("prod1").alias("prod_id")).agg(
        F.count(F.lit(1)).alias("n_neighbours"))
    rows = (products.join(screened.select("prod_id"), "prod_id")
            .join(neighbours, "prod_id", "left"))
    stats = rows.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_products"),
        F.median(F.coalesce(F.col("desc_len"), F.lit(0))).cast("double").alias("desc_len"),
        F.median("rating_count").cast("double").alias("med_ratings"),
        F.median("n_neighbours").cast("double").alias("med_corated"))
    return _size_rank(stats).select("category", "n_products", "desc_len", "med_ratings",
                                    "med_corated", "rank_by_size")
