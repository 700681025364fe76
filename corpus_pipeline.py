"""Prepare a corpus of documents for training, stage by stage.

Every stage takes (spark, docs, data_dir) and returns a DataFrame that is written as Parquet and
read again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import jobs, mixing, pii, quality, simhash
from shelfrank.session import job_dir
from shelfrank.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    It learns from the labelled documents among ``docs``; without any, all stay.
    """
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return (quality.score_quality(docs.select(COLUMNS), model, keep=COLUMNS)
            .where(F.col("score") >= jobs.ACCEPTED).select(COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    row = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicates(docs.select("doc_id", "text", row.alias("_row")), keep=("_row",))
    # One row per group, also if its id is repeated or missing.
    kept = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("group_print").agg(F.min("_row").alias("_row")).select("_row"))
    return (docs.select(*COLUMNS, row.alias("_row")).join(kept, "_row", "left_semi")
            .dropDuplicates(["_row", "doc_id"]).select(COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = pii.personal_data(docs.select(COLUMNS))
    spans = F.concat(*[F.col(f"pii_{kind.name}") for kind in pii.KINDS])
    return (found.withColumn("text", pii.mask_spans(F.col("text"), spans))
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return (mixing.mix_sources(docs, mixing.mixing_plan(docs), COLUMNS).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into token ids, which a model is trained on, with checksums beside them."""
    return jobs.tokens_of(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    docs, folder = read_table(spark, data_dir, "documents"), job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
