"""Jobs of (spark, data_dir) over the tables of documents, vectors and pages, one per operator.

Each runs its operator over the whole table and returns one row per row of it. Spans, token
ids and the like are condensed to counts and checksums, which is what a data team compares
between runs; the operators themselves return them in full.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import (
    bpe, main_text, mixing, pii, quality, search, secrets, sharding, simhash, sketch, toxicity, vector_codes,
)
from shelfrank.llm.labelled import id_remainder
from shelfrank.sources.tables import read_table

SHARDS = 8
ACCEPTED = 0.3                      # score from which a document is predicted to have label 1
VOCABULARY = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to eight shards by their id."""
    return sharding.assign_shards(documents(spark, data_dir), SHARDS)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that their sources' shares of the words meet the weights."""
    docs = documents(spark, data_dir)
    mixed = mixing.mix_sources(docs.withColumn("size", mixing.word_count(F.col("text"))),
                               mixing.mixing_plan(docs), ["doc_id", "size"])
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def _held_out(modulus: int, fold: int) -> Column:
    return id_remainder("doc_id", modulus) == fold


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs, held_out = documents(spark, data_dir), _held_out(4, 2)
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    docs, held_out = documents(spark, data_dir), _held_out(5, 0)
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (quality.score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, and where it stands."""
    found = pii.personal_data(documents(spark, data_dir).select("doc_id", "text"))
    listed = lambda kinds: F.array_join(F.filter(
        F.array(*[pii.span_list(F.col(f"pii_{k.name}")) for k in kinds]), lambda s: s != ""), ",")
    return (found.select("doc_id",
                         *[F.size(f"pii_{k.name}").cast("long").alias(f"n_{k.name}") for k in pii.BASE_KINDS],
                         listed(pii.BASE_KINDS).alias("base"), listed(pii.MORE_KINDS).alias("more"))
            .select("doc_id", *[f"n_{k.name}" for k in pii.BASE_KINDS],
                    F.sha2("base", 256).alias("base_sha256"),
                    F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("more", F.lit(""))).alias("spans")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of those in plain sight, and where all stand."""
    found = secrets.secret_spans(documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def search_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like every fiftieth one, by BM25 over all its words."""
    docs = documents(spark, data_dir)
    return search.similar_documents(docs, docs.where("doc_id % 50 = 0"))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file, in ``tokenizer_dir`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again."""
    return tokens_of(documents(spark, data_dir), tokenizer_dir).drop("ids")


def tokens_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids, their number and checksum, and checksum of what they decode to."""
    coded = bpe.encode_texts(docs, bpe.read_ranks(tokenizer_path(tokenizer_dir)), decode=True)
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return sketch.edited_fingerprints(documents(spark, data_dir))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every vector, and how far the vectors are from what their codes stand for."""
    vectors = read_table(spark, data_dir, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    listed = ",".join(str(x) for book in books for x in book.ravel().tolist())
    coded = vector_codes.with_label_error(vector_codes.encode_vectors(vectors, books, keep=("vec_id", "label")))
    return coded.select("vec_id", F.array_join(F.transform("code", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "").alias("code"),
                        "error", "label_error", F.lit(sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
