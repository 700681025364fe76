import os

from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm import bpe, jobs


def test_every_stage_takes_odd_rows(spark, data_root, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    extra = spark.createDataFrame([(None, None, None, None, None), (None, "a b c d e f", "en", None, 11),
                                   (10**15 + 1, "mail me at a@b.example now", "en", "s", 1)], docs.schema)
    docs = docs.unionByName(extra).withColumn("component_id", F.lit("clash")).withColumn("score", F.lit("clash"))
    for table in (docs, docs.limit(0)):
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, table, os.path.join(data_root, "odd"))
            if number < len(corpus_pipeline.STAGES) - 1:
                assert out.columns == corpus_pipeline.COLUMNS
            path = str(tmp_path / f"{name}-{table is docs}-{number}-{id(table)}")
            out.write.parquet(path)
            table = spark.read.parquet(path)


def test_stages_decide(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, folder).select("doc_id").join(labels, "doc_id")
    clean, junk = (labels.where(F.col("quality") == q).count() for q in (1, 0))
    assert good.where("quality = 1").count() > 0.98 * clean and good.where("quality = 0").count() < 0.1 * junk
    once = stages["near_duplicates"](spark, docs.unionAll(docs), folder)
    assert once.count() == stages["near_duplicates"](spark, docs, folder).count() == once.select("doc_id").distinct().count()
    made_up = spark.createDataFrame([(1, "write to a@b.example or +1 (555) 555-0100", "en", "s", 9)], docs.schema)
    masked = stages["personal_data"](spark, made_up, folder).first()
    assert masked.text == "write to [EMAIL] or [PHONE]" and masked.n_chars == len(masked.text)


def test_last_stage_keeps_the_tokens(spark, texts, tmp_path):
    values = ["Hello world", "né " * 300, "", "Hello world"]
    corpus_pipeline.encode(spark, texts(values), "").write.parquet(str(tmp_path / "tokens"))
    ranks = bpe.read_ranks(jobs.tokenizer_path())
    written = spark.read.parquet(str(tmp_path / "tokens"))
    assert {r.doc_id: r.text for r in bpe.decode_texts(written, ranks).collect()} == dict(enumerate(values))
