"""Classifiers on invented sentences; the insults and group names are placeholders."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import jobs, quality, toxicity


@pytest.mark.parametrize("job,label", [(jobs.score_quality, "quality"), (jobs.score_toxicity, "toxic")])
def test_held_out_accuracy(spark, data_root, job, label):
    folder = os.path.join(data_root, "sf0.1")
    rows = (job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .where("held_out").select("score", "predicted", F.col(label).alias("label")).toPandas())
    ones, zeros = rows[rows.label == 1].score.to_numpy(), rows[rows.label == 0].score.to_numpy()
    better = (ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2
    assert len(ones) > 50 and len(zeros) > 50
    assert better > 0.95
    assert (rows.predicted == rows.label).mean() > 0.95


def sentences(rng, n):
    """Group "blips" is mentioned mostly in toxic sentences, "blops" never in them."""
    fill = [f"w{i}" for i in range(80)]
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(fill, k=12)
        if i % 2:
            words += ["nasty" if i % 3 else "vile"] if i % 5 else []
            words += ["blips"] if rng.random() < 0.8 else []
        elif rng.random() < 0.2:
            words += ["blops"]
        rng.shuffle(words)
        texts.append(" ".join(words) + ".")
        labels.append(i % 2)
    return texts, np.array(labels)


def test_swapping_groups_frees_neutral_mentions():
    texts, labels = sentences(random.Random(1), 1200)
    counts = {0: 600, 1: 600}
    neutral = "w1 w2 blips w3."
    plain = toxicity.fit_counterfactual(texts, labels, counts, identity_terms=(("blips", "blops"),), counterfactual=0)
    fair = toxicity.fit_counterfactual(texts, labels, counts, identity_terms=(("blips", "blops"),), counterfactual=20)
    assert plain.score(neutral) > 0.6
    assert abs(fair.score(neutral) - fair.score(neutral.replace("blips", "blops"))) < 0.1
    assert fair.score("w1 nasty w3.") > 0.7


def test_odd_texts_and_missing_labels(spark, texts):
    docs = texts([None, "", "one", "one", "x " * 50_000]).withColumn("score", F.lit("clash"))
    none = spark.createDataFrame([(1, None, None), (None, 1, 1), (99, 1, 0)], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(2, 1, 0), (4, 0, 1), (4, 0, 1)], "doc_id long, quality int, toxic int")
    for labels in (none, some):
        good = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
        bad = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
        for rows in (good, bad):
            scores = {r.doc_id: r.score for r in rows}
            assert len(rows) == 5 and all(0 <= s <= 1 for s in scores.values())
            assert scores[0] == scores[1] and scores[2] == scores[3]
    assert quality.score_quality(texts([]), quality.fit_quality(docs, some)).count() == 0
