"""Document quality by nearest-neighbour voting in a latent-semantic space.

Every document becomes a weighted term vector, a truncated singular value decomposition
of labelled vectors gives the latent space, and each document is scored by its nearest
labelled neighbours: the exact cosine to all labelled vectors is computed block by
block, and the labels of the closest ones vote with their similarity as weight.

The terms describe how a text is written rather than what it is about: runs of three
character classes (lower case, upper case, digit, white space, or the punctuation mark
itself) and immediate word repetitions. They are counted over the whole text.

The model is fitted on at most ``2 * per_class`` labelled documents, so what is broadcast
has a fixed size whatever the corpus.

Defined results: a null text scores as an empty text. An empty text has a zero vector,
is equally far from every neighbour and gets the share of label 1. Repeated rows are
scored one by one. With no usable label at all every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.labelled import labelled_sample
from shelfrank.llm.texts import as_bytes, map_texts

TERMS = 2048           # hashed character-class trigrams; one more term counts repetitions
DIMENSIONS = 48        # of the latent space
NEIGHBOURS = 15
PER_CLASS = 2048       # labelled documents used per label, at most
BLOCK = 512            # documents per matrix product

_CLASSES = bytes(
    ord("a") if chr(c).islower() or c > 127 else
    ord("A") if chr(c).isupper() else
    ord("0") if chr(c).isdigit() else
    c for c in range(256))


def term_counts(text: bytes | None) -> np.ndarray:
    """Counts of the hashed class trigrams of a UTF-8 text, then of repeated words."""
    counts = np.zeros(TERMS + 1, np.float32)
    if not text:
        return counts
    codes = np.frombuffer(text.translate(_CLASSES), np.uint8)
    for start in range(0, max(len(codes) - 2, 0), 1 << 20):   # long texts piece by piece
        part = codes[start:start + (1 << 20) + 2].astype(np.uint32)
        grams = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        counts[:TERMS] += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21),
                                      minlength=TERMS)
    words = text.split()
    counts[TERMS] = sum(map(bytes.__eq__, words, words[1:]))
    return counts


@dataclass
class NeighbourModel:
    """Term weights, the projection to the latent space, and the labelled vectors in it."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit((_unit(np.log1p(counts) * self.idf) @ self.projection).astype(np.float32))

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled documents."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        latent = self.embed(counts)
        cosines = latent @ self.vectors.T
        k = min(neighbours, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, 1), 0) ** 2 * self.weights[near]
        total = votes.sum(1)
        share = (votes * self.labels[near]).sum(1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, share, self.prior), 0, 1).astype(float)


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def fit_neighbours(counts: np.ndarray, labels: np.ndarray,
                   class_counts: dict[int, int]) -> NeighbourModel:
    """Fit the latent space on labelled term counts.

    ``class_counts`` has the number of labelled documents of each class before sampling;
    a neighbour's vote stands for as many of them as it was sampled from.
    """
    width = TERMS + 1
    if not len(labels):
        return NeighbourModel(np.ones(width, np.float32), np.zeros((width, 1)), np.zeros((0, 1)),
                              labels, labels, 0.5)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    rows = _unit(np.log1p(counts) * idf)
    values, axes = np.linalg.eigh((rows.T @ rows).astype(np.float64))
    projection = axes[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    sampled = np.bincount(labels.astype(int), minlength=2)
    weights = np.array([class_counts.get(c, 0) / max(sampled[c], 1) for c in (0, 1)])
    prior = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
    model = NeighbourModel(idf, projection, np.zeros((0, DIMENSIONS)),
                           labels.astype(np.float32), weights[labels.astype(int)], prior)
    model.vectors = model.embed(counts)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                per_class: int = PER_CLASS, id_col: str = "doc_id",
                text_col: str = "text") -> NeighbourModel:
    """Fit on the labelled documents; only their term counts reach the Spark driver."""
    sample, class_counts = labelled_sample(docs.select(id_col, text_col), labels, label_col,
                                           per_class, id_col)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "counts": [
                term_counts(t).tobytes() for t in batch["text"]]})

    rows = (sample.select(F.col(id_col).alias("id"), F.col("_label").alias("label"),
                          F.col(text_col).cast("binary").alias("text"))
            .mapInPandas(count, "id long, label int, counts binary").toPandas().sort_values("id"))
    counts = np.array([np.frombuffer(c, np.float32) for c in rows["counts"]])
    return fit_neighbours(counts.reshape(len(rows), TERMS + 1), rows["label"].to_numpy(),
                          class_counts)


def score_quality(docs: DataFrame, model: NeighbourModel, id_col: str = "doc_id",
                  text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document: the ``keep`` columns (by default the id) and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)      # bounded, see fit_quality

    def start():
        def score(texts: pa.Array) -> list[pa.Array]:
            counts, scores = [], [np.empty(0)]
            for text in as_bytes(texts):
                counts.append(term_counts(text))
                if len(counts) == BLOCK:
                    scores.append(shared.value.score(np.array(counts)))
                    counts.clear()
            if counts:
                scores.append(shared.value.score(np.array(counts)))
            return [pa.array(np.concatenate(scores))]
        return score

    return map_texts(docs, keep or [id_col], text_col, "score double", start)
