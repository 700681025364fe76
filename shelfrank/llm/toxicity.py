"""Toxicity scoring that does not react to neutral mentions of groups of people.

A logistic model over the words and word beginnings a text contains. Besides the usual
loss it is fitted with a counterfactual penalty: in every labelled sentence that mentions
an identity term ("women", "Muslims"), the term is swapped for others of its group, and the
squared change of the sentence's score is added to the loss. A term that happens to be
frequent in toxic examples therefore cannot become evidence of toxicity by itself.

Presence, not frequency, is what counts, so a long text is scored by the worst words in it
and not diluted. Word beginnings let inflected forms of an insult share their weight.

The model is fitted on at most ``2 * per_class`` labelled documents; scoring reads every
text whole. Defined results: a null text scores as an empty text, which gets the share of
toxic documents shrunk by the model's intercept; repeated rows are scored one by one; with
no usable labels every score is 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.labelled import labelled_sample
from shelfrank.llm.texts import map_texts

PER_CLASS = 2048
MIN_DOCUMENTS = 3        # a feature is used from this many labelled documents on
MAX_FEATURES = 20_000    # the most telling features are kept
BEGINNINGS = (4, 5)      # letters of the word beginnings that count as features
MIN_DIFFERENCE = 3.5     # standard errors between the classes' shares for a feature to count
STEPS = 500
L2 = 1e-4
COUNTERFACTUAL = 1.0     # weight of the squared score change under a swap

# Terms that may stand in for each other in a sentence without changing its toxicity.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


def word_features(word: str) -> list[str]:
    """A word and its beginnings, marked with ``*``."""
    return [word] + [f"{word[:n]}*" for n in BEGINNINGS if len(word) > n]


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0

    def score(self, text: str | None) -> float:
        """Probability, from 0 to 1, that a text is toxic."""
        found = set()
        for word in text_words(text):
            if word in self.weights:
                found.add(word)
            for n in BEGINNINGS:
                if len(word) > n and (start := f"{word[:n]}*") in self.weights:
                    found.add(start)
        total = self.intercept + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def swapped_sentences(text: str, identity_terms=IDENTITY_TERMS) -> Iterator[tuple[set, set]]:
    """For each sentence with identity terms: its words, and its words after each swap."""
    groups = {term: group for group in identity_terms for term in group}
    for sentence in _SENTENCE.split(text or ""):
        words = text_words(sentence)
        for term in sorted(words & groups.keys()):
            for other in groups[term]:
                if other not in words:
                    yield words, (words - {term}) | {other}


def _features(words: set[str]) -> set[str]:
    return {f for word in words for f in word_features(word)}


def select_features(words: list[set[str]], labels: np.ndarray, min_documents: int,
                    max_features: int) -> list[str]:
    """Features whose presence differs most between the classes, most telling first."""
    seen = [Counter(), Counter()]
    for label, own in zip(labels, words):
        seen[int(label)].update(_features(own))
    sizes = np.bincount(labels.astype(int), minlength=2) + 1.0

    def telling(feature: str) -> float:
        p, q = seen[1][feature] / sizes[1], seen[0][feature] / sizes[0]
        mean = (p + q) / 2
        return abs(p - q) / np.sqrt(mean * (1 - mean) * (1 / sizes[1] + 1 / sizes[0]) + 1e-12)

    scored = [(telling(f), f) for f in seen[0].keys() | seen[1].keys()
              if seen[0][f] + seen[1][f] >= min_documents]
    return [f for z, f in sorted(scored, key=lambda x: (-x[0], x[1]))[:max_features] if z > MIN_DIFFERENCE]


def _matrix(rows: list[set[str]], index: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every known feature present."""
    pairs = [(i, index[f]) for i, words in enumerate(rows) for f in _features(words) if f in index]
    both = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def fit_counterfactual(texts: list[str | None], labels: np.ndarray, class_counts: dict[int, int],
                       identity_terms=IDENTITY_TERMS, counterfactual: float = COUNTERFACTUAL,
                       min_documents: int = MIN_DOCUMENTS,
                       max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit the penalised logistic model; each class counts as ``class_counts`` says."""
    labels = np.asarray(labels, float)
    if not len(labels):
        return ToxicityModel()
    words = [text_words(t) for t in texts]
    chosen = select_features(words, labels, min_documents, max_features)
    swaps = [pair for t in texts for pair in swapped_sentences(t, identity_terms)]
    # An identity term that only the swaps bring in needs a weight of its own to compare.
    index = {f: i for i, f in enumerate(chosen)}
    row, col = _matrix(words, index)
    before, after = (_matrix([s[side] for s in swaps], index) for side in (0, 1))
    sampled = np.bincount(labels.astype(int), minlength=2)
    share = np.array([class_counts.get(c, 0) / max(sampled[c], 1) for c in (0, 1)])
    importance = share[labels.astype(int)] / sum(class_counts.values())

    weights, bias = np.zeros(len(chosen)), 0.0
    moment, speed = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, STEPS + 1):                       # Adam on the whole sample
        margin = np.bincount(row, weights[col], len(labels)) + bias
        error = (1 / (1 + np.exp(-margin)) - labels) * importance
        gradient = np.append(np.bincount(col, error[row], len(chosen)) + L2 * weights, error.sum())
        if swaps:
            change = (np.bincount(after[0], weights[after[1]], len(swaps))
                      - np.bincount(before[0], weights[before[1]], len(swaps))) / len(swaps)
            gradient[:-1] += 2 * counterfactual * (
                np.bincount(after[1], change[after[0]], len(chosen))
                - np.bincount(before[1], change[before[0]], len(chosen)))
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient ** 2
        move = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel({f: float(w) for f, w in zip(chosen, weights) if abs(w) > 1e-3}, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                 per_class: int = PER_CLASS, id_col: str = "doc_id", text_col: str = "text",
                 **options) -> ToxicityModel:
    """Fit on the labelled documents. Each sampled text is reduced to its distinct words
    sentence by sentence on the executors, so only those reach the Spark driver."""
    sample, class_counts = labelled_sample(docs.select(id_col, text_col), labels, label_col,
                                           per_class, id_col)

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = {t for group in options.get("identity_terms", IDENTITY_TERMS) for t in group}
        for batch in batches:
            lines = []
            for text in batch["text"]:
                sentences = [text_words(s) for s in _SENTENCE.split(text or "")]
                named = {" ".join(sorted(s)) for s in sentences if s & terms}
                rest = set().union(*(s for s in sentences if not s & terms))
                lines.append("\n".join([" ".join(sorted(rest)), *sorted(named)]))
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "text": lines})

    rows = (sample.select(F.col(id_col).alias("id"), F.col("_label").alias("label"),
                          F.col(text_col).alias("text"))
            .mapInPandas(distinct, "id long, label int, text string").toPandas()
            .sort_values("id"))
    return fit_counterfactual(list(rows["text"]), rows["label"].to_numpy(), class_counts, **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document: the ``keep`` columns (by default the id) and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)      # at most MAX_FEATURES weights

    def start():
        return lambda texts: [pa.array([shared.value.score(t) for t in texts.to_pylist()], pa.float64())]

    return map_texts(docs, keep or [id_col], text_col, "score double", start)
