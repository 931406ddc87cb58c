"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only documents carry labels.  Each sentence gets its own probability from its
words, and a document is toxic if any sentence is: one minus the product of the
sentences' chances to be clean.  A sentence counts only with what it adds to one
without any known feature, and the more sentences have some, the less each counts, so
length alone makes no document toxic.  Fitting that
product to the document labels teaches the model which sentences are to blame.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deuce.llm.staging import staged

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 4, 5)
FULL_WEIGHT = 10


def sentence_words(sentence: str) -> set[str]:
    """Distinct lower-case words of a sentence."""
    return set(WORD.findall(sentence.lower()))


def word_features(word: str) -> tuple[str, ...]:
    """A word, and its beginnings, which inflected and compound words share."""
    return (word, *[word[:k] + "-" for k in STEMS if len(word) >= k])


class WordWeights(dict):
    """Summed feature weights of the words seen so far; starts afresh beyond ``limit`` words."""

    def __init__(self, weights: dict[str, float], limit: int = 300_000) -> None:
        super().__init__()
        self.features, self.limit = weights, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        self[word] = found = sum(self.features.get(f, 0.0) for f in word_features(word))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature, and the log-odds of a document without any."""

    weights: dict[str, float]
    bias: float

    def scorer(self) -> Callable[[str | None], tuple[float, list[tuple[int, int, float]]]]:
        """Function from a text to its probability and the (start, end, probability) of sentences over one half.

        In a text with more than ``FULL_WEIGHT`` sentences of some suspicion, each one's odds are divided by how
        many times more there are.  Harmless text then adds up to the same, however long it is.
        """
        weight = WordWeights(self.weights)
        plain = math.log1p(math.exp(self.bias))

        def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
            clean, found, suspicious = 0.0, [], []
            for part in SENTENCE.finditer(text or ""):
                clean = -plain
                odds = min(self.bias + sum(map(weight.__getitem__, sentence_words(part[0]))), 30.0)
                if odds > self.bias:
                    suspicious.append(odds)
                if odds > 0:
                    found.append((part.start(), part.end(), 1 / (1 + math.exp(-odds))))
            less = math.log(max(1, len(suspicious) / FULL_WEIGHT))
            clean -= sum(max(0.0, math.log1p(math.exp(odds - less)) - plain) for odds in suspicious)
            return -math.expm1(clean), found

        return score


def fit_noisy_or(
    bags: list[list[list[int]]], labels: np.ndarray, features: int, steps: int = 300, rate: float = 0.1, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Fit sentence weights and bias to document labels by gradient ascent (Adam).

    ``bags`` has each document's sentences as lists of feature numbers.  The bias
    counts once a document; sentences add what they have above it.
    """
    doc = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    flat = [s for b in bags for s in b]
    row = np.repeat(np.arange(len(flat)), [len(s) for s in flat])
    col = np.fromiter((f for s in flat for f in s), np.int64)
    theta = np.zeros(features + 1)
    theta[-1] = -5.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds = np.clip(theta[-1] + np.bincount(row, theta[col], len(flat)), -30, 30)
        plain, rise = np.log1p(np.exp(theta[-1])), 1 / (1 + np.exp(-theta[-1]))
        counts = odds >= theta[-1]
        clean = -plain - np.bincount(doc, np.where(counts, np.log1p(np.exp(odds)) - plain, 0.0), len(bags))
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        by_doc = np.where(labels == 1, np.exp(clean) / toxic, -1.0)
        by_sentence = np.where(counts, by_doc[doc] / (1 + np.exp(-odds)), 0.0)
        by_bias = rise * by_doc.sum() + (by_sentence - np.where(counts, by_doc[doc] * rise, 0.0)).sum()
        slope = np.append(np.bincount(col, by_sentence[row], features), by_bias) / len(bags)
        slope[:-1] -= decay * theta[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _evidence(toxic: int, clean: int) -> Column:
    """Log-likelihood ratio of a feature's counts (toxic, clean) against independence from the label."""
    rows = toxic + clean
    both = F.col("toxic") + F.col("clean")
    cells = [
        (F.col("toxic"), both * toxic / rows),
        (F.col("clean"), both * clean / rows),
        (toxic - F.col("toxic"), toxic - both * toxic / rows),
        (clean - F.col("clean"), clean - both * clean / rows),
    ]
    return sum((F.when((seen > 0) & (due > 0), seen * F.log(seen / due)).otherwise(0.0) for seen, due in cells), F.lit(0.0))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", max_documents: int = 20_000
) -> DataFrame:
    """The documents of at most ``max_documents`` labels of 0 or 1, the first by the hash of their id.

    The bound lets the labels go to the texts, so no text is shuffled.
    """
    first = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(id_col, label_col)
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(max_documents)
    )
    return staged(docs.join(F.broadcast(first), id_col), "labelled")


def train_toxicity(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
    max_documents: int = 20_000, min_evidence: float = 5.4, min_documents: int = 3,
) -> ToxicityModel:
    """Learn from documents labelled 1 or 0; other labels and null texts are left out.

    Spark counts, over all labelled rows, in how many documents of each label a
    feature occurs.  Features stay whose log-likelihood ratio against independence
    from the label reaches ``min_evidence``; by chance one in a thousand does.  The
    noisy-or weights are then fitted on the driver to the sentences of at most
    ``max_documents`` documents, the first by the hash of their id, each reduced to
    the kept features.  Without labelled rows every text scores 0.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")
    ).where("text is not null")
    totals = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if not totals.get(1):
        return ToxicityModel({}, -30.0)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict[str, list[int]] = {}
            for text, label in zip(frame["text"], frame["label"], strict=True):
                for feature in {f for w in sentence_words(text) for f in word_features(w)}:
                    seen.setdefault(feature, [0, 0])[label] += 1
            yield pd.DataFrame([(f, *n) for f, n in seen.items()], columns=["feature", "clean", "toxic"])

    kept = (
        rows.select("text", "label")
        .mapInPandas(count, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") + F.col("clean") >= min_documents)
        .where(F.round(_evidence(totals[1], totals.get(0, 0)), 6) >= min_evidence)
        .select("feature")
        .orderBy("feature")
        .collect()
    )
    number = {r["feature"]: k for k, r in enumerate(kept)}

    @F.pandas_udf("array<array<int>>")
    def reduced(texts: pd.Series) -> pd.Series:
        # Sentences without features add nothing to the fit.
        sentences = [([number[f] for w in sentence_words(s) for f in word_features(w) if f in number] for s in SENTENCE.findall(t)) for t in texts]
        return pd.Series([[s for s in found if s] for found in sentences])

    sample = (
        rows.select(F.xxhash64("id").alias("order"), "id", "label", reduced("text").alias("bag"))
        .orderBy("order", "id")
        .limit(max_documents)
        .collect()
    )
    bags = [[list(s) for s in r["bag"]] for r in sample]
    weights, bias = fit_noisy_or(bags, np.array([r["label"] for r in sample]), len(number))
    return ToxicityModel({f: float(weights[k]) for f, k in number.items()}, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of score (0 to 1) and sentences: start, end and score of each one likelier toxic than not.

    Null and empty texts have no sentence and score 0.  The whole text is scored.
    """

    @F.pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(model.scorer(), texts), columns=["score", "sentences"])

    return judge(text)
