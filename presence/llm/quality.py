"""Text quality by logistic regression over hashed word n-grams.

The regression learns online with follow-the-regularised-leader updates: each weight
is the minimiser of all gradients so far plus a pull towards zero, and most weights
stay exactly zero.  A score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.llm.common import Recent, read, read_documents
from presence.llm.learning import Features, labelled_features, scored, sigmoid
from presence.llm.toxicity import held_out

#: Words of letters, single digits, and runs of other signs.
_TOKEN = re.compile(r"[^\W\d_]+|\d|[^\w\s]+|_+")
_AGAIN = np.uint64(0x9E3779B97F4A7C15)


def ngram_reader(bits: int) -> Callable[[str], Features]:
    """A function that gives a text's hashed words and word pairs and their counts.

    A word that repeats the one before counts as one and the same sign for
    "repeated", so texts that repeat words are alike whatever the words.
    """
    table = Recent(xxhash.xxh64_intdigest)

    def read_ngrams(text: str) -> Features:
        words = _TOKEN.findall(text)
        one = np.fromiter(map(table.__getitem__, words), np.uint64, len(words))
        one[1:][one[1:] == one[:-1]] = _AGAIN
        two = (one[:-1] * np.uint64(3) + one[1:]) * _AGAIN
        both = np.concatenate([one, two]) >> np.uint64(64 - bits)
        return np.unique(both.astype(np.int32), return_counts=True)

    return read_ngrams


@dataclass
class LeaderRegression:
    """Logistic regression whose weights follow the regularised leader."""

    weights: np.ndarray
    bias: float

    @staticmethod
    def values(features: Features) -> np.ndarray:
        x = np.sqrt(features[1], dtype=np.float32)
        return x / max(1.0, float(np.sqrt(features[1].sum())))

    def score(self, features: Features) -> float:
        return sigmoid(self.bias + float(self.weights[features[0]] @ self.values(features)))

    @classmethod
    def fit(cls, examples: list[tuple[Features, int]], bits: int, passes: int = 2, rate: float = 1.0,
            slack: float = 0.1, pull: float = 0.02, shrink: float = 0.05, seed: int = 5) -> LeaderRegression:
        """``pull`` zeroes weak weights, ``shrink`` shortens all; ``slack`` slows the first steps."""
        size = (1 << bits) + 1  # the last place is the bias, which isn't pulled
        gradients, squares = np.zeros(size), np.zeros(size)
        limit = np.full(size, pull)
        limit[-1] = 0

        def leader(at: np.ndarray) -> np.ndarray:
            g = gradients[at]
            free = np.sign(g) * limit[at] - g
            return np.where(np.abs(g) > limit[at], free / ((slack + np.sqrt(squares[at])) / rate + shrink), 0)

        ready = [(np.append(f[0], size - 1), np.append(cls.values(f), 1.0), y) for f, y in examples]
        rng = np.random.default_rng(seed)
        for _ in range(passes):
            for i in rng.permutation(len(ready)):
                at, x, label = ready[i]
                weights = leader(at)
                step = (sigmoid(float(weights @ x)) - label) * x
                grown = squares[at] + step * step
                gradients[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
                squares[at] = grown
        final = leader(np.arange(size))
        return cls(final[:-1].astype(np.float32), float(final[-1]))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, label_rows: int = 6000,
                   bits: int = 18, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, score) for every row of ``docs``: the row as a struct, and its chance of good quality.

    The model learns from up to ``label_rows`` rows of ``labels`` (``id_col``, quality)
    that fulfil ``learn_from``, and from their texts alone.  Null and empty texts get
    the score of a text without any n-gram.  Without labels all scores are 0.5.
    """
    reader = partial(ngram_reader, bits)
    examples = labelled_features(docs, labels, "quality", learn_from, label_rows, reader, id_col, text_col)
    return scored(docs, LeaderRegression.fit(examples, bits), reader, text_col)


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from 0.3 on)."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    fold = held_out("doc_id", 5, 0)
    found = quality_scores(docs, read(spark, data_dir, "labels"), ~fold)
    return found.select("row.doc_id", "score").select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
