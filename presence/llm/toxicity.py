"""Toxicity of texts by a factorization machine over hashed terms.

A text's terms are its words and the stems of longer words, so inflected forms share
what is learned about them.  Each hashed term has a weight and a short vector.  The
vectors' products weigh pairs of terms, such as an insult beside the group it is
aimed at, which separate weights can't.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.llm.common import Recent, read, read_documents
from presence.llm.learning import Features, labelled_features, scored, sigmoid

_WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 6)


def term_reader(bits: int) -> Callable[[str], Features]:
    """A function that gives a text's hashed terms and their counts."""
    mask = (1 << bits) - 1

    def hashes(word: str) -> tuple[int, ...]:
        terms = [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]
        return tuple(xxhash.xxh64_intdigest(t) & mask for t in terms)

    table = Recent(hashes)

    def read_terms(text: str) -> Features:
        found = chain.from_iterable(map(table.__getitem__, _WORD.findall(text.lower())))
        return np.unique(np.fromiter(found, np.int32), return_counts=True)

    return read_terms


@dataclass
class FactorizationMachine:
    """Second-order factorization machine with a logistic output.

    ``evidence`` scales each term by how unequally the two labels use it.  Terms that
    say nothing, or that no example has, then don't drown the telling ones.  Terms that
    say nothing alone keep a small input, since a pair of them may tell.
    """

    evidence: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def values(self, features: Features, length: float = 8.0) -> np.ndarray:
        """The terms' inputs: damped counts times evidence, as a vector of at most ``length``."""
        x = np.sqrt(features[1], dtype=np.float32) * self.evidence[features[0]]
        return x * np.float32(length / max(1.0, float(np.sqrt(x @ x))))

    def margin(self, terms: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray]:
        products = self.vectors[terms] * x[:, None]
        sums = products.sum(0)
        return float(self.bias + self.weights[terms] @ x + (sums @ sums - (products ** 2).sum()) / 2), sums

    def score(self, features: Features) -> float:
        return sigmoid(self.margin(features[0], self.values(features))[0])

    @classmethod
    def fit(cls, examples: list[tuple[Features, int]], bits: int, factors: int = 4, passes: int = 3,
            rate: float = 0.3, decay: float = 1e-5, seed: int = 5) -> FactorizationMachine:
        """Stochastic gradient steps with a rate of its own for every term (AdaGrad)."""
        rng, size = np.random.default_rng(seed), 1 << bits
        model = cls(_evidence(examples, size), 0.0, np.zeros(size, np.float32),
                    rng.normal(0, 0.01, (size, factors)).astype(np.float32))
        past_w, past_v = np.full(size, 1e-2, np.float32), np.full((size, factors), 1e-2, np.float32)
        past_b = 1.0
        ready = [(f[0], model.values(f), y) for f, y in examples]
        for _ in range(passes):
            for i in rng.permutation(len(ready)):
                terms, x, label = ready[i]
                margin, sums = model.margin(terms, x)
                error = sigmoid(margin) - label
                past_b += error * error
                model.bias -= rate * error / past_b ** 0.5
                step = error * x + decay * model.weights[terms]
                past_w[terms] += step * step
                model.weights[terms] -= rate * step / np.sqrt(past_w[terms])
                own = model.vectors[terms]
                step = error * x[:, None] * (sums - own * x[:, None]) + decay * own
                past_v[terms] += step * step
                model.vectors[terms] = own - rate / 4 * step / np.sqrt(past_v[terms])
        return model


def _evidence(examples: list[tuple[Features, int]], size: int, prior: float = 3.0, least: float = 0.1) -> np.ndarray:
    """Absolute log ratio of how often texts of either label have a term; 0 if none has it.

    Terms of two examples or more get ``least`` at least.
    """
    seen = np.zeros((2, size))
    for (terms, _), label in examples:
        seen[label, terms] += 1
    texts = np.bincount([y for _, y in examples], minlength=2).clip(1)
    share = (seen + prior * (texts / texts.sum())[:, None]) / texts[:, None]
    ratio = np.abs(np.log(share[1] / share[0]))
    return np.where(seen.sum(0) > 1, np.maximum(ratio, least), ratio).astype(np.float32)


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, label_rows: int = 6000,
                    bits: int = 18, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, score) for every row of ``docs``: the row as a struct, and its chance of being toxic.

    The model learns from up to ``label_rows`` rows of ``labels`` (``id_col``, toxic)
    that fulfil ``learn_from``, and from their texts alone.  Null and empty texts get
    the score of a text without any known term.  Without labels all scores are 0.5.
    """
    reader = partial(term_reader, bits)
    examples = labelled_features(docs, labels, "toxic", learn_from, label_rows, reader, id_col, text_col)
    return scored(docs, FactorizationMachine.fit(examples, bits), reader, text_col)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def scored_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from 0.7 on)."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    fold = held_out("doc_id", 3, 1)
    found = toxicity_scores(docs, read(spark, data_dir, "labels"), ~fold)
    return found.select("row.doc_id", "score").select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
