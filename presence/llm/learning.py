"""Fitting a text classifier on labelled documents and scoring all others with it.

The labelled rows to learn from are a bounded sample, chosen by a hash of their ids.
Their features go to the driver, which fits a small model; the model then goes to the
executors, which score every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presence.llm.common import bounded_batches

#: Distinct hashed terms of a text and how often each occurs.
Features = tuple[np.ndarray, np.ndarray]


class Model(Protocol):
    def score(self, features: Features) -> float:
        """The chance of label 1."""


def labelled_features(docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column, rows: int,
                      reader: Callable[[], Callable[[str], Features]], id_col: str = "doc_id",
                      text_col: str = "text") -> list[tuple[Features, int]]:
    """Features and labels of up to ``rows`` documents that fulfil ``learn_from``.

    Labels other than 0 and 1 don't count; a document with both is taken as 1.
    """
    usable = labels.filter(learn_from & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    place = F.xxhash64(id_col)
    share = min(1.0, 2 * rows / max(1, usable.count()))  # leaves few to rank, however many labels there are
    chosen = (usable.filter(place < F.lit(share * 2.0**64 - 2.0**63)).groupBy(F.col(id_col).alias("label_id"))
              .agg(F.max(label_col).alias("label")).orderBy(F.xxhash64("label_id"), "label_id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("label_id")).select("id", "label", "text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = reader()
        for batch in batches:
            found = [read(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label").cast(pa.int32()),
                 pa.array([i.astype(np.int32).tobytes() for i, _ in found], pa.binary()),
                 pa.array([n.astype(np.int32).tobytes() for _, n in found], pa.binary())],
                ["id", "label", "terms", "counts"])

    kind = texts.schema["id"].dataType.simpleString()
    table = texts.mapInArrow(each, f"id {kind}, label int, terms binary, counts binary").toArrow()
    table = table.sort_by("id")  # the same order, and so the same model, in every run
    return [((np.frombuffer(t.as_py(), np.int32), np.frombuffer(n.as_py(), np.int32)), label.as_py())
            for t, n, label in zip(table["terms"], table["counts"], table["label"])]


def scored(docs: DataFrame, model: Model, reader: Callable[[], Callable[[str], Features]],
           text_col: str = "text") -> DataFrame:
    """(row, score) for every row of ``docs``: the row as a struct, and its text's score."""
    bounded_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read, fitted = reader(), sent.value
        for texts in parts:
            yield texts.map(lambda t: fitted.score(read(t or "")), na_action=None).astype("float64")

    return docs.select(F.struct("*").alias("row"), score(F.col(text_col)).alias("score"))


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))
