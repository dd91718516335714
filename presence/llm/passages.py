"""Removal of passages that earlier documents have, too.

A passage seldom starts and ends where a line does, so the hashed units are runs of
words.  Every line's first and last run is taken, and between them the run whose hash is
least among ``within`` neighbours.  That choice depends on the words alone: wherever a
passage stands, the same runs of it are taken.  Their digests are grouped over all documents
and the earliest occurrence stays.  Later ones go where runs that join or overlap cover at
least ``min_words`` words.  What a document repeats of itself stays unless asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.llm.common import bounded_batches, read_documents, shuffled_anew, written
from presence.llm.shingles import TERM, WordHashes, run_hashes

CUT_SCHEMA = "text string, removed array<struct<start: int, end: int>>"


def chosen_runs(lines: list[np.ndarray], run_words: int, within: int) -> tuple[np.ndarray, np.ndarray]:
    """(first words, digests) of the runs taken from a text, given its lines' word hashes."""
    runs = run_hashes(np.concatenate(lines), run_words)
    if not len(runs):
        return np.zeros(0, np.int64), runs
    near = np.lib.stride_tricks.sliding_window_view(runs, min(within, len(runs)))
    ends = np.cumsum([len(line) for line in lines])
    edges = np.concatenate([[0], ends, ends - run_words])
    places = np.concatenate([near.argmin(1) + np.arange(len(near)), edges[(edges >= 0) & (edges < len(runs))]])
    places = np.unique(places)
    return places, runs[places]


def cut_runs(text: str, places: list[int], run_words: int, min_words: int) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without its repeated passages, and their [start, end) offsets in it.

    ``places`` has the first words of runs that occur earlier elsewhere.  What follows a
    passage up to the next word goes with it.
    """
    spans: list[list[int]] = []
    for place in sorted(places):
        if spans and place <= spans[-1][1]:
            spans[-1][1] = place + run_words
        else:
            spans.append([place, place + run_words])
    spans = [span for span in spans if span[1] - span[0] >= min_words]
    if not spans:
        return text, []
    starts = [m.start() for m in TERM.finditer(text)] + [len(text)]
    starts[0] = 0
    removed = [(starts[first], starts[end]) for first, end in spans]
    kept = zip([0, *(end for _, end in removed)], [*(start for start, _ in removed), len(text)])
    return "".join(text[start:end] for start, end in kept), removed


def _runs(rows: DataFrame, run_words: int, within: int) -> DataFrame:
    """(digest, id, place) of every run taken; ``place`` has the row's key above its first word."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found, digests, counts = [], [np.zeros(0, np.uint64)], []
            keys = batch.column("row_key").to_numpy() << 32 & np.int64(0x7FFFFFFF00000000)
            for key, text in zip(keys, batch.column("text").to_pylist()):
                places, runs = chosen_runs([words.of(line) for line in text.split("\n")], run_words, within)
                found.append(places | key)
                digests.append(runs)
                counts.append(len(runs))
            ids = batch.column("id").take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(digests).view(np.int64)), ids, pa.array(np.concatenate([keys[:0], *found]))],
                ["digest", "id", "place"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.filter("text is not null").mapInArrow(each, f"digest bigint, id {kind}, place bigint")


def _repeated_runs(rows: DataFrame, run_words: int, within: int, inside: bool) -> DataFrame:
    """(id, row_key, places): where a row has runs that occur earlier elsewhere."""
    runs = written(_runs(rows, run_words, within), "runs")
    often = runs.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest")
    runs = written(runs.join(shuffled_anew(often, "digest"), "digest", "left_semi"), "repeated-runs")
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "place")
    firsts = runs.groupBy("digest").agg(F.min(rank).alias("first"))
    # A run that overlaps its own first occurrence is part of it.
    ahead = F.col("place") - F.col("first.place")
    own = F.col("id").eqNullSafe(F.col("first.id")) & (ahead.between(0, run_words - 1) if inside else F.lit(True))
    return (runs.join(shuffled_anew(firsts, "digest"), "digest").filter(~own)
            .groupBy("id", F.shiftright("place", 32).cast("int").alias("row_key"))
            .agg(F.collect_set(F.col("place").bitwiseAND(0x7FFFFFFF).cast("int")).alias("places")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 30,
                             run_words: int = 14, within: int = 12, inside: bool = False) -> DataFrame:
    """(row, text, removed) for every row of ``docs``.

    ``row`` is the input row as a struct, ``text`` what stays of its text and
    ``removed`` the [start, end) code-point offsets in the original text of what went.
    Occurrences are ranked by id (nulls last) and place.  With ``inside``, passages that
    come twice in one document are repeats as well.  A passage that others share is
    found wherever it has ``run_words + within`` words; up to ``within`` words at an end of it
    that lies inside a line may stay.  A null text stays null, an empty one empty.
    Repeated rows count as one document and get the same result.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("id", "text").bitwiseAND(0x7FFFFFFF).cast("int"))
    found = _repeated_runs(rows.select("id", F.col("row_key").cast("bigint").alias("row_key"), "text"), run_words, within, inside)
    found = found.withColumnsRenamed({"id": "id_found", "row_key": "key_found"})

    @F.pandas_udf(CUT_SCHEMA)
    def cut(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        done = [(None, None) if t is None else cut_runs(t, p, run_words, min_words) for t, p in zip(text, places)]
        return pd.DataFrame(done, columns=["text", "removed"])

    both = rows.join(found, (F.col("row_key") == F.col("key_found"))
                     & F.col("id").eqNullSafe(F.col("id_found")), "left")
    some = F.col("places").isNotNull()  # other texts need not go through Python
    both = both.withColumn("cut", cut(F.when(some, F.col("text")), F.when(some, F.col("places"))))
    none = F.array().cast("array<struct<start: int, end: int>>")
    return both.select("row", F.when(some, F.col("cut.text")).otherwise(F.col("text")).alias("text"),
                       F.when(some, F.col("cut.removed")).otherwise(none).alias("removed"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of earlier ones: doc_id, text, removed offsets, their length."""
    found = remove_repeated_passages(read_documents(spark, data_dir).select("doc_id", "text"))
    length = F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return found.select("row.doc_id", "text", "removed", length.alias("removed_chars"))
