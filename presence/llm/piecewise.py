"""Piecewise fingerprints of documents, which stay alike when part of a text changes.

A rolling hash over the last few bytes decides where a chunk ends, so the same passage
is cut at the same places wherever it stands.  Where the hash gives no end for long, as in
a repeated word, or too many, the chunk's length decides.  Each chunk gives one character.  A
fingerprint has the characters for two chunk sizes, one twice the other, and two
fingerprints are compared by edit distance where they share a size.
"""

from __future__ import annotations

import hashlib
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presence.llm.common import bounded_batches, read_documents

_CHARS = string.ascii_letters + string.digits + "+/"
_WINDOW = 7
_FACTORS = np.array([pow(0x01000193, k, 1 << 32) for k in range(_WINDOW)], np.uint32)


def fingerprint(text: str) -> str:
    """``level:characters:characters`` of a text; chunks have about 2**level bytes."""
    data = text.encode("utf-8", "surrogatepass")
    level = max(0, (len(data) // 32).bit_length() - 1)
    values = np.frombuffer(bytes(_WINDOW - 1) + data, np.uint8).astype(np.uint32)
    rolling = np.zeros(len(data), np.uint32)
    for k, factor in enumerate(_FACTORS):
        rolling += values[k:k + len(data)] * factor
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x85EBCA6B)
    rolling >>= np.uint32(8)
    return f"{level}:{_characters(data, rolling, level)}:{_characters(data, rolling, level + 1)}"


def _characters(data: bytes, rolling: np.ndarray, level: int) -> str:
    """One for each chunk; all but the last have from half to four times 2**level bytes."""
    marks = (np.flatnonzero(rolling & np.uint32((1 << level) - 1) == 0) + 1).tolist()
    least, most = max(1, (1 << level) // 2), 4 << level
    found, start = [], 0
    while start < len(data):
        i = bisect_left(marks, start + least)
        end = min(marks[i] if i < len(marks) else len(data), start + most)
        found.append(_CHARS[zlib.crc32(data[start:end]) & 63])
        start = end
    return "".join(found)


def likeness(one: str, two: str, run: int = 4) -> float:
    """0 to 1: how alike two fingerprints are; 1 if they are equal, 0 if no size is shared."""
    if one == two:
        return 1.0
    (la, a, a2), (lb, b, b2) = one.split(":"), two.split(":")
    apart = int(lb) - int(la)
    pairs = {0: [(a, b), (a2, b2)], 1: [(a2, b)], -1: [(a, b2)]}.get(apart, [])
    return max((_similar(x, y, run) for x, y in pairs), default=0.0)


def _similar(a: str, b: str, run: int) -> float:
    """One less the share of characters that insertions and deletions change.

    Without a common stretch of ``run`` characters, matches are taken for chance.
    """
    run = min(run, len(a), len(b))
    if not run or {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(
            b[i:i + run] for i in range(len(b) - run + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full  # a zero bit for each character of a in the longest common subsequence
    for c in b:
        hit = row & places.get(c, 0)
        row = (row + hit | row - hit) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def _with_successors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(bucket, lent, id, text), dealt and sorted so that a document's successor follows it.

    Documents go to buckets by id.  The first document of each bucket is also lent to
    the bucket before it, as the successor of that one's last; the order is a ring.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    edges = rows.approxQuantile("id", [i / buckets for i in range(1, buckets)], 0.2 / buckets)
    edges = F.array(*[F.lit(float(e)) for e in sorted(set(edges))]).cast("array<double>")
    below = F.size(F.filter(edges, lambda e: e < F.col("id"))) if buckets > 1 else F.lit(0)
    rows = rows.withColumn("bucket", F.when(F.col("id").isNull(), -1).otherwise(below))

    firsts = rows.groupBy("bucket").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    ring = Window.orderBy("bucket")  # one row per bucket
    lent = firsts.select(F.col("bucket").alias("from"), F.coalesce(
        F.lead("bucket").over(ring), F.first("bucket").over(ring)).alias("to"), F.col("id").alias("first_id"))
    both = rows.join(F.broadcast(lent), (F.col("bucket") == F.col("from"))
                     & F.col("id").eqNullSafe(F.col("first_id")), "left")
    copies = F.array(F.struct("bucket", F.lit(False).alias("lent")),
                     F.struct(F.col("to").alias("bucket"), F.lit(True).alias("lent")))
    return (both.select("id", "text", F.explode(copies).alias("at")).filter("at.bucket is not null")
            .select("at.bucket", "at.lent", "id", "text").repartition("bucket")
            .sortWithinPartitions("bucket", "lent", F.desc_nulls_last("id"), "text"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of their edited versions, and how alike they are.

    A text is edited by replacing its last half (rounded down) by as much of the
    beginning of the next document, in descending order of ids, the first following
    the last.  One row per row of ``docs``: ``id_col``, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next.  Null texts are empty.
    Rows with a null id come last, rows with the same id in the order of their texts.
    """
    bounded_batches(docs.sparkSession)
    rows = _with_successors(docs, id_col, text_col)
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for bucket, lent, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text)
                if before and before[0] == bucket and not before[1]:
                    _, _, last, old, old_print = before
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    new_print = fingerprint(edited)
                    out.append((last, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_print, new_print,
                                likeness(old_print, new_print), likeness(old_print, own)))
                before = (bucket, lent, key, text, own)
            if out:
                kinds = [batch.schema.field("id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(each, f"id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"
                           ).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise fingerprint of every document, of its edited text, and their likeness."""
    return compare_with_edits(read_documents(spark, data_dir))
