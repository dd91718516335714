"""Reversible removal of lines that many documents share.

An index counts exactly which documents hold which lines.  Documents can be added to it and
taken from it again; afterwards it is as if they had never been there.  A line found in
``min_documents`` documents or more is common: it stays only in the document with the
largest id.  The hashes of common lines are also in cuckoo filters, one per shard of
the hashes.  They are small enough to send to every task, where they tell most lines to be
rare before anything is shuffled.  The exact counts decide about the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.llm.common import read_documents, shuffled_anew, written
from presence.llm.cuckoo import CuckooFilter, ShardedFilters

SPACE = " \t\n\x0b\f\r"
#: Bytes of filters up to which they are sent to every task; beyond, the counts alone decide.
FILTER_BYTES = 64 << 20
FILTER_SCHEMA = "shard int, buckets int, marks binary"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def keyed_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20) -> DataFrame:
    """(id, row_key, line, low, high): every line whose key has ``min_chars`` code points or more.

    ``line`` counts from 0, ``low`` and ``high`` are a 128-bit hash of the key, and
    ``row_key`` tells texts of the same id apart.  Null texts have no such line.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"),
                       F.posexplode(F.split(text_col, "\n")).alias("line", "content"))
    return (rows.withColumn("key", line_key(F.col("content"))).filter(F.length("key") >= min_chars)
            .select("id", "row_key", "line", F.xxhash64("key").alias("low"), F.xxhash64(F.lit(1), "key").alias("high")))


@dataclass(frozen=True)
class LineIndex:
    """Lines of a collection.  Every change gives a new index and leaves the old one as it was.

    ``references`` has (low, high, id, lines): how many lines of a document have this key.
    ``common`` has (low, high, last): the keys of common lines and the largest id.
    ``filters`` has one row for each shard that ever had a common line.
    """

    references: DataFrame
    common: DataFrame
    filters: DataFrame
    min_documents: int = 3
    shards: int = 256

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = 3, shards: int = 256, id_type: str = "bigint") -> LineIndex:
        none = lambda schema: spark.createDataFrame([], schema)
        return cls(none(f"low bigint, high bigint, id {id_type}, lines bigint"),
                   none(f"low bigint, high bigint, last {id_type}"), none(FILTER_SCHEMA), min_documents, shards)

    def add(self, lines: DataFrame) -> LineIndex:
        """With the documents of ``lines`` (from :func:`keyed_lines`)."""
        return self._changed(lines, 1)

    def remove(self, lines: DataFrame) -> LineIndex:
        """Without the documents of ``lines``, which must have been added before."""
        return self._changed(lines, -1)

    def _changed(self, lines: DataFrame, sign: int) -> LineIndex:
        new = lines.groupBy("low", "high", "id").agg((F.count(F.lit(1)) * sign).alias("lines"))
        references = written(self.references.unionByName(new).groupBy("low", "high", "id").agg(F.sum("lines").alias("lines"))
                             .filter("lines > 0"), "line-references")
        common = written(references.groupBy("low", "high").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
                         .filter(F.col("n") >= self.min_documents).select("low", "high", "last"), "common-lines")
        return replace(self, references=references, common=common, filters=self._filters(common))

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.shards)).cast("int")

    def _filters(self, common: DataFrame) -> DataFrame:
        """The filters after taking in what became common and taking out what no longer is."""
        signed = lambda df, sign: df.select("low", "high", F.lit(sign).alias("sign"))
        changes = (signed(common, 1).unionByName(signed(self.common, -1)).groupBy("low", "high")
                   .agg(F.sum("sign").alias("sign")).filter("sign <> 0").select(self._shard().alias("shard"), "low", "sign"))

        def update(before: pa.Table, changed: pa.Table) -> pa.Table:
            if not changed.num_rows:
                return before
            keys = changed["low"].to_numpy().view(np.uint64)
            added = changed["sign"].to_numpy() > 0
            one = CuckooFilter.sized(int(added.sum()))
            if before.num_rows:
                one = CuckooFilter.read(before["marks"][0].as_py(), before["buckets"][0].as_py())
            one.remove(keys[~added])
            one.add(keys[added])
            return pa.table([pa.array([changed["shard"][0].as_py()], pa.int32()), pa.array([one.buckets], pa.int32()),
                             pa.array([one.tables.tobytes()], pa.binary())], ["shard", "buckets", "marks"])

        return written(self.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(
            update, FILTER_SCHEMA), "line-filters")

    def _maybe_common(self, lines: DataFrame) -> DataFrame:
        """``lines`` without most of those that aren't common; never without one that is."""
        size = self.filters.agg(F.coalesce(F.sum(F.length("marks")), F.lit(0))).first()[0]
        if size > FILTER_BYTES:
            return lines
        sent = lines.sparkSession.sparkContext.broadcast(
            [(r["shard"], r["buckets"], bytes(r["marks"])) for r in self.filters.toLocalIterator()])
        shards = self.shards

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = ShardedFilters(shards, {shard: CuckooFilter.read(marks, buckets) for shard, buckets, marks in sent.value})
            for batch in batches:
                shard = np.mod(batch.column("high").to_numpy(), shards)
                yield batch.filter(pa.array(filters.find(shard, batch.column("low").to_numpy().view(np.uint64))))

        return lines.mapInArrow(each, lines.schema)

    def clean(self, docs: DataFrame, lines: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(row, text, n_lines, dropped) for every row of ``docs``: its text without common lines.

        ``lines`` are the :func:`keyed_lines` of ``docs``, which need not be in the index.
        ``row`` is the input row as a struct, ``dropped`` lists the numbers of the
        lines that went, from 0.  A null text counts as one empty line.  Rows that share an
        id are one document: its common lines stay in all of them or in none.
        """
        keys = ["low", "high"]
        dropped = (self._maybe_common(lines).join(shuffled_anew(self.common, *keys), keys)
                   .filter(~F.col("id").eqNullSafe(F.col("last")))
                   .groupBy(F.col("id").alias("id_found"), F.col("row_key").alias("key_found"))
                   .agg(F.sort_array(F.collect_set("line")).alias("dropped")))
        rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"),
                           F.coalesce(text_col, F.lit("")).alias("text"))
        content = F.split("text", "\n")
        same = (F.col("row_key") == F.col("key_found")) & F.col("id").eqNullSafe(F.col("id_found"))
        both = rows.join(dropped, same, "left").withColumn("n_lines", F.size(content).cast("bigint"))
        stay = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), "dropped")
        text = F.array_join(F.transform(stay, lambda i: F.get(content, i)), "\n")
        return both.select("row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(text).alias("text"), "n_lines",
                           F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares with others: doc_id, n_lines, n_dropped, kept_sha256."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    lines = written(keyed_lines(docs), "keyed-lines")
    found = LineIndex.empty(spark).add(lines).clean(docs, lines)
    return found.select("row.doc_id", "n_lines", F.size("dropped").cast("bigint").alias("n_dropped"),
                        F.sha2("text", 256).alias("kept_sha256"))
