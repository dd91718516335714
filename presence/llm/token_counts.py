"""Token counts of documents, with each distinct word split into pieces once.

The words of all texts are counted, and the tokenizer sees every distinct one once.
The most frequent words' piece counts are sent to all executors, so that most of a
text is summed where it lies.  Its rarer words are joined to the table of all words.
Token ids are never kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.llm.common import bounded_batches, read_documents, written
from presence.llm.packing import default_tokenizer
from presence.llm.pieces import read_definition, split_words, word_pieces

#: Distinct words that a task gathers before it passes their counts on.
TASK_WORDS = 400_000


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): every distinct word of a ``text`` column (UTF-8 bytes) and its frequency."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            words = list(counts)
            for at in range(0, len(words), 50_000):
                part = words[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.binary()), pa.array([counts[w] for w in part], pa.int64())], ["word", "n"])
            counts.clear()

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(split_words(text or b""))
            if len(counts) > TASK_WORDS:
                yield from flush()
        yield from flush()

    return texts.mapInArrow(each, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _least_frequency(table: DataFrame, most: int) -> int:
    """A frequency that at most ``most`` words of ``table`` reach.

    Found from the number of words in each eighth of a power of two, so no task or
    driver has to rank the words.
    """
    step = F.floor(F.log2("n") * 8).alias("step")
    least = 1 << 62
    for step, words in sorted(table.groupBy(step).count().collect(), reverse=True):  # a few hundred rows
        most -= words
        if most < 0:
            return least
        least = math.ceil(2 ** (step / 8) - 1e-9)
    return least


def count_tokens(docs: DataFrame, tokenizer_path: str, frequent: int = 500_000, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(``id_col``, n_bytes, n_tokens) for every row of ``docs``.

    The counts are those of the tokenizer on the whole text, without tokens that it
    would add at either end.  Null texts count as empty.  ``frequent`` bounds the words
    whose piece counts are broadcast; it changes the speed, never the result.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def split_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(definition.value)
        for batch in batches:
            found = [len(pieces.ids(w)) // 4 for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], ["word", "n", "pieces"])

    table = written(_word_counts(rows.select("text")).mapInArrow(split_once, "word binary, n bigint, pieces int"),
                    "word-pieces")
    top = table.filter(F.col("n") >= _least_frequency(table, frequent)).select("word", "pieces").toArrow()
    known = spark.sparkContext.broadcast(dict(zip(top["word"].to_pylist(), top["pieces"].to_pylist())))

    def sum_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = known.value.get
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes, sums, rare = [], [], []
            for text in batch.column("text").to_pylist():
                words = split_words(text or b"")
                found = list(map(lookup, words))
                rest = [w for w, n in zip(words, found) if n is None] if None in found else []
                sizes.append(len(text or b""))
                sums.append(sum(filter(None, found)))
                rare.append(rest)
            keys = pa.array(range(number, number + len(sizes)), pa.int64())
            number += len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), keys, pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.list_(pa.binary()))], ["id", "row_key", "n_bytes", "known", "rare"])

    kind = rows.schema["id"].dataType.simpleString()
    partly = written(rows.mapInArrow(
        sum_known, f"id {kind}, row_key bigint, n_bytes bigint, known bigint, rare array<binary>"), "partly-counted")
    rest = (partly.select("row_key", F.explode("rare").alias("word")).join(table.select("word", "pieces"), "word")
            .groupBy("row_key").agg(F.sum("pieces").alias("rest")))
    return partly.drop("rare").join(rest, "row_key", "left").select(
        F.col("id").alias(id_col), "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every document: doc_id, n_bytes, n_tokens, over_limit (more than 2048 tokens)."""
    found = count_tokens(read_documents(spark, data_dir), default_tokenizer())
    return found.withColumn("over_limit", F.col("n_tokens") > 2048)
