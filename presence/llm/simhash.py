"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its word shingles' hashes
have it set, so similar texts differ in few bits.  To find all pairs within
``max_distance`` bits, the 64 bits are cut into ``max_distance + 2`` blocks: such a
pair agrees in at least two whole blocks.  Fingerprints are joined on every pair of
blocks and the candidates' bits are then compared.

Documents with equal fingerprints are one node of that search, however many they are.
A bucket with very many different fingerprints is not joined with itself.  Its
members are linked through the fingerprints a few bit flips away from them, which
finds the same groups with work in proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.llm.common import bounded_batches, read_documents, written
from presence.llm.components import connected_components

BITS = 64
SEED = 42


def simhash(text: bytes | None, words: int = 3) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased; a text of fewer than ``words`` words is one shingle; a text
    without words (or null) has fingerprint zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    words = min(words, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:len(tokens) - words + 1].tolist(), ends[words - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += (np.ones(len(part), np.float32) @ bits.astype(np.float32)).astype(np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = 3) -> DataFrame:
    """(``id_col``, fingerprint bigint) for every row of ``docs``."""
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(each, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def _block_masks(max_distance: int) -> list[int]:
    """A signed mask for every pair of blocks."""
    edges = np.linspace(0, BITS, max_distance + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [_signed(x | y) for x, y in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(radius: int) -> list[int]:
    """Signed masks of at most ``radius`` set bits."""
    return [_signed(sum(1 << i for i in bits))
            for r in range(radius + 1) for bits in combinations(range(BITS), r)]


def _around(nodes: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, near): each fingerprint with all those within ``radius`` bits."""
    masks = F.array(*[F.lit(m).cast("bigint") for m in _flips(radius)])
    return nodes.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("near"))


def close_fingerprints(nodes: DataFrame, max_distance: int = 2, bucket_rows: int = 100) -> DataFrame:
    """(a, b): links whose components are those of all pairs within ``max_distance`` bits.

    ``nodes`` has distinct ``fingerprint`` values.  Buckets of up to ``bucket_rows``
    yield every close pair.  Members of fuller buckets are linked through common
    neighbours: two fingerprints within d bits have one at most ceil(d/2) bits from
    the one and floor(d/2) from the other.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("blocks"), F.lit(m).cast("bigint").alias("mask"))
                      for i, m in enumerate(_block_masks(max_distance))])
    keyed = nodes.select("fingerprint", F.explode(masks).alias("k")).select(
        F.col("k.blocks").alias("blocks"),
        F.col("fingerprint").bitwiseAND(F.col("k.mask")).alias("bits"), "fingerprint")
    shared = written(keyed.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("members"))
                     .filter("members > 1"), "buckets")
    candidates = written(keyed.join(shared, ["blocks", "bits"]), "candidates")

    some = candidates.filter(F.col("members") <= bucket_rows)
    pairs = (some.select("blocks", "bits", F.col("fingerprint").alias("a"))
             .join(some.select("blocks", "bits", F.col("fingerprint").alias("b")), ["blocks", "bits"])
             .filter((F.col("a") < F.col("b"))
                     & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))

    many = candidates.filter(F.col("members") > bucket_rows).select("fingerprint").distinct()
    hub = _around(many, max_distance // 2).groupBy("near").agg(F.min("fingerprint").alias("b"))
    via = (_around(many, (max_distance + 1) // 2).join(hub, "near")
           .select(F.col("fingerprint").alias("a"), "b").filter("a <> b"))
    return pairs.unionByName(via).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, fingerprint bigint, component_id.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the own one included.
    Null, empty and blank texts share fingerprint zero and so are linked.  A row with a
    null id belongs to its component too (component_id is null if all ids there are);
    repeated rows stay.  Other columns of ``docs`` are not read.
    """
    prints = written(fingerprints(docs, id_col, text_col, words), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    parts = connected_components(close_fingerprints(firsts.select("fingerprint"), max_distance))
    whole = firsts.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first_id")
    smallest = whole.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = written(whole.join(smallest, "component").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is their group's smallest; all columns stay.

    Repeated rows of that id stay together, as one document; rows with a null id stay.
    """
    found = near_duplicates(docs, id_col, text_col, words, max_distance)
    copies = found.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (hex), component_id."""
    found = near_duplicates(read_documents(spark, data_dir), words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
