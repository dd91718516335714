"""How filters of a document collection interact, for every order they could run in.

Documents are counted by the set of filters they fail, which leaves at most 2^n counts
for each part of the collection.  The step at which an order removes such a set is a
min-plus product: a mask matrix holds 0 for a failed filter and infinity for a passed
one, a position matrix holds each filter's place in each order (the inverse
permutation), and the least sum over the filters is the removal step.  Scattering the
counts by that step gives what every step of every order removes, what had gone before,
and each filter's share over all orders (its Shapley value times the number of orders).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.llm.common import read, read_documents, shuffled_anew, written

#: Filters that one audit may compare: their orders and masks grow fast.
MOST_FILTERS = 7


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """(orders, steps): all orders of the filters, and where each removes each mask.

    ``steps[order, mask]`` counts from 0; masks that fail nothing get ``filters``.
    Bit ``i`` of a mask is set if filter ``i`` fails.
    """
    orders = np.array(list(permutations(range(filters))))
    places = np.argsort(orders, 1)
    failed = (np.arange(1 << filters)[:, None] >> np.arange(filters)) & 1
    masks = np.where(failed == 1, 0, filters)
    steps = reduce(np.minimum, (places[:, None, i] + masks[None, :, i] for i in range(filters)))
    return orders, np.minimum(steps, filters)


class _Tally:
    """Matrices that turn counts by mask into the figures of every order and step."""

    def __init__(self, filters: int) -> None:
        orders, steps = removal_steps(filters)
        masks = np.arange(1 << filters)
        at = np.arange(filters)[None, :, None]
        fails = (masks[None, None, :] >> orders[:, :, None]) & 1
        here = steps[:, None, :] == at
        each = np.stack([here[orders == i].sum(0) for i in range(filters)])
        wide = lambda x: x.reshape(-1, len(masks)).astype(np.int64)
        self.orders = orders
        self.kept, self.removed = wide(steps[:, None, :] > at), wide(here)
        self.redundant = wide((fails == 1) & (steps[:, None, :] < at))
        self.unique = wide(masks[None, None, :] == 1 << orders[:, :, None])
        self.share = wide(each[orders])


def audit_filters(documents: DataFrame, filters: Sequence[str], part_col: str = "part",
                  weights: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters and step, with what happens to the documents there.

    ``filters`` names boolean columns that are true where a document fails (null: it
    passes), ``weights`` columns of whole numbers to add up (null: 0).  The result has
    (``part_col``, filter_order array<string>, step from 1, kept after this step, removed
    here, redundant: fails this filter but went earlier, unique_fails: fails nothing
    else, shapley: what this filter removes over all orders, and ``<weight>_lost`` for
    what the documents removed here weigh).  A null part is a part of its own; an empty
    table has no parts.
    """
    filters = list(filters)
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters, not {len(filters)}")
    mask = reduce(lambda a, b: a.bitwiseOR(b), (
        F.when(F.col(name), F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(filters)))
    sums = [F.coalesce(F.sum(F.col(w).cast("bigint")), F.lit(0)) for w in weights]
    counted = (documents.select(F.col(part_col).alias("part"), mask.alias("mask"), *weights).groupBy("part", "mask")
               .agg(F.array(F.count(F.lit(1)), *sums).alias("counts"))
               .groupBy("part").agg(F.collect_list(F.struct("mask", "counts")).alias("masks")))
    figures = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{w}_lost" for w in weights)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally(len(filters))
        orders = pa.array([[filters[i] for i in order] for order in tally.orders for _ in filters])
        steps = pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(tally.orders)))
        for batch in batches:
            for row, masks in enumerate(batch.column("masks").to_pylist()):
                counts = np.zeros((1 << len(filters), 1 + len(weights)), np.int64)
                for one in masks:
                    counts[one["mask"]] = one["counts"]
                removed = tally.removed @ counts
                found = [tally.kept @ counts[:, 0], removed[:, 0], tally.redundant @ counts[:, 0],
                         tally.unique @ counts[:, 0], tally.share @ counts[:, 0], *removed[:, 1:].T]
                part = batch.column("part").take(pa.array(np.full(len(steps), row)))
                yield pa.RecordBatch.from_arrays(
                    [part, orders, steps, *(pa.array(np.ascontiguousarray(x)) for x in found)],
                    ["part", "filter_order", "step", *figures])

    kind = counted.schema["part"].dataType.simpleString()
    columns = ", ".join(f"`{name}` bigint" for name in figures)
    return counted.mapInArrow(each, f"part {kind}, filter_order array<string>, step int, {columns}").withColumnRenamed(
        "part", part_col)


def repeats_smaller_id(rows: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``repeat``: whether a smaller id has the same ``keys`` (whole numbers).

    Groups are reduced to their smallest id before they are joined, however large they are.
    """
    firsts = (rows.groupBy(*keys).agg(F.min(id_col).alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select(*keys, "first"))
    joined = rows.join(shuffled_anew(firsts, *keys), list(keys), "left")
    return joined.withColumn("repeat", F.coalesce(F.col(id_col) > F.col("first"), F.lit(False))).drop("first")


def text_filter_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, short, repetitive, capitals, symbols, copy) for every document.

    ``part`` is the source (null: empty).  A text is ``short`` with under 50 words,
    ``repetitive`` if under 65 % of its words are different, has too many ``capitals`` if
    over 5 % of its characters are A-Z and too many ``symbols`` with any of ``#$%&*|``.  It
    is a ``copy`` if a document with a smaller id has the same text.  Null texts are empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    length = F.length(text)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    capitals = length - F.length(F.translate(text, letters, ""))
    light = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    light = written(light.select(
        "doc_id", "part", (F.size("words") < 50).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("repetitive"),
        (100 * capitals > 5 * length).alias("capitals"), F.col("text").rlike("[#$%&*|]").alias("symbols"),
        F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), "text").alias("high")), "filter-failures")
    return repeats_smaller_id(light, "doc_id", ["low", "high"]).drop("low", "high").withColumnRenamed("repeat", "copy")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five text filters (A short, B repetitive, C capitals, D symbols, E copy) in all 120 orders, by source.

    Adds how many documents labelled good or toxic each step removes.
    """
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failures = text_filter_failures(read_documents(spark, data_dir)).withColumnsRenamed(
        {"short": "A", "repetitive": "B", "capitals": "C", "symbols": "D", "copy": "E"})
    audit = audit_filters(failures.join(labels, "doc_id", "left"), "ABCDE", weights=["good", "toxic"])
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
