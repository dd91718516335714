"""Mixing sources to target weights.

Each source has a target amount of words.  Its documents are dealt into blocks by a
hash, and the mix takes whole passes over the blocks plus the first part of one more,
so a source is repeated or thinned out evenly.  The blocks drawn are then dealt to
output shards by a splitting tree: each node halves its shards and gives one half a
multivariate hypergeometric draw of the blocks it holds, so every shard is a fair
sample of the mix and each block drawn lands in exactly one.  A shard's documents are
shuffled within it.

The driver sees one row per source and per block; the number of blocks is a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presence.llm.common import WORD, read_documents, written

#: Rows of drawn blocks up to which they are broadcast.
BROADCAST_ROWS = 500_000
#: Size that one task shuffles and writes, about.
TASK_WORDS = 5_000_000


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Split the sum of ``sizes`` by weight; no target exceeds ``max_repeats`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    caps = [float(max_repeats * s) for s in sizes]
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if rest * weights[i] / weight > caps[i]}
        for i in full or open_:
            targets[i] = caps[i] if full else rest * weights[i] / weight
        if not full:
            break
        rest -= sum(caps[i] for i in full)
        open_ -= full
    return targets


def split_blocks(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """(shards x sources) block counts: a fair random split of each source's quota."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_blocks(taken, left, rng), split_blocks(quotas - taken, shards - left, rng)])


def deal_blocks(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """The shard of each drawn block, source by source: the split's counts in a random order."""
    rng = np.random.default_rng(seed)
    split = split_blocks(quotas, shards, rng)
    return np.concatenate([np.zeros(0, np.int64), *(rng.permutation(np.repeat(np.arange(shards), n)) for n in split.T)])


@dataclass(frozen=True)
class Mix:
    """A mix: ``rows`` has the drawn rows, ``sources`` one row per source."""

    rows: DataFrame
    sources: DataFrame


def mix_sources(docs: DataFrame, size: str = "size", source_col: str = "source", id_col: str = "doc_id",
                weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, blocks: int = 4096,
                shards: int = 64, seed: int = 7) -> Mix:
    """Draw from ``docs`` so that the sources' sizes come near their targets.

    ``size`` is an SQL expression over ``docs``.  The weights go to the sources in
    code-point order, null last, again and again.  The mix is as large as the input.

    ``rows`` has (row, size, shard): the input row as a struct, once for each time it
    is drawn, sorted within shards by a random key.  ``sources`` has (source,
    source_size, target).  A source without words has target 0 and yields no rows;
    rows of size 0 follow their block.  Repeated rows are drawn together.  The same
    input and seed give the same mix.
    """
    spark = docs.sparkSession
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("row"), F.expr(size).cast("bigint").alias("size"),
                       F.col(source_col).alias("source"), key.alias("place"))
    light = written(rows.select("source", "size", "place"), "sizes")
    totals = light.groupBy("source").agg(F.sum("size").alias("size")).toPandas()
    names = [None if pd.isna(s) else s for s in totals["source"]]
    order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
    names, sizes = [names[i] for i in order], [int(totals["size"][i]) for i in order]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
    count = [max(1, -(-blocks * s // max(1, sum(sizes)))) for s in sizes]

    schema = "source string, source_size bigint, target double, blocks int, number int"
    sources = spark.createDataFrame(
        [(*x, i) for i, x in enumerate(zip(names, sizes, targets, count))], schema)
    block = F.floor(F.col("place") * F.col("blocks")).cast("int").alias("block")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    small = F.broadcast(sources) if len(names) <= BROADCAST_ROWS else sources

    # How far the last pass over a source goes: first in blocks, then within one.
    dealt = light.join(small, same(light, small)).select("number", block, "size", "place")
    sums = np.zeros((len(names), max(count, default=1)), np.int64)
    for number, b, words in dealt.groupBy("number", "block").agg(F.sum("size")).toLocalIterator():
        sums[number, b] = words
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    rest = [t - n * s for t, n, s in zip(targets, passes, sizes)]
    last = [int(np.searchsorted(np.cumsum(sums[i, :count[i]]), rest[i])) for i in range(len(names))]
    open_ = [(i, b, rest[i] - int(sums[i, :b].sum())) for i, b in enumerate(last) if rest[i] >= 1 and b < count[i]]
    partial = []
    if open_:
        edge = F.broadcast(spark.createDataFrame(open_, "number int, block int, wanted double"))
        so_far = F.sum("size").over(Window.partitionBy("number").orderBy("place"))
        ends = {i: (b / count[i], 0) for i, b, _ in open_}
        ends |= {i: tuple(end) for i, end in
                 dealt.join(edge, ["number", "block"]).withColumn("sum", so_far).filter("sum <= wanted")
                 .groupBy("number").agg(F.max(F.struct("place", "sum"))).toLocalIterator()}
        # One more document fills what a long one at the end would leave open.
        gaps = F.broadcast(spark.createDataFrame(
            [(i, ends[i][0], wanted - ends[i][1]) for i, _, wanted in open_], "number int, end double, gap double"))
        misfit = F.abs(F.col("size") - F.col("gap"))
        fills = (dealt.join(gaps, "number").filter((F.col("place") > F.col("end")) & (misfit < F.col("gap")))
                 .groupBy("number").agg(F.min(F.struct(misfit, "place", "block")).alias("fill"))
                 .select("number", "fill.block", "fill.place").toLocalIterator())
        partial = [(i, b, 0.0, ends[i][0]) for i, b, _ in open_ for b in range(b + 1)]
        partial += [(i, b, place, place) for i, b, place in fills]

    drawn = [(i, b, 0.0, 1.0) for i in range(len(names)) if sizes[i] for _ in range(passes[i]) for b in range(count[i])]
    drawn += partial
    drawn.sort(key=lambda x: x[0])
    quotas = np.bincount([i for i, *_ in drawn], minlength=len(names)).astype(np.int64)
    shard = deal_blocks(quotas, shards, seed)
    draws = spark.createDataFrame(
        [(names[i], b, start, end, int(s), n) for n, ((i, b, start, end), s) in enumerate(zip(drawn, shard))],
        "source string, block int, since double, until double, shard int, draw int")
    if len(drawn) <= BROADCAST_ROWS:
        draws, small = F.broadcast(draws), F.broadcast(sources)
    placed = rows.join(small.select("source", "blocks"), same(rows, small)).select(
        "row", "size", rows["source"], "place", block)
    mixed = placed.join(draws, same(placed, draws) & (placed["block"] == draws["block"])
                        & placed["place"].between(draws["since"], draws["until"]))
    # A large shard is written by several tasks, each with a random part of it.
    parts = 1 + sum(sizes) // (shards * TASK_WORDS)
    order = F.xxhash64("place", "draw")
    mixed = (mixed.repartition(shards * parts, "shard", F.pmod(order, F.lit(parts)))
             .sortWithinPartitions("shard", order).select("row", "size", "shard"))
    return Mix(mixed, sources.select("source", "source_size", "target"))


def mixed_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken.

    Rows that repeat a document are drawn together, and so are all rows of a source
    without an id.  Each row has what the mix takes of it alone.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    sized = written(read_documents(spark, data_dir).select("doc_id", "source", words), "documents-sized")
    mix = mix_sources(sized)
    key, none, one = ["doc_id", "source", "size"], F.lit(0), F.lit(1)
    counts = (mix.rows.select("row.*", one.alias("draws"), none.alias("rows"))
              .unionByName(sized.select(*key, none.alias("draws"), one.alias("rows")))
              .groupBy(*key).agg((F.sum("draws") / F.sum("rows")).cast("bigint").alias("draws")).filter("draws > 0")
              .select(F.struct(*key).alias("key"), "draws"))
    sources = F.broadcast(mix.sources).withColumnRenamed("source", "name")  # one row per source
    same = F.struct(*key).eqNullSafe(F.col("key"))
    return (sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).join(counts, same, "left")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("draws", F.lit(0))).alias("taken")))
