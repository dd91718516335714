"""Packing documents into as few fixed-length sequences as possible.

Which documents share a sequence depends on their lengths alone, and there are only
as many lengths as a sequence has places.  So the lengths are counted, the counts are
packed by bin completion, and each document then finds its place by its rank among
those of its length.  The search costs the same for any number of documents.

Bin completion takes the longest length left and enumerates the fillings of the room
beside it, longer lengths first.  A branch ends when even the best sum still in reach
wastes no less than the best filling so far.  The filling is repeated as often as the
counts allow.

If the total length would allow fewer sequences, the documents of the last ones, where
lengths are sparse, are packed again by branch and bound over whole packings.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.llm.common import bounded_batches, read_documents, written
from presence.llm.pieces import read_definition, word_pieces
from presence.operators.keys import dense_keys


@dataclass(frozen=True)
class Run:
    """``times`` sequences alike, each with ``filling`` (lengths, longest first)."""

    filling: tuple[int, ...]
    times: int


def best_filling(counts: np.ndarray, room: int, steps: int = 3000) -> tuple[int, ...]:
    """Lengths that leave the least of ``room`` unused, longer ones first among equals.

    ``counts[n]`` is how many documents of length n are left.  ``steps`` bounds the
    search; the best filling found by then is taken.
    """
    lengths = [int(n) for n in np.flatnonzero(counts[:room + 1])[::-1]]
    if not lengths:
        return ()
    # below[i] has bit s set if lengths[i:] can sum to s (each as often as they fit)
    every, below = (1 << (room + 1)) - 1, [1] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        n, sums = lengths[i], below[i + 1]
        most, step = min(int(counts[n]), room // n), 1
        while most > 0:  # by doubling: 1, 2, 4, ... more of this length
            use = min(step, most)
            sums |= sums << (n * use) & every
            most, step = most - use, step * 2
        below[i] = sums
    best: tuple[int, tuple[int, ...]] = (room, ())
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    while stack and steps and best[0]:
        steps -= 1
        i, left, chosen = stack.pop()
        if left < best[0]:
            best = (left, chosen)
        if i == len(lengths) or left - ((below[i] & ((1 << (left + 1)) - 1)).bit_length() - 1) >= best[0]:
            continue
        n = lengths[i]
        most = min(int(counts[n]), left // n)
        stack.extend((i + 1, left - n * k, chosen + (n,) * k) for k in range(most + 1))
    return best[1]


def fill_sequences(counts: np.ndarray, capacity: int) -> list[Run]:
    """Runs of sequences that hold every document; ``counts[n]``: documents of length n."""
    counts, runs = counts.copy(), []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            filling = (longest, *best_filling(counts, capacity - longest))
            counts[longest] += 1
            times = min(int(counts[n]) // k for n, k in Counter(filling).items())
            for n in filling:
                counts[n] -= times
            runs.append(Run(filling, times))
    total = sum(sum(r.filling) * r.times for r in runs)
    return runs if sum(r.times for r in runs) <= -(-total // capacity) else repack_last(runs, capacity)


def repack_last(runs: list[Run], capacity: int, most: int = 60, steps: int = 100_000) -> list[Run]:
    """``runs`` with their last sequences, of up to ``most`` documents, packed into fewer if possible.

    ``steps`` bounds the search; the best packing found by then is taken.
    """
    kept, last = list(runs), []
    while kept and sum(map(len, last)) + len(kept[-1].filling) <= most:
        run = kept.pop()
        last.append(run.filling)
        if run.times > 1:
            kept.append(Run(run.filling, run.times - 1))
    lengths = tuple(sorted((n for filling in last for n in filling), reverse=True))
    best = min(last, best_fit(lengths, capacity), key=len)
    search = _Search(capacity, steps)
    while len(best) > -(-sum(lengths) // capacity):
        fewer = search.pack(lengths, len(best) - 1)
        if fewer is None:
            break
        best = fewer
    return kept + [Run(filling, 1) for filling in best]


def best_fit(lengths: tuple[int, ...], capacity: int) -> list[tuple[int, ...]]:
    """Each of ``lengths`` in turn where it leaves the least room."""
    packed: list[tuple[int, ...]] = []
    for n in lengths:
        fits = [i for i, filling in enumerate(packed) if sum(filling) + n <= capacity]
        if fits:
            packed[max(fits, key=lambda i: sum(packed[i]))] += (n,)
        else:
            packed.append((n,))
    return packed


class _Search:
    """Branch and bound over packings; ``steps`` are shared by all calls."""

    def __init__(self, capacity: int, steps: int) -> None:
        self.capacity, self.steps = capacity, steps
        self.failed: set[tuple[tuple[int, ...], int]] = set()

    def pack(self, lengths: tuple[int, ...], sequences: int) -> list[tuple[int, ...]] | None:
        """``lengths`` (longest first) in at most so many sequences, or None if none was found."""
        if not lengths:
            return []
        spare = sequences * self.capacity - sum(lengths)
        if spare < 0 or (lengths, sequences) in self.failed:
            return None
        for filling in self._fillings(lengths[1:], self.capacity - lengths[0], spare):
            left = list(lengths[1:])
            for n in filling:
                left.remove(n)
            rest = self.pack(tuple(left), sequences - 1)
            if rest is not None:
                return [(lengths[0], *filling), *rest]
            if not self.steps:
                return None
        self.failed.add((lengths, sequences))
        return None

    def _fillings(self, lengths: tuple[int, ...], room: int, spare: int) -> list[tuple[int, ...]]:
        """Fillings that leave at most ``spare`` of ``room`` and no place for another length, fullest first."""
        counts = sorted(Counter(lengths).items(), reverse=True)
        after = [sum(n * k for n, k in counts[i:]) for i in range(len(counts) + 1)]
        found: list[tuple[int, tuple[int, ...]]] = []
        # the last entry is the shortest length passed over
        stack: list[tuple[int, int, tuple[int, ...], int]] = [(0, room, (), room + 1)]
        while stack and self.steps:
            self.steps -= 1
            i, left, chosen, skipped = stack.pop()
            if left - after[i] > spare:
                continue
            if i == len(counts):
                if left < skipped:
                    found.append((left, chosen))
                continue
            n, k = counts[i]
            stack.extend((i + 1, left - n * use, chosen + (n,) * use, n if use < k else skipped)
                         for use in range(min(k, left // n) + 1))
        return [chosen for _, chosen in sorted(found, key=lambda x: x[0])]


def cut_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, piece, start, length, ids_crc32): tokenized documents, cut where too long.

    A document is its token ids and then ``end_id``; a null text counts as empty.
    """
    bounded_batches(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    end, size = end_id.to_bytes(4, "little"), 4 * length
    names = ["piece", "start", "length", "ids_crc32"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(definition.value)
        for batch in batches:
            source, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = pieces.ids(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    source.append(row)
                    out.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(source, pa.int64())), *columns],
                                             ["id", *names])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(each, f"id {kind}, " + ", ".join(f"{n} bigint" for n in names))
    return found.withColumn("piece", F.col("piece").cast("int")).withColumnRenamed("id", id_col)


def place_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Add sequence_id and offset: where each piece of at most ``capacity`` tokens goes."""
    counts = np.zeros(capacity + 1, np.int64)
    for n, count in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[n] = count
    # Ranked from the longest down, the pieces of one run and length are neighbours.
    first = {n: int(counts[n + 1:].sum()) for n in range(1, capacity + 1)}
    parts, sequence = [], 0
    for run in fill_sequences(counts, capacity):
        offset = 0
        for n, k in Counter(run.filling).items():
            parts.append((first[n], sequence, k, offset, n))
            first[n] += k * run.times
            offset += n * k
        sequence += run.times
    table = np.array(sorted(parts), np.int64).reshape(-1, 5)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            begin, base, k, offset, n = table[np.searchsorted(table[:, 0], rank, "right") - 1].T
            turn = rank - begin
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(base + turn // k), pa.array(offset + turn % k * n)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = dense_keys(pieces.withColumn("shorter", -F.col("length")),
                        ["shorter", id_col, "piece", "ids_crc32"], "rank", start=0).drop("shorter")
    ranked = ranked.select(*pieces.columns, "rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(each, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id, offset.
    Only documents longer than a sequence are cut.  Null and empty texts are just
    ``end_id``.  Repeated rows are packed each for itself, null ids as any other.
    """
    pieces = written(cut_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    return place_pieces(pieces, capacity, id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens go in sequences of 2048."""
    return pack_documents(read_documents(spark, data_dir), default_tokenizer())


def default_tokenizer() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
