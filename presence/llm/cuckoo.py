"""Cuckoo filters: compact sets that keys can be added to and taken from again.

A key is kept as a 16-bit mark in one of two buckets.  Each bucket follows from the other
and the mark, so marks can move without their keys.  Marks that find no room go to a
further table with the same buckets.  A key that was added is always found; one that was
not is found with a chance of about one in 8,000 a table.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
_TURNS = 200


def _marks(keys: np.ndarray) -> np.ndarray:
    return np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)


def _other(places: np.ndarray, marks: np.ndarray, last: np.ndarray | int) -> np.ndarray:
    return places ^ ((marks.astype(np.int64) * 0x5BD1E995 >> 7) & last)


def _one_each(keys: np.ndarray) -> np.ndarray:
    """Positions of one entry for every different key."""
    return np.unique(keys, return_index=True)[1]


class CuckooFilter:
    """A set of unsigned 64-bit hashes.  Take away only what was added before."""

    def __init__(self, tables: np.ndarray) -> None:
        self.tables = tables  # tables x buckets x slots; 0 is an empty slot

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for about so many keys in its first table."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / (0.85 * SLOTS)))))
        return cls(np.zeros((1, buckets, SLOTS), np.uint16))

    @classmethod
    def read(cls, data: bytes, buckets: int) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, buckets, SLOTS).copy())

    @property
    def buckets(self) -> int:
        return self.tables.shape[1]

    def add(self, keys: np.ndarray) -> None:
        marks = _marks(keys)
        places = (keys & np.uint64(self.buckets - 1)).astype(np.int64)
        table = 0
        while len(marks):
            if table == len(self.tables):
                self.tables = np.concatenate([self.tables, np.zeros_like(self.tables[:1])])
            marks, places = self._fill(self.tables[table], marks, places)
            table += 1

    def _fill(self, table: np.ndarray, marks: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put marks into a table, one for each bucket a turn; returns those left over."""
        last, rng = self.buckets - 1, np.random.default_rng(len(marks))
        for _ in range(_TURNS):
            if not len(marks):
                break
            second = _other(places, marks, last)
            full = (table[places] != 0).all(1) & (table[second] == 0).any(1)
            places = np.where(full, second, places)
            now = _one_each(places)
            at, mark = places[now], marks[now]
            free = table[at] == 0
            slot = np.where(free.any(1), free.argmax(1), rng.integers(0, SLOTS, len(at)))
            pushed = table[at, slot]
            table[at, slot] = mark
            rest = np.ones(len(marks), bool)
            rest[now] = False
            out = pushed != 0
            marks = np.concatenate([marks[rest], pushed[out]])
            places = np.concatenate([places[rest], _other(at[out], pushed[out], last)])
        return marks, places

    def remove(self, keys: np.ndarray) -> None:
        marks = _marks(keys)
        places = (keys & np.uint64(self.buckets - 1)).astype(np.int64)
        places = np.minimum(places, _other(places, marks, self.buckets - 1))
        while len(marks):
            now = _one_each(places << 16 | marks)
            left = now
            for table in self.tables:
                for second in (False, True):
                    at = _other(places[left], marks[left], self.buckets - 1) if second else places[left]
                    same = table[at] == marks[left][:, None]
                    hit = same.any(1)
                    table[at[hit], same[hit].argmax(1)] = 0
                    left = left[~hit]
            rest = np.ones(len(marks), bool)
            rest[now] = False
            marks, places = marks[rest], places[rest]


class ShardedFilters:
    """Looks hashes up in the filters of many shards at once."""

    def __init__(self, shards: int, filters: dict[int, CuckooFilter]) -> None:
        self.shards = shards
        self.last = np.zeros(shards, np.int64)
        self.most = max((len(f.tables) for f in filters.values()), default=0)
        self.starts = np.zeros((shards, self.most), np.int64)  # bucket 0 is empty and stands for no table
        parts, end = [np.zeros((1, SLOTS), np.uint16)], 1
        for shard, one in filters.items():
            self.last[shard] = one.buckets - 1
            for i, table in enumerate(one.tables):
                self.starts[shard, i] = end
                parts.append(table)
                end += len(table)
        self.slots = np.concatenate(parts)

    def find(self, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Which of the keys may have been added to their shard."""
        last, marks = self.last[shard], _marks(keys)
        first = keys.astype(np.int64) & last
        found = np.zeros(len(keys), bool)
        for i in range(self.most):
            start = self.starts[shard, i]
            for place in (first, _other(first, marks, last)):
                found |= (start > 0) & (self.slots[np.where(start > 0, start + place, 0)] == marks[:, None]).any(1)
        return found
