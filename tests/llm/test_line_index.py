import hashlib
import random
from collections import defaultdict

import numpy as np

from presence.llm.cuckoo import CuckooFilter, ShardedFilters
from presence.llm.line_index import LineIndex, documents_without_common_lines, keyed_lines


def _cleaned(docs):
    """(lines, dropped, text) of each document, by plain Python."""
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    common = {k for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in common or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def _documents(n):
    rng = random.Random(5)
    shared = [f"A line that {x} documents share" for x in ("many", "several", "some", "few")]
    odd = ["", "short", "exactly twenty chars", "nineteen characters", "É" * 20, "é" * 20]
    docs = {i: "\n".join(rng.choice([" ", "\t", ""]) + rng.choice([rng.choice(shared).upper(), rng.choice(shared), rng.choice(odd), f"a line of document {i} only"])
                         for _ in range(rng.randrange(9))) for i in range(n)}
    return docs | {n: None, n + 1: "", n + 2: "\n\n", n + 3: "\n".join([shared[0]] * 500)}


def test_documents_match_a_plain_run(spark, tmp_path):
    docs = _documents(60)
    spark.createDataFrame(list(docs.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r[1:] for r in documents_without_common_lines(spark, str(tmp_path)).collect()}
    assert got == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in _cleaned(docs).items()}


def test_removed_documents_leave_no_trace(spark):
    docs = _documents(24)
    table = lambda part: spark.createDataFrame(list(part.items()), "doc_id long, text string")
    first, second = ({i: t for i, t in docs.items() if (i % 3 == 0) == third} for third in (True, False))
    index = LineIndex.empty(spark, shards=4).add(keyed_lines(table(first)))
    both = index.add(keyed_lines(table(second)))
    back = both.remove(keyed_lines(table(second)))
    for name in ("references", "common"):
        assert sorted(getattr(back, name).collect()) == sorted(getattr(index, name).collect())
    assert all(not any(r.marks) for r in both.remove(keyed_lines(table(docs))).filters.collect())
    for one, held in ((back, first), (both, docs)):
        got = one.clean(table(held), keyed_lines(table(held)))
        assert {r.row.doc_id: (r.n_lines, len(r.dropped), r.text) for r in got.collect()} == _cleaned(held)


def test_line_index_of_odd_and_no_rows(spark, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        lines = keyed_lines(docs)
        found = LineIndex.empty(spark, min_documents=2, shards=3).add(lines).clean(docs, lines)
        assert found.count() == docs.count()
        assert {r.text for r in found.filter("row.doc_id = 3").collect()} <= {""}
        assert found.select("row.*").columns == docs.columns


def test_filters_find_all_they_hold_and_forget_the_rest():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, 60_000, dtype=np.uint64) * np.uint64(2)
    one = CuckooFilter.sized(20_000)
    one.add(keys[:20_000])
    one.add(keys[20_000:50_000])  # more than there was room for
    one.add(keys[:10])  # held twice
    find = lambda x: ShardedFilters(2, {1: CuckooFilter.read(one.tables.tobytes(), one.buckets)}).find(np.ones(len(x), int), x)
    assert find(keys[:50_000]).all() and find(keys[50_000:]).mean() < 0.01
    one.remove(keys[:30_000])
    assert find(keys[:10]).all() and find(keys[30_000:50_000]).all() and find(keys[10:30_000]).mean() < 0.01
    one.remove(np.concatenate([keys[:10], keys[30_000:50_000]]))
    assert not one.tables.any()
    assert not ShardedFilters(2, {}).find(np.zeros(3, int), keys[:3]).any()
