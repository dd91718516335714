import random

import xxhash

from presence.llm.components import connected_components
from presence.llm.simhash import _signed, close_fingerprints, keep_one_of_each, near_duplicates, simhash


def groups(nodes, links):
    """Each node's smallest reachable node, by plain search."""
    near = {n: set() for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in found:
                found[n] = start
                todo.extend(near[n])
    return found


def test_components_match_plain_search(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    got = connected_components(spark.createDataFrame([*links, (5, 5), (None, 7)], "a long, b long")).collect()
    want = groups({n for e in links if e[0] != e[1] for n in e}, links)
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_a_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d é")]
    want = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > 3)
    assert simhash("A  b\tC\nd é".encode()) == _signed(want)
    assert simhash(b"A b") == _signed(xxhash.xxh64_intdigest("a b", 42)) and simhash(None) == simhash(b" ") == 0


def test_close_fingerprints_match_all_pairs(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(12)]
    prints = {_signed(b) for b in base}
    for b in base[:4]:
        prints |= {_signed(b ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)) for _ in range(40)}
    for distance in (1, 2, 3):
        pairs = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
        for bucket in (3, 1000):  # full buckets go another way to the same groups
            links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance, bucket)
            found = [(r.a, r.b) for r in links.collect()]
            assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in found)
            assert groups(prints, found) == groups(prints, pairs)


def test_odd_rows(odd_docs):
    found = near_duplicates(odd_docs).collect()
    group = {r.doc_id: r.component_id for r in found}
    assert len(found) == odd_docs.count()
    assert group[0] == group[1] == group[2] == group[12] == 0 and group[4] == group[5] == 3 and group[9] == 8
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 3, 6, 7, 8, 8, 10, 11, 13]
    assert near_duplicates(odd_docs.limit(0)).count() == 0
