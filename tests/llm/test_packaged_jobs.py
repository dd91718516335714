"""The packaged jobs on a small folder, clause by clause, against plain Python."""

import random
import zlib

import numpy as np
import pytest
import xxhash

from presence.llm.metric_tree import nearest_embeddings
from presence.llm.mixing import mixed_document_sizes
from presence.llm.quality import scored_quality
from presence.llm.simhash import simhash_components
from presence.llm.toxicity import scored_toxicity


def _texts():
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    texts = {}
    for i in range(240):
        words = [word() for _ in range(rng.randrange(60))] + (["awful", "you"] * 3 if i % 3 == 0 else ["kind", "good"] * 3)
        texts[i] = " ".join(words)
    for i in range(0, 60, 4):  # near copies: one word of a long text differs
        texts[300 + i] = texts[i].upper() + ("" if i % 8 else " extra")
    return texts | {400: None, 401: "", 402: " \n\t", 403: "One", 404: "one", 405: "One  two", 406: "été\x85x y"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    texts = _texts()
    spark.createDataFrame([(i, t, "en", [None, "b", "a", "a"][i % 4], len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(240)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    rng = np.random.default_rng(6)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.3, (450, 5)).astype(np.float32))]
    vectors[3:6] = [(3, None), (4, [0.1, None, 0.2, 0.3, 0.4]), (5, [float("nan"), 0.1, 0.1, 0.1, 0.1])]
    vectors[200] = (200, [float("inf")] * 5)
    vectors[7] = (7, vectors[6][1]) if vectors[6][1] else vectors[7]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return str(path), texts, vectors


def test_fingerprints_and_components(spark, folder):
    path, texts, _ = folder
    prints = {}
    for i, text in texts.items():
        words = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()
        shingles = [b" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:  # smallest id reachable over links of at most two bits
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(spark, path).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_nearest_vectors_of_every_hundredth(spark, folder):
    path, _, vectors = folder
    whole = {i: np.floor(np.array(v, float) * 1024).astype(int) for i, v in vectors
             if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    found = nearest_embeddings(spark, path)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize("job, folds, fold, threshold", [(scored_toxicity, 3, 1, 0.7), (scored_quality, 5, 0, 0.3)])
def test_folds_and_thresholds(spark, folder, job, folds, fold, threshold):
    path, texts, _ = folder
    rows = job(spark, path).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold)
    assert {r.predicted for r in rows} == {0, 1}


def test_sizes_and_targets_of_the_mix(spark, folder):
    path, texts, _ = folder
    size = {i: len([w for w in (t or "").encode().split()]) for i, t in texts.items()}
    source = {i: [None, "b", "a", "a"][i % 4] for i in texts}
    total = {s: sum(size[i] for i in texts if source[i] == s) for s in ("a", "b", None)}
    targets, left, open_ = {}, sum(size.values()), {"a": 5, "b": 2, None: 1}
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > 3 * total[s]]
        targets.update({s: 3 * total[s] for s in full} or share)
        left -= sum(3 * total[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s not in full} if full else {}
    rows = mixed_document_sizes(spark, path).collect()
    taken = dict.fromkeys(total, 0)
    for r in rows:
        assert (r["size"], r.source_size) == (size[r.doc_id], total[source[r.doc_id]])
        assert r.target == pytest.approx(targets[source[r.doc_id]]) and r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert len(rows) == len(texts) and all(abs(taken[s] - targets[s]) <= max(size.values()) for s in total)


def test_mix_counts_each_repeated_row_and_rows_without_an_id(spark, tmp_path):
    texts = [(i, f"w{i} " * (1 + i % 7), "a" if i % 3 else "b") for i in range(200)]
    texts += [(5, texts[5][1], texts[5][2])] * 2 + [(None, "no id", "b"), (None, "no id", "b"), (None, "nor has this one", None), (None, None, "a")]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = mixed_document_sizes(spark, str(tmp_path)).collect()
    size = lambda text: len((text or "").split())
    assert sorted((r.doc_id or -1, r["size"]) for r in rows) == sorted((i or -1, size(t)) for i, t, _ in texts)
    assert all(r.taken <= 3 * r["size"] and (not r["size"] or r.taken % r["size"] == 0) for r in rows)
    assert len({r.taken for r in rows if r.doc_id == 5}) == 1
    # The source without a name has one document, which its share lets in three times.
    assert [r.taken for r in rows if r.source_size == 4] == [12]
    targets = {(r.source_size, r.target) for r in rows}
    assert abs(sum(r.taken for r in rows) - sum(t for _, t in targets)) <= 7 * len(targets)
