import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from presence.llm.mixing import deal_blocks, mix_sources, split_blocks, target_sizes
from presence.llm.passages import remove_repeated_passages
from presence.llm.shingles import WordHashes, run_hashes

PASSAGE = " ".join(f"word{i}" for i in range(60))


def _cleaned(spark, docs, inside=False):
    table = spark.createDataFrame(docs, "doc_id long, text string")
    return {r.row.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in remove_repeated_passages(table, inside=inside).collect()}


def test_passage_stays_only_where_it_comes_first(spark):
    got = _cleaned(spark, [(3, f"own three\n{PASSAGE.upper()}!!\nend"), (1, f"own one\n{PASSAGE}"), (2, f"{PASSAGE}\nshort\n{PASSAGE}"),
                           (4, "own four\nshort"), (5, None), (6, ""), (7, f'"{PASSAGE}"'), (8, f"{'A ' * 60}\n{'A ' * 60}")])
    assert got[1] == (f"own one\n{PASSAGE}", []) and got[4] == ("own four\nshort", [])
    assert got[3] == ("own three\nend", [(10, 13 + len(PASSAGE))])
    assert got[2] == ("short\n", [(0, len(PASSAGE) + 1), (len(PASSAGE) + 7, 2 * len(PASSAGE) + 7)])
    assert got[5] == (None, []) and got[6] == ("", []) and got[7][0] == ""
    assert got[8][1] == []


def test_passage_inside_a_sentence_goes(spark):
    got = _cleaned(spark, [(i, f"{i} said on the {i}th day that {PASSAGE} and so it was with number {i} too") for i in range(9)])
    assert got[0][1] == []
    for i in range(1, 9):
        text, ((start, end),) = got[i]
        assert text.startswith(f"{i} said on the {i}th day that ") and text.endswith(f"and so it was with number {i} too")
        assert len(PASSAGE.split()) - len(set(text.split()) & set(PASSAGE.split())) >= 38


def test_common_lines_and_sentences_stay(spark):
    notice = "Subscribe to our letter for more stories like this one"
    docs = [(i, f"own {i}\n{notice}\nmore {i}\n{notice}\nread on") for i in range(5)]
    assert _cleaned(spark, docs) == {i: (text, []) for i, text in docs}


@pytest.mark.parametrize("inside", [False, True])
def test_passages_match_a_plain_run(spark, inside):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    shared = [" ".join(word() for _ in range(rng.randrange(20, 90))) for _ in range(8)] + ["again and " * 40]
    docs = {i: "".join(rng.choice([rng.choice(shared), " ".join(word() for _ in range(30))]) + rng.choice([" ", ".\n", "\n"])
                       for _ in range(rng.randrange(6))) for i in range(80)}
    places, first = {}, {}
    for i, text in docs.items():
        lines = [[np.uint64(int.from_bytes(w.encode(), "big")) for w in line.split()] for line in text.replace(".", " ").split("\n")]
        words = [w for line in lines for w in line]
        places[i] = [(int(p), tuple(words[p:p + 14])) for p in _plain_choice(text)]
        for p, run in places[i]:
            first.setdefault(run, (i, p))
    want = {}
    for i, text in docs.items():
        later = [p for p, run in places[i] if first[run][0] != i or inside and p - first[run][1] >= 14]
        covered = sorted({w for p in later for w in range(p, p + 14)})
        runs = np.split(covered, np.flatnonzero(np.diff(covered) > 1) + 1) if covered else []
        gone = {int(w) for run in runs if len(run) >= 30 for w in run}
        want[i] = [w for n, w in enumerate(text.replace(".", " ").split()) if n not in gone]
    got = _cleaned(spark, list(docs.items()), inside)
    assert {i: text.replace(".", " ").split() for i, (text, _) in got.items()} == want
    assert any(removed for _, removed in got.values())
    for i, (text, removed) in got.items():
        left = docs[i]
        for start, end in reversed(removed):
            left = left[:start] + left[end:]
        assert left == text


def _plain_choice(text):
    """First words of the runs that a text is compared by, one window at a time."""
    hashes = WordHashes()
    lines = [hashes.of(line) for line in text.split("\n")]
    runs = run_hashes(np.concatenate(lines), 14).tolist()
    taken = {start + min(range(len(part)), key=part.__getitem__) for start in range(max(1, len(runs) - 11))
             for part in [runs[start:start + 12]] if part}
    end = 0
    for line in lines:
        taken |= {end, end + len(line) - 14}
        end += len(line)
    return sorted(p for p in taken | {end} if 0 <= p < len(runs))


def test_passages_of_odd_rows(odd_docs):
    found = remove_repeated_passages(odd_docs, inside=True)
    assert found.count() == odd_docs.count()
    # A sentence said 400 times in one text: both copies of that row lose the repeats and nothing else.
    (text,) = {r.text for r in found.filter("row.doc_id = 3").collect()}
    assert odd_docs.filter("doc_id = 3").first().text.startswith(text[:72]) and 15 <= len(text.split()) <= 45
    assert found.filter("row.doc_id = 4").first().text == ""
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_targets_share_what_full_sources_leave():
    assert target_sizes([10, 100, 190], [5, 2, 1], 3) == [30, 180, 90]
    assert target_sizes([], [], 3) == [] and target_sizes([0, 0], [5, 2], 3) == [0, 0]


def test_shards_get_every_block_once():
    quotas = np.array([100, 0, 7])
    split = split_blocks(quotas, 9, np.random.default_rng(0))
    assert split.shape == (9, 3) and (split.sum(0) == quotas).all() and split.sum(1).max() <= split.sum(1).min() + 4


def test_mix_meets_targets_and_is_repeatable(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 < 2, "hot").otherwise(
        F.when(F.col("id") % 2 == 0, "cold")).alias("source"), (F.col("id") % 17 + 1).alias("size"))
    mix = mix_sources(docs)
    rows = mix.rows.select("row.doc_id", "row.source", "size", "shard").collect()
    for source in mix.sources.collect():
        taken = sum(r["size"] for r in rows if r.source == source.source)
        assert abs(taken - source.target) <= 17 and source.target <= 3 * source.source_size
    assert max(np.bincount([r.doc_id for r in rows])) <= 3
    again = mix_sources(docs).rows.select("row.doc_id", "row.source", "size", "shard").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mix_of_odd_rows(odd_docs):
    words = r"coalesce(regexp_count(text, '\\S+'), 0)"
    assert mix_sources(odd_docs, words).rows.select("row.*").columns == odd_docs.columns
    assert mix_sources(odd_docs.limit(0), words).rows.count() == 0


def test_each_shard_gets_blocks_from_all_over_a_source():
    quotas = np.array([800, 0, 1600])
    shard = deal_blocks(quotas, 4, seed=7)
    assert np.array_equal(shard, deal_blocks(quotas, 4, seed=7)) and np.bincount(shard).tolist() == [600] * 4
    for source in (shard[:800], shard[800:]):
        for s in range(4):
            places = np.flatnonzero(source == s) / len(source)
            assert abs(places.mean() - 0.5) < 0.1 and places.min() < 0.1 and places.max() > 0.9
    assert len(deal_blocks(np.zeros(0, np.int64), 4, seed=7)) == 0
