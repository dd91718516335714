import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from presence.llm.licenses import NOTICES, NoticeFinder, find_notices
from presence.llm.metric_tree import top_products
from presence.llm.piecewise import compare_with_edits, fingerprint, likeness
from presence.llm.quality import quality_scores
from presence.llm.shingles import TERM, WordHashes, run_hashes
from presence.llm.toxicity import toxicity_scores


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-3, 4, (700, 4)))] + [(i, [2, 2, 2, 2]) for i in range(700, 1300)]
    odd = [(2000, None), (2001, [1, None, 2, 3]), (None, [9, 9, 9, 9]), (2002, []), (2003, [5, 5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = top_products(table, table.filter("vec_id % 50 = 0"), 10, shard_rows=400)
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    want = []
    for i in range(0, 1300, 50):
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:10]
        want += [(i, n + 1, int(ids[j]), int(score[j])) for n, j in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == want
    assert top_products(table.limit(0), table).count() == 0


def test_successor_in_a_ring_of_descending_ids(spark, odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"]).select("doc_id", "text")
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    for (i, old), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(old) // 2
        edited = old[:len(old) - half] + after[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(old)
        assert got[i].near_next == likeness(fingerprint(old), fingerprint(after))
    assert len(got) == len(rows) and compare_with_edits(docs.limit(0)).count() == 0
    assert compare_with_edits(odd_docs).count() == odd_docs.count()


def test_likeness_falls_with_edits():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    one, two = [word() for _ in range(400)], [word() for _ in range(400)]
    near = [likeness(fingerprint(" ".join(one)), fingerprint(" ".join(one[:n] + two[n:]))) for n in (400, 300, 200, 0)]
    assert near[0] == 1 and near[0] > near[1] > near[2] > 0.3 and near[3] == 0


def test_half_of_a_repetitive_text_is_recognised():
    rng = random.Random(6)
    other = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(400))
    for part in ("again ", "the same line once more\n", "\0", "x"):
        text = part * (2400 // len(part))
        half = len(text) // 2
        assert likeness(fingerprint(text), fingerprint(text[:half] + other[:half])) > 0.2, part
        assert 8 <= len(fingerprint(text).split(":")[1]) <= 130, part


def learnable(spark):
    """Invented texts of random words; label 1 has a telling word or, for quality, no shouting."""
    rng = random.Random(5)
    rows = []
    for i in range(900):
        words = ["".join(rng.choices("aeinrst", k=4)) for _ in range(30)]
        toxic, good = rng.random() < 0.2, rng.random() < 0.7
        if toxic:
            words[rng.randrange(30)] = "dreadful"
        text = " ".join(words) if good else "!! ".join(words).upper()
        rows.append((i, text, int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.drop("text")


def test_held_out_accuracy(spark):
    docs, labels = learnable(spark)
    for score, label in ((toxicity_scores, "toxic"), (quality_scores, "quality")):
        found = score(docs, labels, F.col("doc_id") % 3 != 0).select("row.doc_id", "score").join(labels, "doc_id")
        right = found.filter("doc_id % 3 = 0").select(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int")))
        assert right.first()[0] > 0.97, label


def test_pairs_of_terms_tell_where_single_terms_do_not(spark):
    """Made-up texts are toxic if two words agree; each word alone is as frequent in either label."""
    rng, rows = random.Random(8), []
    for i in range(1600):
        one, two = i // 3 % 2, i // 6 % 2
        words = rng.choices("ab cd ef gh ij kl mn op qr st".split(), k=8) + [("kappa", "delta")[one], ("sigma", "omega")[two]]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(one == two)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity_scores(table.drop("toxic"), table.drop("text"), F.col("doc_id") % 3 != 0)
    right = (F.col("score") >= 0.5) == (F.col("toxic") == 1)
    scored = found.select("row.doc_id", "score").join(table, "doc_id").filter("doc_id % 3 = 0")
    assert scored.select(F.avg(right.cast("int"))).first()[0] > 0.95


def test_scores_of_odd_rows(spark, odd_docs, odd_labels):
    for score in (toxicity_scores, quality_scores):
        found = score(odd_docs, odd_labels, F.lit(True))
        assert found.filter("score between 0 and 1").count() == odd_docs.count()
        assert found.select("row.*").columns == odd_docs.columns
        none = score(odd_docs, odd_labels.limit(0), F.lit(True))
        assert {r.score for r in none.collect()} == {0.5}


def test_notices_are_found_where_they_stand(spark, odd_docs):
    filler = " ".join(f"w{i}" for i in range(200))
    long_one = NOTICES[3][1]
    changed = long_one.replace("restriction", "limits")
    docs = spark.createDataFrame([(1, f"{filler}\n{NOTICES[0][1]}.\n{filler}"), (2, f"{filler} {changed} {filler}"),
                                  (3, filler), (4, " ".join(long_one.split()[:12])), (5, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in find_notices(docs).collect()}
    assert set(got) == {1, 2} and got[1].license == "Apache-2.0" and got[1].containment == 1
    text = docs.filter("doc_id = 1").first().text
    assert text[got[1].start:got[1].end] == NOTICES[0][1]
    assert got[2].license == "MIT" and 0.8 <= got[2].containment < 1
    assert find_notices(odd_docs).count() == 0 and find_notices(odd_docs.limit(0)).count() == 0


def test_short_notices_and_their_licences(spark):
    want = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under the MIT License": "MIT",
        "Distributed under the terms of the GNU Lesser General Public Licence, version 2.1": "LGPL-2.1",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "Released under the GNU Affero General Public License v3": "AGPL-3.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "(SPDX-License-Identifier: MIT)": "MIT",
        "SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR EPL-2.0.":
            "(GPL-2.0-only WITH Classpath-exception-2.0) OR EPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "\n   Apache License\n   Version 2.0, January 2004\n": "Apache-2.0",
        "\nGNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0",
        "\nMIT License\n\nCopyright (c) 2020 Somebody": "MIT",
        "This project uses the MIT license.": "MIT",
        "The SPDX-License-Identifier says which rights are reserved under the law": None,
    }
    docs = spark.createDataFrame([(i, f"Before it. {text}\nAfter it.") for i, text in enumerate(want)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in find_notices(docs).collect())
    assert got == [(i, name) for i, name in enumerate(want.values()) if name]


def test_bands_retrieve_what_an_exhaustive_scan_finds():
    """Notices with up to a fifth of their shingles changed, against looking for each of them everywhere."""
    rng, finder = random.Random(3), NoticeFinder(NOTICES, 0.8, 16)
    long_ones = [text for _, text in NOTICES if len(TERM.findall(text)) > 12]
    every = {n.shingles for lengths in finder.bands[5].table.values() for some in lengths.values() for n in some}
    wanted = found = 0
    for _ in range(300):
        words = TERM.findall(rng.choice(long_ones))
        for _ in range(rng.randrange(3)):
            words[rng.choice([0, 1, 2, -1, -2, -3])] = "changed"
        before = [f"w{rng.randrange(999)}" for _ in range(rng.randrange(40))]
        text = " ".join([*before, *words, *before[::-1]])
        runs = set(run_hashes(WordHashes().of(text), 5).tolist())
        exhaustive = any(len(runs & own) >= 0.8 * len(own) for own in every)
        wanted += exhaustive
        found += exhaustive and bool(finder.find(text))
    assert wanted > 100 and found >= 0.99 * wanted
