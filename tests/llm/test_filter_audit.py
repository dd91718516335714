from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import Row

from presence.llm.filter_audit import audit_filters, document_filter_audit, removal_steps


def test_first_failed_filter_removes():
    orders, steps = removal_steps(3)
    for order, row in zip(orders.tolist(), steps):
        for mask, step in enumerate(row):
            assert step == next((i for i, f in enumerate(order) if mask >> f & 1), 3)


def _failures(docs):
    """A to E for every document, by plain Python."""
    out = {}
    for d, text in docs.items():
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        out[d] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
                  "E": any((other or "") == text for i, other in docs.items() if i < d)}
    return out


def test_every_order_and_step_matches_a_plain_run(spark, tmp_path):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:5] * 12), "SHOUT " * 55, "a # b", "a # b", None, "", " ".join(words) + " 5%",
             " ".join(w.upper() for w in words), "é" * 7, " ".join(words[:49]), " ".join(words[:50]), "same " * 50 + "&"]
    docs = {i: t for i, t in enumerate(texts)}
    source = {i: [None, "", "x", "y"][i % 4] for i in docs}
    labels = {0: (1, 0), 1: (1, 1), 4: (0, 1), 5: (None, 1), 8: (1, None)}
    spark.createDataFrame([Row(doc_id=i, text=t, source=source[i], part="clash", good=1) for i, t in docs.items()],
                          "doc_id long, text string, source string, part string, good int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = {(r.part, r.filter_order, r.step): r for r in document_filter_audit(spark, str(tmp_path)).collect()}
    fails, parts = _failures(docs), {d: s or "" for d, s in source.items()}
    assert len(got) == len(set(parts.values())) * 600
    total = {}
    for part in set(parts.values()):
        mine = [d for d in docs if parts[d] == part]
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order, 1):
                failing = {d for d in mine if fails[d][name]}
                gone, r = left & failing, got[part, "".join(order), step]
                assert r.redundant == len(failing - left)
                left -= gone
                assert (r.kept, r.removed) == (len(left), len(gone))
                assert r.unique_fails == sum(list(fails[d].values()).count(True) == 1 for d in failing)
                assert r.good_lost == sum(labels.get(d, (0, 0))[0] == 1 for d in gone)
                assert r.toxic_lost == sum(labels.get(d, (0, 0))[1] == 1 for d in gone)
                total[part, name] = total.get((part, name), 0) + len(gone)
    assert all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in got.values())


def test_audit_of_odd_and_no_rows(spark, odd_docs):
    flagged = odd_docs.selectExpr("*", "text like '%one%' as a", "cast(null as boolean) as b")
    found = audit_filters(flagged, ["a", "b"], "source", ["n_chars"]).collect()
    assert len(found) == 3 * 4 and {r.source for r in found} == {None, "a", "b"}
    assert sum(r.removed for r in found if r.filter_order == ["a", "b"]) == 2
    assert audit_filters(flagged.limit(0), ["a", "b"], "source").count() == 0
    with pytest.raises(ValueError):
        audit_filters(flagged, [])


def test_counts_stay_whole_numbers():
    _, steps = removal_steps(5)
    assert steps.dtype.kind == "i" and steps.shape == (120, 32) and np.all(steps[:, 0] == 5)
